"""Job plans: model builds over stored tables, and the named jobs users run."""
