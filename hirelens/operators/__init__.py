"""DataFrame -> DataFrame transforms of the posting models and reports."""
