"""Column expressions shared by the jobs: text keys, times and rounding."""
