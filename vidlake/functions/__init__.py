"""Column expressions shared by the jobs: path parsing, value parsing, text keys."""
