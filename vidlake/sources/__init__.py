"""Readers for landed files and tables, and the writers that publish datasets."""
