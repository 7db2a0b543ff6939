"""Jobs and queries: each returns a DataFrame or publishes a dataset."""
