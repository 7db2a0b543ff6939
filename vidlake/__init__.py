"""vidlake: Spark jobs that turn landed trending-video files into analysis-ready tables.

Raw per-region statistics CSV files and category JSON documents are cleaned,
flattened, joined and published as partitioned Parquet, with Structured
Streaming variants for files that arrive later and DataFrame analytics on top.
"""

__version__ = "0.1.0"
