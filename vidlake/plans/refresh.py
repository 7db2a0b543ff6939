"""The whole daily job: from a mixed drop folder to the queryable snapshot."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from vidlake.plans import catalog, categories, landing, snapshot, statistics
from vidlake.sources import fs


def drop_fingerprint(spark: SparkSession, drop: str) -> str:
    """Changes when a file of the drop folder is added, removed or written again; contents are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(drop)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")))
    found = files.agg(F.count("h").alias("n"), F.sum("h").alias("h")).first()
    return f"{found['n']}:{found['h']}"


def daily_refresh(spark: SparkSession, drop: str, root: str, process_date: dt.date | str | None = None,
                  glob: str = "*.csv") -> DataFrame:
    """Land, convert, clean, join and register everything below ``drop``, and account for every landed line.

    Each stage reads only what the one before wrote below ``root``: the landed
    documents and statistics, the category table, the cleaned statistics and
    the snapshot of ``process_date`` (today in UTC by default). After each stage
    its number is noted, so a run that was stopped goes on where it was; a run
    for another day or a changed drop folder starts from the beginning.
    ``glob`` picks the statistics files, as in ``land_statistics_by_region``.

    Returns, for each region with a landed line: raw_lines, cleaned_rows, the
    unmatched_rows that no category id fits, and snapshot_rows, counted in the
    registered tables.
    """
    day = str(process_date or snapshot.utc_today())
    root = root.rstrip("/")
    tables = {name: f"{root}/{name}" for name in catalog.STORED_TABLES}
    documents, note = f"{root}/landed_documents", f"{root}/last_refresh.json"
    stages = [
        lambda: landing.land_category_json(spark, drop, documents),
        lambda: landing.land_statistics_by_region(spark, drop, tables["raw_statistics"], glob),
        lambda: categories.landed_categories_to_parquet(spark, documents, tables["reference_data"]),
        lambda: statistics.clean_statistics(spark, tables["raw_statistics"], tables["raw_statistics_cleaned"]),
        lambda: snapshot.daily_snapshot(spark, tables["raw_statistics_cleaned"], tables["reference_data"],
                                        tables["final_daily_analysis"], day),
    ]
    run = {"day": day, "drop": drop_fingerprint(spark, drop)}
    last = json.loads(fs.read_text_file(spark, note)) if fs.exists(spark, note) else {}
    done = last["done"] if {k: last.get(k) for k in run} == run else 0
    for k in range(done, len(stages)):
        stages[k]()
        fs.write_text_file(spark, note, json.dumps(run | {"done": k + 1}))
    catalog.register_tables(spark, {name: path for name, path in tables.items() if fs.list_files(spark, path)})
    return refresh_report(spark, day)


def refresh_report(spark: SparkSession, day: str) -> DataFrame:
    """Lines of each region on their way through the registered tables."""
    def per_region(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(F.col("region").cast("string").alias("region")).agg(F.count(F.lit(1)).alias(name))

    cleaned, ids = spark.table("raw_statistics_cleaned"), spark.table("reference_data").select(F.col("id").alias("category_id"))
    report = per_region(spark.table("raw_statistics"), "raw_lines")
    for part in (per_region(cleaned, "cleaned_rows"), per_region(cleaned.join(ids, "category_id", "left_anti"), "unmatched_rows"),
                 per_region(spark.table("final_daily_analysis").where(F.col("process_date") == F.lit(day).cast("date")), "snapshot_rows")):
        report = report.join(part, "region", "left")
    return report.fillna(0, ["cleaned_rows", "unmatched_rows", "snapshot_rows"])
