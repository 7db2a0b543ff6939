"""Category conversion driven by object-created notifications.

Each notification naming category documents is one run that flattens the
named documents, keeping every field, and writes them to the target table
(overwrite by default, so the last successful run defines the table). The
runs are evaluated together as one plan: a run succeeds when every document
it names exists and is one JSON object, and with overwrite only the latest
successful run needs to be written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from vidlake.functions.parse import is_json_object
from vidlake.functions.paths import uri_path
from vidlake.layout import LANDING, Landing
from vidlake.operators.transforms import column, flatten_structs
from vidlake.plans.notifications import event_records
from vidlake.sources import fs, sinks

# Item leaves renamed to their last segment after flattening.
ITEM_RENAMES = {"snippet.channelId": "channelId", "snippet.title": "title", "snippet.assignable": "assignable"}
LEADING_COLUMNS = {"etag": "string", "id": "string", "kind": "string", "channelId": "string", "title": "string",
                   "assignable": "boolean"}


def fs_files(spark: SparkSession, folder: str) -> list[str]:
    return [p for p, _ in fs.list_files(spark, folder)]


@dataclass
class EventRunResult:
    files: list[str]
    message_id: str | None
    failed: DataFrame


def category_runs(events: DataFrame, landing: Landing = LANDING) -> DataFrame:
    """(message_id, received_at, key) for every record naming a category document."""
    recs = event_records(events)
    return (recs.where(F.col("decoded_key").startswith(landing.reference_prefix)
                       & F.col("decoded_key").endswith(".json"))
            .select("message_id", "received_at", F.col("decoded_key").alias("key")).distinct())


def document_validity(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """(key, ok): the named object exists below ``root`` and is one JSON object."""
    existing = [k for k in keys if fs.exists(spark, f"{root.rstrip('/')}/{k}")]
    known = spark.createDataFrame([(k,) for k in keys], "key string")
    if not existing:
        return known.withColumn("ok", F.lit(False))
    uri_key = spark.createDataFrame(
        [(fs.path_part(spark, f"{root.rstrip('/')}/{k}"), k) for k in existing], "uri string, key string")
    bodies = (spark.read.text([f"{root.rstrip('/')}/{k}" for k in existing], wholetext=True)
              .select(uri_path("_metadata.file_path").alias("uri"),
                      is_json_object("value").alias("ok")))
    valid = bodies.join(F.broadcast(uri_key), "uri").select("key", "ok")
    return known.join(valid, "key", "left").select("key", F.coalesce("ok", F.lit(False)).alias("ok"))


def flatten_named_documents(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Items of the named documents with every leaf as a dotted column.

    The leading columns are always there, null where no document has them. All
    others are text as the document has it; arrays are JSON text.
    """
    docs = spark.read.option("multiLine", "true").option("mode", "FAILFAST").option("primitivesAsString", "true").json(paths)
    if "items" not in docs.columns or not isinstance(docs.schema["items"].dataType, T.ArrayType) \
            or not isinstance(docs.schema["items"].dataType.elementType, T.StructType):
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in LEADING_COLUMNS.items()))
    items = docs.select(F.explode("items").alias("item")).select("item.*")
    flat = flatten_structs(items)
    flat = flat.withColumnsRenamed({k: v for k, v in ITEM_RENAMES.items() if k in flat.columns})
    flat = flat.withColumns({c: F.lit(None).cast(t) for c, t in LEADING_COLUMNS.items() if c not in flat.columns})
    rest = sorted(c for c in flat.columns if c not in LEADING_COLUMNS)
    return flat.select(*[F.col(c).cast(t).alias(c) for c, t in LEADING_COLUMNS.items()],
                       *[F.to_json(column(c)).alias(c) if isinstance(flat.schema[c].dataType, T.ArrayType) else column(c)
                         for c in rest])


def categories_on_event(spark: SparkSession, events: DataFrame, root: str, target: str,
                        mode: str = "overwrite", landing: Landing = LANDING) -> EventRunResult:
    """Apply the notification runs in received_at order to the table at ``target``.

    ``root`` is the folder that holds objects at their keys. A run whose named
    document is missing or not one JSON object fails, is reported in
    ``failed`` and leaves the table unchanged. With ``mode='overwrite'`` the
    table after all runs is the latest successful run's output; with
    ``append`` every successful run adds its rows in order.
    """
    runs = category_runs(events, landing)
    keys = [r["key"] for r in runs.select("key").distinct().collect()]
    validity = document_validity(spark, root, keys)
    per_run = (runs.join(validity, "key")
               .groupBy("message_id", "received_at")
               .agg(F.min(F.col("ok").cast("int")).alias("ok"), F.array_sort(F.collect_set("key")).alias("keys")))
    failed = per_run.where(F.col("ok") == 0).select("message_id", "received_at", "keys")
    good = per_run.where(F.col("ok") == 1)
    if mode == "overwrite":
        last = good.orderBy(F.col("received_at").desc(), F.col("message_id").desc()).limit(1).collect()
        chosen = [(last[0]["message_id"], last[0]["keys"])] if last else []
    else:
        chosen = [(r["message_id"], r["keys"]) for r in good.orderBy("received_at", "message_id").collect()]
    written: list[str] = []
    for message_id, run_keys in chosen:
        before = set(fs_files(spark, target))
        out = flatten_named_documents(spark, [f"{root.rstrip('/')}/{k}" for k in run_keys])
        if mode == "overwrite":
            sinks.replace(out, target)
        else:
            out.write.mode(mode).parquet(target)
        written = sorted(set(fs_files(spark, target)) - before if mode == "append" else fs_files(spark, target))
    return EventRunResult(files=written, message_id=chosen[-1][0] if chosen else None, failed=failed)
