"""Object-created notifications: parsing, latency and reconciliation with landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vidlake.functions.parse import is_json_object
from vidlake.functions.paths import decode_object_key
from vidlake.layout import EVENT_PAYLOAD_SCHEMA
from vidlake.operators.quantiles import exact_quantile
from vidlake.sources.tables import read_table


def payload_is_valid(payload: F.Column) -> F.Column:
    """The payload is one JSON object holding a Records array."""
    return is_json_object(payload) & F.from_json(payload, EVENT_PAYLOAD_SCHEMA)["Records"].isNotNull()


def event_records(events: DataFrame) -> DataFrame:
    """One row per record of every parseable message, with its 0-based position."""
    parsed = events.select("message_id", "received_at",
                           F.when(payload_is_valid(F.col("payload")),
                                  F.from_json("payload", EVENT_PAYLOAD_SCHEMA)["Records"]).alias("records"))
    rec = parsed.select("message_id", "received_at", F.posexplode("records").alias("pos", "r"))
    key = F.col("r.s3.object.key")
    bucket = F.col("r.s3.bucket.name")
    return rec.select(
        "message_id", F.col("received_at").cast("timestamp").alias("received_at"),
        F.col("pos").cast("int").alias("pos"),
        F.col("r.eventName").alias("event_name"),
        F.col("r.eventTime").try_cast("timestamp").alias("event_time"),
        bucket.alias("bucket"), key.alias("object_key"),
        decode_object_key(key).alias("decoded_key"),
        F.concat(F.lit("s3://"), bucket, F.lit("/"), key).alias("uri"),
        F.col("r.s3.object.size").cast("bigint").alias("object_size"))


def parse_object_events(spark: SparkSession, tables: str) -> DataFrame:
    """Notification messages as one row per record with bucket, key and object URI."""
    return event_records(read_table(spark, tables, "object_events"))


def landings(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed key with its latest landing time (statistics files and documents)."""
    stats = read_table(spark, tables, "stat_files").select("file_path", "landed_at")
    docs = read_table(spark, tables, "category_docs").select("file_path", "landed_at")
    return (stats.unionByName(docs).groupBy(F.col("file_path").alias("object_key"))
            .agg(F.max("landed_at").cast("timestamp").alias("landed_at")))


def first_notices(spark: SparkSession, tables: str) -> DataFrame:
    recs = parse_object_events(spark, tables).where(F.col("decoded_key").isNotNull())
    return recs.groupBy(F.col("decoded_key").alias("object_key")).agg(
        F.min("received_at").alias("first_received_at"))


def landing_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing day: objects, how many were notified, median and max notification delay."""
    land = landings(spark, tables)
    delays = land.join(first_notices(spark, tables), "object_key", "left").select(
        F.to_date("landed_at").alias("landing_day"),
        ((F.unix_micros("first_received_at") - F.unix_micros("landed_at")) / 1e6).alias("delay_s")).checkpoint()
    base = delays.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("objects"), F.count("delay_s").alias("notified"),
        F.max("delay_s").alias("max_delay_s"))
    med = exact_quantile(delays, ["landing_day"], "delay_s", 0.5, "median_delay_s")
    return (base.join(med, "landing_day", "left")
            .select("landing_day", "objects", "notified", "median_delay_s", "max_delay_s"))


def notification_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Landed keys nobody was told about and notified keys that never landed."""
    land = landings(spark, tables)
    told = first_notices(spark, tables)
    both = land.join(told, "object_key", "full")
    return (both.where(F.col("landed_at").isNull() | F.col("first_received_at").isNull())
            .select("object_key",
                    F.when(F.col("first_received_at").isNull(), F.lit("no_notification"))
                    .otherwise(F.lit("no_object")).alias("side"),
                    "landed_at", "first_received_at"))
