"""Consume object-created notifications into one work item per notified object key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from vidlake.functions.paths import decode_object_key
from vidlake.layout import EVENT_PAYLOAD_SCHEMA
from vidlake.plans.notifications import payload_is_valid
from vidlake.streaming.landing import file_stream, run_available

EVENT_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under batch=<id>, replacing only that batch (idempotent rerun)."""
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def _earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    from vidlake.sources import fs
    if not fs.exists(spark, path) or not fs.list_files(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch") < batch_id)


def key_contributions(messages: DataFrame) -> DataFrame:
    """Per (bucket, key): earliest notice, number of messages naming it, latest event time."""
    recs = messages.select("message_id", "received_at", F.posexplode(
        F.from_json("payload", EVENT_PAYLOAD_SCHEMA)["Records"]).alias("pos", "r"))
    named = recs.select("message_id", "received_at", F.col("r.s3.bucket.name").alias("bucket"),
                        decode_object_key(F.col("r.s3.object.key")).alias("object_key"),
                        F.col("r.eventTime").try_cast("timestamp").alias("event_time"))
    return (named.where(F.col("object_key").isNotNull()).groupBy("bucket", "object_key")
            .agg(F.min("received_at").alias("first_received_at"),
                 F.count_distinct("message_id").alias("notifications"),
                 F.max("event_time").alias("last_event_time")))


def read_work_items(spark: SparkSession, target: str) -> DataFrame:
    """The per-key work items: all batches' contributions combined."""
    parts = spark.read.parquet(target)
    return parts.groupBy("bucket", "object_key").agg(
        F.min("first_received_at").alias("first_received_at"),
        F.sum("notifications").cast("bigint").alias("notifications"),
        F.max("last_event_time").alias("last_event_time"))


def event_driven_ingest(spark: SparkSession, source: str, target: str, quarantine: str,
                        checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Consume notifications: drop redeliveries and broken messages, one work item per object key.

    Each micro-batch (the file source checkpoints which notification files it
    has consumed) is handled as a batch job: payloads that are not a JSON
    object with a Records array go to ``quarantine``; of the rest, the
    earliest delivery of each message_id is kept, and message ids seen in an
    earlier batch are ignored. The batch's new messages and their per-key
    contributions are written under ``batch=<id>``, replacing only that batch,
    so a batch repeated after a stop changes nothing. The published result
    combines the contributions (min, sum, max), which is exact because a
    message is counted only in the batch that first saw it.
    """
    stream = file_stream(spark, EVENT_SCHEMA, max_files).parquet(source)
    messages_path = checkpoint.rstrip("/") + "/messages"

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = payload_is_valid(F.col("payload"))
        _write_batch(batch.where(~valid).select("message_id", "received_at", "payload"), quarantine, batch_id)
        firsts = (batch.where(valid).groupBy("message_id")
                  .agg(F.min_by(F.struct("received_at", "payload"), F.struct("received_at", "payload")).alias("m"))
                  .select("message_id", "m.received_at", "m.payload"))
        known = _earlier_batches(spark, messages_path, batch_id)
        new = firsts if known is None else firsts.join(known.select("message_id"), "message_id", "left_anti")
        new = new.checkpoint()
        _write_batch(new, messages_path, batch_id)
        _write_batch(key_contributions(new), target, batch_id)

    run_available(stream.writeStream.foreachBatch(handle), checkpoint.rstrip("/") + "/source")
    return read_work_items(spark, target)
