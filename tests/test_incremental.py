"""Streams and reruns: incremental results equal the batch answer and restarts add nothing."""

import datetime as dt
import json
import os
from vidlake.streaming import notifications as stream_notes


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def event(message_id, received, keys, bucket="b"):
    # Made-up notifications for the test.
    payload = {"Records": [{"eventTime": "2021-01-01T00:00:00.000Z", "eventName": "ObjectCreated:Put",
                            "s3": {"bucket": {"name": bucket}, "object": {"key": k, "size": 1}}} for k in keys]}
    return (message_id, received, json.dumps(payload))


def test_notification_ingest_drops_redeliveries_across_batches(spark, tmp_path):
    src, target, quarantine, ckpt = (str(tmp_path / n) for n in ("ev", "items", "bad", "ckpt"))
    schema = "message_id string, received_at timestamp, payload string"
    t0 = dt.datetime(2021, 1, 1)
    spark.createDataFrame([event("m1", t0, ["a%3D1+x", "a%3D1+x"]), event("m2", t0 + dt.timedelta(1), ["k2"]),
                           ("m3", t0, '{"Records": [')], schema).write.mode("append").parquet(src)
    stream_notes.event_driven_ingest(spark, src, target, quarantine, ckpt)
    spark.createDataFrame([event("m1", t0 + dt.timedelta(2), ["a%3D1+x"]), event("m4", t0 + dt.timedelta(3), ["k2"])],
                          schema).write.mode("append").parquet(src)
    out = stream_notes.event_driven_ingest(spark, src, target, quarantine, ckpt)
    got = {r["object_key"]: (r["notifications"], r["first_received_at"]) for r in out.collect()}
    assert got == {"a=1 x": (1, t0), "k2": (2, t0 + dt.timedelta(1))}
    assert [r["message_id"] for r in spark.read.parquet(quarantine).collect()] == ["m3"]
    rerun = stream_notes.event_driven_ingest(spark, src, target, quarantine, ckpt)
    assert sorted(rerun.collect()) == sorted(out.collect())
