"""WARC archives as a Spark data source: ``format("warc")`` after ``register(spark)``.

Writing makes one file per partition, under a temporary name until the whole
job commits, so a task that runs twice leaves one copy. Reading plans one
partition per file. Filters on record_type, target_uri and record_id are pushed
down: headers are parsed first, and the payload of a record that is not wanted
is skipped, not read. With the option ``payload`` set to ``false`` no payload
is read at all. Archives of other tools are read too, ``.warc.gz`` included: the
payload of an HTTP record is its body as stored, that of any other record the
whole block, and a revisit has none.

Paths may be anything pyarrow can open: local, s3, gs or hdfs.
"""

from __future__ import annotations

import gzip
import io
import json
from base64 import b32decode, b32encode
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    WriterCommitMessage)

from vidlake.llm.common import saved

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
# Column and header that carry the same value; the last header is an extension of this library.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
           "payload_length": "WARC-Payload-Length"}
EXACT_URI = "X-Exact-Target-URI"  # as a JSON string, for the rare URI that a header line can't hold
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK_TYPES = {"response": "application/http; msgtype=response", "revisit": "application/http; msgtype=response",
               "warcinfo": "application/warc-fields"}
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
BATCH_BYTES = 16 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://")) if "://" in path or path.startswith("file:") \
        else (fs.LocalFileSystem(), path)


def _local(path: str) -> str:
    """``file:/x`` as pyarrow writes it."""
    return "file://" + path[5:] if path.startswith("file:/") and not path.startswith("file://") else path


@dataclass
class Written(WriterCommitMessage):
    temporary: str
    final: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = _local(path)

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        from uuid import uuid4
        store, folder = _open(self.path)
        store.create_dir(folder, recursive=True)
        name = uuid4().hex
        done = Written(f"{folder}/_{name}.tmp", f"{folder}/{name}.warc")
        with store.open_output_stream(done.temporary) as out:
            for batch in batches:
                for record in batch.to_pylist():
                    out.write(_record(record))
        return done

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = _open(self.path)
        for m in messages:
            if m:
                store.move(m.temporary, m.final)

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = _open(self.path)
        for m in messages:
            if m:
                store.delete_file(m.temporary)


def _labelled(digest: str) -> str:
    """A bare hexadecimal SHA-1 as archives carry it: ``sha1:`` and base 32."""
    return digest if ":" in digest else "sha1:" + b32encode(bytes.fromhex(digest)).decode()


def _bare(digest: str) -> str:
    """The reverse of ``_labelled``; digests by other algorithms stay as they are."""
    label, _, value = digest.partition(":")
    if label.lower() != "sha1":
        return digest
    return b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def _record(record: dict) -> bytes:
    """One record; payloads of responses and revisits follow an HTTP header, others are the block itself."""
    values = {c: str(record[c]) for c in HEADERS if record.get(c) is not None}
    extra = {}
    uri = values.get("target_uri", "")
    if uri != uri.strip() or len(uri.splitlines()) > 1:
        extra[EXACT_URI] = json.dumps(uri)
        values["target_uri"] = uri.strip().replace("\r", "%0D").replace("\n", "%0A")
    if "payload_digest" in values:
        values["payload_digest"] = _labelled(values["payload_digest"])
    kind = values.get("record_type", "resource")
    if kind == "revisit":
        extra["WARC-Profile"] = REVISIT
    block = (HTTP if kind in ("response", "revisit") else b"") + (record.get("payload") or b"")
    extra |= {"Content-Type": BLOCK_TYPES.get(kind, "application/octet-stream"), "Content-Length": len(block)}
    fields = {HEADERS[c]: v for c, v in values.items()} | extra
    head = "\r\n".join(["WARC/1.1", *[f"{name}: {value}" for name, value in fields.items()], "", ""])
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


@dataclass
class WarcFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    PUSHED = ("record_type", "target_uri", "record_id")

    def __init__(self, path: str, payload: bool):
        self.path, self.payload = _local(path), payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list) -> Iterator:
        """Take over equality tests on record headers; Spark applies the others."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in self.PUSHED:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[WarcFile]:
        store, folder = _open(self.path)
        found = store.get_file_info([folder])
        if not found[0].is_file:
            found = store.get_file_info(fs.FileSelector(folder, allow_not_found=False))
        return [WarcFile(f.path) for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz"))] or [WarcFile("")]

    def read(self, partition: WarcFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        schema = pa.schema([(c, pa.int64() if c == "payload_length" else pa.string()) for c in HEADERS]
                           + [("payload", pa.binary())])
        store, _ = _open(self.path)
        rows, size = [], 0
        with io.BufferedReader(store.open_input_file(partition.path), 1 << 20) as raw:
            file = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            for headers, length in _heads(file):
                row = _columns(headers)
                if any(row[c] not in values for c, values in self.wanted.items()):
                    file.seek(length, 1)
                    continue
                http = headers.get("content-type", "").lower().startswith("application/http")
                if self.payload and row["record_type"] != "revisit":
                    block = file.read(length)
                    row["payload"] = block.partition(b"\r\n\r\n")[2] if http else block
                    row["payload_length"] = len(row["payload"])
                    size += length
                else:
                    file.seek(length, 1)
                    if row["payload_length"] is None and not http:
                        row["payload_length"] = length
                rows.append(row)
                size += 500
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _columns(headers: dict[str, str]) -> dict:
    """A record's row, without its payload."""
    row = {c: headers.get(h.lower()) for c, h in HEADERS.items()} | {"payload": None}
    uri = row["target_uri"]
    if EXACT_URI.lower() in headers:
        row["target_uri"] = json.loads(headers[EXACT_URI.lower()])
    elif uri and uri[0] == "<" and uri[-1] == ">":  # as version 1.0 writes it
        row["target_uri"] = uri[1:-1]
    if row["payload_digest"]:
        row["payload_digest"] = _bare(row["payload_digest"])
    row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else None
    return row


def _heads(file) -> Iterator[tuple[dict[str, str], int]]:
    """Header fields and block length of each record; the caller moves the file past the block."""
    while first := file.readline():
        if not first.strip():  # the blank lines behind a block
            continue
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {first[:40]!r}")
        headers, name = {}, ""
        while (line := file.readline()).strip():
            text = line.decode("utf-8", "replace")
            if text[0] in " \t" and name:  # a folded line goes on with the value before it
                headers[name] += " " + text.strip()
                continue
            name, _, value = text.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
        yield headers, int(headers["content-length"])


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose a new folder or mode 'append'")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, with filters pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Records (SCHEMA) for pages (record_id, target_uri, key, payload): each larger payload is stored once.

    Of equal payloads of at least ``least_bytes`` the record with the largest
    ``key`` is the response; the others become revisits that name it and carry
    no payload. A null payload is an empty one, rows repeated with the same
    record_id are alike, and further columns are left out.

    Copies are counted by digest before the shuffle. A payload that makes up
    over a thousandth of all copies is looked up by broadcast (there are fewer
    than a thousand of them), so even a page that fills a third of the table is
    spread over all tasks, and its copies drop their payload before they move.
    """
    payload = F.coalesce("payload", F.lit(b""))
    measured = pages.select("record_id", "target_uri", "key", payload.alias("payload"),
                            F.sha1(payload).alias("payload_digest"), F.length(payload).cast("long").alias("payload_length"))
    copied = saved(measured.where(F.col("payload_length") >= least_bytes).groupBy("payload_digest")
                   .agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct("key", "record_id"))["record_id"].alias("kept"))
                   .where("copies > 1"), "copied-payloads")
    common = F.col("copies") * 1000 > (copied.agg(F.sum("copies")).first()[0] or 0)
    hot = copied.where(common).select("payload_digest", F.col("kept").alias("hot_kept"))
    rest = copied.where(~common).select(F.col("payload_digest").alias("place"), "kept")
    spread = (measured.join(F.broadcast(hot), "payload_digest", "left")
              .withColumn("place", F.when(F.col("hot_kept").isNull(), F.col("payload_digest"))
                          .otherwise(F.xxhash64("record_id", "key").cast("string")))
              .withColumn("payload", F.when(F.coalesce(F.col("hot_kept") == F.col("record_id"), F.lit(True)), F.col("payload"))))
    joined = spread.join(rest, "place", "left").withColumn("kept", F.coalesce("hot_kept", "kept"))
    revisit = F.col("kept").isNotNull() & (F.col("kept") != F.col("record_id"))
    return joined.select(
        "record_id", F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.when(revisit, F.col("kept")).alias("refers_to"), "payload_digest", "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"))
