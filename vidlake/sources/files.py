"""Readers for the landed raw files: statistics CSV, category JSON, JSON Lines, Parquet."""

from __future__ import annotations

import csv
import io
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from vidlake.functions.parse import is_json_object
from vidlake.layout import DOCUMENT_SCHEMA, STAT_COLUMNS
from vidlake.session import pin_utc, work_path
from vidlake.sources import fs

# Functions that run in tasks travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A value no CSV field holds; used as the null marker so that an empty quoted
# field reads back as the empty string while an absent field stays null.
NO_NULL_MARKER = "\u0000"


def csv_options(multi_line: bool = True, keep_empty: bool = True) -> dict[str, str]:
    """Reader options for RFC-4180 style files: quoted commas, doubled quotes, quoted newlines."""
    opts = {
        "multiLine": str(multi_line).lower(),
        "escape": '"',
        "quote": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
    }
    if keep_empty:
        opts["nullValue"] = NO_NULL_MARKER
    return opts


# Statistics files as they are exported, and as landing keeps them.
PLAIN_OR_GZIPPED = "*.csv{,.gz}"

# Streams otherwise pass over files a week older than the newest one they have seen.
ANY_AGE = "36500d"


def positional_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])


def read_statistics_csv(spark: SparkSession, root: str | list[str], columns: Sequence[str] = STAT_COLUMNS, *,
                        width: int | None = None, glob: str = "*.csv",
                        per_file: dict[str, Callable[[Column], Column]] | None = None,
                        where: Column | None = None, apart: str | None = None) -> DataFrame:
    """The named columns of every CSV file below ``root``, or of the listed files, each read under its own header.

    The files are read once. A file with line breaks inside quotes is read by
    one task, so its header is the first record that the task sees of it; the
    records after it are put into the named columns by position, whole batches
    at a time. A column missing from a file is null for its lines.

    ``width`` is the usual number of columns; files of any width are read, but
    those wider than that more slowly. ``per_file`` maps column names to
    functions of the file path, and a condition on these (``where``) skips the
    other files without opening them. ``source_file`` is the file's URI.
    Files that differ in the ``per_file`` column ``apart`` are read by different
    tasks, so a table partitioned by it can be written without a shuffle.
    """
    pin_utc(spark)
    width = width or len(columns)
    schema = positional_schema(width).add(RECORD, "string")
    scan = (spark.read.schema(schema).options(**csv_options()).option("columnNameOfCorruptRecord", RECORD)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", glob).csv(root))
    path = F.col("_metadata.file_path")
    extra = {name: fn(path) for name, fn in (per_file or {}).items()}
    lines = scan.select("*", path.alias("source_file"), *[c.alias(name) for name, c in extra.items()])
    if where is not None:
        lines = lines.where(where)
    if apart is not None:
        lines = _read_apart(lines, apart, file_sizes(spark, root, glob, per_file[apart]))
    kept = lines.select("source_file", *extra).schema
    named = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return lines.mapInArrow(_by_header(list(columns), width, kept.names), T.StructType([*named, *kept]))


# What a task reads at least, if there is as much with one value, when files are read apart.
TASK_BYTES = 16 << 20

# Files are read apart by so many scans at most; with more values, a scan reads the files of several.
SCANS = 64


def file_sizes(spark: SparkSession, root: str | list[str], glob: str, value: Callable[[Column], Column]) -> dict[str, int]:
    """Bytes of the files below ``root`` for each value that their paths give; no file is opened."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(root)
             .select(value(F.col("_metadata.file_path")).alias("value"), "length"))
    return {r["value"]: r["bytes"] for r in files.where("value is not null").groupBy("value").agg(F.sum("length").alias("bytes")).collect()}


def _read_apart(lines: DataFrame, name: str, sizes: dict[str, int]) -> DataFrame:
    """The same lines, each task reading files of one value of the per-file column ``name``."""
    values = sorted(sizes)
    rest = lines.where(~F.coalesce(F.col(name).isin(values), F.lit(False))) if values else lines
    for group in (values[k::SCANS] for k in range(min(SCANS, len(values)))):
        tasks = -(-sum(sizes[v] for v in group) // TASK_BYTES)
        part = lines.where(F.col(name).isin(group)).coalesce(max(1, tasks))
        rest = rest.unionByName(part.withColumn(name, F.lit(group[0])) if len(group) == 1 else part)
    return rest


# Holds the text of records that have more or fewer fields than expected.
RECORD = "_record"


def _fields(record: str) -> list[str | None]:
    """The fields of one CSV record; an empty field is null unless it is quoted."""
    return next(csv.reader(io.StringIO(record.lstrip("\r\n"), newline=""), quoting=csv.QUOTE_NOTNULL), [])


def _by_header(columns: list[str], width: int, kept: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, header = None, []
        for batch in batches:
            files = batch["source_file"].dictionary_encode().indices.to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(files)) + 1).tolist(), len(files)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                if len(part) and (name := part["source_file"][0].as_py()) != current:
                    record = part[RECORD][0].as_py()
                    current = name
                    header = [part[f"_c{k}"][0].as_py() for k in range(width)] if record is None else _fields(record)
                    part = part.slice(1)
                if not len(part):
                    continue
                places = [header.index(c) if c in header else None for c in columns]
                if len(header) > width:
                    usual = part.select([f"_c{k}" for k in range(width)])
                    rows = [[c[i].as_py() for c in usual.columns] if r is None else _fields(r)
                            for i, r in enumerate(part[RECORD].to_pylist())]
                    values = [pa.array([None if k is None or k >= len(r) else r[k] for r in rows], pa.string()) for k in places]
                else:
                    values = [pa.nulls(len(part), pa.string()) if k is None else part[f"_c{k}"] for k in places]
                yield pa.RecordBatch.from_arrays([*values, *[part[c] for c in kept]], [*columns, *kept])

    return run


def header_names(spark: SparkSession, root: str, glob: str = PLAIN_OR_GZIPPED) -> list[str]:
    """Every column name in the headers of the CSV files below ``root``, by its leftmost place, then by name.

    Only the beginning of each file leaves its task; the names themselves come
    to the driver, which needs them to plan the columns.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, text, done = None, "", False
        for batch in batches:
            names, places = [], []
            files = batch["file"].dictionary_encode()
            cuts = [0, *(np.flatnonzero(np.diff(files.indices.to_numpy())) + 1).tolist(), len(files)]
            for start, end in zip(cuts, cuts[1:]):
                if start < end and (name := batch["file"][start].as_py()) != current:
                    current, text, done = name, "", False
                for line in (batch["value"][k].as_py() for k in range(start, end)):
                    if done:
                        break
                    text += line + "\n"
                    done = text.strip("\r\n") != "" and text.count('"') % 2 == 0
                    if done:
                        header = _fields(text)
                        names += header
                        places += range(len(header))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(places, pa.int32())], ["name", "place"])

    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
             .where("start = 0").select("value", "file"))
    found = (lines.mapInArrow(run, "name string, place int").where("name != ''")
             .groupBy("name").agg(F.min("place").alias("place")).orderBy("place", "name"))
    return [r["name"] for r in found.collect()]


def read_json_documents(spark: SparkSession, root: str, schema: T.StructType | None = DOCUMENT_SCHEMA,
                        *, glob: str = "*.json") -> DataFrame:
    """Whole-file JSON documents below a folder at any depth, one row per file that is one JSON object.

    Other files (arrays, cut-off or empty documents, text after the object)
    give no row. With ``schema=None`` the nested schema is inferred from all documents.
    """
    pin_utc(spark)
    bodies = (spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob)
              .where(is_json_object("value")))
    if schema is not None:
        return bodies.select(F.from_json("value", schema).alias("doc")).select("doc.*")
    # Line breaks stand only between JSON tokens, so each document fits on a line, from which a schema is inferred.
    lines = work_path(spark, f"documents-{uuid.uuid4().hex}")
    bodies.select(F.regexp_replace("value", r"[\r\n]", " ")).write.text(lines)
    return spark.read.json(lines)


def read_json_objects(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Read exactly the named JSON documents, failing if one is missing or not one JSON object."""
    paths = list(dict.fromkeys(paths))
    for p in paths:
        if not fs.exists(spark, p):
            raise FileNotFoundError(p)
    source = F.col("_metadata.file_path")
    broken = F.raise_error(F.concat(F.lit("not one JSON object: "), source)).cast("boolean")
    return (spark.read.text(paths, wholetext=True)
            .select("value", source.alias("source_file"), F.when(is_json_object("value"), True).otherwise(broken).alias("ok"))
            .where("ok").select(F.from_json("value", schema).alias("doc"), "source_file").select("doc.*", "source_file"))


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = None,
               mode: str = "PERMISSIVE") -> DataFrame:
    """Newline-delimited JSON, one object per line."""
    reader = spark.read.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_parquet_merged(spark: SparkSession, path: str, text: Sequence[str] = ("region",)) -> DataFrame:
    """Partitioned Parquet under the union of its files' schemas; absent columns are null.

    Conflicting types for one column make the read fail. Folder values of the
    ``text`` columns are kept as they are written: ``01`` stays ``01``.
    """
    merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    return spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) if f.name in text else f
                                           for f in merged])).parquet(path)
