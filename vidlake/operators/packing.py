"""Moving wide rows between machines as compressed batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from vidlake.operators.transforms import column

# Functions that run in tasks travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows with equal keys have equal hashes; rows of two keys may share one, which only puts them into one batch.
KEY = "_key_hash"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3), use_threads=False)  # a task has one core
    for batch in batches:
        keys = batch[KEY].to_numpy()
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] - 1))
        rows = batch.select([c for c in batch.schema.names if c != KEY]).take(pa.array(order))
        packed = []
        for start, end in zip(starts, [*starts[1:], len(order)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as out:
                out.write_batch(rows.slice(start, end - start))
            packed.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(keys[order][starts]), pa.array(packed, pa.binary())], [KEY, "rows"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for packed in batch["rows"]:
            yield from pa.ipc.open_stream(packed.as_buffer(), options=options)


def brought_together(df: DataFrame, keys: Sequence[str],
                     deal: Callable[[DataFrame, str], DataFrame] = lambda packed, key: packed.hint("rebalance", key)) -> DataFrame:
    """``df`` with the rows of equal ``keys`` moved next to each other, as a rebalance on the keys does.

    Texts that repeat from row to row make up most of a statistics line. Up to
    some thousand rows of a key travel as one compressed batch, so the shuffle
    is a fraction of the rows' size, and they keep their order within it.
    ``deal`` may shuffle the batches by their key in another way.
    """
    # Columns travel under their places, as their own names may hold dots.
    sent = T.StructType([T.StructField(f"_{k}", f.dataType, f.nullable) for k, f in enumerate(df.schema)])
    packed = (df.select(*[column(c).alias(f"_{k}") for k, c in enumerate(df.columns)], F.xxhash64(*map(column, keys)).alias(KEY))
              .mapInArrow(_pack, f"{KEY} long, rows binary"))
    return deal(packed, KEY).mapInArrow(_unpack, sent).toDF(*df.columns)
