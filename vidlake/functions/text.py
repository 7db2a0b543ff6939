"""Unicode-aware text keys, computed in Arrow batches.

Spark has no Unicode normalization or full case folding, so these two small
helpers run as vectorized pandas UDFs; everything around them stays in the JVM.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F, types as T

# Ship this module's functions by value so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfc_key(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().casefold()


def _nfc(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value)


def _nfc_trimmed(value):
    return unicodedata.normalize("NFC", value).strip()


@F.pandas_udf(T.StringType())
def _nfc_trimmed_udf(s: pd.Series) -> pd.Series:
    return s.map(_nfc_trimmed, na_action="ignore")


@F.pandas_udf(T.StringType())
def _nfc_key_udf(s: pd.Series) -> pd.Series:
    return s.map(_nfc_key, na_action="ignore")


@F.pandas_udf(T.StringType())
def _nfc_udf(s: pd.Series) -> pd.Series:
    return s.map(_nfc, na_action="ignore")


def normalized_key(text: Column | str) -> Column:
    """NFC, trimmed of edge white space, fully case-folded: one key per spelling variant."""
    c = F.col(text) if isinstance(text, str) else text
    return _nfc_key_udf(c)


def trimmed(text: Column | str) -> Column:
    """NFC without white space at either end; case is kept."""
    return _nfc_trimmed_udf(F.col(text) if isinstance(text, str) else text)


def nfc(text: Column | str) -> Column:
    """Unicode NFC form."""
    c = F.col(text) if isinstance(text, str) else text
    return _nfc_udf(c)


def with_normalized_key(df: DataFrame, column: str, key: str) -> DataFrame:
    """Add ``key``, the normalized form of ``column``, computing it once per distinct value.

    Distinct raw spellings are far fewer than rows (channel names, tags), so
    only those go through Python; the keys join back on the raw text, by
    broadcast when adaptive execution measures the key table as small.
    """
    keys = (df.select(column).where(F.col(column).isNotNull()).distinct()
            .select(column, normalized_key(column).alias(key)))
    return df.join(keys, column, "left")
