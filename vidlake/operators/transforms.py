"""Projections, filters and reshaping used by the conversion and cleaning jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from vidlake.functions.parse import is_missing


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it has."""
    return F.col(quoted(name))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove named columns; unknown names are ignored."""
    return df.drop(*names)


def explode_items(df: DataFrame, column: str = "items", alias: str = "item",
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row per array element; an empty or null array gives no row."""
    return df.select(*keep, F.explode(column).alias(alias))


def project_category_fields(df: DataFrame, item: str = "item", keep: Sequence[str] = ()) -> DataFrame:
    """The six category columns lifted from an item struct, named after their leaves."""
    return df.select(
        *keep,
        F.col(f"{item}.etag").alias("etag"),
        F.col(f"{item}.id").alias("id"),
        F.col(f"{item}.kind").alias("kind"),
        F.col(f"{item}.snippet.assignable").alias("assignable"),
        F.col(f"{item}.snippet.channelId").alias("channelid"),
        F.col(f"{item}.snippet.title").alias("title"),
    )


def leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Every non-struct leaf of a schema as a path of field names; arrays stay whole."""
    paths = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType):
            paths.extend(leaf_paths(field.dataType, path))
        else:
            paths.append(path)
    return paths


def flatten_structs(df: DataFrame, column: str | None = None, sep: str = ".") -> DataFrame:
    """Lift every nested leaf to a top-level column named by its dotted path.

    Unforeseen fields survive as extra columns; arrays are kept whole.
    """
    schema = df.schema if column is None else df.schema[column].dataType
    base = () if column is None else (column,)
    cols = []
    for path in leaf_paths(schema):
        ref = F.col(".".join(f"`{p}`" for p in base + path))
        cols.append(ref.alias(sep.join(path)))
    return df.select(*cols)


def drop_missing_rows(df: DataFrame, columns: Sequence[str] | None = None,
                      empty_is_missing: bool = True) -> DataFrame:
    """Drop a row when any of ``columns`` (default all) is missing.

    Missing means null, and also the empty string when ``empty_is_missing``;
    a lone space is a value.
    """
    columns = list(columns or df.columns)
    test = is_missing if empty_is_missing else Column.isNull
    present: Column = F.lit(True)
    for c in columns:
        present = present & ~test(column(c))
    return df.where(present)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, untruncated."""
    return df.limit(n)
