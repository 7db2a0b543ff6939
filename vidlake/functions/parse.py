"""Parsing of the text fields of statistics lines into typed values.

Every parser returns null instead of failing on bad text, so validation can
decide what to keep and ANSI mode never aborts a job over one dirty line.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


TRENDING_DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"
PLAIN_INTEGER = r"^[0-9]+\z"
GROUPED_INTEGER = r"^[0-9]{1,3}(,[0-9]{3})+\z"


def trending_day(text: Column | str) -> Column:
    """'yy.dd.mm' to the date 20yy-mm-dd; null unless it forms a real date."""
    c = _col(text)
    iso = F.concat(F.lit("20"), F.substring(c, 1, 2), F.lit("-"),
                   F.substring(c, 7, 2), F.lit("-"), F.substring(c, 4, 2))
    return F.when(c.rlike(TRENDING_DATE_PATTERN), iso.try_cast("date"))


def is_digits(text: Column | str) -> Column:
    return _col(text).rlike(PLAIN_INTEGER)


def is_counter(text: Column | str) -> Column:
    """Digits only, or digits grouped by commas in threes."""
    c = _col(text)
    return c.rlike(PLAIN_INTEGER) | c.rlike(GROUPED_INTEGER)


def counter(text: Column | str) -> Column:
    """A counter as BIGINT with thousands separators removed; null when invalid."""
    c = _col(text)
    return F.when(is_counter(c), F.regexp_replace(c, ",", "").try_cast("bigint"))


def plain_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """A plain decimal integer (digits only); null for anything else."""
    c = _col(text)
    return F.when(is_digits(c), c.try_cast(type_name))


def signed_integer(text: Column | str, strict: bool = False) -> Column:
    """Decimal digits with an optional sign as DECIMAL(38,0); null for anything else, or with ``strict`` an error."""
    c = _col(text)
    number = F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("decimal(38,0)"))
    if not strict:
        return number
    return F.when(c.isNotNull() & number.isNull(), F.raise_error(F.concat(F.lit("not an integer: "), c)).cast("decimal(38,0)")).otherwise(number)


def flag(text: Column | str) -> Column:
    """Exactly 'True' or 'False' to a boolean; null otherwise."""
    c = _col(text)
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def is_flag(text: Column | str) -> Column:
    return _col(text).isin("True", "False")


def tag_list(text: Column | str) -> Column:
    """Split tags on '|' and remove one pair of enclosing quotes; '[none]' is empty."""
    c = _col(text)
    parts = F.split(c, r"\|")
    unquoted = F.transform(parts, lambda t: F.when(
        t.startswith('"') & t.endswith('"') & (F.length(t) > 1), F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t))
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when(c == "[none]", F.array().cast("array<string>"))
            .otherwise(unquoted))


def instant(text: Column | str) -> Column:
    """An ISO-8601 instant such as 2021-03-01T10:11:12.000Z; null if it does not parse or lacks its date or time."""
    c = _col(text)
    return F.when(c.rlike(r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]"), c.try_cast("timestamp"))


def is_json_object(text: Column | str) -> Column:
    """Whether a text is exactly one JSON object: no array, nothing after it, not cut off. False for null.

    The parser stops after the first value, so the text is parsed as the first
    element of an array that ends with the text's own hash; the hash is found
    in its place only if the text is one whole value.
    """
    c = _col(text)
    end = F.sha2(c, 256)
    both = F.from_json(F.concat(F.lit("["), c, F.lit(',"'), end, F.lit('"]')), "array<string>",
                       {"allowSingleQuotes": "false"})
    whole = (F.size(both) == 2) & (F.get(both, F.lit(1)) == end)
    return F.coalesce(c.rlike(r"^[ \t\r\n]*\{") & whole, F.lit(False))


def empty_to_null(text: Column | str) -> Column:
    c = _col(text)
    return F.when(c != "", c)


def is_missing(text: Column | str) -> Column:
    """A CSV value is missing when it is null or the empty string; a space is present."""
    c = _col(text)
    return c.isNull() | (c == "")
