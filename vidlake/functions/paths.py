"""Expressions over file paths and object keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_uri_path(path: Column | str) -> Column:
    """Percent-decode a file URI, keeping a literal '+' (URIs do not encode spaces as '+')."""
    return F.try_url_decode(F.replace(_col(path), F.lit("+"), F.lit("%2B")))


def uri_path(path: Column | str) -> Column:
    """The decoded path part of a file URI (scheme and authority removed)."""
    return F.regexp_replace(decode_uri_path(path), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def decode_object_key(key: Column | str) -> Column:
    """Decode a URL-encoded object key: '+' is a space, %XX a UTF-8 byte; null if malformed."""
    return F.try_url_decode(_col(key))


def strip_prefix(path: Column | str, prefix: str) -> Column:
    """The text after ``prefix``, null when ``path`` does not start with it."""
    c = _col(path)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30))


def first_folder_value(relative: Column | str) -> Column:
    """Text after the first '=' of the first folder of a relative path.

    Null when the path has no folder or that folder holds no '='. This is the
    position-based partition value: ``region=de/DEvideos.csv`` gives ``de``.
    """
    rel = _col(relative)
    pattern = r"^[^/=]*=([^/]*)/"
    return F.when(rel.rlike(pattern), F.regexp_extract(rel, pattern, 1))


def last_named_folder(path: Column | str, name: str) -> Column:
    """Value of the last folder spelled ``<name>=<value>`` at any depth, else null."""
    c = _col(path)
    pattern = r"^(?:.*/)?" + name + r"=([^/]*)/[^/]*$"
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def file_name(path: Column | str) -> Column:
    """Last segment of a path."""
    return F.substring_index(_col(path), "/", -1)
