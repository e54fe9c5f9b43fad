"""Column expressions over origins, object keys and file names.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and can be pushed below joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_decode(c) -> Column:
    """Decode %XX escapes as UTF-8, keeping '+' as '+' (never a space).

    ``url_decode`` follows HTML form rules and would turn '+' into a space, so
    '+' is escaped first. A malformed escape leaves the text as spelled.
    """
    c = _col(c)
    return F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)


def path_segment_from_end(c, n: int) -> Column:
    """The n-th '/'-separated segment from the end (1 = last); null when too short."""
    return F.try_element_at(F.split(_col(c), "/"), F.lit(-n))


def raw_label(origin="origin") -> Column:
    """The class folder: the second-to-last '/' segment of the origin, as spelled."""
    return path_segment_from_end(origin, 2)


def label(origin="origin") -> Column:
    """The class folder name, percent-decoded ('Red%20Apple' becomes 'Red Apple')."""
    return percent_decode(raw_label(origin))


def file_name(key="key") -> Column:
    """The last '/' segment of a key or path."""
    return F.substring_index(_col(key), "/", -1)


def parent_folder(key="key") -> Column:
    """Everything before the last '/', or the empty string for a top-level key."""
    k = _col(key)
    pos = F.length(k) - F.length(file_name(k))
    return F.when(pos > 0, F.substring(k, F.lit(1), pos - 1)).otherwise(F.lit(""))


def split_of(origin="origin", anchor: str = "fruit-shots") -> Column:
    """The path segment right after ``anchor`` (the dataset split, e.g. 'Training')."""
    parts = F.split(_col(origin), "/")
    pos = F.array_position(parts, F.lit(anchor))
    return F.when(pos > 0, F.try_element_at(parts, (pos + 1).cast("int")))


def object_key(origin="origin") -> Column:
    """The object key of a store URI: scheme and bucket removed, escapes decoded.

    ``s3a://bucket/a/Red%20Apple/x.jpg`` gives ``a/Red Apple/x.jpg``.
    """
    without_scheme = F.regexp_replace(_col(origin), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/", "")
    return percent_decode(without_scheme)


def strip_quotes(c) -> Column:
    """Remove one pair of surrounding double quotes (S3 etags are quoted)."""
    return F.regexp_replace(_col(c), r'^"(.*)"$', "$1")


def is_folder_key(key="key") -> Column:
    return _col(key).endswith("/")
