"""Array and vector expressions, all built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_to_string(c) -> Column:
    """Render a numeric array as '[a,b,...]' with no spaces (CSV cannot hold arrays).

    Numbers use Spark's round-trip decimal spelling, e.g. ``1.0E-5``.
    """
    return F.concat(F.lit("["), F.array_join(_col(c).cast("array<string>"), ","), F.lit("]"))


def one_hot(c, n_classes: int) -> Column:
    """A float array of length n_classes with 1.0 at the (0-based) class; null when out of range."""
    idx = _col(c)
    vec = F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)),
                      lambda i: F.when(i == idx, F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"))
    return F.when(idx.between(0, n_classes - 1), vec)


def argmax(c) -> Column:
    """0-based position of the largest element, the first one on ties."""
    arr = _col(c)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")
