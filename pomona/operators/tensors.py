"""Byte buffers to numeric arrays (Arrow-batched, one NumPy call per row)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _make(length: int, scale: bool, dtype):
    spark_type = T.FloatType() if dtype == np.float32 else T.DoubleType()

    @F.pandas_udf(T.ArrayType(spark_type))
    def convert(buffers: pd.Series) -> pd.Series:
        out = []
        for b in buffers:
            if b is None or len(b) != length:
                out.append(None)
                continue
            a = np.frombuffer(b, dtype=np.uint8).astype(dtype)
            out.append(a / dtype(255) if scale else a)
        return pd.Series(out, dtype=object)

    return convert


def unit_floats(column, length: int = 784) -> Column:
    """Bytes / 255 as 32-bit floats; null unless the buffer holds exactly ``length`` bytes."""
    return _make(length, True, np.float32)(column)


def unit_doubles(column, length: int = 784) -> Column:
    """Bytes / 255 as doubles; null unless the buffer holds exactly ``length`` bytes."""
    return _make(length, True, np.float64)(column)


def byte_doubles(column, length: int = 784) -> Column:
    """Bytes as doubles 0..255; null unless the buffer holds exactly ``length`` bytes."""
    return _make(length, False, np.float64)(column)
