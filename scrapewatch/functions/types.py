"""Column classes used by profiling and by the record forms."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def is_numeric(dtype: DataType) -> bool:
    """Integer, decimal, float or double; booleans, dates and timestamps are not numeric."""
    return isinstance(dtype, NumericType)


def is_categorical(dtype: DataType) -> bool:
    """Text, dates, timestamps, binary and nested values."""
    return isinstance(
        dtype,
        (StringType, DateType, TimestampType, TimestampNTZType, BinaryType, ArrayType, MapType, StructType),
    )


def input_class(dtype: DataType) -> str:
    """Which form input edits a column of this type."""
    if isinstance(dtype, IntegralType):
        return "integer"
    if isinstance(dtype, (DecimalType, FloatType, DoubleType)):
        return "float"
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return "date"
    if isinstance(dtype, BooleanType):
        return "boolean"
    return "text"
