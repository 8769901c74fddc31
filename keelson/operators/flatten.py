"""Flat tables of atomic columns, for consumers that cannot read nested types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from keelson.functions.jsontext import array_to_json, struct_to_json, tags_to_json
from keelson.functions.names import col

#: Types copied as they are; everything else is written as JSON text.
ATOMIC_TYPES = (T.BooleanType, T.BinaryType, T.ByteType, T.ShortType, T.IntegerType,
                T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.StringType,
                T.DateType, T.TimestampType, T.TimestampNTZType)


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace every ``.`` in a column name with ``_``; raise when two names
    would collide."""
    names = [c.replace(".", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after replacing dots: {names}")
    return df.toDF(*names)


def flat_value(c: Column, dtype: T.DataType) -> Column:
    """One column as an atomic value: copied, or written as compact JSON
    (maps with sorted keys, structs without NULL fields)."""
    if isinstance(dtype, ATOMIC_TYPES):
        return c
    if isinstance(dtype, T.MapType):
        return tags_to_json(c)
    if isinstance(dtype, T.StructType):
        return struct_to_json(c)
    if isinstance(dtype, T.ArrayType):
        return array_to_json(c)
    return c.cast("string")


def to_flat_table(df: DataFrame) -> DataFrame:
    """Keep atomic columns, turn nested ones into JSON text and replace dots
    in names, in one projection."""
    flat = df.select(*[flat_value(col(f.name), f.dataType).alias(f.name)
                       for f in df.schema.fields])
    return sanitize_column_names(flat)
