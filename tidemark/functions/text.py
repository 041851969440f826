"""Text rendering of typed values for the all-text raw form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType


def to_text(col: Column, is_timestamp: bool = False) -> Column:
    """Render a value as text; NULL stays NULL.

    Timestamps render as ``YYYY-MM-DD HH:MM:SS`` in UTC, with a fraction only when it is
    not zero and without trailing zeros; dates as ``YYYY-MM-DD``; integers as digits.
    """
    if is_timestamp:
        utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz"))
        whole = F.date_format(utc_wall, "yyyy-MM-dd HH:mm:ss")
        frac = F.regexp_replace(F.date_format(utc_wall, "SSSSSS"), "0+$", "")
        return F.when(col.isNull(), F.lit(None).cast(StringType())).otherwise(
            F.when(frac == "", whole).otherwise(F.concat(whole, F.lit("."), frac))
        )
    return col.cast(StringType())


def raw_string_projection(df: DataFrame) -> DataFrame:
    """The all-text form of a typed frame: same names and order, every column nullable
    text."""
    return df.select(
        *[
            to_text(F.col(f.name), isinstance(f.dataType, TimestampType)).alias(f.name)
            for f in df.schema.fields
        ]
    )


def text_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])
