"""Safe typing of raw text to declared types.

Parsing never fails a job: text that does not follow the declared format becomes NULL,
so that validation can route the row to quarantine. Formats are deliberately strict
(narrower than Spark's own casts) so that results do not depend on the engine's
leniency.

Timestamp text: ``YYYY-MM-DD``, then ``T`` or one space, then ``HH:MM:SS``, an optional
fraction and an optional ``Z`` or ``+HH:MM``/``-HH:MM`` offset. Text without an offset
is UTC. Hours run 00 to 23, minutes and seconds 00 to 59. Anything else (slashes, a bare
month, empty text) is NULL.

Integer text: optional surrounding white space, an optional sign, then decimal digits
that fit in 64 bits. ``NaN``, a decimal point, an exponent, commas or letters give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType, TimestampType

TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
INTEGER_TEXT = r"^\s*[+-]?\d+\s*\z"
OUTER_SPACE = r"^\s+|\s+\z"


def parse_timestamp_text(text: Column) -> Column:
    """Text in the declared timestamp format as a UTC instant, else NULL."""
    # in text of that format, a sign six characters from the end can only begin an offset
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_TEXT), zoned.try_cast(TimestampType()))


def parse_integer_text(text: Column) -> Column:
    """Text holding a whole number within 64 bits as a bigint, else NULL."""
    digits = F.regexp_replace(text, OUTER_SPACE, "")
    return F.when(text.rlike(INTEGER_TEXT), digits.try_cast(LongType()))


def parse_text(text: Column, data_type: DataType) -> Column:
    """Type one text column by the declared rule for its target type."""
    if isinstance(data_type, StringType):
        return text.cast(StringType())
    if isinstance(data_type, TimestampType):
        return parse_timestamp_text(text.cast(StringType()))
    if isinstance(data_type, LongType):
        return parse_integer_text(text.cast(StringType()))
    return text.try_cast(data_type)


def safe_cast(df: DataFrame, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``df`` to ``schema`` in its order, typing each column safely.

    Columns not in the schema are dropped, except those named in ``keep``, which are
    appended unchanged. A schema column missing from ``df`` raises an
    ``AnalysisException`` when the plan is analysed.
    """
    typed = [parse_text(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*typed, *[F.col(c) for c in keep])
