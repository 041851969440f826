"""Parsing of landing drops kept as a lines table.

A landing drop is a folder ``<feed>/<snapshot_date>/`` of JSON-lines files. Its lines
can be kept as a table with one row per line: ``snapshot_date``, ``file_name``,
``line_no`` and ``line``; ``read_landing`` reads the folders themselves. Parsing follows permissive JSON-lines rules:

* an empty line gives no row;
* a JSON object gives one row, an array of objects one row per object, ``[]`` none;
* any other line (white space, a truncated object, exporter junk, a bare scalar, or
  anything after a complete value) gives one row with
  every field NULL and the whole line text in ``_corrupted``;
* a string value gives its decoded text untouched; a number or boolean its literal
  text; NULL, an absent field or a name spelt in another case gives NULL; unknown
  fields are ignored.

The parse is a narrow projection (``from_json`` plus ``posexplode``): no shuffle, and it
runs inside whole-stage codegen next to the scan. Each line is parsed once. Only lines that aren't
plainly one flat object without numbers are looked at more closely first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# A line that can only be one object or broken: its only closing brace ends it. It has no array, and
# no value that begins like a number; a colon after a digit, as in a time, isn't before a value.
FLAT_OBJECT = r'^\{(?:[^}\[:]++|:(?!\s*+[-0-9])|(?<=[0-9T]):)*+\}\z'
# A number outside strings, after what stands before it. Possessive, so linear in the line.
BARE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Strict JSON: no single-quoted names or strings, no bare NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def object_schema(fields: Sequence[str]) -> StructType:
    return StructType([StructField(f, StringType(), True) for f in fields])


def is_one_value(line: Column) -> Column:
    """True when the whole line is a single JSON value. The JSON reader ignores what follows
    a complete value, so the line is read as the first of two elements: only if it ends
    where its value ends does the second one stay in place."""
    mark = F.xxhash64(line).cast("string")  # which no line can hold by chance
    both = F.concat(F.lit("["), line, F.lit(',"'), mark, F.lit('"]'))
    return F.get(F.from_json(both, ArrayType(StringType()), STRICT_JSON), F.lit(1)) == mark


def parsed_objects(line: Column, fields: Sequence[str]) -> Column:
    """The objects of one line as ``array<struct>``; NULL when the line is not a JSON
    object or an array of objects (a ``null`` element makes the whole line broken).

    Numbers are quoted before the fields are read, so that they keep the text they were
    written with; whether a line is valid is judged on the line itself."""
    kind = ArrayType(object_schema(fields))
    quoted = F.regexp_replace(line, BARE_NUMBER, '$1"$2"')
    has_null = F.exists(F.from_json(line, ArrayType(object_schema(["_"])), STRICT_JSON), lambda o: o.isNull())
    sound = line.rlike(r"^\s*[\[{]") & is_one_value(line) & ~(line.rlike(r"^\s*\[") & has_null)
    # branches are tried in order, so an ordinary line is parsed by the outer call alone
    return F.from_json(F.when(line.rlike(FLAT_OBJECT), line).when(sound, quoted), kind, STRICT_JSON)


def is_blank(line: Column) -> Column:
    return line == ""


def is_broken(line: Column, fields: Sequence[str] = ("_",)) -> Column:
    """True for a non-blank line that is not a JSON object or an array of objects."""
    return ~is_blank(line) & parsed_objects(line, fields).isNull()


def parse_lines(
    lines: DataFrame,
    fields: Sequence[str],
    keep: Sequence[str] = ("snapshot_date", "file_name"),
    corrupt: bool = True,
    position: bool = False,
    line_col: str = "line",
) -> DataFrame:
    """Parse JSON lines into one row per object, every field as text.

    ``keep`` columns of the lines table are carried to each row. With ``corrupt`` a
    ``_corrupted`` column holds the text of broken lines. With ``position`` the row
    also carries ``line_no`` and ``element`` (0-based index within an array line),
    which together with ``file_name`` identify it.
    """
    schema = object_schema(fields)
    carry = list(keep) + (["line_no"] if position and "line_no" not in keep else [])
    # a broken line gives one NULL object, a valid one never does
    objs = F.coalesce(parsed_objects(F.col(line_col), fields), F.array(F.lit(None).cast(schema)))
    exploded = lines.where(~is_blank(F.col(line_col))).select(
        *[F.col(c) for c in carry], F.col(line_col).alias("_line"), F.posexplode(objs).alias("element", "_obj")
    )
    out = [F.col(c) for c in carry] + [F.col("_obj").getField(f).alias(f) for f in fields]
    if corrupt:
        out.append(F.when(F.col("_obj").isNull(), F.col("_line")).alias("_corrupted"))
    if position:
        out.append(F.col("element"))
    return exploded.select(*out)


def read_landing(spark: SparkSession, root: str, feed: str, day: str = "*") -> DataFrame:
    """The lines of the JSON-lines files in ``<root>/<feed>/<day>/``, by default of all days,
    with the path of the file that each was read from. Only a line feed ends a line."""
    path = decoded_path(F.col("_metadata.file_path"))
    return spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/{feed}/{day}").select(
        F.element_at(F.split(path, "/"), -2).alias("snapshot_date"),
        F.element_at(F.split(path, "/"), -1).alias("file_name"),
        F.col("value").alias("line"),
        path.alias("source_file"),
    )


def decoded_path(uri: Column) -> Column:
    """A file's path as it is named, from the encoded form in which Spark gives it; there a plus
    sign stands for itself."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def with_source_file(lines: DataFrame, root: str, feed: str) -> DataFrame:
    """``lines`` with ``source_file``: as read with them, else their path under ``root``."""
    if "source_file" in lines.columns:
        return lines
    return lines.withColumn("source_file", landing_path(root, feed, F.col("snapshot_date"), F.col("file_name")))


def landing_path(root: str, feed: str, day: Column, file_name: Column) -> Column:
    """The landing path ``<root>/<feed>/<day>/<file_name>`` of a line's file."""
    return F.concat(F.lit(root.rstrip("/") + "/" + feed + "/"), day, F.lit("/"), file_name)
