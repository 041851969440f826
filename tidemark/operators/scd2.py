"""Type-2 slowly changing dimension maintenance.

A dimension holds one row per version: the entity's attributes, ``valid_from``,
``valid_to`` (the next version's ``valid_from``, NULL for the last), ``is_current`` and
``opened_on``, the drop day that opened the version (NULL for versions stored before
this library managed the table).

Versions of a key are ordered by ``valid_from``, then ``opened_on`` (NULL first), then
the stored ``is_current`` (false first) and ``valid_to`` (NULL last); a key's current version is
its last.

Any table can be kept this way: callers name its key, its tracked columns and its
attributes; the defaults are those of the users feed.

Applying a snapshot (one row per key):

1. label each snapshot row ``new`` (key has no version), ``changed`` (a tracked value
   differs from the current version, NULLs comparing equal) or ``unchanged``;
2. open a version for each new or changed row, from the snapshot's attributes;
3. keep every stored version, except one that an opened version replaces (same key,
   ``valid_from`` and ``opened_on``: a replayed drop);
4. drop an opened version whose tracked values equal those of the version before it
   (a replayed older drop must not add a duplicate);
5. recompute ``valid_to`` and ``is_current`` from the order.

Keys absent from the snapshot keep their versions: absence cannot be told from
quarantine, so it is not a delete. Stored versions and snapshot rows are put together
first and every step is a window over the key, so one apply shuffles each of them once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StructType, TimestampType

from tidemark import feeds
from tidemark.functions.time import conform as time_conform

KEY = "user_id"
NEW, CHANGED, UNCHANGED = "new", "changed", "unchanged"


def with_opened_on(dim: DataFrame) -> DataFrame:
    """The dimension with an ``opened_on`` column (NULL when it had none)."""
    if "opened_on" in dim.columns:
        return dim
    return dim.withColumn("opened_on", F.lit(None).cast(DateType()))


def conform(dim: DataFrame, schema=feeds.DIMENSION_STORED_SCHEMA) -> DataFrame:
    """Cast a dimension to the stored schema (adds ``opened_on`` when missing);
    wall-clock timestamps are read as UTC."""
    return time_conform(with_opened_on(dim), schema)


VERSION_COLUMNS = ("valid_from", "valid_to", "is_current", "opened_on")


def tie_break(columns: Sequence[str], key: str = KEY, tracked: Sequence[str] = feeds.USERS_TRACKED) -> list[str]:
    """Final tie-break of versions that agree on start, opening day and flag: tracked values,
    then the other attributes, so that even exact duplicate intervals have one order."""
    others = [c for c in columns if c not in (key, *tracked, *VERSION_COLUMNS) and not c.startswith("__")]
    return [*tracked, *others]


def version_order(columns: Sequence[str] = feeds.USERS_FIELDS, key: str = KEY, tracked: Sequence[str] = feeds.USERS_TRACKED) -> Column:
    """A struct that is greater for a later version of a key; NULLs come first in all its fields."""
    open_end = F.col("valid_to").isNull().alias("open_end")
    return F.struct("valid_from", "opened_on", "is_current", open_end, "valid_to", *tie_break(columns, key, tracked))


def version_window(columns: Sequence[str] = feeds.USERS_FIELDS, key: str = KEY, tracked: Sequence[str] = feeds.USERS_TRACKED):
    """The versions of each key, first to last."""
    return Window.partitionBy(key).orderBy(version_order(columns, key, tracked))


def split_current_history(dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(current, history)`` by the stored flag; a NULL flag counts as history."""
    cur = F.col("is_current").eqNullSafe(F.lit(True))
    return dim.where(cur), dim.where(~cur)


def label_sides(dim: DataFrame) -> DataFrame:
    """Every stored row once, with ``side`` 'current' or 'history'."""
    cur = F.col("is_current").eqNullSafe(F.lit(True))
    return dim.withColumn("side", F.when(cur, F.lit("current")).otherwise(F.lit("history")))


def current_versions(dim: DataFrame, key: str = KEY, tracked: Sequence[str] = feeds.USERS_TRACKED) -> DataFrame:
    """The last version of each key in version order (one row per key)."""
    dim = with_opened_on(dim)
    w = Window.partitionBy(key).orderBy(version_order(dim.columns, key, tracked).desc())
    return dim.withColumn("__pos", F.row_number().over(w)).where(F.col("__pos") == 1).drop("__pos")


def _differs(tracked: Sequence[str], prefix: str) -> Column:
    return reduce(lambda a, b: a | b, [~F.col(t).eqNullSafe(F.col(prefix + t)) for t in tracked])


def change_detect(
    snapshot: DataFrame,
    dim: DataFrame,
    key: str = KEY,
    tracked: Sequence[str] = feeds.USERS_TRACKED,
) -> DataFrame:
    """Each snapshot row with ``label`` and the current version's tracked values
    (``current_<col>``, NULL for new keys)."""
    cur = current_versions(dim, key, tracked).select(
        F.col(key).alias("__cur_key"), *[F.col(t).alias("current_" + t) for t in tracked]
    )
    joined = snapshot.join(cur, snapshot[key] == cur["__cur_key"], "left")
    label = (
        F.when(F.col("__cur_key").isNull(), F.lit(NEW))
        .when(_differs(tracked, "current_"), F.lit(CHANGED))
        .otherwise(F.lit(UNCHANGED))
    )
    return joined.withColumn("label", label).drop("__cur_key")


def open_versions(
    labeled: DataFrame,
    day: str,
    valid_from: Column | None = None,
    attributes: Sequence[str] = feeds.USERS_FIELDS,
) -> DataFrame:
    """A new open version for each ``new`` or ``changed`` row, opened on ``day``."""
    return as_versions(labeled.where(F.col("label").isin(NEW, CHANGED)), day, valid_from, attributes)


def as_versions(snapshot: DataFrame, day: str, valid_from: Column | None, attributes: Sequence[str]) -> DataFrame:
    """Each snapshot row as an open version, from its effective time (by default the column
    ``effective_at``; the column itself is not carried into the version)."""
    start = valid_from if valid_from is not None else F.col("effective_at")
    return snapshot.select(
        *attributes,
        start.cast(TimestampType()).alias("valid_from"),
        F.lit(None).cast(TimestampType()).alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.to_date(F.lit(day)).alias("opened_on"),
    )


def unchanged_versions(labeled: DataFrame, dim: DataFrame, key: str = KEY) -> DataFrame:
    """The stored current version, exactly as stored, of every ``unchanged`` row."""
    keys = labeled.where(F.col("label") == UNCHANGED).select(key)
    return current_versions(dim, key).join(keys, key, "left_semi")


def union_versions(dim: DataFrame, opened: DataFrame) -> DataFrame:
    """Bag union by column name of every stored version and the opened ones."""
    return with_opened_on(dim).unionByName(opened)


def rechain(versions: DataFrame, key: str = KEY, tracked: Sequence[str] = feeds.USERS_TRACKED) -> DataFrame:
    """Set ``valid_to`` to the next version's ``valid_from`` and ``is_current`` to
    ``valid_to IS NULL``; nothing is added or removed."""
    nxt = F.lead("valid_from").over(version_window(versions.columns, key, tracked))
    return versions.withColumn("valid_to", nxt).withColumn("is_current", F.col("valid_to").isNull())


def _apply_marked(
    dim: DataFrame,
    snapshot: DataFrame,
    day: str,
    key: str,
    tracked: Sequence[str],
    valid_from: Column | None,
    attributes: Sequence[str],
) -> DataFrame:
    schema = StructType([snapshot.schema[a] for a in attributes] + feeds.DIMENSION_STORED_SCHEMA[-len(VERSION_COLUMNS) :].fields)
    stored = conform(dim, schema).withColumns(
        {"__opened": F.lit(False), "__was_current": F.coalesce(F.col("is_current"), F.lit(False))}
    )
    incoming = as_versions(snapshot, day, valid_from, attributes)
    both = stored.unionByName(incoming.withColumns({"__opened": F.lit(True), "__was_current": F.lit(False)}))
    whole_key = Window.partitionBy(key)

    # (1, 2) a snapshot row opens a version if its key is new or a tracked value changed; the
    # greatest struct is the last version
    order = version_order(attributes, key, tracked)
    last = F.max(F.when(~F.col("__opened") & F.col(key).isNotNull(), order)).over(whole_key)
    both = both.withColumn("__last", last)
    both = both.where(~F.col("__opened") | F.col("__last").isNull() | _differs(tracked, "__last.")).drop("__last")

    # (3) an opened version replaces a stored one with the same key, valid_from, opened_on
    slot = F.struct("valid_from", "opened_on")
    both = both.withColumn("__slot", F.max(F.when(F.col("__opened"), slot)).over(whole_key))
    replaced = (F.col("valid_from") == F.col("__slot.valid_from")) & (F.col("opened_on") == F.col("__slot.opened_on"))
    both = both.where(F.col("__opened") | ~F.coalesce(replaced, F.lit(False))).drop("__slot")

    # (4) drop an opened version equal, on tracked values, to the version before it
    before = F.lag(F.struct(*tracked)).over(version_window(attributes, key, tracked))
    both = both.withColumn("__before", before)
    both = both.where(~F.col("__opened") | F.col("__before").isNull() | _differs(tracked, "__before.")).drop("__before")

    # (5) recompute end times and flags
    return rechain(both, key, tracked)


def apply_snapshot(
    dim: DataFrame,
    snapshot: DataFrame,
    day: str,
    key: str = KEY,
    tracked: Sequence[str] = feeds.USERS_TRACKED,
    valid_from: Column | None = None,
    attributes: Sequence[str] = feeds.USERS_FIELDS,
) -> DataFrame:
    """The whole dimension after applying one snapshot (one row per key) opened on
    ``day``. Re-applying the same snapshot, or replaying an older one, adds nothing.

    Both need the ``attributes``, of which ``key`` and ``tracked`` are some; ``valid_from``
    is the snapshot's effective time (by default its column ``effective_at``)."""
    marked = _apply_marked(dim, snapshot, day, key, tracked, valid_from, attributes)
    return marked.select(*attributes, *VERSION_COLUMNS)


def closed_by_snapshot(
    dim: DataFrame,
    snapshot: DataFrame,
    day: str,
    key: str = KEY,
    tracked: Sequence[str] = feeds.USERS_TRACKED,
    valid_from: Column | None = None,
    attributes: Sequence[str] = feeds.USERS_FIELDS,
) -> DataFrame:
    """Stored versions that were current before the apply and are not current after
    it, with their stored attributes and the new end time."""
    marked = _apply_marked(dim, snapshot, day, key, tracked, valid_from, attributes)
    return marked.where(
        ~F.col("__opened") & F.col("__was_current") & ~F.col("is_current")
    ).select(*attributes, *VERSION_COLUMNS)


def history_of_snapshots(
    snapshots: DataFrame,
    key: str,
    tracked: Sequence[str],
    valid_from: str,
    day: str = "snapshot_date",
    attributes: Sequence[str] = (),
) -> DataFrame:
    """The type-2 history of many snapshots (one row per ``key`` and ``day``) that starts empty, equal
    to applying them one after another in order of ``day``.

    The snapshots of a key, at most one per day, are gathered and folded in one pass, so no
    dimension is stored in between and all keys are worked on at once. Columns: ``key``, ``tracked``,
    ``attributes`` and those of a version."""
    carried = [*tracked, *attributes]
    row = F.struct(F.col(valid_from).alias("valid_from"), F.to_date(day).alias("opened_on"), *carried)
    by_day = F.array_sort(F.collect_list(F.struct(F.col(day).alias("day"), row.alias("row"))))
    gathered = snapshots.groupBy(key).agg(by_day.alias("__days"))
    kind = gathered.schema["__days"].dataType.elementType["row"].dataType
    values = lambda version: F.struct(*[version[c] for c in tracked])
    same = lambda version, new: version.isNotNull() & values(version).eqNullSafe(values(new))

    def apply(versions: Column, step: Column) -> Column:
        # no two versions of a key open on one day, so start and day give their order
        new = step["row"]
        starts_by = lambda v: v["valid_from"].isNull() | F.coalesce(v["valid_from"] <= new["valid_from"], F.lit(False))
        before = F.try_element_at(F.filter(versions, starts_by), F.lit(-1))
        stays = same(F.try_element_at(versions, F.lit(-1)), new) | same(before, new)
        return F.when(stays, versions).otherwise(F.array_sort(F.array_append(versions, new), _earlier_version))

    empty = F.array().cast(ArrayType(kind))
    versions = F.aggregate("__days", empty, apply)
    each = gathered.select(key, versions.alias("__versions")).select(key, "__versions", F.posexplode("__versions").alias("__nth", "__v"))
    end = F.get("__versions", F.col("__nth") + 1)["valid_from"]
    last = F.size("__versions") == F.col("__nth") + 1
    return each.select(
        key, *[F.col("__v")[c].alias(c) for c in carried], F.col("__v.valid_from").alias("valid_from"),
        end.alias("valid_to"), (last | end.isNull()).alias("is_current"), F.col("__v.opened_on").alias("opened_on"),
    )


def _earlier_version(a: Column, b: Column) -> Column:
    order = lambda v: F.struct(v["valid_from"], v["opened_on"])
    return F.when(order(a) < order(b), -1).when(order(a) > order(b), 1).otherwise(0)
