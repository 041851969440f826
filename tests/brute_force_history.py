"""A brute-force type-2 fold, key by key in plain Python, to check the Spark history jobs.

Snapshots come from the DuckDB statement of the users rules, so neither the parse nor
the fold shares code with the library. Each drop is applied in day order:

* the current version of a key is its last in version order (valid_from, opened_on
  NULL first, the stored is_current false first, the stored valid_to NULL last, then the
  attributes);
* a snapshot row opens a version when its key has none or a tracked value differs from
  the current version (NULLs equal);
* an opened version replaces a stored one with the same valid_from and opened_on, and is
  dropped when its tracked values equal those of the version before it;
* end times and flags of every key are then recomputed from the order.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

ATTRS = ("user_id", "email", "country", "plan_tier", "created_at", "updated_at")
TRACKED = ("plan_tier", "country")
TIES = ("plan_tier", "country", "email", "created_at", "updated_at")
COLUMNS = ATTRS + ("valid_from", "valid_to", "is_current", "opened_on")


def _nf(v):
    """Sort key with NULL first."""
    return (v is not None, v)


def order_key(v: dict):
    return (
        _nf(v["valid_from"]),
        _nf(v["opened_on"]),
        _nf(v["is_current"]),
        (v["valid_to"] is None, v["valid_to"]),
        *[_nf(v[c]) for c in TIES],
    )


def rechain(versions: list[dict]) -> list[dict]:
    versions = sorted(versions, key=order_key)
    for i, v in enumerate(versions):
        v["valid_to"] = versions[i + 1]["valid_from"] if i + 1 < len(versions) else None
        v["is_current"] = v["valid_to"] is None
    return versions


def apply_snapshot(history: dict[str, list[dict]], snapshot: list[dict], day: dt.date) -> None:
    """Apply one deduplicated snapshot (one row per key) in place, then rechain every
    key."""
    for row in snapshot:
        key = row["user_id"]
        versions = history[key]
        current = max(versions, key=order_key) if versions else None
        changed = current is None or any(row[t] != current[t] for t in TRACKED)
        if not changed:
            continue
        opened = {a: row[a] for a in ATTRS}
        opened.update(valid_from=row["effective_at"], valid_to=None, is_current=True, opened_on=day)
        kept = [
            v for v in versions
            if not (v["valid_from"] == opened["valid_from"] and v["opened_on"] == opened["opened_on"])
        ]
        ordered = sorted(kept + [opened], key=order_key)
        pos = next(i for i, v in enumerate(ordered) if v is opened)
        if pos > 0 and all(ordered[pos - 1][t] == opened[t] for t in TRACKED):
            ordered.pop(pos)
        history[key] = ordered
    for key in history:
        history[key] = rechain(history[key])


def fold(stored: list[dict], snapshots_by_day: dict[str, list[dict]]) -> list[tuple]:
    """The stored dimension with every snapshot applied in day order, as rows of
    ``COLUMNS``."""
    history: dict[str, list[dict]] = defaultdict(list)
    for r in stored:
        v = dict(r)
        v.setdefault("opened_on", None)
        history[v["user_id"]].append(v)
    for day in sorted(snapshots_by_day):
        apply_snapshot(history, snapshots_by_day[day], dt.date.fromisoformat(day))
    return [tuple(v[c] for c in COLUMNS) for vs in history.values() for v in vs]


def fold_from_tables(con) -> list[tuple]:
    """Fold the users drops of a DuckDB connection's tables into ``user_dimension``."""
    from tidemark.jobs import landing_sql

    stored_rel = con.sql(
        "SELECT user_id, email, country, plan_tier, created_at, updated_at, valid_from, valid_to, "
        "is_current FROM user_dimension"
    )
    stored = [dict(zip(stored_rel.columns, r)) for r in stored_rel.fetchall()]
    snap_rel = con.sql("WITH " + landing_sql.USERS_SNAPSHOT_CTES + " SELECT * FROM users_snapshot")
    by_day: dict[str, list[dict]] = defaultdict(list)
    for r in snap_rel.fetchall():
        row = dict(zip(snap_rel.columns, r))
        by_day[row["snapshot_date"]].append(row)
    return fold(stored, by_day)
