"""Streaming loads, raw loads with provenance, estimates and samples.

Streams must end with the tables of the batch jobs; raw loads must keep every parsed
row with provenance that is never NULL; estimates must stay within their stated error
of the exact answer computed by DuckDB; samples must be whole for small groups and
repeatable with a seed.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import oracle
from tidemark import feeds
from tidemark.jobs import analytics, landing_sql, plays, propensity, reports, storage, streams, users

KEY = list(feeds.PLAYS_DECLARED_KEY)
_F = list(feeds.PLAYS_FIELDS)


@pytest.fixture(scope="module")
def duck(small):
    return oracle.connect(small)


def _bag(df, cols):
    return Counter(oracle.spark_rows(df.select(*cols)))


def _sql_bag(con, sql, cols=None):
    names, rows = oracle.duck_rows(con, sql)
    if cols is None:
        return Counter(rows)
    idx = [names.index(c) for c in cols]
    return Counter(tuple(r[i] for i in idx) for r in rows)


def test_stream_clean_equals_backfill(spark, small, duck):
    oracle.assert_same(streams.plays_stream_clean(spark, small), duck, plays.CLEAN_PLAYS_SQL)


def test_stream_daily_counts(spark, small, duck):
    oracle.assert_same(streams.plays_stream_daily_counts(spark, small), duck, streams.EVENT_DAY_TOTALS_SQL)


def _raw_checks(df, con, sql_cols):
    assert df.where(F.col("ingested_at").isNull() | F.col("source_file").isNull()).count() == 0
    day_folder = F.concat(F.lit("/"), F.col("snapshot_date"), F.lit("/"))
    assert df.where(~F.col("source_file").contains(day_folder)).count() == 0
    expected = _sql_bag(con, plays.JSON_SCAN_PERMISSIVE_SQL, sql_cols)
    assert _bag(df, sql_cols) == expected


def test_stream_ingest_equals_landing(spark, small, duck):
    cols = _F + ["snapshot_date"]
    _raw_checks(streams.plays_stream_ingest(spark, small), duck, cols)


def test_raw_landing_keeps_every_row(spark, small, duck):
    cols = _F + ["snapshot_date"]
    _raw_checks(plays.plays_raw_landing(spark, small), duck, cols)


def test_provenance_stamp(spark, small, duck):
    df = plays.provenance_stamp(spark, small)
    assert df.select("ingested_at").distinct().count() == 1
    assert df.where(F.col("source_file") == "").count() == 0
    _raw_checks(df, duck, _F + ["snapshot_date"])


def test_users_raw_landing(spark, small, duck):
    cols = list(feeds.USERS_FIELDS) + ["snapshot_date"]
    df = users.users_raw_landing(spark, small)
    assert df.where(F.col("ingested_at").isNull() | F.col("source_file").isNull()).count() == 0
    sql = "WITH " + landing_sql.PARSED_USERS_CTE + " SELECT * FROM parsed_users"
    assert _bag(df, cols) == _sql_bag(duck, sql, cols)


def _declared_expected(con):
    sql = f"""WITH {landing_sql.PARSED_PLAYS_CTE}
SELECT DISTINCT CAST(snapshot_date AS DATE) AS snapshot_date, {", ".join(_F)}, _corrupted FROM parsed_plays
EXCEPT SELECT snapshot_date, {", ".join(_F)}, _corrupted FROM play_bronze"""
    inserted = _sql_bag(con, sql, KEY)
    stored = _sql_bag(con, "SELECT * FROM play_bronze", KEY)
    return stored + inserted


def test_declared_load_and_stream_merge(spark, small, duck):
    expected = _declared_expected(duck)
    loaded = storage.plays_declared_load(spark, small)
    assert _bag(loaded, KEY) == expected
    streamed = streams.bronze_stream_merge(spark, small)
    assert _bag(streamed, KEY) == expected
    assert loaded.where(F.col("ingested_at").isNull()).count() == 0


def test_nullsafe_merge_returns_new_identities(spark, small, duck):
    sql = f"""WITH {landing_sql.PARSED_PLAYS_CTE}
SELECT DISTINCT CAST(snapshot_date AS DATE) AS snapshot_date, {", ".join(_F)}, _corrupted FROM parsed_plays
WHERE snapshot_date BETWEEN '2026-03-01' AND '2026-03-05'
EXCEPT SELECT snapshot_date, {", ".join(_F)}, _corrupted FROM play_bronze"""
    assert _bag(storage.merge_insert_nullsafe(spark, small), KEY) == _sql_bag(duck, sql, KEY)


def test_keyed_merge_inserts_unmatched_rows(spark, small, duck):
    sql = f"""WITH {landing_sql.PARSED_PLAYS_CTE},
src AS (SELECT CAST(snapshot_date AS DATE) AS snapshot_date, {", ".join(_F)}, _corrupted FROM parsed_plays)
SELECT * FROM src s WHERE NOT EXISTS (
  SELECT 1 FROM play_bronze t WHERE t.play_id = s.play_id AND t.snapshot_date = s.snapshot_date)"""
    expected = _sql_bag(duck, "SELECT * FROM play_bronze", KEY) + _sql_bag(duck, sql, KEY)
    assert _bag(storage.merge_insert_keyed(spark, small), KEY) == expected


def test_raw_partition_overwrite(spark, small, duck):
    cols = _F + ["snapshot_date"]
    sql = f"""WITH {landing_sql.PARSED_PLAYS_CTE}
SELECT {", ".join(_F)}, strftime(snapshot_date, '%Y-%m-%d') AS snapshot_date FROM play_bronze
WHERE snapshot_date < DATE '2026-03-01'
UNION ALL
SELECT {", ".join(_F)}, snapshot_date FROM parsed_plays WHERE snapshot_date BETWEEN '2026-03-01' AND '2026-03-05'"""
    assert _bag(storage.raw_partition_overwrite(spark, small), cols) == _sql_bag(duck, sql, cols)


def _clean_rows(con):
    names, rows = oracle.duck_rows(con, plays.CLEAN_PLAYS_SQL)
    return [dict(zip(names, r)) for r in rows]


def test_approx_daily_listeners(spark, small, duck):
    exact = defaultdict(set)
    for r in _clean_rows(duck):
        if r["event_date"] is not None:
            exact[r["event_date"]].add(r["user_id"])
    got = dict(oracle.spark_rows(analytics.approx_daily_listeners(spark, small)))
    assert set(got) == set(exact)
    for day, users_ in exact.items():
        n = len({u for u in users_ if u is not None})
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, small, duck):
    values = defaultdict(list)
    for r in _clean_rows(duck):
        if r["event_date"] is not None:
            values[r["event_date"]].append(r["ms_played"])
    for day, p50, p90, p99 in oracle.spark_rows(analytics.approx_ms_played_quantiles(spark, small)):
        vs = sorted(values[day])
        n = len(vs)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert v in vs
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n)


def test_approx_top_content(spark, small, duck):
    counts = defaultdict(Counter)
    for r in _clean_rows(duck):
        if r["event_date"] is not None and r["content_id"] is not None:
            counts[r["event_date"]][r["content_id"]] += 1
    got = defaultdict(dict)
    for day, content, est in oracle.spark_rows(analytics.approx_top_content(spark, small)):
        got[day][content] = est
    for day, c in counts.items():
        total = sum(c.values())
        for content, n in c.items():
            if n >= 0.01 * total:
                assert content in got[day]
            if content in got[day]:
                assert n >= 0.005 * total
                assert abs(got[day][content] - n) <= 0.1 * n


def test_reject_review_sample(spark, medium):
    a = reports.reject_review_sample(spark, medium)
    b = reports.reject_review_sample(spark, medium)
    assert Counter(oracle.spark_rows(a)) == Counter(oracle.spark_rows(b))
    rejects = reports.rejects_with_reasons(spark, medium).withColumn("reason", F.col("reasons")[0])
    sizes = {(d, r): n for d, r, n in oracle.spark_rows(rejects.groupBy("snapshot_date", "reason").count())}
    picked = Counter((r[0], r[1]) for r in oracle.spark_rows(a))
    assert set(picked) == set(sizes)
    for group, n in sizes.items():
        assert picked[group] == min(20, n)


def test_propensity_scores(spark, small):
    scored = propensity.tier_upgrade_propensity(spark, small)
    rows = oracle.spark_rows(scored)
    assert len(rows) == len({r[0] for r in rows})
    assert all(0.0 <= r[1] <= 1.0 for r in rows)


def test_volume_anomaly_covers_every_drop(spark, small):
    report = reports.drop_volume_anomaly(spark, small)
    quality = reports.drop_quality_report(spark, small)
    assert report.select("feed", "snapshot_date").distinct().count() == quality.count()
