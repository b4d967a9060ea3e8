"""Change records, intervals, positions and warehouse merges on rows built here.

All log entries and member rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rillflow.operators import analytics as A
from rillflow.operators import changes as C
from rillflow.operators import warehouse as W

ENTRY_SCHEMA = (
    "batch_id bigint, log_file string, log_offset bigint, execute_time bigint, "
    "event_length bigint, source_type string, schema_name string, table_name string, "
    "entry_type string, event_type string, sql string, ddl_schema_name string, "
    "thread_id bigint, transaction_id string, rows array<struct<before:" + C.COLUMNS_TYPE
    + ", after:" + C.COLUMNS_TYPE + ">>")


def col(i, name, value, key=False, null=False, updated=False):
    return (i, name, 12, value, key, null, updated)


def entry(offset, event_type, rows, source="MYSQL", length=100, entry_type="ROWDATA", batch=1):
    return (batch, "binlog.000001", offset, 1772409871800 + offset, length, source, "shop", "t",
            entry_type, event_type, None, None, None, None, rows)


def frame(spark, entries):
    return spark.createDataFrame(entries, ENTRY_SCHEMA)


BEFORE = [col(0, "id", "1", key=True), col(1, "a", "x"), col(2, "b", "y")]


def records(spark, entries):
    recs, quarantine = C.change_records(frame(spark, entries))
    return {(r.log_offset, r.row_index): r for r in recs.collect()}, quarantine.collect()


def names_values(cols):
    return [(c.name, c.value) for c in cols]


def test_insert_delete_update_and_key_change(spark):
    entries = [
        entry(1, "INSERT", [(None, BEFORE)]),
        entry(2, "DELETE", [(BEFORE, None)]),
        entry(3, "UPDATE", [(BEFORE, [col(0, "id", "1", key=True), col(1, "a", "z"), col(2, "b", "y")])]),
        entry(4, "UPDATE", [(BEFORE, [col(0, "id", "2", key=True), col(1, "a", "x"), col(2, "b", "y")])]),
        entry(5, "UPDATE", [(BEFORE, [col(1, "a", "z")])]),
        entry(6, "UPDATE", [(BEFORE, [col(1, "a", "z")])], source="ORACLE"),
        entry(7, "INSERT", [(None, [col(0, "id", "1", key=True), col(1, "a", "", null=True),
                                    col(2, "b", "")])]),
        entry(8, "INSERT", [(None, [col(1, "a", "x")])]),
        entry(9, "INSERT", [(None, BEFORE), (None, BEFORE), (None, BEFORE)]),
        entry(10, "ALTER", []),
        entry(11, "QUERY", []),
        entry(12, None, [], entry_type="TRANSACTIONBEGIN"),
    ]
    got, quarantine = records(spark, entries)
    assert names_values(got[(1, 0)].keys) == [("id", "1")]
    assert names_values(got[(1, 0)].columns) == [("a", "x"), ("b", "y")]
    assert names_values(got[(2, 0)].columns) == [("a", "x"), ("b", "y")]
    assert names_values(got[(3, 0)].columns) == [("a", "z"), ("b", "y")]
    assert all(c.updated for c in got[(3, 0)].columns) and got[(3, 0)].old_keys == []
    assert names_values(got[(4, 0)].keys) == [("id", "2")]
    assert names_values(got[(4, 0)].old_keys) == [("id", "1")]
    assert names_values(got[(5, 0)].keys) == [("id", "1")]
    assert names_values(got[(5, 0)].columns) == [("a", "z")]
    assert names_values(got[(6, 0)].columns) == [("a", "z"), ("b", "y")]
    assert names_values(got[(7, 0)].columns) == [("a", None), ("b", "")]
    assert (8, 0) not in got and [(q.log_offset, q.reason) for q in quarantine] == [
        (8, "no_primary_key")]
    assert [got[(9, i)].size for i in range(3)] == [33, 33, 33]
    assert got[(10, 0)].event_type == "A" and got[(10, 0)].columns == []
    assert (11, 0) not in got and (12, 0) not in got


def test_redelivered_entries_count_once(spark):
    e = entry(1, "INSERT", [(None, BEFORE)])
    again = (2,) + e[1:]
    recs, _ = C.change_records(frame(spark, [e, again]))
    assert recs.count() == 1


def test_column_diffs_modes(spark):
    rows = C.explode_rows(frame(spark, [entry(
        5, "UPDATE", [(BEFORE, [col(0, "id", "1", key=True, updated=False),
                                col(1, "a", "z", updated=True)])])]))
    field = {r.name: r for r in C.column_diffs(rows, "FIELD").collect()}
    row = {r.name: r for r in C.column_diffs(rows, "ROW").collect()}
    assert (field["a"].before_value, field["a"].after_value, field["a"].updated) == ("x", "z", True)
    assert (field["b"].after_value, field["b"].updated) == (None, False)
    assert field["id"].is_key and not field["id"].updated
    assert all(r.updated for r in row.values())


def test_merge_intervals_examples(spark):
    keyed = [(1, 1, 4), (1, 3, 5), (1, 5, 7), (1, 9, 10), (1, 10, 12), (1, 14, 15)]
    df = spark.createDataFrame(keyed, "user_id int, s int, e int")
    got = sorted((r.s, r.e) for r in A.merge_intervals(df, "s", "e", ["user_id"]).collect())
    assert got == [(1, 7), (9, 12), (14, 15)]
    glob = spark.createDataFrame([(20, 30), (2, 6), (6, 8), (11, 12), (25, 40)], "s int, e int")
    got = sorted((r.s, r.e) for r in A.merge_intervals(glob, "s", "e").collect())
    assert got == [(2, 8), (11, 12), (20, 40)]
    nested = [(40, 90), (50, 60), (90, 95), (100, 101), (102, 110), (105, 106)]
    got = sorted((r.s, r.e) for r in A.merge_intervals(
        spark.createDataFrame(nested, "s int, e int").repartition(5), "s", "e").collect())
    assert got == [(40, 95), (100, 101), (102, 110)]


def test_merge_intervals_matches_brute_force_on_hot_key(spark):
    import random
    rnd = random.Random(3)
    rows = []
    for _ in range(2000):
        s = rnd.randint(0, 20000)
        rows.append(("hot", s, s + rnd.randint(0, 15)))
    rows += [("cold", 5, 9), ("cold", 9, 9), ("cold", 11, 12)]
    df = spark.createDataFrame(rows, "k string, s int, e int").repartition(9)
    got = sorted((r.k, r.s, r.e) for r in A.merge_intervals(df, "s", "e", ["k"]).collect())
    expected = []
    for key in ("cold", "hot"):
        cur = None
        for s, e in sorted((s, e) for k, s, e in rows if k == key):
            if cur and s <= cur[1]:
                cur[1] = max(cur[1], e)
            else:
                if cur:
                    expected.append((key, *cur))
                cur = [s, e]
        expected.append((key, *cur))
    assert got == sorted(expected)


def test_global_positions_are_a_total_order(spark):
    values = [i * i % 17 for i in range(30)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int").repartition(4)
    out = A.global_positions(df, [F.col("v").asc(), F.col("id").asc()]).orderBy("position")
    assert [r.v for r in out.collect()] == sorted(values)
    assert [r.position for r in out.collect()] == list(range(1, len(values) + 1))


def test_expand_range_and_summary(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "x int")
    assert A.expand_range(df, "x").count() == 55
    large = spark.createDataFrame([(30_000_000,), (0,), (None,), (2,)], "x long")
    counts = A.expand_range(large.where("x < 10"), "x").count()
    assert counts == 2
    assert A.expand_range(large, "x").where("k > 29999990").count() == 10
    s = A.summary_stats(df, "x").first()
    assert (s.total, s.mean, s.max_value, s.n) == (55, 5.5, 10, 10)
    pairs = spark.createDataFrame([("x", 10), ("x", 20), ("x", 60), ("y", -4)], "k string, v int")
    assert {r.k: r.mean for r in A.mean_by_key(pairs, "k", "v").collect()} == {"x": 30.0, "y": -4.0}


MEMBER_SCHEMA = ("data_date string, extracted_at timestamp, member_id bigint, member_name string, "
                 "email string, tier string, points decimal(18,2), city string, status string, "
                 "updated_at timestamp, referrer_code string")


def test_snapshot_chain_and_counts(spark):
    t1, t2, t3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    runs = [("202401010000", t1, 120, "a"), ("202401010000", t1, 7, "b"),
            ("202401020000", t2, 120, "c"), ("202401020000", t2, 9, "d"),
            ("202401010000", t1, None, "z")]
    rows = [(d, t, k, v, None, None, None, None, None, None, None) for d, t, k, v in runs]
    extracts = spark.createDataFrame(rows, MEMBER_SCHEMA)
    landing = W.stamped_extract(extracts)
    assert landing.where(F.col("member_id") == 120).first().dw_key == "021"
    final = W.upsert_snapshot(None, W.latest_over_runs(landing))
    assert sorted((r.member_id, r.member_name) for r in final.collect()) == [
        (7, "b"), (9, "d"), (120, "c")]
    empty_snap = final.limit(0)
    hist = W.chain_history(empty_snap, landing).collect()
    assert len(hist) == 4 and sum(r.is_current for r in hist) == 3
    counts = {r.data_date: (r.landed, r.increment, r.snapshot)
              for r in W.row_counts(landing, empty_snap).collect()}
    assert counts == {"202401010000": (2, 2, 2), "202401020000": (2, 2, 3)}
    assert W.landing_after(landing, "202401010000").count() == 2


def test_fail_mode_stops_at_a_keyless_row(spark):
    import pytest

    _, quarantine = C.change_records(frame(spark, [entry(1, "INSERT", [(None, BEFORE)]),
                                                   entry(8, "INSERT", [(None, [col(1, "a", "x")])])]))
    with pytest.raises(ValueError, match="without primary key at binlog.000001:8"):
        C.fail_on_keyless(quarantine)
    _, clean = C.change_records(frame(spark, [entry(1, "INSERT", [(None, BEFORE)])]))
    C.fail_on_keyless(clean)


def test_precheck_counts_every_check_of_every_run(spark):
    d1, d2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("r1", d1, 1, Decimal("5")), ("r1", d1, 1, Decimal("-1")),
            ("r1", d1, None, Decimal("0")), ("r2", d2, 2, Decimal("1"))]
    df = spark.createDataFrame(
        [(d, t, k, None, None, None, p, None, None, t, None) for d, t, k, p in rows], MEMBER_SCHEMA)
    got = {(r.data_date, r.check): (r.violations, r.passed) for r in W.precheck(df).collect()}
    assert got == {("r1", "null_key"): (1, False), ("r1", "duplicate_key"): (1, False),
                   ("r1", "null_updated_at"): (0, True), ("r1", "negative_points"): (1, False),
                   ("r2", "null_key"): (0, True), ("r2", "duplicate_key"): (0, True),
                   ("r2", "null_updated_at"): (0, True), ("r2", "negative_points"): (0, True)}
