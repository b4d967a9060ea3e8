"""Replaying a change log: against a plain replay, one record after another."""

from __future__ import annotations

import random

import pytest

from rillflow.operators import changes as C
from rillflow.operators import replay
from rillflow.plans import changes as PC

RECORD_TYPE = (f"log_file string, log_offset bigint, row_index int, schema_name string, table_name string, "
               f"event_type string, old_keys {C.COLUMNS_TYPE}, keys {C.COLUMNS_TYPE}, columns {C.COLUMNS_TYPE}")


def pairs(columns):
    return tuple(sorted((c["name"], c["value"]) for c in columns))


def replayed(records):
    """Rows left, as {(position, schema, table, keys, columns)}."""
    tables = {}
    for r in sorted(records, key=lambda r: (r["log_file"].encode(), r["log_offset"], r["row_index"])):
        rows = tables.setdefault((r["schema_name"], r["table_name"]), {})
        pos, keys, kind = (r["log_file"], r["log_offset"], r["row_index"]), pairs(r["keys"]), r["event_type"]
        if kind in ("T", "E"):
            rows.clear()
        elif kind == "D":
            rows.pop(keys, None)
        elif kind == "I":
            rows[keys] = (pos, dict(pairs(r["columns"])))
        elif kind == "U":
            _, old = rows.pop(pairs(r["old_keys"]) or keys, (None, {}))
            rows[keys] = (pos, old | dict(pairs(r["columns"])))
    return {(pos, *table, keys, tuple(sorted(columns.items())))
            for table, rows in tables.items() for keys, (pos, columns) in rows.items()}


def left(df):
    return [((r.log_file, r.log_offset, r.row_index), r.schema_name, r.table_name,
             tuple(map(tuple, r["keys"])), tuple(map(tuple, r["columns"]))) for r in df.collect()]


def column(index, name, value, is_key=False):
    return (index, name, 12, value, is_key, value is None, True)


def record(offset, kind, key=None, old=None, table="t", **columns):
    def keys(k):
        return [] if k is None else [column(0, "id", k, True)]
    return ("log.1", offset, 0, None, table, kind, keys(old), keys(key),
            [column(i + 1, n, v) for i, (n, v) in enumerate(columns.items())])


def check(spark, rows):
    df = spark.createDataFrame(rows, RECORD_TYPE)
    actual = left(replay.apply_changes(df))
    assert len(actual) == len(set(actual))
    assert set(actual) == replayed([r.asDict(recursive=True) for r in df.collect()])
    return actual


def test_moved_row_keeps_its_other_columns(spark):
    rows = check(spark, [record(1, "I", "1", a="x", b="y"), record(2, "U", "2", "1", a="z")])
    assert rows == [(("log.1", 2, 0), None, "t", (("id", "2"),), (("a", "z"), ("b", "y")))]


def test_no_records(spark):
    assert check(spark, []) == []


def test_random_logs_with_chains_of_moves(spark):
    rng, rows = random.Random(5), []
    for offset in range(600):
        kind = rng.choices("IUMDT", [4, 6, 8, 2, 0.05])[0]
        table, key = rng.choice("tu"), str(rng.randrange(12))
        columns = {n: rng.choice(["p", "q", None]) for n in rng.sample("abc", rng.randrange(4))}
        if kind == "M":
            other = str((int(key) + rng.randrange(1, 12)) % 12)
            rows.append(record(offset, "U", other, key, table, **columns))
        elif kind == "T":
            rows.append(record(offset, "T", table=table))
        else:
            rows.append(record(offset, kind, key, table=table, **columns))
    check(spark, rows)


def test_one_row_moved_many_times(spark):
    rows = [record(0, "I", "0", a="first")] + [record(i, "U", str(i), str(i - 1), b=str(i)) for i in range(1, 70)]
    assert len(check(spark, rows)) == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_equals_plain_replay(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    records = [r.asDict(recursive=True) for r in PC.change_capture_job(spark, folder).collect()]
    actual = left(PC.change_apply_snapshot(spark, folder))
    assert len(actual) == len(set(actual))
    assert set(actual) == replayed(records)


def test_entries_survive_a_message(spark, data_dir):
    entries = PC.entries(spark, f"{data_dir}/odd")
    other = spark.createDataFrame([("no entries",), ("[]",), (None,)], "message string")
    back = C.message_entries(C.batch_messages(entries).select("message").union(other))
    assert back.columns == entries.columns
    sent = entries.dropDuplicates(["batch_id", *C.POSITION])
    assert sorted(map(repr, back.collect())) == sorted(map(repr, sent.collect()))
