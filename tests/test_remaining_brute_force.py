"""More queries against plain-Python models and exact round trips."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import ROUND_FLOOR, Decimal

import pyarrow.parquet as pq
import pytest

from rillflow.plans import changes as PC
from rillflow.plans import metrics as PM
from tests.test_event_metrics_brute_force import decode_envelope


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_relay_messages_parse_back(spark, folder):
    entries = {}
    for e in pq.read_table(f"{folder}/binlog_entries.parquet").to_pylist():
        entries.setdefault(e["batch_id"], {})[(e["log_file"], e["log_offset"])] = e
    got = {r.batch_id: r for r in PC.change_batch_relay(spark, folder).collect()}
    assert set(got) == set(entries)
    for b, by_pos in entries.items():
        msg = json.loads(got[b].message)
        assert got[b].n_entries == len(by_pos) == len(msg)
        assert [(m["log_file"], m["log_offset"]) for m in msg] == sorted(by_pos)
        for m in msg:
            e = by_pos[(m["log_file"], m["log_offset"])]
            assert m["event_type"] == e["event_type"] and m["execute_time"] == e["execute_time"]
            assert len(m["rows"]) == len(e["rows"])


def test_batch_row_counts(spark, folder):
    seen, want = set(), {}
    for m in pq.read_table(f"{folder}/event_messages.parquet").to_pylist():
        pos = (m["msg_partition"], m["msg_offset"])
        if m["topic"] != "app.events" or pos in seen:
            continue
        seen.add(pos)
        minute = m["arrival_time"].astimezone(dt.timezone.utc).replace(tzinfo=None, second=0,
                                                                         microsecond=0)
        err, _ = decode_envelope(m["value"])
        c = want.setdefault(minute, [0, 0, 0])
        c[0] += 1
        c[1 if err is None else 2] += 1
    got = {r.batch_start: [r.messages, r.decoded, r.rejected]
           for r in PM.batch_row_counts(spark, folder).collect()}
    assert got == want


def _sorted_groups(spark, folder, by_batch):
    from tests.test_event_metrics_brute_force import load_rules, measure, passes, dimension

    rules = [r for r in load_rules(folder) if r["type"] == "Histogram"]
    seen, groups = set(), {}
    for m in pq.read_table(f"{folder}/event_messages.parquet").to_pylist():
        pos = (m["msg_partition"], m["msg_offset"])
        if m["topic"] != "app.events" or pos in seen:
            continue
        seen.add(pos)
        err, ev = decode_envelope(m["value"])
        if err:
            continue
        minute = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ev["timestamp"]))).replace(
            second=0, microsecond=0)
        batch = m["arrival_time"].astimezone(dt.timezone.utc).replace(tzinfo=None, second=0,
                                                                        microsecond=0)
        for r in rules:
            if r["sender"] != ev["sender"] or r["event"] != ev["name"] or not passes(r, ev["data"]):
                continue
            d = dimension(r, ev["data"])
            v = measure(r, ev["data"])
            if d is None or v is None:
                continue
            key = (minute, ev["sender"], r["name"], d)
            groups.setdefault(key, {}).setdefault(batch if by_batch else None, []).append(v)
    return groups


def _pick(vals, frac):
    vals = sorted(vals)
    n = len(vals)
    return vals[int((Decimal(n - 1) * Decimal(frac) + Decimal("0.5")).to_integral_value(ROUND_FLOOR))]


def test_weighted_batch_merge(spark, folder):
    groups = _sorted_groups(spark, folder, by_batch=True)
    got = {(r.event_time, r.sender, r.metrics_name, r.dimension): r
           for r in PM.histogram_batch_merge(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, batches in groups.items():
        n = sum(len(v) for v in batches.values())
        row = got[k]
        assert row.vcount == n
        for name, frac in PM.M.PERCENTILES:
            want = math.fsum(_pick(v, frac) * len(v) for v in batches.values()) / n
            assert abs(getattr(row, name) - want) <= 1e-9 * max(1.0, abs(want)), (k, name)


def test_approx_percentiles_within_rank_error(spark, folder):
    groups = _sorted_groups(spark, folder, by_batch=False)
    got = {(r.event_time, r.sender, r.metrics_name, r.dimension): r
           for r in PM.approx_metric_percentiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, batches in groups.items():
        vals = sorted(batches[None])
        n = len(vals)
        row = got[k]
        assert (row.vcount, row.vmin, row.vmax) == (n, vals[0], vals[-1])
        prev = -math.inf
        for name, frac in PM.M.PERCENTILES:
            i = int((Decimal(n - 1) * Decimal(frac) + Decimal("0.5")).to_integral_value(ROUND_FLOOR))
            e = math.ceil(0.01 * n)
            lo, hi = vals[max(0, i - e)], vals[min(n - 1, i + e)]
            p = getattr(row, name)
            assert lo <= p <= hi and p >= prev, (k, name)
            prev = p


def test_normalize_columns_and_backfill(spark, folder):
    records = PC.change_capture_job(spark, folder).collect()
    want = {}
    for r in records:
        cols = sorted(list(r["keys"]) + list(r["columns"]), key=lambda c: c["index"])
        for pos, c in enumerate(cols, start=1):
            want[(r.log_file, r.log_offset, r.row_index, c["index"])] = (pos, c["name"], c["value"])
    got = {(r.log_file, r.log_offset, r.row_index, r["index"]): (r.position, r.name, r.value)
           for r in PC.normalize_columns(spark, folder).collect()}
    assert got == want
    back = PC.oracle_update_backfill(spark, folder).collect()
    assert all(r.name is not None for r in back)
