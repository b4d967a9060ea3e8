"""The event metric queries against a plain-Python model of the same rules.

The model reads the Parquet tables with pyarrow, parses JSON with the
standard library (rejecting repeated member names and NaN), and applies the
rule semantics row by row.  Spark's results must match it exactly.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter
from decimal import ROUND_FLOOR, Decimal

import pyarrow.parquet as pq
import pytest

from rillflow.plans import metrics as PM


class Invalid(Exception):
    pass


def _pairs_hook(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("repeated member")
    return dict(pairs)


def _constant(name):
    raise Invalid(name)


def loads(text):
    try:
        return json.loads(text, object_pairs_hook=_pairs_hook, parse_constant=_constant)
    except (ValueError, Invalid, RecursionError):
        raise Invalid("json")


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def integral(v):
    return is_num(v) and (isinstance(v, int) or (math.isfinite(v) and float(v).is_integer()))


def decode_envelope(value):
    if value is None:
        return "null_value", None
    try:
        outer = loads(value)
    except Invalid:
        return "bad_outer_json", None
    if not isinstance(outer, dict):
        return "bad_outer_json", None
    data = outer.get("data")
    if not isinstance(data, str):
        return "data_not_string", None
    try:
        ev = loads(data)
    except Invalid:
        return "bad_inner_json", None
    if not isinstance(ev, dict):
        return "bad_inner_json", None
    if any(ev.get(k) is None for k in ("timestamp", "sender", "name", "data")):
        return "missing_member", None
    if not (isinstance(ev["sender"], str) and isinstance(ev["name"], str)
            and isinstance(ev["data"], dict) and integral(ev["timestamp"])):
        return "bad_type", None
    return None, ev


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b)
    if isinstance(a, str) or isinstance(b, str):
        return isinstance(a, str) and isinstance(b, str) and a == b
    return a == b


def text_of(v):
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def load_rules(folder):
    jobs = {r["id"]: r for r in pq.read_table(f"{folder}/event_jobs.parquet").to_pylist()
            if r["is_valid"] == 1}
    rules = []
    for m in pq.read_table(f"{folder}/job_metrics.parquet").to_pylist():
        if m["is_valid"] != 1 or m["job_id"] not in jobs:
            continue
        raw = m["metrics_config"]
        try:
            cfg = loads(raw if raw is not None and raw.strip() else "{}")
        except Invalid:
            continue
        if not isinstance(cfg, dict):
            continue

        def first(*names):
            for n in names:
                if cfg.get(n) is not None:
                    return text_of(cfg[n])
            return None
        func = first("aggregationFunc", "aggregationFuncs")
        field = first("aggregationField")
        mtype = m["metrics_type"]
        if mtype not in ("Counter", "Gauge", "Histogram"):
            continue
        if mtype == "Gauge" and func not in ("count", "sum", "mean", "min", "max"):
            continue
        if mtype in ("Gauge", "Histogram") and field is None:
            continue
        filters = cfg.get("filters")
        if filters is not None:
            if not isinstance(filters, list):
                continue
            ok = all(isinstance(f, dict) and f.get("key") is not None
                     and f.get("operation") in ("=", "in", "notin", "regex")
                     and (f["operation"] not in ("in", "notin") or isinstance(f.get("value"), list))
                     for f in filters)
            if not ok:
                continue
        patterns = [f.get("value") for f in (filters or []) if f["operation"] == "regex"]
        fmt = cfg.get("format")
        if fmt is not None:
            patterns.append(fmt)
        try:
            if not all(isinstance(p, str) for p in patterns):
                continue
            compiled = [re.compile(p) for p in patterns]
        except re.error:
            continue
        del compiled
        job = jobs[m["job_id"]]
        rules.append({"rule_id": m["id"], "sender": job["sender"], "event": job["event_name"],
                      "name": m["metrics_name"], "type": mtype, "func": func, "field": field,
                      "dim": first("dimensionFields", "dimentionFields"),
                      "fmt": text_of(fmt) if fmt is not None else None,
                      "filters": filters or []})
    return rules


def passes(rule, payload):
    for f in rule["filters"]:
        v = payload.get(text_of(f["key"]))
        op, val = f["operation"], f.get("value")
        if op == "=" and not same(v, val):
            return False
        if op == "in" and not any(same(v, x) for x in val):
            return False
        if op == "notin" and any(same(v, x) for x in val):
            return False
        if op == "regex" and not (isinstance(v, str) and re.match(val, v)):
            return False
    return True


def dimension(rule, payload):
    if rule["dim"] is None:
        return "_ALL_"
    v = payload.get(rule["dim"])
    if rule["fmt"] is None:
        return None if v is None else text_of(v)
    return rule["fmt"] if isinstance(v, str) and re.match(rule["fmt"], v) else None


def measure(rule, payload):
    v = payload.get(rule["field"])
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    return float(v) if is_num(v) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def model(folder):
    msgs = pq.read_table(f"{folder}/event_messages.parquet").to_pylist()
    seen, events, rejects = set(), {}, {}
    for m in msgs:
        if m["topic"] != "app.events":
            continue
        pos = (m["msg_partition"], m["msg_offset"])
        if pos in seen:
            continue
        seen.add(pos)
        err, ev = decode_envelope(m["value"])
        if err:
            rejects[pos] = err
        else:
            events[pos] = ev
    rules = load_rules(folder)
    pairs = []
    for pos, ev in events.items():
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ev["timestamp"]))
        minute = ts.replace(second=0, microsecond=0)
        for r in rules:
            if r["sender"] != ev["sender"] or r["event"] != ev["name"]:
                continue
            if not passes(r, ev["data"]):
                continue
            d = dimension(r, ev["data"])
            if d is None:
                continue
            pairs.append((pos, r, d, minute, measure(r, ev["data"]) if r["field"] else None))
    return {"events": events, "rejects": rejects, "rules": rules, "pairs": pairs}


def test_decoded_positions_and_rejects(spark, folder, model):
    got = {(r.msg_partition, r.msg_offset): (r.sender, r.name)
           for r in PM.decode_enveloped_events(spark, folder).collect()}
    assert got == {p: (e["sender"], e["name"]) for p, e in model["events"].items()}
    rej = {(r.msg_partition, r.msg_offset): r.error
           for r in PM.event_rejects(spark, folder).where("topic = 'app.events'").collect()}
    assert rej == model["rejects"]


def test_accepted_rules(spark, folder, model):
    got = {r.rule_id for r in PM.rule_load_check(spark, folder).where("accepted").collect()}
    assert got == {r["rule_id"] for r in model["rules"]}


def test_filter_matches_and_dimensions(spark, folder, model):
    got = {(r.msg_partition, r.msg_offset, r.rule_id): r.dimension
           for r in PM.metric_dimensions(spark, folder).collect()}
    want = {(*p, r["rule_id"]): d for p, r, d, _, _ in model["pairs"]}
    assert got == want


def test_rule_coverage(spark, folder, model):
    events, rules, counted = Counter(), Counter(), {}
    for e in model["events"].values():
        events[e["sender"], e["name"]] += 1
    for r in model["rules"]:
        rules[r["sender"], r["event"]] += 1
    for pos, r, _, _, m in model["pairs"]:
        if r["type"] == "Counter" or m is not None:
            counted.setdefault((r["sender"], r["event"]), set()).add(pos)
    expected = {}
    for pair in events.keys() | rules.keys():
        n = len(counted.get(pair, ()))
        expected[pair] = (events[pair], rules[pair], n,
                          "unmeasured" if not rules[pair] else "measured" if n else "idle")
    got = PM.event_rule_coverage(spark, folder).collect()
    assert len(got) == len(expected)
    assert {(r.sender, r.event_name): (r.events, r.rules, r.counted_events, r.coverage) for r in got} == expected


def test_second_deliveries_change_no_stored_row(spark, folder, model):
    days = {(m["msg_partition"], m["msg_offset"]): m["arrival_time"].date()
            for m in pq.read_table(f"{folder}/event_messages.parquet").to_pylist() if m["topic"] == "app.events"}
    stored = {}
    for pos, r, d, minute, m in model["pairs"]:
        if r["type"] == "Counter" or (r["type"] == "Gauge" and m is not None):
            stored.setdefault(days[pos], set()).add((minute, r["sender"], r["name"], d))
    events = Counter(days[pos] for pos in model["events"])
    got = PM.metric_store_replay_check(spark, folder).collect()
    assert len(got) == len(set(days.values()))
    assert {r.batch_day: tuple(r[1:]) for r in got} == {
        day: (events[day], len(stored.get(day, ())), 0) for day in days.values()}


def test_strict_measures(spark, folder, model):
    got = {(r.msg_partition, r.msg_offset, r.rule_id): r.measure
           for r in PM.strict_measures(spark, folder).collect()}
    want = {(*p, r["rule_id"]): m for p, r, _, _, m in model["pairs"]
            if r["type"] in ("Gauge", "Histogram") and m is not None}
    assert got == want


def test_counters_and_gauges(spark, folder, model):
    want = {}
    for pos, r, d, minute, m in model["pairs"]:
        sender = model["events"][pos]["sender"]
        key = (minute, sender, r["name"], d)
        if r["type"] == "Counter":
            want.setdefault(key, ("count", []))[1].append(1.0)
        elif r["type"] == "Gauge" and m is not None:
            want.setdefault(key, (r["func"], []))[1].append(m)
    expected = {}
    for key, (func, vals) in want.items():
        value = {"count": float(len(vals)), "sum": math.fsum(vals), "mean": math.fsum(vals) / len(vals),
                 "min": min(vals), "max": max(vals)}[func]
        expected[key] = (value, len(vals))
    got = {(r.event_time, r.sender, r.metrics_name, r.dimension): (r.value, r.vcount)
           for r in PM.event_metrics_job(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, (v, n) in expected.items():
        assert got[k][1] == n, k
        assert abs(got[k][0] - v) <= 1e-9 * max(1.0, abs(v)), (k, got[k], v)


def test_histograms(spark, folder, model):
    groups = {}
    for pos, r, d, minute, m in model["pairs"]:
        if r["type"] == "Histogram" and m is not None:
            sender = model["events"][pos]["sender"]
            groups.setdefault((minute, sender, r["name"], d), []).append(m)
    got = {(r.event_time, r.sender, r.metrics_name, r.dimension): r
           for r in PM.metric_histograms(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        row = got[k]
        assert (row.vcount, row.vmin, row.vmax) == (n, vals[0], vals[-1])
        for name, frac in PM.M.PERCENTILES:
            idx = int((Decimal(n - 1) * Decimal(frac) + Decimal("0.5")).to_integral_value(ROUND_FLOOR))
            assert getattr(row, name) == vals[idx], (k, name)
