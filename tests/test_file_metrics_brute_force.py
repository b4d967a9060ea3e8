"""Line-topic decoding and file-configured metrics against a plain-Python model."""

from __future__ import annotations

import datetime as dt
import math
import re

import pyarrow.parquet as pq
import pytest

from rillflow.plans import metrics as PM
from tests.test_event_metrics_brute_force import Invalid, is_num, loads, text_of

NUMBER_TEXT = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def split(value):
    lines = value.split("\n")
    while lines and lines[-1] == "":
        lines.pop()
    return lines


def lenient(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if is_num(v):
        return float(v)
    if isinstance(v, str) and NUMBER_TEXT.fullmatch(v):
        return float(v)
    return None


@pytest.fixture(scope="module")
def model(folder):
    seen, lines, events = set(), {}, {}
    for m in pq.read_table(f"{folder}/event_messages.parquet").to_pylist():
        if m["topic"] != "app.events.lines" or m["value"] is None:
            continue
        pos = (m["msg_partition"], m["msg_offset"])
        if pos in seen:
            continue
        seen.add(pos)
        for i, line in enumerate(split(m["value"])):
            lines[(*pos, i)] = line
            try:
                ev = loads(line)
            except Invalid:
                continue
            if not isinstance(ev, dict):
                continue
            if any(ev.get(k) is None for k in ("sender", "name", "data")):
                continue
            if not (isinstance(ev["sender"], str) and isinstance(ev["name"], str)
                    and isinstance(ev["data"], dict)):
                continue
            ts = ev.get("timestamp")
            integral = is_num(ts) and float(ts).is_integer()
            events[(*pos, i)] = (m["arrival_time"], int(ts) if integral else None, ev)
    sets = pq.read_table(f"{folder}/rule_sets.parquet").to_pylist()
    return {"lines": lines, "events": events, "sets": sets}


def metrics_of(rule_set, validate=True):
    w = rule_set["windowSize"]
    if validate and not (w is not None and re.fullmatch(r"[0-9]+", w) and int(w) > 0):
        return []
    out = []
    for m in rule_set["metrics"] or []:
        cfg = dict(m["config"] or [])
        func = cfg.get("aggregationFunc") or cfg.get("aggregationFuncs")
        if validate:
            if m["type"] not in ("Counter", "Gauge", "Histogram"):
                continue
            if m["type"] == "Gauge" and func not in ("count", "sum", "mean", "min", "max"):
                continue
        out.append({"name": m["name"], "type": m["type"], "func": func,
                    "field": cfg.get("aggregationField"),
                    "dim": cfg.get("dimensionFields") or cfg.get("dimentionFields"),
                    "window": int(w) if w and re.fullmatch(r"[0-9]+", w) else None})
    return out


def test_lines_and_bare_events(spark, folder, model):
    got = {(r.msg_partition, r.msg_offset, r.line_no): r.line
           for r in PM.split_event_lines(spark, folder).collect()}
    assert got == model["lines"]
    dec = {(r.msg_partition, r.msg_offset, r.line_no): (r.sender, r.name)
           for r in PM.decode_bare_events(spark, folder).collect()}
    assert dec == {k: (e["sender"], e["name"]) for k, (_, _, e) in model["events"].items()}
    rejects = [(r.msg_partition, r.msg_offset, r.line_no) for r in PM.event_rejects(spark, folder)
               .where("topic = 'app.events.lines'").collect()]
    assert len(rejects) == len(set(rejects))
    assert set(rejects) == set(model["lines"]) - set(model["events"])


def test_coerced_measures(spark, folder, model):
    want = {}
    for k, (_, _, ev) in model["events"].items():
        for s in model["sets"]:
            if s["name"] != ev["name"]:
                continue
            for m in metrics_of(s, validate=False):
                if m["field"] is None:
                    continue
                v = lenient(ev["data"].get(m["field"]))
                if v is not None:
                    want[(*k, s["name"], m["name"])] = v
    got = {(r.msg_partition, r.msg_offset, r.line_no, r.rule_set, r.metrics_name): r.measure
           for r in PM.coerced_measures(spark, folder).collect()}
    assert got == want


def _aggregate(groups):
    out = {}
    for key, (func, vals) in groups.items():
        out[key] = ({"count": float(len(vals)), "sum": math.fsum(vals),
                     "mean": math.fsum(vals) / len(vals), "min": min(vals),
                     "max": max(vals)}[func], len(vals))
    return out


def _file_groups(model, time_key, histograms=False):
    groups = {}
    for k, (arrival, ts, ev) in model["events"].items():
        for s in model["sets"]:
            if s["name"] != ev["name"]:
                continue
            for m in metrics_of(s):
                if (m["type"] == "Histogram") != histograms:
                    continue
                dim = "_ALL_" if m["dim"] is None else ev["data"].get(m["dim"])
                if dim is None:
                    continue
                t = time_key(arrival, ts, m)
                if t is None:
                    continue
                if m["type"] == "Counter":
                    groups.setdefault((t, m["name"], text_of(dim)), ("count", []))[1].append(1.0)
                else:
                    v = lenient(ev["data"].get(m["field"]))
                    if v is not None:
                        groups.setdefault((t, m["name"], text_of(dim)), (m["func"], []))[1].append(v)
    return groups if histograms else _aggregate(groups)


def _close(got, want):
    assert set(got) == set(want)
    for k, (v, n) in want.items():
        assert got[k][1] == n, k
        assert abs(got[k][0] - v) <= 1e-9 * max(1.0, abs(v)), (k, got[k], v)


def test_per_batch_file_metrics(spark, folder, model):
    def batch(arrival, ts, m):
        a = arrival.replace(tzinfo=None) if arrival.tzinfo else arrival
        return a.replace(second=a.second - a.second % 10, microsecond=0)
    want = _file_groups(model, batch)
    got = {(r.batch_start, r.metrics_name, r.dimension): (r.value, r.vcount)
           for r in PM.per_batch_file_metrics(spark, folder).collect()}
    _close(got, want)


def window(arrival, ts, m):
    if ts is None:
        return None
    w = m["window"] * 1000
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=(ts // w) * w)


def test_rule_window_metrics(spark, folder, model):
    want = _file_groups(model, window)
    got = {(r.window_start, r.metrics_name, r.dimension): (r.value, r.vcount)
           for r in PM.rule_window_metrics(spark, folder).collect()}
    _close(got, want)
