"""Decoding, rule validation and typed filters on small rows built here.

All messages and rules below are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rillflow.functions import json as J
from rillflow.operators import events as E
from rillflow.operators import metrics as M
from rillflow.operators import rules as R
from rillflow.plans import metrics as PM

MSG_SCHEMA = ("msg_offset bigint, topic string, msg_partition int, msg_key string, "
              "value string, arrival_time timestamp")


def messages(spark, rows):
    import datetime as dt
    at = dt.datetime(2026, 3, 2, 0, 0, 0)
    data = [(i, topic, 0, None, value, at) for i, (topic, value) in enumerate(rows)]
    return spark.createDataFrame(data, MSG_SCHEMA)


def envelope(event_json: str) -> str:
    import json
    return json.dumps({"data": event_json, "host": "h", "v": 1})


GOOD = '{"timestamp": 1772409871800, "sender": "App", "name": "Register", "data": {"cnt": 1}}'


def test_envelope_rejects_in_order(spark):
    rows = [
        ("app.events", envelope(GOOD)),
        ("app.events", None),
        ("app.events", '{"data": "x"'),
        ("app.events", '{"data": {"timestamp": 1}}'),
        ("app.events", envelope('{"timestamp": 1, "sender": "A"')),
        ("app.events", envelope('{"sender": "A", "name": "N", "data": {}}')),
        ("app.events", envelope('{"timestamp": "1", "sender": "A", "name": "N", "data": {}}')),
        ("app.events", envelope('{"timestamp": 1, "sender": "A", "name": "N", "data": [1]}')),
        ("app.events", envelope('{"timestamp": 1, "sender": "A", "sender": "B", "name": "N", "data": {}}')),
        ("app.events", envelope('{"timestamp": 1, "sender": "A", "name": "N", "data": {"v": NaN}}')),
        ("app.events", envelope('{"timestamp": 2.0, "sender": "A", "name": "N", "data": {}}')),
    ]
    out = E.envelope_decode(messages(spark, rows)).select("msg_offset", "error").collect()
    got = {r.msg_offset: r.error for r in out}
    assert got == {0: None, 1: "null_value", 2: "bad_outer_json", 3: "data_not_string",
                   4: "bad_inner_json", 5: "missing_member", 6: "bad_type", 7: "bad_type",
                   8: "bad_inner_json", 9: "bad_inner_json", 10: None}


def test_each_member_is_taken_from_an_event_once(spark):
    decoded = E.decode_slim(messages(spark, [("app.events", envelope(GOOD))]).repartition(1), ["cnt"])
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"$['{m}']") for m in ("timestamp", "sender", "name")] == [1, 1, 1]


def test_repeated_positions_count_once(spark):
    df = messages(spark, [("app.events", envelope(GOOD))])
    doubled = df.unionByName(df)
    assert E.decode_enveloped(doubled).count() == 1


def test_lines_split_and_decode(spark):
    value = GOOD + "\n\n" + '{"sender": "A", "name": "N", "data": {}}' + "\nnot json\n\n"
    df = messages(spark, [("app.events.lines", value), ("app.events.lines", None)])
    lines = E.split_lines(df).orderBy("line_no").collect()
    assert [r.line for r in lines] == [GOOD, "", '{"sender": "A", "name": "N", "data": {}}',
                                       "not json"]
    decoded = E.lines_decode(df).orderBy("line_no").collect()
    assert [r.error for r in decoded] == [None, "bad_inner_json", None, "bad_inner_json"]
    assert decoded[2].event_ts is None


# Typed filter table: payload, '=' 1, 'in' [1,"ab"], 'notin' [1,"ab"], 'regex' "ab", measure.
TYPED = [
    ('{"x":1}', True, True, False, False, 1.0),
    ('{"x":1.0}', True, True, False, False, 1.0),
    ('{"x":true}', True, True, False, False, 1.0),
    ('{"x":"1"}', False, False, True, False, None),
    ('{"x":"ab"}', False, True, False, True, None),
    ('{"x":"abc"}', False, False, True, True, None),
    ('{"x":"cab"}', False, False, True, False, None),
    ('{"x":null}', False, False, True, False, None),
    ('{}', False, False, True, False, None),
]

FILTERS = {
    "eq": '{"filters": [{"key": "x", "operation": "=", "value": 1}]}',
    "in": '{"filters": [{"key": "x", "operation": "in", "value": [1, "ab"]}]}',
    "notin": '{"filters": [{"key": "x", "operation": "notin", "value": [1, "ab"]}]}',
    "regex": '{"filters": [{"key": "x", "operation": "regex", "value": "ab"}]}',
}


def _rules(spark, configs):
    rows = [(i, 1, "A", "N", name, "Counter", cfg) for i, (name, cfg) in enumerate(configs.items())]
    df = spark.createDataFrame(rows, "rule_id bigint, job_id bigint, sender string, "
                                     "event_name string, metrics_name string, "
                                     "metrics_type string, metrics_config string")
    return R.load_check(df)


def test_typed_filters_follow_payload_types(spark):
    rules = _rules(spark, FILTERS).select("metrics_name", "filters")
    payloads = spark.createDataFrame([(p,) for p, *_ in TYPED], "p string").select(
        "p", J.as_object(J.parse(F.col("p"))).alias("obj"))
    pairs = payloads.join(F.broadcast(rules), F.lit(True))
    got = {(r.p, r.metrics_name): r.ok for r in pairs.select(
        "p", "metrics_name", R.passes_filters(F.col("filters"), F.col("obj")).alias("ok")).collect()}
    for p, eq, isin, notin, regex, _ in TYPED:
        assert got[(p, "eq")] == eq, p
        assert got[(p, "in")] == isin, p
        assert got[(p, "notin")] == notin, p
        assert got[(p, "regex")] == regex, p


def test_strict_measure(spark):
    payloads = spark.createDataFrame([(p,) for p, *_ in TYPED], "p string")
    out = payloads.select("p", J.strict_measure(J.member(J.as_object(J.parse(F.col("p"))), "x"))
                          .alias("m")).collect()
    expected = {p: m for p, *_, m in TYPED}
    assert {r.p: r.m for r in out} == expected


def test_rule_load_check_reasons(spark):
    configs = {
        "ok": '  {"dimensionFields" : "method"}  ',
        "bad_config": '{"a": 1',
        "null_config": None,
        "unknown_function": '{"aggregationField": "cnt", "aggregationFunc": "median"}',
        "alt_spelling": '{"aggregationField": "amt", "aggregationFuncs": "count", "dimentionFields": "os"}',
        "bad_filter": '{"filters": [{"key": "x", "operation": "like", "value": 1}]}',
        "in_not_list": '{"filters": [{"key": "x", "operation": "in", "value": 1}]}',
        "bad_pattern": '{"filters": [{"key": "q", "operation": "regex", "value": "([a-z"}]}',
    }
    rows = [(i, 1, "A", "N", name, "Gauge" if name in ("unknown_function", "alt_spelling")
             else "Counter", cfg) for i, (name, cfg) in enumerate(configs.items())]
    df = spark.createDataFrame(rows, "rule_id bigint, job_id bigint, sender string, "
                                     "event_name string, metrics_name string, "
                                     "metrics_type string, metrics_config string")
    got = {r.metrics_name: r for r in R.load_check(df).collect()}
    assert got["ok"].reason is None and got["ok"].dimension_field == "method"
    assert got["bad_config"].reason == "bad_config"
    assert got["null_config"].reason is None
    assert got["unknown_function"].reason == "unknown_function"
    assert got["alt_spelling"].reason is None
    assert got["alt_spelling"].aggregation_func == "count"
    assert got["alt_spelling"].dimension_field == "os"
    assert got["bad_filter"].reason == "bad_filter"
    assert got["in_not_list"].reason == "bad_filter"
    assert got["bad_pattern"].reason == "bad_pattern"


def test_dimension_rules(spark):
    payloads = spark.createDataFrame(
        [('{"ch": "ads_feed"}',), ('{"ch": "Ads_feed"}',), ('{"ch": 7}',), ('{"ch": null}',)],
        "p string").select("p", J.as_object(J.parse(F.col("p"))).alias("obj"))
    out = payloads.select(
        "p",
        M.dimension_of(F.col("obj"), F.lit(None).cast("string"), F.lit(None).cast("string")).alias("all"),
        M.dimension_of(F.col("obj"), F.lit("ch"), F.lit(None).cast("string")).alias("field"),
        M.dimension_of(F.col("obj"), F.lit("ch"), F.lit("ads_")).alias("fmt")).collect()
    got = {r.p: (r.all, r.field, r.fmt) for r in out}
    assert got['{"ch": "ads_feed"}'] == ("_ALL_", "ads_feed", "ads_")
    assert got['{"ch": "Ads_feed"}'] == ("_ALL_", "Ads_feed", None)
    assert got['{"ch": 7}'] == ("_ALL_", "7", None)
    assert got['{"ch": null}'] == ("_ALL_", None, None)


def test_equal_numbers_give_equal_text(spark):
    spelled = {"1": ["1", "1.0", "1e0", "0.1E1"], "1.5": ["1.5", "1.50", "15e-1"], "100": ["100", "100.0", "1e2"],
               "0": ["0", "0.0", "0e5"], "-0.00000012": ["-0.00000012", "-1.2e-7"],
               "100000000000000000000": ["100000000000000000000", "1e20"],
               "12345678901234567890.5": ["12345678901234567890.50"], "9007199254740993": ["9007199254740993"]}
    rows = [(text, number) for text, numbers in spelled.items() for number in numbers]
    df = spark.createDataFrame(rows, "expected string, number string")
    got = df.select("*", J.dimension_text(J.parse(F.col("number"))).alias("text")).collect()
    assert [r.text for r in got] == [r.expected for r in got]


def test_file_rules_name_why_a_metric_cannot_run(spark, tmp_path):
    path = tmp_path / "rules.json"
    path.write_text("""
{"name": "A", "sender": "S", "windowSize": "60", "metrics": [{"name": "ok", "type": "Gauge", "config": \
{"aggregationField": "x", "aggregationFuncs": "sum", "dimentionFields": "os"}}, {"name": "kind", "type": "gauge"}, \
{"name": "func", "type": "Gauge", "config": {"aggregationFunc": "p90"}}, {"name": "field", "type": "Histogram"}]}
{"name": "B", "windowSize": "ten", "metrics": [{"name": "window", "type": "Counter"}]}
{"windowSize": "0", "metrics": [{"name": "zero", "type": "Counter"}]}
{"name": "C", "windowSize": "5", "metrics": []}
{"name": "D"}
""".replace("\\\n", "").strip())
    rows = {r.metrics_name: r for r in PM.file_rule_load(spark, str(path)).collect()}
    assert {name: r.reason for name, r in rows.items()} == {
        "ok": None, "kind": "unknown_type", "func": "unknown_function", "field": "no_field",
        "window": "bad_window", "zero": None}
    assert rows["ok"][:8] == ("A", "S", "60", "ok", "Gauge", "x", "sum", "os")


@pytest.mark.parametrize("values,p50,p75,p95", [
    ([1, 2, 3, 4], 3, 3, 4),
    ([10, 20, 30, 40], 30, 30, 40),
    ([5], 5, 5, 5),
])
def test_exact_percentiles(spark, values, p50, p75, p95):
    df = spark.createDataFrame([("k", float(v)) for v in values], "key string, v double")
    row = M.exact_histograms(df, ["key"], "v").first()
    assert (row.p50, row.p75, row.p95) == (p50, p75, p95)
    assert row.vcount == len(values) and row.vsum == sum(values)


def test_exact_percentiles_match_brute_force_on_skewed_key(spark):
    import random
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(3000)]
    rows += [(f"k{i % 5}", float(rnd.randint(0, 50))) for i in range(200)]
    df = spark.createDataFrame(rows, "key string, v double").repartition(7)
    got = {r.key: r for r in M.histograms_from_counts(
        M.value_counts(df, ["key"], "v").withColumnRenamed("v", "value"), ["key"],
        partitions=13).collect()}
    by_key: dict[str, list[float]] = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    for k, vals in by_key.items():
        vals.sort()
        n = len(vals)
        for name, frac in M.PERCENTILES:
            idx = int((Decimal(n - 1) * Decimal(frac) + Decimal("0.5")) // 1)
            assert getattr(got[k], name) == vals[idx], (k, name)
        assert got[k].vcount == n


def test_weighted_and_exact_histogram_merges(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 2, 0, 0)
    key = (t, "App", "h", "_ALL_")
    schema = "event_time timestamp, sender string, metrics_name string, dimension string, value double"
    b1 = spark.createDataFrame([(*key, float(v)) for v in (10, 20, 30)], schema)
    b2 = spark.createDataFrame([(*key, 40.0)], schema)
    h1 = M.exact_histograms(b1, M.METRIC_KEY, "value")
    h2 = M.exact_histograms(b2, M.METRIC_KEY, "value")
    weighted = M.merge_weighted_histograms(h1, h2).first()
    assert (weighted.vcount, weighted.vsum, weighted.vmean, weighted.p50) == (4, 100.0, 25.0, 25.0)
    c1 = M.value_counts(b1, M.METRIC_KEY, "value")
    c2 = M.value_counts(b2, M.METRIC_KEY, "value")
    exact = M.histograms_from_counts(M.merge_value_counts(c1, c2), M.METRIC_KEY).first()
    assert exact.p50 == 30.0


def test_mean_merge_is_count_weighted(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 2, 0, 0)
    schema = ("event_time timestamp, sender string, metrics_name string, dimension string, "
              "merge_kind string, value double, vcount bigint, total double, "
              "create_time timestamp, update_time timestamp")
    a = spark.createDataFrame([(t, "A", "m", "_ALL_", "mean", 10.0, 1, 10.0, t, t)], schema)
    b = spark.createDataFrame([(t, "A", "m", "_ALL_", "mean", 20.0, 1, 20.0, t, t)], schema)
    assert M.merge_metrics(a, b).first().value == 15.0


def test_store_rows_pair_events_with_rules_once(spark):
    events = messages(spark, [("app.events", envelope(GOOD))] * 3)
    rules = spark.createDataFrame(
        [(i, "App", "Register", f"m{i}", kind, None, None, field, func, [])
         for i, (kind, field, func) in enumerate([("Counter", None, "sum"), ("Gauge", "cnt", "mean"), ("Gauge", "no", "sum")])],
        "rule_id int, sender string, event_name string, metrics_name string, metrics_type string, dimension_field string, "
        "dimension_format string, aggregation_field string, aggregation_func string, "
        "filters array<struct<key:string,op:string,vals:array<struct<k:string,num:double,txt:string>>,pattern:string>>")
    rows = M.store_rows(M.measured_pairs(E.decode_for_metrics(events, ["cnt"]), rules))
    got = {(r.metrics_name, r.merge_kind, r.value, r.vcount, r.total) for r in rows.collect()}
    assert got == {("m0", "add", 3.0, 3, 3.0), ("m1", "mean", 1.0, 3, 3.0)}
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
