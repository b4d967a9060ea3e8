"""Metric rules: loading, validation and compilation of filters.

A metric rule names a sender and event, a metric name and type (Counter,
Gauge or Histogram) and a JSON config with an optional dimension field and
format, an aggregation field and function, and typed filters.  Rules are
validated when loaded: a rule that could not run is rejected with a reason
and affects no other rule.  Accepted rules carry their filters compiled into
``array<struct<key, op, vals, pattern>>`` with values already in the typed
form of :mod:`rillflow.functions.json`, so matching events is pure column
work inside the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions import json as J

METRIC_TYPES = ("Counter", "Gauge", "Histogram")
AGGREGATIONS = ("count", "sum", "mean", "min", "max")
FILTER_OPS = ("=", "in", "notin", "regex")


def active_rules(event_jobs: DataFrame, job_metrics: DataFrame) -> DataFrame:
    """Rules whose job and rule rows both have ``is_valid = 1``."""
    jobs = event_jobs.where(F.col("is_valid") == 1).select(
        F.col("id").alias("job_id"), "sender", "event_name")
    metrics = job_metrics.where(F.col("is_valid") == 1).select(
        F.col("id").alias("rule_id"), "job_id", "metrics_name", "metrics_type", "metrics_config")
    return metrics.join(jobs, "job_id", "inner").select(
        "rule_id", "job_id", "sender", "event_name", "metrics_name", "metrics_type",
        "metrics_config")


def _text(v: Column) -> Column:
    return J.dimension_text(v)


def _first_present(obj: Column, *names: str) -> Column:
    values = [J.member(obj, n) for n in names]
    out = F.when(~J.is_null_value(values[0]), values[0])
    for v in values[1:]:
        out = out.when(~J.is_null_value(v), v)
    return out


def compile_filter(f: Column) -> Column:
    """One filter element (a variant) as ``struct<key, op, vals, pattern, ok>``."""
    obj = J.as_object(f)
    key_v = J.member(obj, "key")
    op_v = J.member(obj, "operation")
    value_v = J.member(obj, "value")
    op = F.when(J.is_string(op_v), J.as_string(op_v))
    listed = J.as_array(value_v)
    vals = (F.when(op == "=", F.array(J.typed(value_v)))
             .when(op.isin("in", "notin"), F.transform(listed, J.typed)))
    ok = (obj.isNotNull() & ~J.is_null_value(key_v) & op.isin(*FILTER_OPS)
          & (~op.isin("in", "notin") | listed.isNotNull()))
    pattern = F.when(op == "regex", F.when(J.is_string(value_v), J.as_string(value_v)))
    pattern_ok = (op != "regex") | F.coalesce(J.valid_java_regex(pattern), F.lit(False))
    return F.struct(_text(key_v).alias("key"), op.alias("op"), vals.alias("vals"),
                    pattern.alias("pattern"), F.coalesce(ok, F.lit(False)).alias("ok"),
                    F.coalesce(pattern_ok, F.lit(False)).alias("pattern_ok"))


def load_check(rules: DataFrame) -> DataFrame:
    """Validate and normalize rules (see module docs).

    Adds ``accepted, reason, dimension_field, dimension_format,
    aggregation_field, aggregation_func`` and the compiled ``filters``.
    """
    raw = F.col("metrics_config")
    text = F.when(raw.isNull() | raw.rlike(r"^\s*\z"), F.lit("{}")).otherwise(raw)
    cfg = J.as_object(J.parse(text))
    filters_v = J.member(cfg, "filters")
    filters_list = J.as_array(filters_v)
    fmt_v = J.member(cfg, "format")
    staged = rules.select(
        "*",
        cfg.alias("_cfg"),
        _text(_first_present(cfg, "aggregationFunc", "aggregationFuncs")).alias("aggregation_func"),
        _text(_first_present(cfg, "dimensionFields", "dimentionFields")).alias("dimension_field"),
        _text(fmt_v).alias("dimension_format"),
        (~J.is_null_value(fmt_v) & ~J.is_string(fmt_v)).alias("_fmt_not_text"),
        _text(J.member(cfg, "aggregationField")).alias("aggregation_field"),
        (~J.is_null_value(filters_v) & filters_list.isNull()).alias("_filters_not_list"),
        F.coalesce(F.transform(filters_list, compile_filter),
                   F.array().cast("array<struct<key:string,op:string,"
                                  "vals:array<struct<k:string,num:double,txt:string>>,"
                                  "pattern:string,ok:boolean,pattern_ok:boolean>>")).alias("_filters"),
    )
    mtype = F.col("metrics_type")
    func = F.col("aggregation_func")
    bad_filter = F.col("_filters_not_list") | F.exists("_filters", lambda x: ~x["ok"])
    fmt = F.col("dimension_format")
    bad_pattern = (F.exists("_filters", lambda x: ~x["pattern_ok"])
                   | F.col("_fmt_not_text")
                   | (fmt.isNotNull() & ~J.valid_java_regex(fmt)))
    reason = (F.when(F.col("_cfg").isNull(), F.lit("bad_config"))
               .when(mtype.isNull() | ~mtype.isin(*METRIC_TYPES), F.lit("unknown_type"))
               .when((mtype == "Gauge") & (func.isNull() | ~func.isin(*AGGREGATIONS)),
                     F.lit("unknown_function"))
               .when(mtype.isin("Gauge", "Histogram") & F.col("aggregation_field").isNull(),
                     F.lit("no_field"))
               .when(bad_filter, F.lit("bad_filter"))
               .when(bad_pattern, F.lit("bad_pattern")))
    checked = staged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    filters = F.transform("_filters", lambda x: F.struct(
        x["key"].alias("key"), x["op"].alias("op"), x["vals"].alias("vals"),
        x["pattern"].alias("pattern")))
    return checked.withColumn("filters", filters).drop(
        "_cfg", "_fmt_not_text", "_filters_not_list", "_filters")


def accepted_rules(event_jobs: DataFrame, job_metrics: DataFrame) -> DataFrame:
    """Active rules that pass :func:`load_check`."""
    return load_check(active_rules(event_jobs, job_metrics)).where(F.col("accepted"))


def referenced_members(rules: DataFrame) -> list[str]:
    """Payload member names any rule reads: filter keys, dimension and measure fields."""
    rows = rules.select(
        F.array_distinct(F.concat(
            F.transform(F.coalesce("filters", F.array().cast(
                "array<struct<key:string,op:string,vals:array<struct<k:string,num:double,"
                "txt:string>>,pattern:string>>")), lambda f: f["key"]),
            F.array("dimension_field", "aggregation_field"))).alias("m")).collect()
    return sorted({m for r in rows for m in r["m"] if m is not None})


def passes_filters(filters: Column, payload_obj: Column) -> Column:
    """True when the payload passes every compiled filter (no filters pass)."""
    def one(f: Column) -> Column:
        v = J.typed(J.member(payload_obj, f["key"]))
        return (F.when(f["op"] == "=", J.typed_equal(v, f["vals"][0]))
                 .when(f["op"] == "in", F.exists(f["vals"], lambda x: J.typed_equal(v, x)))
                 .when(f["op"] == "notin", ~F.exists(f["vals"], lambda x: J.typed_equal(v, x)))
                 .when(f["op"] == "regex", (v["k"] == "s") & J.prefix_match(v["txt"], f["pattern"]))
                 .otherwise(F.lit(False)))
    return F.forall(filters, one)


# File-form rules: one rule set per event name with a window in seconds.

FILE_RULES_TYPE = ("name string, sender string, windowSize string, "
                   "metrics array<struct<name:string,type:string,config:map<string,string>>>")


def _set_metrics(sets: DataFrame, *keep: str) -> DataFrame:
    """One row per metric of each rule set, with both spellings of a setting read alike."""
    cfg = F.col("m.config")

    def pick(*names: str) -> Column:
        return F.coalesce(*[cfg.getItem(n) for n in names])

    return sets.select(F.col("name").alias("rule_set"), "sender", *keep, F.explode("metrics").alias("m")).select(
        "rule_set", "sender", *keep, F.col("m.name").alias("metrics_name"), F.col("m.type").alias("metrics_type"),
        cfg.getItem("aggregationField").alias("aggregation_field"),
        pick("aggregationFunc", "aggregationFuncs").alias("aggregation_func"),
        pick("dimensionFields", "dimentionFields").alias("dimension_field"))


def file_rule_check(rule_sets: DataFrame) -> DataFrame:
    """Each metric of file-form rule sets with its settings and, if it can't run, the reason."""
    metrics = _set_metrics(rule_sets.withColumn("window_size", F.col("windowSize")), "window_size")
    window, kind, func = F.col("window_size"), F.col("metrics_type"), F.col("aggregation_func")
    reason = (F.when(window.isNull() | ~window.rlike(r"^[0-9]+\z"), "bad_window")
              .when(kind.isNull() | ~kind.isin(*METRIC_TYPES), "unknown_type")
              .when((kind == "Gauge") & (func.isNull() | ~func.isin(*AGGREGATIONS)), "unknown_function")
              .when(kind.isin("Gauge", "Histogram") & F.col("aggregation_field").isNull(), "no_field"))
    return metrics.withColumn("reason", reason)


def file_rules(rule_sets: DataFrame, validate: bool = True) -> DataFrame:
    """Validated metrics of file-form rule sets, one row per metric.

    A rule set whose ``windowSize`` is not a whole number is dropped, as are
    metrics of unknown type or with a Gauge function other
    than count, sum, mean, min or max.  The alternate spellings
    ``aggregationFuncs`` and ``dimentionFields`` are read like the others.
    """
    window = F.col("windowSize")
    whole = F.coalesce(window.rlike(r"^[0-9]+\z"), F.lit(False))
    sets = rule_sets.withColumn("window_seconds", F.when(whole, window.try_cast("bigint")))
    if validate:
        sets = sets.where(whole)
    flat = _set_metrics(sets, "window_seconds")
    if not validate:
        return flat
    mtype = F.col("metrics_type")
    ok = (mtype.isin(*METRIC_TYPES)
          & ((mtype != "Gauge") | F.col("aggregation_func").isin(*AGGREGATIONS)))
    return flat.where(F.coalesce(ok, F.lit(False)))
