"""Rule-driven event metrics: routing, filters, dimensions, measures, aggregates.

The metric key is ``(event_time, sender, metrics_name, dimension)`` where
``event_time`` is the event timestamp floored to its UTC minute.  All steps
are column expressions over one plan: decoded events are joined to the
(broadcast, size-checked) rules, filtered, given a dimension and a measure,
then aggregated with partial (map-side) aggregation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions import json as J
from rillflow.functions import time as TM
from rillflow.operators.common import materialize
from rillflow.operators.rules import passes_filters

METRIC_KEY = ["event_time", "sender", "metrics_name", "dimension"]

SKETCH_SIZE = 1600

# Percentiles of the histogram store: output column and fraction.
PERCENTILES = [("p50", "0.5"), ("p75", "0.75"), ("p95", "0.95"), ("p99", "0.99"),
               ("p999", "0.999")]

ALL_DIMENSION = "_ALL_"

_RULE_COLUMNS = ["rule_id", "metrics_name", "metrics_type", "dimension_field",
                 "dimension_format", "aggregation_field", "aggregation_func", "filters"]


def route(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each event with every rule for its exact sender and event name.

    The rules are held (:func:`rillflow.operators.common.held`), so Spark knows
    their size: it broadcasts a small side and splits skewed partitions otherwise.
    """
    r = rules.select(*_RULE_COLUMNS, F.col("sender").alias("_rule_sender"),
                     F.col("event_name").alias("_rule_event"))
    cond = (F.col("sender") == F.col("_rule_sender")) & (F.col("name") == F.col("_rule_event"))
    return events.join(r, cond, "inner").drop("_rule_sender", "_rule_event")


def filter_matches(pairs: DataFrame) -> DataFrame:
    """Pairs whose payload passes all of the rule's typed filters."""
    return pairs.where(passes_filters(F.col("filters"), F.col("payload_obj")))


def dimension_of(payload_obj: Column, field: Column, fmt: Column) -> Column:
    """Dimension of a pair: ``_ALL_``, the field's text, or the format on a match."""
    v = J.member(payload_obj, field)
    matched = J.is_string(v) & J.prefix_match(J.as_string(v), fmt)
    return (F.when(field.isNull(), F.lit(ALL_DIMENSION))
             .when(fmt.isNull(), J.dimension_text(v))
             .when(F.coalesce(matched, F.lit(False)), fmt))


def with_dimension(pairs: DataFrame) -> DataFrame:
    """Filtered pairs with a ``dimension``; pairs without one are dropped."""
    dim = dimension_of(F.col("payload_obj"), F.col("dimension_field"), F.col("dimension_format"))
    return pairs.withColumn("dimension", dim).where(F.col("dimension").isNotNull())


def with_strict_measure(pairs: DataFrame) -> DataFrame:
    """Gauge and Histogram pairs whose field is a JSON number or boolean."""
    measure = J.strict_measure(J.member(F.col("payload_obj"), F.col("aggregation_field")))
    return (pairs.where(F.col("metrics_type").isin("Gauge", "Histogram"))
            .withColumn("measure", measure)
            .where(F.col("measure").isNotNull()))


def stored_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs that the metric store counts, with their ``measure``: all of Counter rules, measured ones of Gauge rules."""
    measure = J.strict_measure(J.member(F.col("payload_obj"), F.col("aggregation_field")))
    kind = F.col("metrics_type")
    return (pairs.where(kind.isin("Counter", "Gauge")).withColumn("measure", F.when(kind == "Gauge", measure))
            .where((kind == "Counter") | F.col("measure").isNotNull()))


def measured_pairs(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Route, filter and give dimensions; every pair keeps its rule columns."""
    return with_dimension(filter_matches(route(events, rules)))


def rule_coverage(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Per sender and event name: events, rules, and events that some rule counts.

    ``coverage`` is ``unmeasured`` without a rule, ``idle`` if no rule counts an
    event, else ``measured``.  The rules of a pair travel as one array, so each
    event stays one row, however many rules it has.
    """
    names = [F.col("sender"), F.col("event_name").alias("name")]
    by_pair = rules.groupBy(*names).agg(F.collect_list(F.struct(*_RULE_COLUMNS)).alias("_rules"))
    payload = F.col("payload_obj")

    def counts(rule: Column) -> Column:
        dimension = dimension_of(payload, rule["dimension_field"], rule["dimension_format"])
        measure = J.strict_measure(J.member(payload, rule["aggregation_field"]))
        return (passes_filters(rule["filters"], payload) & dimension.isNotNull()
                & ((rule["metrics_type"] == "Counter") | measure.isNotNull()))

    none = F.lit(0).cast("bigint")
    seen = (events.join(by_pair, ["sender", "name"], "left").groupBy("sender", "name")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.exists("_rules", counts)).alias("counted_events"))
            .withColumn("rules", none))
    known = rules.groupBy(*names).agg(F.count(F.lit(1)).alias("rules")).withColumns(
        {"events": none, "counted_events": none})
    totals = seen.unionByName(known).groupBy("sender", "name").agg(
        *[F.sum(c).alias(c) for c in ("events", "rules", "counted_events")])
    coverage = (F.when(F.col("rules") == 0, "unmeasured").when(F.col("counted_events") == 0, "idle")
                .otherwise("measured"))
    return totals.select("sender", F.col("name").alias("event_name"), "events", "rules", "counted_events",
                         coverage.alias("coverage"))


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("event_minute", "event_time")


def counters(pairs: DataFrame) -> DataFrame:
    """Counter rules: matching events per metric key."""
    return (_keyed(pairs.where(F.col("metrics_type") == "Counter"))
            .groupBy(*METRIC_KEY).agg(F.count(F.lit(1)).alias("vcount"))
            .select(*METRIC_KEY, F.col("vcount").cast("double").alias("value"), "vcount"))


def choose_aggregate(func: Column, n: Column, total: Column, lo: Column, hi: Column) -> Column:
    """Value of a Gauge chosen by its function name from one shared aggregate."""
    return (F.when(func == "count", n.cast("double"))
             .when(func == "sum", total)
             .when(func == "mean", total / n)
             .when(func == "min", lo)
             .when(func == "max", hi))


def gauges(pairs: DataFrame, functions: tuple[str, ...] | None = None) -> DataFrame:
    """Gauge rules over strict measures, value by the rule's function."""
    g = with_strict_measure(pairs.where(F.col("metrics_type") == "Gauge"))
    if functions is not None:
        g = g.where(F.col("aggregation_func").isin(*functions))
    agg = (_keyed(g).groupBy(*METRIC_KEY, "aggregation_func")
           .agg(F.count(F.lit(1)).alias("vcount"), F.sum("measure").alias("_sum"),
                F.min("measure").alias("_min"), F.max("measure").alias("_max")))
    value = choose_aggregate(F.col("aggregation_func"), F.col("vcount"), F.col("_sum"),
                             F.col("_min"), F.col("_max"))
    return agg.select(*METRIC_KEY, value.alias("value"), "vcount")


def percentile_index(n: Column, fraction: str) -> Column:
    """Zero-based rank ``floor((n-1)*p + 0.5)``, in exact decimal arithmetic."""
    return F.floor((n - 1) * F.lit(Decimal(fraction)) + F.lit(Decimal("0.5")))


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys, value, cnt``: occurrences of each value per key (map-side combined)."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))


def histograms_from_counts(counts: DataFrame, keys: list[str], value: str = "value",
                           cnt: str = "cnt", partitions: int | None = None) -> DataFrame:
    """Exact histogram rows from ``(keys, value, cnt)`` value counts.

    Output: ``keys, vcount, vsum, vmean, vmin, vmax, p50 .. p999`` where each
    pX is the sorted value at zero-based index ``floor((n-1)*X + 0.5)``.

    No group is ever gathered into one task: the value counts are range
    partitioned by ``(keys, value)`` so a hot key spreads over many
    partitions (checkpointed, so every branch sees the same slices);
    per-partition subtotals (at most keys + partitions rows) give
    each slice its rank offset; ranks inside a slice come from a window over
    that slice only; the final aggregate is combined map-side.
    """
    spark = counts.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(counts.repartitionByRange(n_parts, *keys, value)
                         .withColumn("_pid", F.spark_partition_id()))
    slices = ranged.groupBy("_pid", *keys).agg(F.sum(cnt).alias("_slice_n"))
    by_key = Window.partitionBy(*keys)
    before = by_key.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        F.col("_pid").alias("_opid"), *[F.col(k).alias("_o_" + k) for k in keys],
        F.coalesce(F.sum("_slice_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_slice_n").over(by_key).alias("_n"))
    cond = ranged["_pid"] == offsets["_opid"]
    for k in keys:
        cond = cond & ranged[k].eqNullSafe(offsets["_o_" + k])
    joined = ranged.join(offsets, cond, "inner")
    in_slice = (Window.partitionBy("_pid", *keys).orderBy(value)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hi = F.col("_offset") + F.sum(cnt).over(in_slice)
    ranked = joined.withColumn("_hi", hi).withColumn("_lo", F.col("_hi") - F.col(cnt))
    aggs = [F.max("_n").alias("vcount"), F.sum(F.col(value) * F.col(cnt)).alias("vsum"),
            F.min(value).alias("vmin"), F.max(value).alias("vmax")]
    for name, fraction in PERCENTILES:
        idx = percentile_index(F.col("_n"), fraction)
        hit = (F.col("_lo") <= idx) & (idx < F.col("_hi"))
        aggs.append(F.max(F.when(hit, F.col(value))).alias(name))
    out = ranked.groupBy(*keys).agg(*aggs)
    return out.select(*keys, "vcount", "vsum", (F.col("vsum") / F.col("vcount")).alias("vmean"),
                      "vmin", "vmax", *[n for n, _ in PERCENTILES])


def exact_histograms(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact histogram rows of ``value`` per key (see :func:`histograms_from_counts`)."""
    counts = value_counts(df, keys, value).withColumnRenamed(value, "value")
    return histograms_from_counts(counts, keys)


def histograms(pairs: DataFrame) -> DataFrame:
    """Histogram rules: exact per-minute histogram rows of strict measures."""
    h = _keyed(with_strict_measure(pairs.where(F.col("metrics_type") == "Histogram")))
    return exact_histograms(h, METRIC_KEY, "measure")


def approx_histograms(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Histogram rows with sketch percentiles, one mergeable aggregate per key.

    Counts, sums and extremes are exact; percentiles come from
    ``percentile_approx`` whose rank error is at most ``n / accuracy``.
    """
    h = _keyed(with_strict_measure(pairs.where(F.col("metrics_type") == "Histogram")))
    fractions = F.array(*[F.lit(float(f)) for _, f in PERCENTILES])
    agg = h.groupBy(*METRIC_KEY).agg(
        F.count(F.lit(1)).alias("vcount"), F.sum("measure").alias("vsum"),
        F.min("measure").alias("vmin"), F.max("measure").alias("vmax"),
        F.percentile_approx("measure", fractions, accuracy).alias("_p"))
    return agg.select(*METRIC_KEY, "vcount", "vsum",
                      (F.col("vsum") / F.col("vcount")).alias("vmean"), "vmin", "vmax",
                      *[F.col("_p")[i].alias(n) for i, (n, _) in enumerate(PERCENTILES)])


# Merging stored metric rows with a new batch.

def merge_kind(metrics_type: Column, func: Column) -> Column:
    """How a metric merges across batches: add, mean, min or max."""
    return (F.when(metrics_type == "Counter", F.lit("add"))
             .when(func.isin("count", "sum"), F.lit("add"))
             .when(func == "mean", F.lit("mean"))
             .when(func == "min", F.lit("min"))
             .when(func == "max", F.lit("max")))


def store_rows(pairs: DataFrame) -> DataFrame:
    """Counter and Gauge rows of a batch in store form.

    Store form adds ``merge_kind`` and ``total`` (the plain sum of measures)
    so that later merges stay exact: a mean is ``sum(total) / sum(vcount)``.
    Both kinds are aggregated together, so the rules' filters run once per pair.
    """
    func = F.col("_func")
    agg = (_keyed(stored_pairs(pairs))
           .withColumn("_func", F.when(F.col("metrics_type") == "Gauge", F.col("aggregation_func")))
           .groupBy(*METRIC_KEY, "metrics_type", "_func")
           .agg(F.count(F.lit(1)).alias("vcount"), F.sum("measure").alias("_sum"),
                F.min("measure").alias("_min"), F.max("measure").alias("_max")))
    n, counter = F.col("vcount"), F.col("metrics_type") == "Counter"
    value = choose_aggregate(func, n, F.col("_sum"), F.col("_min"), F.col("_max"))
    return agg.select(*METRIC_KEY, merge_kind(F.col("metrics_type"), func).alias("merge_kind"),
                      F.when(counter, n.cast("double")).otherwise(value).alias("value"), "vcount",
                      F.when(counter | (func == "count"), n.cast("double")).otherwise(F.col("_sum")).alias("total"))


def merge_metrics(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge store-form rows by key: add counts and sums, weight means, keep extremes.

    ``create_time`` keeps a key's first write and ``update_time`` its last.
    """
    rows = batch if stored is None else stored.unionByName(batch)
    agg = rows.groupBy(*METRIC_KEY).agg(
        F.first("merge_kind").alias("merge_kind"), F.sum("vcount").alias("vcount"),
        F.sum("total").alias("total"), F.min("value").alias("_lo"), F.max("value").alias("_hi"),
        F.min("create_time").alias("create_time"), F.max("update_time").alias("update_time"))
    kind = F.col("merge_kind")
    value = (F.when(kind == "mean", F.col("total") / F.col("vcount"))
              .when(kind == "min", F.col("_lo"))
              .when(kind == "max", F.col("_hi"))
              .otherwise(F.col("total")))
    return agg.select(*METRIC_KEY, "merge_kind", value.alias("value"), "vcount", "total",
                      "create_time", "update_time")


def merge_weighted_histograms(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Compatible histogram merge: counts and sums add, extremes kept, and each
    percentile becomes the count-weighted average of the merged rows."""
    rows = batch if stored is None else stored.unionByName(batch)
    n = F.sum("vcount")
    agg = rows.groupBy(*METRIC_KEY).agg(
        n.alias("vcount"), F.sum("vsum").alias("vsum"), F.min("vmin").alias("vmin"),
        F.max("vmax").alias("vmax"),
        *[(F.sum(F.col(p) * F.col("vcount")) / n).alias(p) for p, _ in PERCENTILES])
    return agg.select(*METRIC_KEY, "vcount", "vsum", (F.col("vsum") / F.col("vcount"))
                      .alias("vmean"), "vmin", "vmax", *[p for p, _ in PERCENTILES])


def histogram_value_counts(pairs: DataFrame) -> DataFrame:
    """Exact histogram store form: occurrences of each measure per key."""
    h = _keyed(with_strict_measure(pairs.where(F.col("metrics_type") == "Histogram")))
    return value_counts(h, METRIC_KEY, "measure").withColumnRenamed("measure", "value")


def merge_value_counts(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Exact histogram merge: value counts add by (key, value)."""
    rows = batch if stored is None else stored.unionByName(batch)
    return rows.groupBy(*METRIC_KEY, "value").agg(F.sum("cnt").alias("cnt"))


def histogram_sketches(pairs: DataFrame) -> DataFrame:
    """Sketch form of the histogram store: exact totals and a mergeable quantile sketch per key."""
    h = _keyed(with_strict_measure(pairs.where(F.col("metrics_type") == "Histogram")))
    return h.groupBy(*METRIC_KEY).agg(
        F.count(F.lit(1)).alias("vcount"), F.sum("measure").alias("vsum"), F.min("measure").alias("vmin"),
        F.max("measure").alias("vmax"), F.kll_sketch_agg_double("measure", SKETCH_SIZE).alias("sketch"))


def merge_sketches(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Sketch merge: totals add, extremes are kept, sketches become one of the same size.

    However many are merged, ranks are off by about 0.2% of all measures
    (``SKETCH_SIZE``); up to that many measures are kept as they are.
    """
    rows = batch if stored is None else stored.unionByName(batch)
    return rows.groupBy(*METRIC_KEY).agg(
        F.sum("vcount").alias("vcount"), F.sum("vsum").alias("vsum"), F.min("vmin").alias("vmin"),
        F.max("vmax").alias("vmax"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def histograms_from_sketches(rows: DataFrame) -> DataFrame:
    """Histogram rows with the percentiles of their sketches."""
    ranks = F.array(*[F.lit(float(fraction)) for _, fraction in PERCENTILES])
    found = rows.withColumn("_p", F.kll_sketch_get_quantile_double("sketch", ranks))
    return found.select(*METRIC_KEY, "vcount", "vsum", (F.col("vsum") / F.col("vcount")).alias("vmean"), "vmin", "vmax",
                        *[F.col("_p")[i].alias(name) for i, (name, _) in enumerate(PERCENTILES)])


# File-configured metrics: rule sets matched by event name only.

def route_by_name(events: DataFrame, file_rules: DataFrame) -> DataFrame:
    """Pair each event with every metric of the rule set named like the event."""
    r = file_rules.withColumnRenamed("sender", "_set_sender")
    return events.join(r, events["name"] == r["rule_set"], "inner").drop("_set_sender")


def with_coerced_measure(pairs: DataFrame) -> DataFrame:
    """Pairs with ``measure`` read leniently (numeric strings accepted), NULL if none."""
    v = J.member(F.col("payload_obj"), F.col("aggregation_field"))
    return pairs.withColumn("measure", J.coerced_measure(v))


def _file_measures(pairs: DataFrame) -> DataFrame:
    """Pairs with ``dimension`` and ``measure``, without those that their metric doesn't count.

    The dimension is the field's text or ``_ALL_``; a missing field drops the
    event.  Only counters count events without a measure.
    """
    dim = F.when(F.col("dimension_field").isNull(), F.lit(ALL_DIMENSION)).otherwise(
        J.dimension_text(J.member(F.col("payload_obj"), F.col("dimension_field"))))
    p = with_coerced_measure(pairs).withColumn("dimension", dim).where(F.col("dimension").isNotNull())
    return p.where((F.col("metrics_type") == "Counter") | F.col("measure").isNotNull())


def _file_value() -> Column:
    """The value of a counter or gauge from its aggregates."""
    func = F.when(F.col("metrics_type") == "Counter", F.lit("count")).otherwise(F.col("aggregation_func"))
    return choose_aggregate(func, F.col("vcount"), F.col("_sum"), F.col("_min"), F.col("_max"))


def file_metric_rows(pairs: DataFrame, time_key: str, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Counter and Gauge rows per ``(time_key, metrics_name, dimension)``.  Histograms give no row."""
    p = _file_measures(pairs).where(F.col("metrics_type").isin("Counter", "Gauge"))
    keys = [time_key, *extra_keys, "metrics_name", "dimension"]
    agg = p.groupBy(*keys, "metrics_type", "aggregation_func").agg(
        F.count(F.lit(1)).alias("vcount"), F.sum("measure").alias("_sum"),
        F.min("measure").alias("_min"), F.max("measure").alias("_max"))
    return agg.select(*keys, _file_value().alias("value"), "vcount")


# File-configured metrics in windows that batches add to.

WINDOW_KEY = ["window_start", "window_end", "metrics_name", "metrics_type", "dimension"]


def window_parts(pairs: DataFrame) -> DataFrame:
    """What a batch adds to each window: one row per metric and, for histograms, measured value.

    A window is as long as the metric's rule set says.  Events without a time and
    rule sets without a length have none.
    """
    p = _file_measures(pairs.where(F.col("event_ts").isNotNull() & (F.col("window_seconds") > 0)))
    start = TM.floor_seconds(F.col("event_ts"), F.col("window_seconds"))
    p = p.withColumn("window_start", start).select(
        "*", (F.col("window_start") + F.make_dt_interval(secs=F.col("window_seconds"))).alias("window_end"),
        F.when(F.col("metrics_type") == "Histogram", F.col("measure")).alias("value"))
    return p.groupBy(*WINDOW_KEY, "aggregation_func", "value").agg(
        F.count(F.lit(1)).alias("vcount"), F.sum("measure").alias("_sum"),
        F.min("measure").alias("_min"), F.max("measure").alias("_max"))


def merge_window_parts(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Counts and sums add up, extremes are kept; the parts of a window merge in any order."""
    rows = batch if stored is None else stored.unionByName(batch)
    return rows.groupBy(*WINDOW_KEY, "aggregation_func", "value").agg(
        F.sum("vcount").alias("vcount"), F.sum("_sum").alias("_sum"), F.min("_min").alias("_min"), F.max("_max").alias("_max"))


def window_rows(parts: DataFrame) -> DataFrame:
    """Counters, gauges and histograms with exact percentiles from merged parts."""
    is_histogram = F.col("metrics_type") == "Histogram"
    values = parts.where(~is_histogram).select(*WINDOW_KEY, _file_value().alias("value"), "vcount")
    counts = parts.where(is_histogram).groupBy(*WINDOW_KEY, "value").agg(F.sum("vcount").alias("cnt"))
    histograms = histograms_from_counts(counts, WINDOW_KEY)
    measures = [c for c in histograms.columns if c not in (*WINDOW_KEY, "vcount")]
    return values.unionByName(histograms, allowMissingColumns=True).select(*WINDOW_KEY, "value", "vcount", *measures)
