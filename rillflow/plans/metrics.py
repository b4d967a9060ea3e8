"""Event metric reports over a folder of tables.

Each function takes ``(spark, folder)`` where ``folder`` holds
``event_messages``, ``event_jobs``, ``job_metrics`` and ``rule_sets`` as
Parquet, and returns a DataFrame.  Columns that only serve later steps
(typed payloads, compiled filters) are dropped from the reports.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions import time as TM
from rillflow.operators import events as E
from rillflow.operators.common import held, materialize
from rillflow.operators import metrics as M
from rillflow.operators import rules as R
from rillflow.session import new_work_dir
from rillflow.sinks import store as ST
from rillflow.sources import files as sources
from rillflow.tables import read_table

LOG = logging.getLogger(__name__)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_messages")


def rules_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted metric rules, read and validated once per job."""
    return held(R.accepted_rules(read_table(spark, folder, "event_jobs"),
                                 read_table(spark, folder, "job_metrics")))


def split_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of each lines-topic message."""
    return E.split_lines(messages(spark, folder)).select(
        "msg_partition", "msg_offset", "line_no", "line")


def decode_enveloped_events(spark: SparkSession, folder: str) -> DataFrame:
    """Enveloped messages parsed twice into typed events."""
    return E.decode_enveloped(messages(spark, folder)).select(
        "msg_partition", "msg_offset", "arrival_time", "event_ts", "event_minute",
        "sender", "name", "payload")


def decode_bare_events(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of line-topic messages parsed as bare events."""
    return E.decode_bare(messages(spark, folder)).select(
        "msg_partition", "msg_offset", "line_no", "arrival_time", "event_ts",
        "sender", "name", "payload")


def event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and lines that cannot be decoded, with the reason."""
    return E.event_rejects(messages(spark, folder))


def active_metric_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Metric rules valid on both the job and the rule side."""
    return R.active_rules(read_table(spark, folder, "event_jobs"),
                          read_table(spark, folder, "job_metrics"))


def rule_load_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each active rule with its validation outcome and normalized settings."""
    return R.load_check(active_metric_rules(spark, folder)).select(
        "rule_id", "metrics_name", "accepted", "reason", "dimension_field",
        "dimension_format", "aggregation_field", "aggregation_func")


def metric_events(spark: SparkSession, folder: str, rules: DataFrame) -> DataFrame:
    """Decoded envelope events carrying only the payload members the rules read."""
    return E.decode_for_metrics(messages(spark, folder), R.referenced_members(rules))


def _routed(spark: SparkSession, folder: str) -> DataFrame:
    rules = rules_accepted(spark, folder)
    return M.route(metric_events(spark, folder, rules), rules)


def route_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded event paired with every accepted rule of its sender and name."""
    return _routed(spark, folder).select(
        "msg_partition", "msg_offset", "rule_id", "metrics_name", "metrics_type")


def rule_filter_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Routed pairs that pass every typed filter of their rule."""
    return M.filter_matches(_routed(spark, folder)).select("msg_partition", "msg_offset", "rule_id")


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    rules = rules_accepted(spark, folder)
    return M.measured_pairs(metric_events(spark, folder, rules), rules)


def metric_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered pairs with their dimension value."""
    return _pairs(spark, folder).select("msg_partition", "msg_offset", "rule_id", "dimension")


def strict_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric measures of Gauge and Histogram pairs (numbers and booleans only)."""
    return M.with_strict_measure(_pairs(spark, folder)).select(
        "msg_partition", "msg_offset", "rule_id", "measure")


def event_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Counter rules per minute key."""
    return M.counters(_pairs(spark, folder))


def gauge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Gauge rules with the count function."""
    return M.gauges(_pairs(spark, folder), ("count",))


def gauge_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Gauge rules with the sum function."""
    return M.gauges(_pairs(spark, folder), ("sum",))


def gauge_means(spark: SparkSession, folder: str) -> DataFrame:
    """Gauge rules with the mean function."""
    return M.gauges(_pairs(spark, folder), ("mean",))


def gauge_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Gauge rules with the min or max function."""
    return M.gauges(_pairs(spark, folder), ("min", "max"))


def metric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram rules: per-minute summaries with exact percentiles."""
    return M.histograms(_pairs(spark, folder))


def approx_metric_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram rules with sketch percentiles for very large groups."""
    return M.approx_histograms(_pairs(spark, folder))


def daily_sender_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and sender: count, sum, mean, extremes and exact percentiles of purchases.

    The shared ``events`` table is shaped like event messages: sender ``App``
    for even user ids and ``Web`` for odd ones, the event type as the name and
    ``value`` as the measure.
    """
    ev = read_table(spark, folder, "events")
    shaped = (ev.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()
                       & F.col("value").isNotNull() & (F.col("event_type") == "purchase"))
              .select(F.to_date(F.col("ts")).alias("day"),
                      F.when(F.col("user_id") % 2 == 0, F.lit("App")).otherwise(F.lit("Web"))
                      .alias("sender"),
                      F.col("value").alias("measure")))
    return M.exact_histograms(shaped, ["day", "sender"], "measure")


def batch_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival minute of the envelope topic: messages, decoded and rejected."""
    env = E.envelope_errors(messages(spark, folder))
    minute = F.date_trunc("minute", F.col("arrival_time")).alias("batch_start")
    return env.groupBy(minute).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("error").isNull()).alias("decoded"),
        F.count_if(F.col("error").isNotNull()).alias("rejected"))


def event_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which senders and event names no rule measures, and which rules count nothing."""
    rules = rules_accepted(spark, folder)
    return M.rule_coverage(metric_events(spark, folder, rules), rules)


# File-configured metrics over the lines topic.

def file_rule_load(spark: SparkSession, path: str) -> DataFrame:
    """The metrics of a JSON rule file with the reason why one can't run."""
    return R.file_rule_check(sources.json_scan(spark, path, R.FILE_RULES_TYPE))


def _file_pairs(spark: SparkSession, folder: str, validate: bool = True) -> DataFrame:
    rules = held(R.file_rules(read_table(spark, folder, "rule_sets"), validate))
    return M.route_by_name(E.decode_bare(messages(spark, folder)), rules)


def coerced_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient measures of line events for every rule-set metric with a field."""
    pairs = _file_pairs(spark, folder, validate=False).where(F.col("aggregation_field").isNotNull())
    return (M.with_coerced_measure(pairs).where(F.col("measure").isNotNull())
            .select("msg_partition", "msg_offset", "line_no", "rule_set", "metrics_name", "measure"))


def per_batch_file_metrics(spark: SparkSession, folder: str, batch_seconds: int = 10) -> DataFrame:
    """Each ten-second arrival batch of line events aggregated on its own."""
    pairs = _file_pairs(spark, folder).withColumn(
        "batch_start", TM.floor_seconds(F.col("arrival_time"), batch_seconds))
    return M.file_metric_rows(pairs, "batch_start")


def rule_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time tumbling windows of each rule set's own length in seconds."""
    pairs = _file_pairs(spark, folder).where(F.col("event_ts").isNotNull() & (F.col("window_seconds") > 0))
    pairs = pairs.withColumn("window_start",
                             TM.floor_seconds(F.col("event_ts"), F.col("window_seconds")))
    out = M.file_metric_rows(pairs, "window_start", ("window_seconds",))
    end = F.col("window_start") + F.make_dt_interval(secs=F.col("window_seconds"))
    return out.select("window_start", end.alias("window_end"), "metrics_name", "dimension",
                      "value", "vcount")


# The metrics job: decode, apply rules, upsert stores.

def run_metrics_batch(spark: SparkSession, batch: DataFrame, rules: DataFrame, store_root: str,
                      batch_id: int) -> dict[str, int]:
    """Process one batch of raw messages into the metric and histogram stores."""
    decoded = E.decode_slim(batch, R.referenced_members(rules))
    return run_decoded_batch(spark, decoded, rules, store_root, batch_id)


def run_decoded_batch(spark: SparkSession, decoded: DataFrame, rules: DataFrame,
                      store_root: str, batch_id: int) -> dict[str, int]:
    """Process one batch of decoded messages (:func:`events.decode_slim` rows).

    The batch is persisted because it feeds the metric store, the histogram
    store, the rejects and the row counts.  Each store commits the batch id
    with its data (see :mod:`rillflow.sinks.store`); rejects keep one folder
    per batch.
    """
    decoded = decoded.persist()
    try:
        events = decoded.where(F.col("error").isNull()).drop("error", "line_no")
        pairs = M.measured_pairs(events, rules)
        now = F.current_timestamp()
        rows = ST.stamp_times(M.store_rows(pairs), now)
        ST.merge_batch_by_day(spark, f"{store_root}/metrics", batch_id, rows, M.merge_metrics,
                              "event_time")
        ST.merge_batch_by_day(spark, f"{store_root}/histogram_counts", batch_id,
                              M.histogram_value_counts(pairs), M.merge_value_counts, "event_time")
        rejects = decoded.where(F.col("error").isNotNull()).select(
            "topic", "msg_partition", "msg_offset", "line_no", "error")
        ST.append_batch(spark, f"{store_root}/rejects", batch_id, rejects)
        counts = decoded.agg(F.count(F.lit(1)).alias("messages"),
                             F.count_if(F.col("error").isNull()).alias("decoded")).first()
        report = {"batch_id": batch_id, "messages": counts["messages"],
                  "decoded": counts["decoded"], "rejected": counts["messages"] - counts["decoded"]}
        LOG.info("metrics batch %(batch_id)s: %(messages)s messages, %(decoded)s decoded, "
                 "%(rejected)s rejected", report)
        return report
    finally:
        decoded.unpersist()


def read_rejects(spark: SparkSession, store_root: str) -> DataFrame:
    """Rejected messages of every batch merged into a store."""
    return ST.current(spark, f"{store_root}/rejects")


STORE_COLUMNS = [*M.METRIC_KEY, "value", "vcount", "create_time", "update_time"]


def read_metric_store(spark: SparkSession, store_root: str) -> DataFrame:
    cur = ST.current(spark, f"{store_root}/metrics")
    return cur.select(*STORE_COLUMNS)


def read_histogram_store(spark: SparkSession, store_root: str) -> DataFrame:
    counts = ST.current(spark, f"{store_root}/histogram_counts")
    return M.histograms_from_counts(counts, M.METRIC_KEY)


def event_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch run of the metrics job; returns the metric store it upserted."""
    rules = rules_accepted(spark, folder)
    root = new_work_dir(spark, "metrics_store")
    run_metrics_batch(spark, messages(spark, folder), rules, root, 0)
    return read_metric_store(spark, root)


def _arrival_split(spark: SparkSession, folder: str, cutoff: str):
    msgs = messages(spark, folder)
    at = F.to_timestamp(F.lit(cutoff))
    return msgs.where(F.col("arrival_time") < at), msgs.where(F.col("arrival_time") >= at)


def metric_store_merge(spark: SparkSession, folder: str,
                       cutoff: str = "2026-03-05 00:00:00") -> DataFrame:
    """Stored metrics (arrivals before the cutoff) merged with the rest by key.

    The second merge commits batch id 1 with its rows; merging batch 1 again
    is skipped, so the result is unchanged by a replay.
    """
    rules = rules_accepted(spark, folder)
    before, after = _arrival_split(spark, folder, cutoff)
    root = new_work_dir(spark, "metric_merge") + "/metrics"
    members = R.referenced_members(rules)
    for batch_id, part in ((0, before), (1, after), (1, after)):
        pairs = M.measured_pairs(E.decode_for_metrics(part, members), rules)
        rows = ST.stamp_times(M.store_rows(pairs), F.current_timestamp())
        ST.merge_batch(spark, root, batch_id, rows, M.merge_metrics)
    return ST.current(spark, root).select(*M.METRIC_KEY, "value", "vcount")


def metric_store_replay_check(spark: SparkSession, folder: str) -> DataFrame:
    """Load messages day by day, deliver each day again, and count the stored rows this changes.

    A day is delivered again under the batch id it had.  The store's states
    before and after are compared row by row, write times included.
    """
    rules, work = rules_accepted(spark, folder), new_work_dir(spark, "metric_replay")
    msgs = messages(spark, folder).where(F.col("topic") == E.ENVELOPE_TOPIC)
    decoded = E.decode_slim(msgs, R.referenced_members(rules)).withColumn("batch_day", F.to_date("arrival_time"))
    decoded.write.partitionBy("batch_day").parquet(f"{work}/decoded")
    decoded = spark.read.schema(decoded.schema).parquet(f"{work}/decoded")
    pairs = M.measured_pairs(decoded.where("error IS NULL"), rules)
    days = [r.batch_day for r in decoded.select("batch_day").distinct().orderBy("batch_day").collect()]

    def deliver(batch_id: int) -> DataFrame:
        rows = M.store_rows(pairs.where(F.col("batch_day") == F.lit(days[batch_id])))
        ST.merge_batch_by_day(spark, f"{work}/metrics", batch_id, ST.stamp_times(rows, F.current_timestamp()),
                              M.merge_metrics, "event_time")
        return ST.current(spark, f"{work}/metrics")

    stored = (M.stored_pairs(pairs).select("batch_day", F.col("event_minute").alias("event_time"), *M.METRIC_KEY[1:]).distinct()
              .groupBy("batch_day").agg(F.count(F.lit(1)).alias("store_rows")))
    report = (decoded.groupBy("batch_day").agg(F.count_if(F.col("error").isNull()).alias("events"))
              .join(stored, "batch_day", "left"))
    if not days:
        return report.withColumn("changed_rows", F.lit(0).cast("bigint"))
    first = [deliver(batch_id) for batch_id in range(len(days))]
    states = [first[-1], *(deliver(batch_id) for batch_id in range(len(days)))]
    changed = (ST.changed_keys(states, M.METRIC_KEY).groupBy("state").agg(F.count(F.lit(1)).alias("changed_rows"))
               .withColumn("batch_day", F.element_at(F.array(*map(F.lit, days)), F.col("state"))))
    return report.join(changed, "batch_day", "left").select(
        "batch_day", "events", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("store_rows", "changed_rows")])


def _minute_batches(spark: SparkSession, folder: str) -> DataFrame:
    rules = rules_accepted(spark, folder)
    ev = metric_events(spark, folder, rules).withColumn(
        "batch_start", F.date_trunc("minute", F.col("arrival_time")))
    return M.measured_pairs(ev, rules)


def merge_minutes(spark: SparkSession, root: str, rows: DataFrame, merge: ST.Merge) -> int:
    """Merge the arrival minutes that a store doesn't hold yet; returns how many rows they have.

    ``rows`` hold their minute in ``batch_start``.  Minutes are the store's batch ids,
    so one that is delivered again changes nothing, alone or among new ones.
    """
    minute, merged = F.unix_timestamp("batch_start") / 60, ST.last_batch(spark, root)
    new = materialize(rows if merged is None else rows.where(minute > merged))
    last, n = new.agg(F.max(minute).cast("bigint"), F.count(F.lit(1))).first()
    if n or merged is None:
        ST.merge_batch_by_day(spark, root, last or 0, new.drop("batch_start"), merge, "event_time")
    return n


def histogram_batch_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram store accumulated per arrival minute with weighted percentiles.

    Each (batch, key) gets its exact histogram row; the rows of a key then
    merge with counts and sums added, extremes kept and percentiles averaged
    with the batch counts as weights.
    """
    pairs = _minute_batches(spark, folder)
    h = M._keyed(M.with_strict_measure(pairs.where(F.col("metrics_type") == "Histogram")))
    root = new_work_dir(spark, "histogram_store")
    merge_minutes(spark, root, M.exact_histograms(h, ["batch_start", *M.METRIC_KEY], "measure"), M.merge_weighted_histograms)
    return ST.current(spark, root)


def histogram_exact_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram store accumulated per arrival minute as value counts.

    Value counts of every batch add up by (key, value); percentiles are then
    taken over the merged counts, so they equal those of a single pass.
    """
    pairs = _minute_batches(spark, folder)
    h = M._keyed(M.with_strict_measure(pairs.where(F.col("metrics_type") == "Histogram")))
    per_batch = M.value_counts(h, ["batch_start", *M.METRIC_KEY], "measure").withColumnRenamed("measure", "value")
    root = new_work_dir(spark, "histogram_store")
    merge_minutes(spark, root, per_batch, M.merge_value_counts)
    return M.histograms_from_counts(ST.current(spark, root), M.METRIC_KEY)


def daily_rollup(metrics: DataFrame, sketches: DataFrame) -> DataFrame:
    """Days from the rows of a metric store and of a histogram store in sketch form.

    Both merge over a day's minutes as they merge over batches.
    """
    by_day = lambda rows: rows.withColumn("event_time", F.date_trunc("day", "event_time"))
    values = M.merge_metrics(None, by_day(metrics)).withColumn("kind", F.lit("metric"))
    histograms = M.histograms_from_sketches(M.merge_sketches(None, by_day(sketches))).withColumn("kind", F.lit("histogram"))
    both = values.select("kind", *M.METRIC_KEY, "value", "vcount").unionByName(histograms, allowMissingColumns=True)
    return both.select("kind", F.to_date("event_time").alias("day"), *M.METRIC_KEY[1:], "value", "vcount", "vsum", "vmean",
                       "vmin", "vmax", *[name for name, _ in M.PERCENTILES])


def daily_metric_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute metrics and histograms in their stores, rolled up to days."""
    rules, root = rules_accepted(spark, folder), new_work_dir(spark, "rollup")
    events = metric_events(spark, folder, rules).persist()  # read for both stores
    try:
        pairs = M.measured_pairs(events, rules)
        rows = ST.stamp_times(M.store_rows(pairs), F.current_timestamp())
        ST.merge_batch_by_day(spark, f"{root}/metrics", 0, rows, M.merge_metrics, "event_time")
        ST.merge_batch_by_day(spark, f"{root}/sketches", 0, M.histogram_sketches(pairs), M.merge_sketches, "event_time")
    finally:
        events.unpersist()
    return daily_rollup(ST.current(spark, f"{root}/metrics"), ST.current(spark, f"{root}/sketches"))


# Reference SQL (DuckDB) over the same tables, for testing the queries above.

DAILY_SENDER_HISTOGRAMS_SQL = """
WITH s AS (
  SELECT CAST(ts AS DATE) AS day,
         CASE WHEN user_id % 2 = 0 THEN 'App' ELSE 'Web' END AS sender, value
  FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND value IS NOT NULL
    AND event_type = 'purchase'),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY day, sender ORDER BY value) - 1 AS i,
         COUNT(*) OVER (PARTITION BY day, sender) AS n
  FROM s)
SELECT day, sender, COUNT(*) AS vcount, SUM(value) AS vsum, AVG(value) AS vmean,
       MIN(value) AS vmin, MAX(value) AS vmax,
       MAX(CASE WHEN i = FLOOR((n - 1) * 0.5 + 0.5) THEN value END) AS p50,
       MAX(CASE WHEN i = FLOOR((n - 1) * 0.75 + 0.5) THEN value END) AS p75,
       MAX(CASE WHEN i = FLOOR((n - 1) * 0.95 + 0.5) THEN value END) AS p95,
       MAX(CASE WHEN i = FLOOR((n - 1) * 0.99 + 0.5) THEN value END) AS p99,
       MAX(CASE WHEN i = FLOOR((n - 1) * 0.999 + 0.5) THEN value END) AS p999
FROM r GROUP BY day, sender
"""

ACTIVE_METRIC_RULES_SQL = """
SELECT m.id AS rule_id, m.job_id, j.sender, j.event_name, m.metrics_name, m.metrics_type,
       m.metrics_config
FROM job_metrics m JOIN event_jobs j ON j.id = m.job_id
WHERE m.is_valid = 1 AND j.is_valid = 1
"""
