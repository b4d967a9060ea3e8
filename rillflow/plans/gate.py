"""Catalog loads behind data checks: a run that fails a check is held back, all others load.

A check is a function of a table's source rows, which name their run in ``run_label``.
It returns rows of (run_label, value) and passes for a run if it has exactly one row for
it, of value 0.  So one scan checks all runs of a table.  The tables of a batch load side
by side, and one that breaks off leaves the others alone.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.operators.common import materialize
from rillflow.plans import catalog
from rillflow.plans.catalog import Connections, SourceTable
from rillflow.session import new_work_dir
from rillflow.tables import read_table

Check = Callable[[DataFrame], DataFrame]
SIDE_BY_SIDE = 4
REPORT_TYPE = "table_id bigint, run_label string, failed_checks array<string>, loaded boolean, target_rows bigint"


def one_time(rows: DataFrame) -> DataFrame:
    """All rows of a run were extracted at one time: one row for each time."""
    return rows.groupBy("run_label", "extracted_at").agg(F.lit(0).alias("value")).select("run_label", "value")


def dated(rows: DataFrame) -> DataFrame:
    """At most one row in a hundred lacks the time of its last change."""
    undated = F.count_if(F.col("updated_at").isNull()) * 100 > F.count(F.lit(1))
    return rows.groupBy("run_label").agg(undated.cast("int").alias("value"))


def amounts(rows: DataFrame) -> DataFrame:
    """No row lacks its amount."""
    return rows.groupBy("run_label").agg(F.count_if(F.col("amount").isNull()).alias("value"))


SHOP_CHECKS: dict[str, dict[str, Check]] = {"MEMBERS": {"one_time": one_time, "dated": dated},
                                            "PAYMENTS": {"amounts": amounts}}


def failed_checks(rows: DataFrame, checks: dict[str, Check]) -> DataFrame:
    """run_label and the names of the checks that fail, in alphabetical order, for every run."""
    runs, names = rows.select("run_label").distinct(), sorted(checks)
    none = F.array().cast("array<string>")
    if not names:
        return runs.withColumn("failed_checks", none)
    results = reduce(DataFrame.unionByName, [checks[name](rows).select(
        "run_label", F.lit(name).alias("check"), F.coalesce(F.col("value") == 0, F.lit(False)).alias("is_zero"))
        for name in names])
    passed = (results.groupBy("run_label", "check").agg(F.count(F.lit(1)).alias("n"), F.bool_and("is_zero").alias("ok"))
              .where("n = 1 AND ok").groupBy("run_label").agg(F.collect_set("check").alias("passed")))
    return runs.join(passed, "run_label", "left").select("run_label", F.array_except(
        F.array(*map(F.lit, names)), F.coalesce("passed", none)).alias("failed_checks"))


def entered_rows(spark: SparkSession, row: Row, table: SourceTable, root: str) -> DataFrame:
    """run_label and the number of rows that the target has since that run; '' for what it held before."""
    label = F.col("data_date").alias("run_label")
    if row.merge_type in ("TRANS", "CHAIN"):
        entered = spark.read.schema("data_date string").parquet(f"{root}/target").select(label)
    else:  # a key enters with the first run that holds it
        entered = spark.read.schema("dw_key string, data_date string").parquet(f"{root}/landing").select("dw_key", label)
        if table.held is not None:
            entered = entered.unionByName(table.held.select("dw_key", F.lit("").alias("run_label")))
        entered = entered.groupBy("dw_key").agg(F.min("run_label").alias("run_label"))
    return entered.groupBy("run_label").agg(F.count(F.lit(1)).alias("entered"))


def load_behind_checks(spark: SparkSession, row: Row, table: SourceTable, checks: dict[str, Check],
                       root: str) -> DataFrame:
    """Load the runs of one table that pass all checks; one report row for every run.

    The target's rows after a run are those that this run and earlier ones brought.
    """
    rows = table.rows.withColumn("run_label", table.run.cast("string"))
    verdicts = materialize(failed_checks(rows, checks))
    passed = verdicts.where(F.size("failed_checks") == 0).select("run_label")
    # One row for each run, so Spark broadcasts this side.
    accepted = rows.join(passed, "run_label", "left_semi").select(table.rows.columns)
    catalog.load_table(spark, row, replace(table, rows=accepted), root, keep_run=True)
    upto = Window.orderBy("run_label").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row for each run
    return (verdicts.join(entered_rows(spark, row, table, root), "run_label", "full")
            .withColumn("target_rows", F.sum(F.coalesce("entered", F.lit(0))).over(upto))
            .where(F.col("failed_checks").isNotNull())
            .select(F.lit(row.id).cast("bigint").alias("table_id"), "run_label", "failed_checks",
                    (F.size("failed_checks") == 0).alias("loaded"), "target_rows"))


def load_batch(spark: SparkSession, rows: DataFrame, connections: Connections, checks: dict[str, dict[str, Check]],
               root: str, batch_id: int) -> DataFrame:
    """Load all loadable catalog rows of one batch behind the checks of their source tables.

    If tables break off, the others load first, and then the errors are raised together.
    """
    chosen = [r for r in rows.where(F.col("batch_id") == batch_id).orderBy("id").collect()
              if catalog.skip_reason(r, connections) is None]

    def load(row: Row) -> DataFrame | Exception:
        name = row.from_table_name.upper()
        try:
            return materialize(load_behind_checks(spark, row, connections[row.jndi_name][name], checks.get(name, {}),
                                                  f"{root}/{row.id}"))
        except Exception as error:
            error.add_note(f"catalog row {row.id} ({name})")
            return error

    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        reports = [task.result() for task in [pool.submit(inheritable_thread_target(spark)(load), row) for row in chosen]]
    if errors := [r for r in reports if isinstance(r, Exception)]:
        raise ExceptionGroup(f"{len(errors)} of {len(chosen)} tables of batch {batch_id} didn't load", errors)
    return reduce(DataFrame.unionByName, reports, spark.createDataFrame([], REPORT_TYPE))


def gated_batch_load(spark: SparkSession, folder: str, batch_id: int = 1,
                     checks: dict[str, dict[str, Check]] = SHOP_CHECKS) -> DataFrame:
    """Load one batch of a folder's catalog; report for each table and run what failed and what the target holds."""
    return load_batch(spark, read_table(spark, folder, "load_tables"), catalog.shop_connections(spark, folder), checks,
                      new_work_dir(spark, "gated_load"), batch_id)
