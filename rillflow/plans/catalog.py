"""Warehouse loads driven by a catalog: each row names a source table and how to load it.

A catalog row that can't be loaded is reported with its reason and stops no other.
Each loaded row leaves three folders below ``<work folder>/<row id>``: ``landing``
with one partition per run, ``quarantine`` with the rows without a key, and ``target``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import warehouse as W
from rillflow.session import new_work_dir
from rillflow.sinks import files as sinks
from rillflow.tables import read_table

REPORT_TYPE = ("table_id bigint, to_table_name string, reason string, extracted_rows bigint, "
               "rejected_rows bigint, target_rows bigint")


@dataclass(frozen=True)
class SourceTable:
    """A table that a connection holds.

    ``run`` labels the extraction run of a row, ``at`` is its load time, and
    ``newest`` are the columns that, after the load time, choose among a key's
    rows of one run.  ``held`` is what a target holds before its first load, and
    ``untracked`` are columns whose change makes no new version.
    """

    rows: DataFrame
    key: str
    columns: list[str]
    run: Column
    at: Column
    newest: list[str] = field(default_factory=list)
    held: DataFrame | None = None
    untracked: list[str] = field(default_factory=list)


Connections = dict[str, dict[str, SourceTable]]


def extracted_columns(row: Row, table: SourceTable) -> list[str] | None:
    """The source's names of the columns to extract; None if it lacks one of them."""
    if row.extract_columns is None or row.extract_columns.strip() == "*":
        return table.columns
    known = {c.lower(): c for c in table.columns}
    names = [known.get(c.strip().lower()) for c in row.extract_columns.split(",")]
    return None if None in names else list(dict.fromkeys(names))


def skip_reason(row: Row, connections: Connections) -> str | None:
    """Why a catalog row can't be loaded, or None."""
    if row.is_valid != "Y":
        return "invalid"
    if row.jndi_name not in connections:
        return "no_connection"
    table = connections[row.jndi_name].get((row.from_table_name or "").upper())
    if table is None:
        return "no_table"
    if (row.primary_key or "").lower() != table.key or extracted_columns(row, table) is None:
        return "bad_columns"
    return None


def load_table(spark: SparkSession, row: Row, table: SourceTable, root: str,
               keep_run: bool = False) -> tuple[int, int, int]:
    """Load all runs of one table: rows extracted, rejected for lack of a key, and in the target.

    The target is partitioned by the row's ``partition_key`` if it has that column.
    With ``keep_run``, versions of a history name the run that brought them in ``data_date``.
    """
    columns = extracted_columns(row, table)
    kept = list(dict.fromkeys([*columns, *table.newest]))
    W.null_key_rows(table.rows, table.key).write.parquet(f"{root}/quarantine")
    stamped = W.stamp_rows(table.rows, table.key, table.at, [*kept, table.run.cast("string").alias("data_date")])
    sinks.landing_sink(stamped, f"{root}/landing")
    landed = sinks.read_landing(spark, f"{root}/landing", stamped.schema).select(*stamped.columns)
    order = ["dw_updated_at", *table.newest]
    if row.merge_type == "TRANS":
        target = landed.select("data_date", "dw_key", *columns)
    elif row.merge_type == "CHAIN":
        compared = [c for c in columns if c != table.key and c not in table.untracked]
        target = W.chain_history(table.held, landed, compared, order).select(
            "dw_key", *columns, "valid_from", "valid_to", "is_current", *(["data_date"] if keep_run else []))
    else:
        target = W.upsert_snapshot(table.held, W.latest_over_runs(landed, order), ["dw_key", "dw_updated_at", *columns])
    partition = {c.lower(): c for c in columns}.get((row.partition_key or "").strip().lower())
    if partition:
        sinks.partitioned_sink(target, f"{root}/target", partition)
    else:
        target.write.parquet(f"{root}/target")
    rejected = spark.read.schema(table.rows.schema).parquet(f"{root}/quarantine").count()
    return table.rows.count(), rejected, spark.read.schema(target.schema).parquet(f"{root}/target").count()


def load_catalog(spark: SparkSession, catalog: DataFrame, connections: Connections, root: str) -> DataFrame:
    """Load every valid catalog row into a target of its own and report row counts."""
    report = []
    for row in catalog.orderBy("id").collect():
        reason, counts = skip_reason(row, connections), (None, None, None)
        if reason is None:
            table = connections[row.jndi_name][row.from_table_name.upper()]
            counts = load_table(spark, row, table, f"{root}/{row.id}")
        report.append((row.id, row.to_table_name, reason, *counts))
    return spark.createDataFrame(report, REPORT_TYPE)


def shop_connections(spark: SparkSession, folder: str) -> Connections:
    """The connections of the shop's catalog, with the tables of a folder behind them."""
    payments = read_table(spark, folder, "payments")
    members = SourceTable(
        read_table(spark, folder, "member_extracts"), "member_id", W.SOURCE_COLUMNS, F.col("data_date"),
        F.col("extracted_at"), ["updated_at", "points"], read_table(spark, folder, "member_snapshot"), ["updated_at"])
    ledger = SourceTable(payments, "payment_id", payments.columns, F.date_format("created_at", "yyyyMMdd"),
                         F.col("created_at"), ["modified_at"])
    return {"jdbc/shop": {"MEMBERS": members, "PAYMENTS": ledger}, "jdbc/crm": {}}


def catalog_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load all tables that the catalog of a folder lists; one row per catalog row."""
    return load_catalog(spark, read_table(spark, folder, "load_tables"), shop_connections(spark, folder),
                        new_work_dir(spark, "catalog_load"))
