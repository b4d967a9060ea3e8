"""Change-capture reports over a folder holding ``binlog_entries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import changes as C
from rillflow.operators import replay
from rillflow.session import new_work_dir
from rillflow.tables import read_table


def entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "binlog_entries")


def data_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries with data or schema changes; markers and plain queries dropped."""
    return C.data_entries(entries(spark, folder))


def classify_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change code of each row-data entry, with DML and DDL flags."""
    return C.classify(entries(spark, folder))


def ddl_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One record per schema-change entry."""
    return C.ddl_changes(entries(spark, folder))


def explode_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One record per changed row, with its share of the entry size."""
    return C.explode_rows(entries(spark, folder)).select(
        "log_file", "log_offset", "row_index", "schema_name", "table_name", "code",
        "execute_time", "size")


def row_images(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and columns of insert and delete rows."""
    return C.row_images(C.explode_rows(entries(spark, folder))).select(
        "log_file", "log_offset", "row_index", "code", "keys", "columns")


def update_images(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and columns of update rows, tolerating minimal after images."""
    return C.update_images(C.explode_rows(entries(spark, folder))).select(
        "log_file", "log_offset", "row_index", "source_type", "keys", "columns")


def oracle_update_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Before values that Oracle update records keep for omitted columns."""
    return C.oracle_backfill(C.explode_rows(entries(spark, folder)))


def key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Updates with a changed primary key keep the old key values."""
    rows = C.update_images(C.explode_rows(entries(spark, folder)))
    return C.key_changes(rows).select("log_file", "log_offset", "row_index", "key_changed",
                                      "old_keys", "keys")


def change_capture_job(spark: SparkSession, folder: str, root: str | None = None,
                       on_keyless: str = "quarantine") -> DataFrame:
    """Normalized change records: one per changed row and one per schema change.

    Records go to ``records`` below ``root``, rows of tables without a primary
    key with their positions to ``quarantine``; ``on_keyless="fail"`` stops the
    job instead, before it writes anything.
    """
    root = root or new_work_dir(spark, "changes")
    records, quarantine = C.change_records(entries(spark, folder))
    if on_keyless == "fail":
        C.fail_on_keyless(quarantine)
    quarantine.write.parquet(f"{root}/quarantine")
    records.write.parquet(f"{root}/records")
    return spark.read.schema(records.schema).parquet(f"{root}/records")


def keyless_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows of tables without a primary key, quarantined."""
    _, quarantine = C.change_records(entries(spark, folder))
    return quarantine


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of change records flattened in index order."""
    records, _ = C.change_records(entries(spark, folder))
    return C.normalize_columns(records)


def column_diffs(spark: SparkSession, folder: str, mode: str = "FIELD") -> DataFrame:
    """Before and after values per column of update rows."""
    return C.column_diffs(C.explode_rows(entries(spark, folder)), mode)


def change_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery batch: entries, bytes and first and last position."""
    return C.batch_summary(entries(spark, folder))


def replication_lag(spark: SparkSession, folder: str, now_ms: int | None = None) -> DataFrame:
    """Lag of each data or schema change, labelled MEDIA above 100 s."""
    return C.replication_lag(entries(spark, folder), now_ms)


def transaction_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction begin and end markers with positions."""
    return C.transaction_markers(entries(spark, folder))


def change_volume_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Change records and bytes per table, code and minute."""
    return C.volume_by_table(entries(spark, folder))


def change_batch_relay(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON message per delivery batch, as relayed to a topic."""
    return C.batch_messages(entries(spark, folder))


def transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, bytes, tables and duration of each source transaction."""
    return replay.transaction_summary(entries(spark, folder))


def change_apply_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The source tables as the log leaves them, written to a folder per table."""
    records = change_capture_job(spark, folder)
    rows = replay.apply_changes(records)
    path = new_work_dir(spark, "source_snapshots")
    (rows.withColumns({"source_schema": F.col("schema_name"), "source_table": F.col("table_name")})
     .write.partitionBy("source_schema", "source_table").parquet(path))
    return spark.read.schema(rows.schema).parquet(path)


# Reference SQL (DuckDB) over the same tables, for testing the queries above.

_DISTINCT_ENTRIES = """
WITH e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY log_file, log_offset ORDER BY batch_id) AS rn
    FROM binlog_entries) WHERE rn = 1),
c AS (
  SELECT *, CASE event_type WHEN 'INSERT' THEN 'I' WHEN 'UPDATE' THEN 'U' WHEN 'DELETE' THEN 'D'
      WHEN 'CREATE' THEN 'C' WHEN 'ALTER' THEN 'A' WHEN 'ERASE' THEN 'E' WHEN 'TRUNCATE' THEN 'T'
      WHEN 'RENAME' THEN 'R' WHEN 'CINDEX' THEN 'CI' WHEN 'DINDEX' THEN 'DI' WHEN 'QUERY' THEN 'Q'
      END AS code
  FROM e WHERE entry_type = 'ROWDATA')
"""

DATA_ENTRIES_SQL = _DISTINCT_ENTRIES + """
SELECT log_file, log_offset, schema_name, table_name, event_type, execute_time, event_length,
       CAST(len(rows) AS INTEGER) AS n_rows
FROM c WHERE event_type IS NOT NULL AND event_type <> 'QUERY'
"""

CLASSIFY_CHANGES_SQL = _DISTINCT_ENTRIES + """
SELECT log_file, log_offset, event_type, code,
       COALESCE(code IN ('I', 'U', 'D'), false) AS is_dml,
       COALESCE(code IN ('C', 'A', 'E', 'T', 'R', 'CI', 'DI'), false) AS is_ddl
FROM c
"""

DDL_CHANGES_SQL = _DISTINCT_ENTRIES + """
SELECT log_file, log_offset, schema_name, table_name, code, execute_time,
       event_length AS size, sql, ddl_schema_name
FROM c WHERE code IN ('C', 'A', 'E', 'T', 'R', 'CI', 'DI')
"""

EXPLODE_CHANGES_SQL = _DISTINCT_ENTRIES + """
SELECT log_file, log_offset, CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_index,
       schema_name, table_name, code, execute_time,
       CAST(trunc(event_length / len(rows)) AS BIGINT) AS size
FROM c WHERE code IN ('I', 'U', 'D') AND len(rows) > 0
"""

TRANSACTION_MARKERS_SQL = _DISTINCT_ENTRIES.replace("WHERE entry_type = 'ROWDATA'", "") + """
SELECT log_file, log_offset,
       CASE WHEN entry_type = 'TRANSACTIONBEGIN' THEN 'begin' ELSE 'end' END AS kind,
       execute_time,
       CASE WHEN entry_type = 'TRANSACTIONBEGIN' THEN thread_id END AS thread_id,
       CASE WHEN entry_type = 'TRANSACTIONEND' THEN transaction_id END AS transaction_id
FROM e WHERE entry_type IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')
"""

CHANGE_BATCH_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT batch_id, log_file, log_offset, execute_time, event_length
           FROM binlog_entries),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id ORDER BY log_file, log_offset) AS a,
             ROW_NUMBER() OVER (PARTITION BY batch_id ORDER BY log_file DESC, log_offset DESC) AS z,
             log_file || ':' || CAST(log_offset AS VARCHAR) || ':' || CAST(execute_time AS VARCHAR)
               || '(' || strftime(make_timestamp(execute_time * 1000), '%Y-%m-%d %H:%M:%S') || ')'
               AS pos
      FROM e)
SELECT batch_id, COUNT(*) AS entries, SUM(event_length) AS total_bytes,
       MAX(CASE WHEN a = 1 THEN pos END) AS first_position,
       MAX(CASE WHEN z = 1 THEN pos END) AS last_position
FROM r GROUP BY batch_id
"""

REPLICATION_LAG_SQL = """
WITH e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY log_file, log_offset ORDER BY batch_id) AS rn
    FROM binlog_entries) WHERE rn = 1),
now AS (SELECT MAX(execute_time) AS now_ms FROM binlog_entries)
SELECT log_file, log_offset, execute_time, now_ms - execute_time AS lag_ms,
       CASE WHEN now_ms - execute_time > 100000 THEN 'MEDIA' ELSE 'BASE' END AS label
FROM e, now
WHERE entry_type = 'ROWDATA' AND event_type IS NOT NULL AND event_type <> 'QUERY'
"""

CHANGE_VOLUME_BY_TABLE_SQL = _DISTINCT_ENTRIES + """,
rec AS (
  SELECT schema_name, table_name, code, execute_time,
         CAST(trunc(event_length / len(rows)) AS BIGINT) AS size
  FROM c, range(len(rows)) t(i) WHERE code IN ('I', 'U', 'D') AND len(rows) > 0
  UNION ALL
  SELECT schema_name, table_name, code, execute_time, event_length AS size
  FROM c WHERE code IN ('C', 'A', 'E', 'T', 'R', 'CI', 'DI'))
SELECT schema_name, table_name, code,
       date_trunc('minute', make_timestamp(execute_time * 1000)) AS minute,
       COUNT(*) AS records, SUM(size) AS bytes
FROM rec GROUP BY ALL
"""

TRANSACTION_SUMMARY_SQL = _DISTINCT_ENTRIES.split("c AS (")[0].rstrip().rstrip(",") + """,
m AS (
  SELECT *, entry_type = 'ROWDATA' AS change,
         SUM(CASE entry_type WHEN 'ROWDATA' THEN 0 ELSE 1 END) OVER (ORDER BY log_file, log_offset) AS marks,
         SUM(CASE entry_type WHEN 'TRANSACTIONBEGIN' THEN 1 ELSE 0 END) OVER (ORDER BY log_file, log_offset) AS tx
  FROM e WHERE entry_type <> 'ROWDATA' OR event_type IN ('INSERT', 'UPDATE', 'DELETE')),
b AS (SELECT tx, marks AS first_mark, log_file, log_offset, thread_id, execute_time AS began
      FROM m WHERE entry_type = 'TRANSACTIONBEGIN'),
t AS (
  SELECT b.*, m.change, m.entry_type, m.transaction_id, m.execute_time, m.event_length, len(m.rows) AS n_rows,
         m.schema_name, m.table_name
  FROM m JOIN b ON m.tx = b.tx
   AND (m.marks = b.first_mark OR (m.marks = b.first_mark + 1 AND m.entry_type = 'TRANSACTIONEND')))
SELECT log_file, log_offset, thread_id, MAX(transaction_id) AS transaction_id,
       BOOL_OR(entry_type = 'TRANSACTIONEND') AS closed, COUNT(*) FILTER (change) AS entries,
       CAST(COALESCE(SUM(n_rows) FILTER (change), 0) AS BIGINT) AS changed_rows,
       CAST(COALESCE(SUM(event_length) FILTER (change), 0) AS BIGINT) AS total_bytes,
       COUNT(DISTINCT {'s': schema_name, 't': table_name}) FILTER (change) AS tables,
       MAX(execute_time) - MAX(began) AS duration_ms
FROM t GROUP BY log_file, log_offset, thread_id
"""
