"""JDBC sources and sinks.

Reads split into parallel ranges only when a split column is given together
with its bounds; the bounds are taken from the table's own ``min`` / ``max``
when not supplied.  Column lists and conditions are sent to the database, so
only the result crosses the network.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    """Where and how to reach a database."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def split_bounds(spark: SparkSession, conn: Connection, table: str, column: str) -> tuple:
    """``(min, max)`` of a split column, computed inside the database."""
    q = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = (spark.read.format("jdbc").options(**conn.options()).option("query", q)
           .load().first())
    return row[0], row[1]


def scan_options(conn: Connection, table: str, split_column: str | None = None,
                 bounds: tuple | None = None, partitions: int = 1,
                 fetch_size: int = 1000) -> dict[str, str]:
    """Reader options; a split needs all of column, bounds and partition count."""
    opts = {**conn.options(), "dbtable": table, "fetchsize": str(fetch_size)}
    if split_column is not None:
        if bounds is None:
            raise ValueError("a split column needs lower and upper bounds")
        opts.update({"partitionColumn": split_column, "lowerBound": str(bounds[0]),
                     "upperBound": str(bounds[1]), "numPartitions": str(partitions)})
    return opts


def jdbc_scan(spark: SparkSession, conn: Connection, table: str,
              split_column: str | None = None, partitions: int = 1,
              fetch_size: int = 1000, bounds: tuple | None = None) -> DataFrame:
    """Read a whole table, in ``partitions`` ranges of ``split_column`` if given."""
    if split_column is not None and bounds is None:
        bounds = split_bounds(spark, conn, table, split_column)
    opts = scan_options(conn, table, split_column, bounds, partitions, fetch_size)
    return spark.read.format("jdbc").options(**opts).load()


def query_text(table: str, columns: list[str] | None = None, where: str | None = None) -> str:
    """``SELECT cols FROM table WHERE cond``, the statement run in the database."""
    cols = ", ".join(columns) if columns else "*"
    return f"SELECT {cols} FROM {table} WHERE {where or '1=1'}"


def jdbc_query_scan(spark: SparkSession, conn: Connection, table: str,
                    columns: list[str] | None = None, where: str | None = None,
                    fetch_size: int = 1000) -> DataFrame:
    """Run a column list and condition inside the database and read the result."""
    return (spark.read.format("jdbc").options(**conn.options())
            .option("query", query_text(table, columns, where))
            .option("fetchsize", str(fetch_size)).load())


def preview_schema(df: DataFrame) -> list[tuple[int, str, str]]:
    """``(ordinal, name, type)`` of a query, learned from at most one row."""
    probe = df.limit(1)
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(probe.schema.fields)]


def jdbc_sink(df: DataFrame, conn: Connection, table: str, mode: str = "append",
              columns: list[str] | None = None, pre_sql: list[str] | None = None,
              batch_size: int = 1000) -> None:
    """Insert rows in batches after running setup statements once.

    Setup statements run on the Spark driver through the database's JDBC
    driver before any executor writes, so they run exactly once per load.
    """
    if pre_sql:
        run_statements(df.sparkSession, conn, pre_sql)
    out = df.select(*columns) if columns else df
    (out.write.format("jdbc").options(**conn.options()).option("dbtable", table)
     .option("batchsize", str(batch_size)).mode(mode).save())


def run_statements(spark: SparkSession, conn: Connection, statements: list[str]) -> None:
    """Execute statements once, in order, in one connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in conn.options().items():
        if k not in ("url", "driver"):
            props.setProperty(k, v)
    if conn.driver:
        jvm.java.lang.Class.forName(conn.driver)
    connection = jvm.java.sql.DriverManager.getConnection(conn.url, props)
    try:
        stmt = connection.createStatement()
        for sql in statements:
            stmt.execute(sql)
        stmt.close()
    finally:
        connection.close()
