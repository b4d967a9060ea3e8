"""Sources and sinks on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rillflow.functions import convert as CV
from rillflow.sources import files as sources
from rillflow.sources import jdbc


def test_parquet_scan_names_a_view(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(5).write.parquet(f"{work}/t")
    sources.parquet_scan(spark, f"{work}/t", view="five_rows")
    assert spark.sql("SELECT COUNT(*) AS n FROM five_rows").first().n == 5


def test_generated_scan(spark):
    df = sources.generated_scan(spark, 10, 3, {"id": "id", "label": "concat('row-', id)"})
    assert df.count() == 30 and df.rdd.getNumPartitions() == 3
    assert df.where("id = 7").first().label == "row-7"


def test_json_columns_round_trip(spark):
    df = spark.createDataFrame([('{"a": 1, "b": "x", "extra": true}',)], "j string")
    row = df.select(CV.json_columns(F.col("j"), "a bigint, b string, c string").alias("s")).first()
    assert (row.s.a, row.s.b, row.s.c) == (1, "x", None)
    text = df.select(CV.to_json_text(CV.json_columns(F.col("j"), "a bigint, c string"))
                     .alias("t")).first().t
    assert text == '{"a":1,"c":null}'


def test_jdbc_options_need_a_whole_split():
    conn = jdbc.Connection("jdbc:example://db/shop", user="reader")
    opts = jdbc.scan_options(conn, "payments", "payment_id", (1, 100), 4, 100)
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"],
            opts["numPartitions"], opts["fetchsize"]) == ("payment_id", "1", "100", "4", "100")
    with pytest.raises(ValueError):
        jdbc.scan_options(conn, "payments", "payment_id", None, 4)
    assert "partitionColumn" not in jdbc.scan_options(conn, "payments")
    assert jdbc.query_text("payments", ["payment_id", "amount"], "status = 'refunded'") == (
        "SELECT payment_id, amount FROM payments WHERE status = 'refunded'")
    assert jdbc.query_text("payments") == "SELECT * FROM payments WHERE 1=1"


def test_preview_schema(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "id bigint, at timestamp")
    assert jdbc.preview_schema(df) == [(1, "id", "bigint"), (2, "at", "timestamp")]
