"""Loads behind checks, against loading the accepted runs one after another."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rillflow.plans import gate
from rillflow.tables import read_table


def test_checks_of_the_user(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", None)], "run_label string, x int")
    one = lambda value: lambda df: df.groupBy("run_label").agg(value.alias("value"))
    checks = {"some": one(F.max("x") - 1), "none": lambda df: df.where("x > 9").selectExpr("run_label", "0 AS value"),
              "each": lambda df: df.selectExpr("run_label", "0 AS value")}
    failed = lambda chosen: {r.run_label: r.failed_checks for r in gate.failed_checks(rows, chosen).collect()}
    assert failed(checks) == {"a": ["each", "none"], "b": ["none", "some"], "c": ["none", "some"]}
    assert failed({}) == {"a": [], "b": [], "c": []}


def test_a_table_that_breaks_off_leaves_others_alone(spark, sf001, tmp_path):
    catalog, connections = read_table(spark, sf001, "load_tables"), gate.catalog.shop_connections(spark, sf001)
    checks = {"MEMBERS": {"broken": lambda df: df.select("no_such_column")}}
    with pytest.raises(ExceptionGroup, match="2 of 3 tables"):
        gate.load_batch(spark, catalog, connections, checks, str(tmp_path), 1)
    assert spark.read.parquet(f"{tmp_path}/3/target").count() == read_table(spark, sf001, "payments").count()
    assert gate.load_batch(spark, catalog, connections, checks, str(tmp_path), 9).count() == 0
