"""The load finds and creates catalog tables by name, and reports over them equal reports over the same rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

from stratum.plans import reports
from stratum.sources.tables import append_to_table


def test_new_columns_join_a_named_table(spark, scratch):
    spark.sql(f"CREATE DATABASE evolving LOCATION '{scratch}/evolving'")
    name, day = "evolving.quotes", dt.date(2025, 1, 1)
    append_to_table(spark.createDataFrame([("a", 1, day)], "id string, cap int, day date"), name, ["day"])
    append_to_table(spark.createDataFrame([(day, 2.5, "b")], "day date, `new fee` double, ID string"), name, ["day"])
    append_to_table(spark.createDataFrame([(3, "c", day)], "cap int, id string, day date"), name, ["day"])
    rows = spark.table(name).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("a", 1, None, day), ("b", None, 2.5, day), ("c", 3, None, day)]
    assert spark.table(name).columns == ["id", "cap", "new fee", "day"]
