"""CSV output reads back unchanged, and numbers are told from program literals."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from agrigrid.functions.measures import to_number
from agrigrid.sources.sinks import write_csv, write_delivery
from agrigrid.sources.tables import read_table


def test_one_ordered_csv_file_round_trips(spark):
    rows = [("b", 'say "hi", twice'), ("a", "  padded "), ("c", None), ("d", "x,y")]
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(spark.createDataFrame(rows, "k string, v string").repartition(3), path, ["k"])
    assert len(glob.glob(f"{path}/part-*")) == 1
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert [tuple(r) for r in back.collect()] == sorted(rows)


def test_delivery_keeps_all_text(spark):
    texts = ["", None, " ", "a\nb", "a\r\nb", "a\rb", '"', '""', '\\', 'a\\"b', "x,y", "\tz ", "#c", "ünï 漢字 🌱", "\u00a0", "null", "\n"]
    rows = [(text, str(n), text) for n, text in enumerate(texts)]
    path = tempfile.mkdtemp(prefix="csv-") + "/t.csv"
    write_delivery(spark.createDataFrame(rows, "a string, n string, b string").repartition(3), path)
    assert sorted(map(tuple, read_table(spark, path).collect()), key=lambda row: int(row[1])) == rows


def test_program_literals_are_no_numbers(spark):
    given = ["5", " 1.5 ", "-2e3", "5d", "5f", "1.5F", "0x1p3", "abc", "", None, "inf"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(given)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(to_number(F.col("t"))).collect()]
    assert got == [5.0, 1.5, -2000.0, None, None, None, None, None, None, None, float("inf")]
