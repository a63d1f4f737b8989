"""Repairs after a sync: withdrawn change sets, tables finished without bad records, refreshed copies."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from tablesync.plans import repairs, sync
from tablesync.session import settle
from tests.compare import assert_same_rows


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_refresh_keeps_what_only_rejected_files_send(spark):
    schema = StructType().add("k", StringType()).add("n", IntegerType())
    current = spark.createDataFrame([("a", 1), ("b", 1), ("b", 1), ("c", 1), ("d", 1), ("B", 1), (None, 1)], schema)
    # Made-up extracts: f1 is good; f2 has a number that does not parse, f3 a field too many.
    extracts = {"f1": ["k,n", "a,2", "a,2", "e,3", ",4"], "f2": ["k,n", "b,x", "a,5", "f,6"], "f3": ["k,n", "c,7,8"], "f4": ["k,n"]}
    records = spark.createDataFrame([(f, i, r) for f, rows in extracts.items() for i, r in enumerate(rows, start=1)], "file_name string, record_no long, record string")
    rows, rejected = repairs.refresh_rows(current, records, "k")
    rows = settle(rows)
    assert_same_rows(rows.collect(), [("a", 2), ("a", 2), ("e", 3), (None, 4), ("b", 1), ("b", 1), ("c", 1)])
    assert_same_rows(rejected.collect(), [("f2", 1), ("f3", 1)])
    assert_same_rows(repairs.refresh_rows(rows, records, "k")[0].collect(), rows.collect())
    good = records.where(F.col("file_name").isin("f1", "f4"))
    assert repairs.refresh_rows(current, good, "k")[0].count() == 4
