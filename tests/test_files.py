"""Export dialect, bulk load with file rejection and round trips."""

import datetime
from tablesync.sources import delimited
from tests.compare import assert_same_rows


def test_export_line_quotes_by_type(spark):
    row = [(1, 'a"b', None, "", 1.5, " p ", datetime.datetime(2020, 1, 30, 2, 5, 16), datetime.datetime(2020, 1, 30, 2, 5, 16, 500))]
    df = spark.createDataFrame(row, "k int, s string, n string, e string, x double, p string, t timestamp_ntz, u timestamp_ntz")
    line = delimited.encode_export_rows(df).collect()[0].line
    assert line == '1,"a""b","","",1.5," p ","2020-01-30 02:05:16","2020-01-30 02:05:16.000500"'


def test_bulk_load_rejects_whole_files(spark):
    # Made-up extract files: header line, then data lines.
    records = [
        ("good.csv", 1, "k,v"), ("good.csv", 2, "1,a"), ("good.csv", 3, '2,"b,c"'),
        ("bad.csv", 1, "k,v"), ("bad.csv", 2, "3,c"), ("bad.csv", 3, "xx,d"),
        ("wide.csv", 1, "k,v"), ("wide.csv", 2, "5,e,extra"),
        ("short.csv", 1, "k,v"), ("short.csv", 2, "6"),
    ]
    df = spark.createDataFrame(records, "file_name string, record_no bigint, record string")
    from pyspark.sql.types import StructType

    loaded, rejected = delimited.bulk_load(df, StructType.fromDDL("k int, v string"))
    assert_same_rows(loaded.collect(), [(1, "a"), (2, "b,c")])
    assert_same_rows(rejected.collect(), [("bad.csv", 1), ("wide.csv", 1), ("short.csv", 1)])
