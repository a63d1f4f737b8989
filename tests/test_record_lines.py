"""Records of change files on disk, whatever blocks the files are read in."""

import os
import tempfile

import pytest

from tablesync.sources.change_files import parse_change_records, read_change_files

# Made-up records: a lone quote, quoted line ends and tabs, doubled quotes, an empty line, Han bytes that look like quotes.
RECORDS = [
    b'1\t5" pipe', b'2\t"two\nlines"', b"", b'3\t"a ""b""\n\n\tc"\td', b'4\t"x"y', b'5\t\x1b$)A\x0e"!0"\x0f\t"q\n"', b'6\t""', b'"7\n\n\n7"\t"8"',
]


@pytest.mark.parametrize("block_bytes", ["7", "30", "134217728"])
def test_records_end_outside_quotes(spark, block_bytes):
    area = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{area}/set1")
    for name in ("T_Update.csv", "T_Delete.csv", "T_Update.csv.bak"):
        with open(f"{area}/set1/{name}", "wb") as file:
            file.write(b"".join(r + b"\n" for r in (RECORDS if "Update" in name else RECORDS[::-1])))
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        rows = read_change_files(spark, area).orderBy("file_name", "record_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", saved)
    expected = [("set1", "T_Delete.csv", i + 1, r) for i, r in enumerate(RECORDS[::-1])] + [("set1", "T_Update.csv", i + 1, r) for i, r in enumerate(RECORDS)]
    assert [(r.landing_dir, r.file_name, r.record_no, bytes(r.raw)) for r in rows] == expected


def test_a_lone_quote_is_text(spark):
    records = spark.createDataFrame([("set1", "T_Update.csv", 1, bytearray(RECORDS[0]))], "landing_dir string, file_name string, record_no long, raw binary")
    assert parse_change_records(records).first().fields == ["1", '5" pipe']
