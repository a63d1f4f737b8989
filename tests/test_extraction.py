"""Change sets made from a comparison bring a warehouse copy up to date."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablesync.operators import merge
from tablesync.operators.reconcile import outdated_keys
from tablesync.plans import extraction
from tablesync.plans.context import Replication
from tablesync.session import settle
from tablesync.sources.change_files import encode_record
from tests import brute_force
from tests.compare import assert_same_rows

KEYS, NON_KEYS = brute_force.KEYS, brute_force.NON_KEYS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_set_gives_the_source_rows(spark, folder):
    rep = Replication(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    source, target = rep.source("ENROLLMENT"), rep.warehouse_copy("ENROLLMENT")
    change_set = settle(extraction.extract_change_set_job(spark, rep.data_dir))
    updates, deletes = (change_set.where(F.col("kind") == kind).drop("kind") for kind in ("update", "delete"))
    after = merge.apply_changes(target, updates, deletes.select(*KEYS), KEYS, NON_KEYS, null_safe=True)
    keyed = after.where(merge.key_not_null(KEYS)).distinct()
    assert_same_rows(keyed.collect(), source.select(*target.columns).distinct().collect())

    # No more than needed: rows that the copy holds exactly are not sent.
    held = {}
    for r in target.select(*KEYS, *NON_KEYS).collect():
        held.setdefault(tuple(r)[:4], set()).add(tuple(r))
    rows = [tuple(r) for r in source.select(*KEYS, *NON_KEYS).collect()]
    assert_same_rows(updates.select(*KEYS, *NON_KEYS).collect(), [r for r in rows if held.get(r[:4]) != {r}])
    assert_same_rows(deletes.select(*KEYS).collect(), {k for k in held if None not in k} - {r[:4] for r in rows})
    assert deletes.where(F.coalesce(*[F.col(c).cast("string") for c in NON_KEYS]).isNotNull()).count() == 0


def test_outdated_keys(spark):
    source = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d"), (6, "")], "k int, v string")
    target = spark.createDataFrame([(1, "a"), (1, "a"), (2, ""), (3, "c"), (3, "x"), (5, "e"), (6, None), (None, "n")], "k int, v string")
    assert_same_rows(outdated_keys(source, target, ["k"]).collect(), [(2, True), (3, True), (4, True), (5, False), (6, True)])


def test_values_survive_the_files(spark):
    # Made-up values that the dialect must quote or tell apart.
    values = ["", None, "\\N", '"', 'a"b', '"a"', "\t", "a\nb", "\n", "中文\n中", "é\t中", " x ", "a\r", '"\n"\t"']
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v string")
    area = tempfile.mkdtemp(prefix="area-")
    extraction.write_change_file(rows.select(encode_record(["k", "v"], rows.schema).alias("raw")), area, "d1", "T_Update.csv")
    back = settle(extraction.parse_change_records(extraction.read_change_files(spark, area)))
    assert {int(r.fields[0]): r.fields[1] for r in back.collect()} == dict(enumerate(values))


@pytest.mark.parametrize("value", ["ñ", "\U0001F600", "\x0e", "\x1b"])
def test_a_character_that_the_charset_lacks_fails_the_job(spark, value):
    rows = spark.createDataFrame([("fine",), (value,)], "v string")
    with pytest.raises(Exception, match="(?i)charset|MALFORMED_CHARACTER"):
        rows.select(encode_record(["v"], rows.schema)).collect()
