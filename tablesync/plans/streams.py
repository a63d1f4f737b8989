"""Streaming jobs over the landing area's change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import StreamingQueryException

from tablesync.plans.context import Replication
from tablesync.plans.sync import register_copy
from tablesync.session import new_work_dir
from tablesync.sources.warehouse import Warehouse
from tablesync.streaming.change_stream import stream_change_sets

TABLE = "ENROLLMENT"


def _setup(spark: SparkSession, data_dir: str, purpose: str):
    rep = Replication(spark, data_dir)
    work = new_work_dir(spark, purpose)
    warehouse = Warehouse(spark, f"{work}/warehouse")
    register_copy(warehouse, rep, TABLE)
    return rep, warehouse, work


def _landing_area(data_dir: str) -> tuple[str, str]:
    """The change records and the listing of landed files."""
    return f"{data_dir.rstrip('/')}/change_record.parquet", f"{data_dir.rstrip('/')}/landed_file.parquet"


def stream_change_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ENROLLMENT after applying the landing area read as a stream of change sets."""
    rep, warehouse, work = _setup(spark, data_dir, "stream")
    records, listing = _landing_area(data_dir)
    stream_change_sets(spark, records, warehouse, TABLE, rep.layout(TABLE), f"{work}/checkpoint", listing)
    return warehouse.read(TABLE)


class _Stopped(Exception):
    pass


def stream_restart_replay_job(spark: SparkSession, data_dir: str, stop_after_sets: int = 1) -> DataFrame:
    """Stop the ENROLLMENT stream after some sets, restart it from its checkpoint, and return the table."""
    rep, warehouse, work = _setup(spark, data_dir, "stream-restart")
    layout = rep.layout(TABLE)
    checkpoint = f"{work}/checkpoint"
    applied: list[str] = []

    def stop(name: str) -> None:
        applied.append(name)
        if len(applied) == stop_after_sets:
            raise _Stopped(name)

    records, listing = _landing_area(data_dir)
    try:
        stream_change_sets(spark, records, warehouse, TABLE, layout, checkpoint, listing, stop)
    except (StreamingQueryException, _Stopped):
        pass
    stream_change_sets(spark, records, warehouse, TABLE, layout, checkpoint, listing)
    return warehouse.read(TABLE)
