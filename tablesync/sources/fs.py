"""Small file operations through Hadoop's FileSystem API.

Used only for job metadata (table version logs, progress marks); table data is
always written by Spark.  Going through Hadoop keeps the same code working on
local disk, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _path(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    fs, jpath = _path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def list_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Bytes of each entry directly below ``path``, by name and in order of names (empty if it is missing)."""
    fs, jpath = _path(spark, path)
    if not fs.exists(jpath):
        return {}
    return dict(sorted((status.getPath().getName(), int(status.getLen())) for status in fs.listStatus(jpath)))


def create_empty(spark: SparkSession, path: str) -> bool:
    """Create ``path`` as an empty file; False if it already exists."""
    fs, jpath = _path(spark, path)
    return bool(fs.createNewFile(jpath))


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text``; False if it already exists.

    The text goes to a hidden sibling of its own first and is renamed into
    place, which fails if the file is there, so a reader sees either no file or
    the whole file, and of several writers one wins.
    """
    fs, jpath = _path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f"_tmp-{uuid.uuid4().hex}-{jpath.getName()}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    no_overwriting = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(fs.makeQualified(tmp), fs.makeQualified(jpath), no_overwriting)
    except Py4JJavaError as error:
        fs.delete(tmp, False)
        if fs.exists(jpath):
            return False
        raise error
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def modified(spark: SparkSession, path: str) -> int:
    """Modification time (ms) of a file, or of the newest entry below a folder."""
    fs, jpath = _path(spark, path)
    status = fs.getFileStatus(jpath)
    if not status.isDirectory():
        return int(status.getModificationTime())
    return max([int(s.getModificationTime()) for s in fs.listStatus(jpath)] or [int(status.getModificationTime())])
