"""Table writers whose readers never see a half-written result.

A table folder holds one sub-folder per committed write, named
``g<generation>-<time>-<id>``. Spark marks a finished write with
``_SUCCESS``; readers take every finished segment of the newest generation.
Overwrite starts a new generation, append adds a segment to the current
one. A stopped job leaves a segment without ``_SUCCESS``, which readers
ignore, so the table stays either old or new.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SEGMENT = re.compile(r"^g(\d{8})-(\d{13})-([0-9a-f]{12})$")


def file_system(spark: SparkSession, path: str):
    """The file system that a path names, the path as an object of it, and the JVM's classes."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whichever file system the path names."""
    fs, hpath, _ = file_system(spark, path)
    return fs.exists(hpath)


def committed_segments(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(generation, path) of every finished segment under a table folder."""
    fs, hpath, jvm = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        m = SEGMENT.match(name)
        if not m or not status.isDirectory():
            continue
        seg = status.getPath().toString()
        if fs.exists(jvm.org.apache.hadoop.fs.Path(seg + "/_SUCCESS")):
            out.append((int(m.group(1)), seg))
    return sorted(out, key=lambda g: (g[0], g[1]))


def current_segments(spark: SparkSession, path: str) -> list[str]:
    """The folders of a table's visible rows."""
    segments = committed_segments(spark, path)
    return [p for g, p in segments if g == segments[-1][0]]


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new segment of the table at ``path``; returns the segment path.

    ``mode`` is 'overwrite' (a new generation replaces the visible rows) or
    'append' (rows are added after the existing ones).
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    spark = df.sparkSession
    segments = committed_segments(spark, path)
    current = segments[-1][0] if segments else 0
    generation = current + 1 if mode == "overwrite" or not segments else current
    name = f"g{generation:08d}-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"
    target = path.rstrip("/") + "/" + name
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def read_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """The visible rows of a table written by :func:`write_table`."""
    paths = current_segments(spark, path)
    if not paths:
        raise FileNotFoundError(f"no committed table at {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(paths)


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as the table's new contents and return a reader of it.

    Reading back the written files also cuts the lineage, so later steps
    start from the stored table rather than recomputing the plan.
    """
    write_table(df, path, mode)
    return read_table(df.sparkSession, path, schema=df.schema)


def write_csv(df: DataFrame, path: str, sep: str = ",", by: list[str] | None = None) -> None:
    """CSV export with a header into a new folder, optionally one sub-folder per value of ``by``."""
    writer = df.write.mode("errorifexists").option("header", True).option("sep", sep)
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)


VERSION = re.compile(r"^v-(\d{13})-([0-9a-f]{12})$")


def new_version(path: str) -> str:
    """A fresh, never-used version folder under ``path`` (nothing is overwritten or removed)."""
    return f"{path.rstrip('/')}/v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def latest_version(spark: SparkSession, path: str, marker: str) -> str | None:
    """The newest version folder under ``path`` whose ``marker`` file exists (a finished save)."""
    fs, hpath, jvm = file_system(spark, path)
    if not fs.exists(hpath):
        return None
    done = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if VERSION.match(name) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath().toString() + "/" + marker)):
            done.append(status.getPath().toString())
    return sorted(done)[-1] if done else None
