"""Shared plumbing for the runnable jobs: input access and output locations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.session import work_dir
from ledgerpanel.sources.sinks import file_system
from ledgerpanel.sources.tables import Tables, table_path


def tables(spark: SparkSession, data_dir: str) -> Tables:
    """The landed input tables under ``data_dir``."""
    return Tables(spark, data_dir)


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job over ``data_dir`` stores its table ``name``.

    Outputs of different input folders never collide: the folder is keyed by
    a short digest of the input path.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return work_dir(spark, f"{digest}/{name}")


def input_version(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A short digest of the files of some landed tables: their names, sizes and times of change."""
    digest = hashlib.sha1()
    for name in names:
        fs, path, _ = file_system(spark, table_path(data_dir, name))
        statuses = fs.listStatus(path) if fs.exists(path) else []
        for line in sorted(f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in statuses):
            digest.update(f"{name} {line}\n".encode())
    return digest.hexdigest()[:12]


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """``df``, kept in memory or on disk while the block uses it.

    Results that are computed later read the source of ``df`` anew, so
    return only what is small to compute, such as the scores of test rows.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()
