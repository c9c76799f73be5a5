"""Partitioned tables with a manifest: a write changes only its own partitions, and all of them at once.

A store is a folder with data and manifests. The newest manifest names, for
each table and partition, the folders that hold its current rows. A change
first writes new data folders and then one small manifest; readers see the
state before it or after it. A stopped write leaves data that no manifest
names. Several tables of a store can change in the same step, and a manifest
also keeps notes, such as the last batch that each stream has finished.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerpanel.sources.sinks import file_system

MANIFEST = re.compile(r"^m(\d{10})\.json$")
#: Changes of one process take turns; other processes that write the same store fail instead of losing a change.
LOCK = threading.RLock()


@dataclass
class Change:
    """Partitions to replace, to add to and to drop, per table, and new notes; nothing is visible before the commit."""

    replaced: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    added: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)


class VersionedStore:
    """The tables under ``path``; ``schemas`` gives each table's columns and ``keys`` its partition columns."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str], keys: dict[str, list[str]]):
        self.spark, self.path, self.schemas, self.keys = spark, path.rstrip("/"), schemas, keys

    def _manifest(self) -> tuple[int, dict]:
        fs, folder, jvm = file_system(self.spark, f"{self.path}/manifests")
        found = {}
        if fs.exists(folder):
            for status in fs.listStatus(folder):
                match = MANIFEST.match(status.getPath().getName())
                if match:
                    found[int(match[1])] = status.getPath()
        if not found:
            return 0, {"tables": {}, "notes": {}}
        newest = max(found)
        stream = fs.open(found[newest])
        try:
            return newest, json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def partitions(self, table: str) -> dict[str, list[str]]:
        """The current partitions of a table, each with the folders of its rows."""
        return self._manifest()[1]["tables"].get(table, {})

    def notes(self) -> dict[str, int]:
        return self._manifest()[1]["notes"]

    def columns(self, table: str) -> list[str]:
        return StructType.fromDDL(self.schemas[table]).names

    def write(self, table: str, rows: DataFrame) -> dict[str, list[str]]:
        """Write rows into new folders, one for each partition that occurs; returns these by partition.

        A rebalance splits large partitions over several tasks.
        """
        keys = self.keys[table]
        target = f"{self.path}/{table}/run={uuid.uuid4().hex[:12]}"
        rows.hint("rebalance", *keys).write.partitionBy(*keys).parquet(target)
        fs, root, _ = file_system(self.spark, target)
        level = [root]
        for _ in keys:
            level = [s.getPath() for folder in level for s in fs.listStatus(folder) if s.isDirectory()]
        # Folder names stay as Spark wrote them, so a partition has the same name in every run.
        return {"/".join(p.toString().split("/")[-len(keys):]): ["/".join(p.toString().split("/")[-len(keys) - 2:])] for p in level}

    def commit(self, change: Change) -> None:
        """Make a change visible, or raise if another process committed one in between."""
        with LOCK:
            version, state = self._manifest()
            for table, parts in change.replaced.items():
                current = state["tables"].setdefault(table, {})
                for name, folders in parts.items():
                    current.pop(name, None)
                    if folders:
                        current[name] = folders
            for table, parts in change.added.items():
                current = state["tables"].setdefault(table, {})
                for name, folders in parts.items():
                    current[name] = current.get(name, []) + folders
            state["notes"].update(change.notes)
            fs, target, jvm = file_system(self.spark, f"{self.path}/manifests/m{version + 1:010d}.json")
            draft = jvm.org.apache.hadoop.fs.Path(f"{self.path}/manifests/draft-{uuid.uuid4().hex}")
            out = fs.create(draft, False)
            try:
                out.write(bytearray(json.dumps(state, sort_keys=True).encode()))
            finally:
                out.close()
            if fs.exists(target) or not fs.rename(draft, target):
                raise RuntimeError(f"another process changed {self.path} at the same time; run the job again")

    def replace(self, table: str, rows: DataFrame, among: list[str] | None = None) -> None:
        """Replace the partitions ``among`` (all if None) by ``rows`` in one step; those without new rows go."""
        with LOCK:
            gone = self.partitions(table) if among is None else among
            self.commit(Change(replaced={table: {name: [] for name in gone} | self.write(table, rows)}))

    def read_folders(self, table: str, found: dict[str, list[str]]) -> DataFrame:
        """The rows of written partitions, whether they are committed or not."""
        folders = [f"{self.path}/{f}" for parts in found.values() for f in parts]
        if not folders:
            return self.spark.createDataFrame([], self.schemas[table])
        rows = self.spark.read.schema(self.schemas[table]).option("basePath", f"{self.path}/{table}").parquet(*folders)
        return rows.select(*self.columns(table))

    def read(self, table: str, partitions: list[str] | None = None) -> DataFrame:
        """The current rows of a table, or of some partitions; files of other partitions are not even listed."""
        current = self.partitions(table)
        return self.read_folders(table, {n: f for n, f in current.items() if partitions is None or n in partitions})
