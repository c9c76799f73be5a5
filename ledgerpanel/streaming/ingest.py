"""Filing dumps taken in as they land, in any order, into one complete store of statement facts.

Each of the four kinds of table (filings, values, statement lines, tag
dictionary) is a stream of its own. A batch first lands its rows: values and
lines go to the filing quarter of their filing or, while that filing is
unknown, to a waiting partition chosen by the filing number. A filing that
arrives later fetches its rows from there. The quarters that a batch touches
are marked stale in the same step, and the facts of stale quarters are built
anew from the landed rows of those quarters alone.

Every step ends with one commit, which also records the batch. So a batch
that is repeated after a stop changes nothing, and stale quarters that a stop
left behind are built at the next start, even without a new file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerpanel.operators import filings as ops
from ledgerpanel.schemas import INPUT_SCHEMAS
from ledgerpanel.sources.fact_store import FACT_KEYS, FACT_SCHEMA, fact_partitions
from ledgerpanel.sources.files import DUMP_KINDS, dump_lines, parse_dump_lines
from ledgerpanel.sources.versioned import LOCK, Change, VersionedStore

#: Waiting rows are dealt to this many partitions, so that a few filings fetch their rows without reading all.
WAITING = 32
LANDED = {"filing_sub": "filings", "filing_num": "numbers", "filing_pre": "lines"}
SCHEMAS = {
    "facts": FACT_SCHEMA,
    "filings": "adsh string, cik bigint, form string, period int, fy int, fp string, filed int, place string",
    "numbers": "adsh string, tag string, version string, coreg string, ddate int, qtrs int, uom string, value double, place string",
    "lines": "adsh string, report int, line int, stmt string, inpth int, tag string, version string, negating int, place string",
    "tags": "tag string, version string, custom int",
    "untagged": "tag string, version string, place string",
    "damaged": "file string, line string, reason string, kind string",
}
KEYS = {"facts": FACT_KEYS, "tags": ["custom"], "damaged": ["kind"]} | {t: ["place"] for t in ("filings", "numbers", "lines", "untagged")}
STALE = "stale "


def open_store(spark: SparkSession, path: str) -> VersionedStore:
    return VersionedStore(spark, path, SCHEMAS, KEYS)


def _waiting_place(adsh: str) -> F.Column:
    return F.concat(F.lit("waiting-"), F.pmod(F.xxhash64(adsh), F.lit(WAITING)).cast("string"))


def _quarter_of(partition: str) -> str | None:
    """The filing quarter of a partition by place, None for waiting rows."""
    place = partition.partition("=")[2]
    return None if place.startswith("waiting-") else place


def _merge(change: Change, table: str, written: dict[str, list[str]]) -> None:
    """Add written partitions to a change and mark their quarters stale."""
    found = change.added.setdefault(table, {})
    for name, folders in written.items():
        found[name] = found.get(name, []) + folders
        quarter = _quarter_of(name)
        if quarter:
            change.notes[STALE + quarter] = 1


def _land_filings(store: VersionedStore, rows: DataFrame, change: Change) -> None:
    """File new filings by quarter and fetch the values and lines that waited for them."""
    placed = rows.withColumn("place", F.coalesce(ops.filing_quarter("filed"), F.lit("undated")))
    written = store.write("filings", placed.select(*store.columns("filings")))
    _merge(change, "filings", written)
    new = store.read_folders("filings", written).groupBy("adsh").agg(F.min("place").alias("to"))
    waiting = [f"place={p}" for p, in new.select(_waiting_place("adsh")).distinct().collect()]  # at most WAITING
    for table in ("numbers", "lines"):
        emptied = [p for p in waiting if p in store.partitions(table)]
        if emptied:
            moved = store.read(table, emptied).join(new, "adsh", "left").withColumn("place", F.coalesce("to", "place")).drop("to")
            again = store.write(table, moved)
            change.replaced[table] = {p: again.pop(p, []) for p in emptied}
            _merge(change, table, again)


def _land_details(store: VersionedStore, table: str, rows: DataFrame, change: Change) -> None:
    """File values or lines under the quarter of their filing, or let them wait for it."""
    known = store.read("filings").groupBy("adsh").agg(F.min("place").alias("place"))
    placed = rows.join(known, "adsh", "left").withColumn("place", F.coalesce("place", _waiting_place("adsh")))
    _merge(change, table, store.write(table, placed.select(*store.columns(table))))


def _land_tags(store: VersionedStore, rows: DataFrame, change: Change) -> None:
    """Add official tags; quarters with values under a tag that was missing become stale."""
    new = rows.where(F.col("custom") == 0).select("tag", "version", "custom").distinct()
    written = store.write("tags", new)
    change.added["tags"] = written
    late = store.read("untagged").join(store.read_folders("tags", written), ["tag", "version"], "left_semi")
    for quarter, in late.select("place").distinct().collect():  # the calendar bounds this list
        change.notes[STALE + quarter] = 1


def land(store: VersionedStore, kind: str, rows: DataFrame, batch_id: int, damaged: DataFrame | None = None) -> None:
    """Take in one batch of a kind; a batch that was taken in before changes nothing."""
    with LOCK:
        if store.notes().get(kind, -1) >= batch_id:
            return
        change = Change(notes={kind: batch_id})
        if damaged is not None:
            change.added["damaged"] = store.write("damaged", damaged.withColumn("kind", F.lit(kind)))
        if kind == "filing_sub":
            _land_filings(store, rows, change)
        elif kind == "filing_tag":
            _land_tags(store, rows, change)
        else:
            wanted = ops.usable_numbers(rows) if kind == "filing_num" else rows
            _land_details(store, LANDED[kind], wanted, change)
        store.commit(change)


def settle(store: VersionedStore) -> list[str]:
    """Build the facts of all stale quarters anew; returns these quarters."""
    with LOCK:
        stale = sorted(n[len(STALE):] for n, on in store.notes().items() if n.startswith(STALE) and on)
        if not stale:
            return []
        places = [f"place={q}" for q in stale]
        sub, num, pre, tag = store.read("filings", places), store.read("numbers", places), store.read("lines", places), store.read("tags")
        facts = ops.statement_facts(sub, pre, tag, num).withColumn("filed_quarter", ops.filing_quarter("filed"))
        missing = num.select("tag", "version", "place").distinct().join(tag, ["tag", "version"], "left_anti")
        old = fact_partitions(store, stale)
        store.commit(Change(
            replaced={"facts": dict.fromkeys(old, []) | store.write("facts", facts.select(*store.columns("facts"))),
                      "untagged": dict.fromkeys(places, []) | store.write("untagged", missing)},
            notes={STALE + q: 0 for q in stale}))
        return stale


def start_ingest(spark: SparkSession, sources: dict[str, str], path: str, checkpoint: str, dumps: bool = False,
                 interval: str | None = None, files_per_batch: int = 1000) -> list[StreamingQuery]:
    """Start one stream for each kind of table in ``sources``, which gives the files of each as a path pattern.

    The files are Parquet tables or, with ``dumps``, tab-separated text with
    a header line. Without an ``interval`` the streams take in all files
    present and end; then call :func:`settle`, or use :func:`ingest`.
    Otherwise they look for new files at that interval and keep the facts
    current. ``files_per_batch`` bounds the header lines that are broadcast.
    """
    settle(open_store(spark, path))

    def sink(kind: str):
        def each_batch(batch: DataFrame, batch_id: int) -> None:
            store = open_store(batch.sparkSession, path)
            rows, damaged = parse_dump_lines(batch, kind) if dumps else (batch, None)
            land(store, kind, rows, batch_id, damaged)
            if interval:
                settle(store)

        return each_batch

    queries = []
    for kind, files in sources.items():
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        stream = dump_lines(reader, files) if dumps else reader.schema(INPUT_SCHEMAS[kind]).parquet(files)
        writer = stream.writeStream.foreachBatch(sink(kind)).option("checkpointLocation", f"{checkpoint}/{kind}")
        queries.append((writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start())
    return queries


def ingest(spark: SparkSession, sources: dict[str, str], path: str, checkpoint: str, dumps: bool = False) -> VersionedStore:
    """Take in every file that has landed since the last call and return the store with complete facts."""
    for query in start_ingest(spark, sources, path, checkpoint, dumps):
        query.awaitTermination()
    store = open_store(spark, path)
    settle(store)
    return store


def dump_sources(folder: str) -> dict[str, str]:
    """The four kinds of text files in the quarterly folders under ``folder``."""
    return {table: f"{folder.rstrip('/')}/*/{kind}.txt" for kind, table in DUMP_KINDS.items()}
