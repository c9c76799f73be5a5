"""Readers for raw landed files: headed CSV, tab-separated filing dumps, per-ticker price files, macro JSON.

Every reader binds a declared schema; file-level facts (the quarterly
folder of a dump, the ticker of a price file, the series of a macro payload)
come from Spark's ``_metadata`` column, so one scan reads any number of files.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from ledgerpanel.schemas import INPUT_SCHEMAS, cap_sheet_schema
from ledgerpanel.sources.tables import cap_quarter_columns

DUMP_KINDS = {"sub": "filing_sub", "num": "filing_num", "pre": "filing_pre", "tag": "filing_tag"}
MACRO_PAYLOAD_SCHEMA = "observations array<struct<date: string, value: string, realtime_start: string, realtime_end: string>>"


def parse_table(spark: SparkSession, path: str, schema: StructType, sep: str = ",", drop_index: bool = False) -> tuple[DataFrame, DataFrame]:
    """Rows of headed CSV files by a declared schema, and the damaged rows as ``file, line, reason``.

    ``drop_index`` drops a saved leading row-index column. Empty fields and
    the text NaN are null, so missing values are never NaN. A row is damaged
    if its number of fields is wrong or a value does not have its column's
    type; it affects no other row. All files have the same columns in the
    same order.
    """
    names = [f"c{i}" for i in range(len(schema))]
    spec = [*(["row_index"] if drop_index else []), *names, "damaged"]
    # Without column pruning the fields are counted whichever columns a query uses.
    lines = spark.read.schema(StructType([StructField(n, StringType()) for n in spec])).options(
        header=True, sep=sep, columnNameOfCorruptRecord="damaged", columnPruning=False).csv(path)
    typed, faults = [], [F.when(F.col("damaged").isNotNull(), F.lit("wrong number of fields"))]
    for name, column in zip(names, schema):
        value = raw = F.nullif(F.col(name), F.lit("NaN"))
        if column.dataType != StringType():
            # Whole numbers may be written with a decimal point, as in columns that once held NaN.
            value = (F.regexp_replace(raw, r"\.0+$", "") if isinstance(column.dataType, IntegralType) else raw).try_cast(column.dataType)
            faults.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"{column.name} is not of type {column.dataType.simpleString()}")))
        typed.append(value.alias(column.name))
    checked = lines.select("*", F.col("_metadata.file_path").alias("file"), F.coalesce(*faults).alias("reason"))
    line = F.coalesce("damaged", F.array_join(F.array(*names), sep, ""))
    return (checked.where(F.col("reason").isNull()).select(*typed),
            checked.where(F.col("reason").isNotNull()).select("file", line.alias("line"), "reason"))


def read_table(spark: SparkSession, path: str, schema: StructType, sep: str = ",", drop_index: bool = False) -> DataFrame:
    """The undamaged rows of headed CSV files, see :func:`parse_table`."""
    return parse_table(spark, path, schema, sep, drop_index)[0]


def parse_cap_sheet(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The wide market-cap sheet from headed CSV files, and its damaged rows; the header names the quarter ends."""
    header = spark.read.option("header", True).csv(path).columns
    columns = {f.name: f for f in cap_sheet_schema(cap_quarter_columns(header))}
    rows, damaged = parse_table(spark, path, StructType([columns.get(n, StructField(n, StringType())) for n in header]))
    return rows.select(*columns), damaged


#: Columns without which a row of a dump cannot be used.
DUMP_REQUIRED = {"filing_sub": ["adsh", "filed"], "filing_num": ["adsh", "tag", "version", "ddate", "qtrs", "uom"],
                 "filing_pre": ["adsh", "tag", "version", "stmt"], "filing_tag": ["tag", "version", "custom"]}


def dump_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """``file, value``: the lines of text files, read as a table or as a stream."""
    return reader.option("lineSep", "\n").text(path).select(F.col("_metadata.file_path").alias("file"), "value")


def _unescaped(field: Column) -> Column:
    """A text field as it was before writing: ``\\t``, ``\\n``, ``\\r``, ``\\\\`` stand for one character, ``\\e`` for an empty text."""
    def plain(part: Column) -> Column:
        for mark, char in (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r"), ("\\e", "")):
            part = F.replace(part, F.lit(mark), F.lit(char))
        return part

    parts = F.transform(F.split(field, r"\\\\", -1), plain)
    return F.when(F.contains(field, F.lit("\\")), F.array_join(parts, "\\")).otherwise(field)


def parse_dump_lines(lines: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Rows of tab-separated dump lines, and the damaged lines as ``file, line, reason``.

    Columns are found by the names in each file's own header line; the header
    lines, one for each file, are broadcast. An empty field is null. A line
    is damaged if its number of fields differs from the header's, a number
    cannot be read or a required value is missing; in a file without a usable
    header, all lines are. No damaged line affects another one.
    """
    schema = INPUT_SCHEMAS[table]
    required = DUMP_REQUIRED[table]
    # Cheap searches come first: few lines need the pattern, and few can be a header.
    plain = F.when(F.contains("value", F.lit("\r")), F.regexp_replace("value", "\r$", "")).otherwise(F.col("value"))
    lines = lines.withColumn("value", plain).where("value <> ''").withColumn("fields", F.split("value", "\t", -1))
    is_header = reduce(and_, [F.contains("value", F.lit(name)) for name in required]) & F.forall(
        F.array(*map(F.lit, required)), lambda name: F.array_contains("fields", name))
    # Each file's header is searched for the columns once, not again for every line.
    places = F.array(*[(F.array_position("names", F.lit(c.name)) - 1).cast("int") for c in schema])
    headers = lines.where(is_header).groupBy("file").agg(F.min("fields").alias("names")).select(
        "file", F.size("names").alias("width"), places.alias("places"))

    def field(i: int) -> Column:
        text = F.get("fields", F.get("places", F.lit(i)))
        return F.when(text != "", text)

    rows = lines.where(~is_header).join(F.broadcast(headers), "file", "left").select(
        "file", "value", "width", F.size("fields").alias("found"), *[field(i).alias(f"raw_{c.name}") for i, c in enumerate(schema)])

    typed, faults = [], [F.when(F.col("width").isNull(), F.lit("no header line")),
                         F.when(F.col("found") != F.col("width"), F.lit("wrong number of fields"))]
    for column in schema:
        raw = F.col(f"raw_{column.name}")
        if column.dataType == StringType():
            value = _unescaped(raw)
        else:
            value = raw.try_cast(column.dataType)
            faults.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"{column.name} is not a number")))
        if column.name in required:
            faults.append(F.when(raw.isNull(), F.lit(f"{column.name} is missing")))
        typed.append(value.alias(column.name))
    # A coalesce of so many checks becomes one generated method too long for the JVM to compile; an array of them does not.
    checked = rows.withColumn("reason", F.get(F.array_compact(F.array(*faults)), F.lit(0)))
    return (checked.where(F.col("reason").isNull()).select(*typed, "file"),
            checked.where(F.col("reason").isNotNull()).select("file", F.col("value").alias("line"), "reason"))


def read_filing_dumps(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Stack one kind of tab-separated dump (sub, num, pre or tag) from every quarterly folder under ``root``.

    Adds ``batch``, the quarterly folder name each row came from. Damaged
    lines are left out; :func:`parse_dump_lines` also returns these.
    """
    rows, _ = parse_dump_lines(dump_lines(spark.read, f"{root.rstrip('/')}/*/{kind}.txt"), DUMP_KINDS[kind])
    return rows.withColumn("batch", F.element_at(F.split("file", "/"), -2)).drop("file")


PRICE_FIELDS = ("Date", "Close")


def _price_lines(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """The lines of all price files with their file and place."""
    return spark.read.option("pathGlobFilter", f"*.{suffix}").text(folder).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
        F.trim("value").alias("line"),
    )


def price_file_headers(spark: SparkSession, folder: str, suffix: str = "csv") -> DataFrame:
    """``file, header, names``: each price file's first line and the column names in it."""
    first = _price_lines(spark, folder, suffix).where("place.file_block_start = 0").groupBy("file").agg(F.min_by("line", "place").alias("header"))
    return first.withColumn("names", F.transform(F.split("header", ","), F.trim))


def _file_name(path: Column) -> Column:
    """The name at the end of a file's address, in which special characters are percent-encoded."""
    return F.url_decode(F.replace(F.element_at(F.split(path, "/"), -1), F.lit("+"), F.lit("%2B")))


def read_price_files(spark: SparkSession, folder: str, suffix: str = "csv", headers: DataFrame | None = None) -> DataFrame:
    """Daily bars from one comma-separated file per ticker, its columns found by the names in its own header.

    The ticker is the file name up to its first dot. Files differ in which
    columns they have and in what order; only Date, Close and Volume are
    read. A missing volume is null; files without a Date or Close column and
    empty files give no rows. Fields hold plain dates and numbers, unquoted.
    ``headers``, from :func:`price_file_headers`, saves reading them again.
    """
    lines, headers = _price_lines(spark, folder, suffix), headers or price_file_headers(spark, folder, suffix)
    complete = headers.where(F.forall(F.array(*map(F.lit, PRICE_FIELDS)), lambda f: F.array_contains("names", f)))
    rows = lines.join(complete, "file").where((F.col("line") != F.col("header")) & (F.col("line") != ""))
    fields = F.split("line", ",")

    def field(name: str):
        position = F.array_position("names", F.lit(name)).cast("int")
        return F.when(position > 0, F.trim(F.get(fields, position - 1)))

    return rows.select(
        F.substring_index(_file_name(F.col("file")), ".", 1).alias("ticker"),
        field("Date").alias("bar_time"),
        field("Close").try_cast("double").alias("close"),
        field("Volume").try_cast("double").cast("bigint").alias("volume"),
    )


def skipped_price_files(spark: SparkSession, folder: str, suffix: str = "csv", headers: DataFrame | None = None) -> DataFrame:
    """``file, missing``: the files that :func:`read_price_files` skips, once for each column that they lack."""
    headers = headers or price_file_headers(spark, folder, suffix)
    missing = F.array_except(F.array(*map(F.lit, PRICE_FIELDS)), "names")
    return headers.select(_file_name(F.col("file")).alias("file"), F.explode(missing).alias("missing"))


def parse_macro_payloads(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Observations of the JSON payload files in ``folder``, and what is damaged as ``file, line, reason``.

    The series is the file name up to its first dot, so a series may come in
    several files. A file that is no payload is set aside whole, an
    observation without a date alone. Files without any text give neither.
    """
    raw = spark.read.schema(f"{MACRO_PAYLOAD_SCHEMA}, damaged string").option("columnNameOfCorruptRecord", "damaged").option(
        "multiLine", True).json(f"{folder.rstrip('/')}/*.json").select("observations", "damaged", F.col("_metadata.file_path").alias("file"))
    unusable = F.col("damaged").isNotNull() | F.col("observations").isNull()
    single = raw.where(~unusable).select("file", F.explode("observations").alias("o"))
    dated = F.col("o.date").isNotNull()
    obs = single.where(dated).select(
        F.substring_index(_file_name(F.col("file")), ".", 1).alias("series_id"), F.col("o.date").alias("obs_date"), "o.value", "o.realtime_start",
        "o.realtime_end")
    damaged = raw.where(unusable).select("file", F.coalesce("damaged", F.lit("")).alias("line"), F.lit("no list of observations").alias("reason"))
    return obs, damaged.unionByName(single.where(~dated).select(
        "file", F.coalesce(F.to_json("o"), F.lit("")).alias("line"), F.lit("date is missing").alias("reason")))


def read_macro_observations(spark: SparkSession, folder: str) -> DataFrame:
    """``series_id, obs_date, value, realtime_start, realtime_end`` of the payload files, see :func:`parse_macro_payloads`."""
    return parse_macro_payloads(spark, folder)[0]
