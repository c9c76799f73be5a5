"""Drop lines that many documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.llm.common import any_names, ascii_lower, read_documents, row_key, stored

MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: ASCII white space, stripped from both ends of a line before lines are compared.
WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: the stripped line with A-Z lower-cased."""
    return ascii_lower(F.trim(line, F.lit(WHITE_SPACE)))


def _cleaned(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_documents: int) -> DataFrame:
    """``_row`` with all columns of ``docs``, and ``_kept, _n_lines, _n_dropped`` of its text.

    Only hashes and positions of lines are counted and joined. The texts
    move once, to meet the positions that they lose. The shared lines are
    stored, so Spark knows their size before the join: it sends a short list
    to all tasks and splits the rows of very frequent lines otherwise.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = row_key(F.col(id_col), text)
    lines = stored(
        docs.select(F.col(id_col).alias("doc_id"), row.alias("row"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
        .where(F.length("line") >= min_chars).withColumn("line", line_key(F.col("line")))
        .where(F.length("line") >= min_chars).select("doc_id", "row.a", "row.b", "pos", row_key(F.col("line")).alias("line"))
        .select("doc_id", "a", "b", "pos", F.col("line.a").alias("line_a"), F.col("line.b").alias("line_b")), "lines")
    shared = stored(lines.select("line_a", "line_b", "doc_id").distinct().groupBy("line_a", "line_b").agg(
        F.count("*").alias("documents"), F.max("doc_id").alias("holder")).where(F.col("documents") >= min_documents), "shared_lines")
    dropped = lines.join(shared, ["line_a", "line_b"]).where(~F.col("doc_id").eqNullSafe(F.col("holder"))).groupBy("a", "b").agg(
        F.collect_set("pos").alias("_dropped"))
    split = docs.select(F.struct(*[c for c in docs.columns if c != text_col]).alias("_row"), F.split(text, "\n").alias("_lines"),
                        row.alias("_key")).select("_row", "_lines", "_key.a", "_key.b")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.coalesce("_dropped", F.array().cast("array<int>")))
    return split.join(dropped, ["a", "b"], "left").select(
        "_row", F.array_join(F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(
            F.transform(kept, lambda i: F.get("_lines", i))), "\n").alias("_kept"),
        F.size("_lines").cast("long").alias("_n_lines"), F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("_n_dropped"))


@any_names
def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with the shared lines of its texts gone; all columns and all rows stay.

    Lines of at least ``min_chars`` characters that at least
    ``min_documents`` distinct ids hold are dropped, except in the rows with
    the largest of these ids. A null text is one empty line, a null id is an
    id of its own that never holds a line which another id has.
    """
    cleaned = _cleaned(docs, id_col, text_col, min_chars, min_documents)
    return cleaned.select(*(F.col("_kept").alias(c) if c == text_col else F.col("_row").getField(c).alias(c) for c in docs.columns))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them other documents made superfluous, and a digest of the rest."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return _cleaned(docs, "doc_id", "text", MIN_CHARS, MIN_DOCUMENTS).select(
        "_row.doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
        F.sha2("_kept", 256).alias("kept_sha256"))


#: The result of :func:`deduplicate_lines` over ``documents``, for DuckDB.
SHARED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS holder FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(holder) FILTER (holder <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (holder IS NULL OR holder = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""
