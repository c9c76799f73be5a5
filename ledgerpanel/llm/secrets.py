"""Find secrets with a trigram index.

Each rule's regular expression implies a Boolean query over trigrams: the
three-letter strings that any match must contain. Posting lists of these
trigrams are intersected, and only the texts that remain are searched with
the expression. Rules that imply no trigram search every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpanel.llm.common import any_names, read_documents, row_key


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


#: The first three kinds are the base rules; their matches never depend on the others.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),  # a run of any length is one match, so shorter runs need no match of their own
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
)
BASE_KINDS = 3
#: Alternatives that a pattern may expand to before its parts count as unknown text.
MAX_ALTERNATIVES = 64
MAX_CLASS = 8


def _alternatives(parsed: list) -> list[str]:
    """Strings that stand for all matches, with a null character for any text."""
    parts: list[list[str]] = []
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            parts.append([chr(value).lower()])
        elif name == "SUBPATTERN":
            parts.append(_alternatives(value[-1]))
        elif name == "BRANCH":
            parts.append([s for branch in value[1] for s in _alternatives(branch)])
        elif name == "IN" and len(value) <= MAX_CLASS and all(str(o) == "LITERAL" for o, _ in value):
            parts.append(sorted({chr(v).lower() for _, v in value}))
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            low, high, inner = value
            once = _alternatives(inner)
            parts.append(["", *once] if (low, int(high)) == (0, 1) else once if (low, int(high)) == (1, 1)
                         else [s + "\0" + s for s in once] if low and len(once) == 1 else ["\0"])
        elif name == "AT":
            parts.append([""])
        else:
            parts.append(["\0"])
        if len(parts[-1]) > MAX_ALTERNATIVES:
            parts[-1] = ["\0"]
    if prod(map(len, parts)) > MAX_ALTERNATIVES:  # choices of short strings tell least
        parts = [p if len(p) == 1 or max(map(len, p)) >= 3 else ["\0"] for p in parts]
    if prod(map(len, parts)) > MAX_ALTERNATIVES:
        parts = [p if len(p) == 1 else ["\0"] for p in parts]
    return ["".join(p) for p in product(*parts)]


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams, one of which every match contains in full; None if there are none to ask for."""
    clauses = {frozenset(run[i:i + 3] for run in s.split("\0") for i in range(len(run) - 2))
               for s in _alternatives(list(re._parser.parse(pattern)))}
    if not all(clauses):
        return None
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``a, b, kinds``: for the rows keyed ``a, b`` of ``docs``, the rules whose trigram query their text meets."""
    clauses = [(i, n, sorted(c)) for i, rule in enumerate(rules) for n, c in enumerate(trigram_query(rule.pattern) or [])]
    trigrams = sorted({t for _, _, c in clauses for t in c})
    wanted = docs.sparkSession.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("trigram"), F.lit(i).alias("kind"), F.lit(n).alias("clause"), F.lit(len(c)).alias("size"))
        for i, n, c in clauses for t in c])).alias("w")).select("w.*")
    low = docs.select("a", "b", F.lower("text").alias("low"))
    postings = low.select("a", "b", F.explode(F.array_compact(F.array(*[
        F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))).alias("trigram"))
    # The wanted trigrams follow from the rules, so their table is small at any input size.
    met = postings.join(F.broadcast(wanted), "trigram").groupBy("a", "b", "kind", "clause", "size").agg(
        F.count_distinct("trigram").alias("found")).where("found = size")
    return met.groupBy("a", "b").agg(F.collect_set("kind").alias("kinds"))


def _matches(text: Column, kind: int, rule: Rule) -> Column:
    """Per match: the text before it since the last match, its length, and whether it is long enough."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))
    return F.transform(found, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(m.getField("gap")).alias("gap"),
        F.length(m.getField("match")).alias("length"), (F.length(m.getField("part")) >= rule.min_chars).alias("ok")))


def spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``a, b, kind, start, stop`` of every secret in the texts of ``docs``, a table of ``a, b, text``.

    Positions count characters; ``stop`` is exclusive. Matches of one kind
    never overlap. Repeated keys stand for equal texts and give their spans once.
    """
    by_index = candidates(docs, rules)
    none = F.array().cast("array<struct<kind:int,i:int,gap:int,length:int,ok:boolean>>")
    text = F.col("text")

    def searched(kind: int, rule: Rule) -> Column:
        possible = F.array_contains("kinds", kind) if trigram_query(rule.pattern) else F.lit(True)
        return F.when(possible & F.rlike(text, F.lit(rule.pattern)), _matches(text, kind, rule)).otherwise(none)

    found = docs.join(by_index, ["a", "b"], "left").select(
        "a", "b", F.explode(F.concat(*[searched(i, r) for i, r in enumerate(rules)])).alias("m")).select("a", "b", "m.*").distinct()
    so_far = Window.partitionBy("a", "b", "kind").orderBy("i")
    return found.withColumn("stop", F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(so_far)).where("ok").select(
        "a", "b", "kind", (F.col("stop") - F.col("length")).alias("start"), "stop")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select("*", row_key(F.col(id_col), text).alias("_key")).select(
        F.struct(*docs.columns).alias("_row"), "_key.a", "_key.b", text.alias("text"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, the count of each base kind, a digest of the base spans, and all ``spans``.

    A span reads ``kind:start:end``; spans are ordered by start, then by kind
    as the rules are listed, and joined by commas. Null texts are empty.
    """
    keyed = _keyed(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "doc_id", "text")
    names = F.array(*[F.lit(r.kind) for r in RULES])

    def listed(spans_: Column) -> Column:
        return F.array_join(F.transform(spans_, lambda s: F.concat_ws(
            ":", F.get(names, s.getField("kind")), s.getField("start"), s.getField("stop"))), ",")

    found = spans(keyed.select("a", "b", "text")).groupBy("a", "b").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "stop"))).alias("found"),
        *[F.count_if(F.col("kind") == i).alias(f"n_{r.kind}") for i, r in enumerate(RULES[:BASE_KINDS])])
    base = F.filter("found", lambda s: s.getField("kind") < BASE_KINDS)
    return keyed.select("_row.doc_id", "a", "b").join(found, ["a", "b"], "left").select(
        "doc_id", *[F.coalesce(f"n_{r.kind}", F.lit(0)).cast("long").alias(f"n_{r.kind}") for r in RULES[:BASE_KINDS]],
        F.sha2(F.coalesce(listed(base), F.lit("")), 256).alias("base_sha256"), F.coalesce(listed(F.col("found")), F.lit("")).alias("spans"))


@any_names
def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mask``; overlapping secrets become one mask.

    All rows and columns stay; texts without secrets are unchanged, and null ones stay null.
    """
    keyed = _keyed(docs, id_col, text_col)
    order = Window.partitionBy("a", "b").orderBy("start", "stop")
    earlier = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    merged = spans(keyed.select("a", "b", "text")).withColumn("new", F.coalesce(F.col("start") > earlier, F.lit(True)).cast("int")).withColumn(
        "group", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("a", "b", "group").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")).groupBy("a", "b").agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("found"))

    def clean(text: Column) -> Column:
        before = F.transform("found", lambda s, i: F.substring(
            text, (F.when(i == 0, 0).otherwise(F.get("found", i - 1).getField("stop")) + 1).cast("int"),
            (s.getField("start") - F.when(i == 0, 0).otherwise(F.get("found", i - 1).getField("stop"))).cast("int")))
        tail = F.substring(text, (F.element_at("found", -1).getField("stop") + 1).cast("int"), F.length(text))
        return F.when(F.col("found").isNull(), text).otherwise(F.concat(F.array_join(before, mask), F.lit(mask), tail))

    return keyed.select("_row", "a", "b").join(merged, ["a", "b"], "left").select(*[
        (clean(F.col("_row").getField(c)) if c == text_col else F.col("_row").getField(c)).alias(c) for c in docs.columns])


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_documents(spark, data_dir))
