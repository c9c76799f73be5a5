"""The text operators as Spark jobs, on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerpanel.llm import (byte_bpe, common, exact_dedup, fingerprints, language_model, line_dedup, near_dedup, packing, secrets,
                             toxicity)

LINE = "This line of boilerplate is long enough to count everywhere."
KEY = "AKIA" + "Q7" * 8  # made up for the test, as are the other credentials here
TEXTS = [
    (1, "alpha beta gamma\n" + LINE), (2, "  " + LINE.upper() + "\nother"), (3, LINE), (4, LINE + "\n" + LINE), (5, LINE + "\n"),
    (6, f"password = 'hunter2hunter2' and {KEY} token=short"), (7, f"x{'0f' * 20}y token: abcdefgh1"), (8, ""), (9, None),
    (9, "repeated id"), (9, "repeated id"), (None, "no id"), (None, None), (10, "no id"), (11, "é" * 70_000 + " end"),
    (12, "one two three four five six seven"), (13, "One two three four  five six seven"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 0, 1.0) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, row int, score double")  # clashing names


def _groups():
    found = defaultdict(list)
    for i, t in TEXTS:
        found[t or ""].append(i)
    return found


def test_exact_duplicates(docs):
    for size in (16, 1):  # one-byte identifiers clash and must be made anew
        got = exact_dedup.exact_duplicates(docs, identifier_bytes=size).collect()
        groups = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in _groups().items()}
        assert len(got) == len(TEXTS) and sum(r.kept for r in got) == len(groups)
        for r in got:
            ids = groups[r.text_sha256]
            assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2 ** 63, 40, dtype=np.int64)
    bits = {int(b) for b in base} | {int(b) ^ sum(1 << int(k) for k in rng.choice(62, n, False)) for b in base for n in range(1, 6)}
    got = {(r.u, r.v) for r in near_dedup.links(spark.createDataFrame([(b,) for b in bits], "bits long")).collect()}
    assert got == {(u, v) for u in bits for v in bits if u > v and (u ^ v).bit_count() <= 3}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "u long, v long")
    assert {tuple(r) for r in near_dedup.components(edges).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_one_row_of_each_near_duplicate_group_stays(docs):
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = Counter((r.doc_id, r.text) for r in kept.collect())
    assert got[(12, TEXTS[15][1])] == 1 and (13, TEXTS[16][1]) not in got and got[(9, "repeated id")] == 1


def test_shared_lines_agree_with_sql(spark, test_data_dir):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(test_data_dir, name)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        got = [tuple(r) for r in line_dedup.deduplicate_lines(spark, folder).collect()]
        assert sorted(got, key=str) == sorted(con.execute(line_dedup.SHARED_LINES_SQL).fetchall(), key=str)


def test_shared_lines_stay_in_the_largest_id(docs):
    out = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(docs.where("doc_id < 6")).collect()}
    assert out == {1: "alpha beta gamma", 2: "other", 3: "", 4: "", 5: LINE + "\n"}


def test_secrets_match_a_plain_search(docs):
    kinds = (("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32))
    want = []
    for i, t in TEXTS:
        found = sorted((m.start(), k, m.end()) for k, (_, p, g, n) in enumerate(kinds) for m in p.finditer(t or "") if len(m[g]) >= n)
        want.append((i, ",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in found)))
    got = secrets.find_secrets(docs).collect()
    assert sorted(((r.doc_id, r.spans) for r in got), key=str) == sorted(want, key=str)
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked[6] == "[SECRET]' and [SECRET] token=short" and masked[12] == TEXTS[15][1]


def test_encoding_long_and_short_texts(docs, spark):
    ranks = common.tokenizer_file(None, "byte_bpe_50k.tiktoken")
    out = byte_bpe.encode_documents(docs, ranks, lambda i, ids, codec: [(i, codec.decode(ids).decode())], "doc_id long, text string",
                                    chunk_chars=50, overlap_chars=10)
    assert Counter(map(tuple, out.collect())) == Counter((i, t or "") for i, t in TEXTS)


def test_packed_pieces_fill_sequences_without_gaps(docs):
    rows = packing.pack_corpus(docs).collect()
    at = defaultdict(list)
    for r in rows:
        at[r.sequence_id].append((r.offset, r.length))
    for places in at.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert len({r.doc_id for r in rows}) == len({i for i, _ in TEXTS})


def test_neighbours_cross_partitions(docs):
    rows = docs.where("doc_id IS NOT NULL AND doc_id <> 9")
    ids = sorted((i for i, _ in TEXTS if i not in (None, 9)), reverse=True)
    texts = {i: t or "" for i, t in TEXTS}
    for r in fingerprints.compare_with_edited(rows).collect():
        here, after = texts[r.doc_id], texts[ids[(ids.index(r.doc_id) + 1) % len(ids)]]
        third = len(here) // 3
        assert r.edited_sha256 == hashlib.sha256((here[:len(here) - third] + after[:third]).encode()).hexdigest()


def test_language_model_counts_and_beats_the_word_counts(spark, test_data_dir):
    docs = common.read_documents(spark, os.path.join(test_data_dir, "sf0.001"))
    rows = language_model.score_texts(docs).collect()
    train = Counter(w for r, t in docs.select("doc_id", "text").collect() for w in language_model.tokens((t or "").encode())
                    if not next(x.held_out for x in rows if x.doc_id == r))
    assert {r.train_tokens for r in rows} == {sum(train.values())}
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_every_operator_takes_an_empty_table(docs):
    none = docs.where(F.lit(False))
    labels = docs.sparkSession.createDataFrame([], "doc_id long, toxic int")
    for out in (exact_dedup.exact_duplicates(none), near_dedup.drop_near_duplicates(none), line_dedup.drop_shared_lines(none),
                secrets.find_secrets(none), secrets.mask_secrets(none), packing.pack_corpus(none), fingerprints.compare_with_edited(none),
                language_model.score_texts(none), toxicity.with_scores(none, toxicity.train(none, labels))):
        assert out.collect() == []


def test_pipeline_stages_keep_the_columns(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "odd")
    docs = common.read_documents(spark, folder)
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = common.stored(stage(spark, docs, folder), "test")
        assert docs.columns == columns and 0 < docs.count() <= rows
        rows = docs.count()


def test_pipeline_stages_take_any_column_names(spark, test_data_dir):
    docs = spark.createDataFrame([(i, t, "x", 1, 2.0, "y", "z") for i, t in TEXTS],
                                 "doc_id long, text string, `meta.url` string, _key int, _row double, a string, `c1` string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, os.path.join(test_data_dir, "sf0.001"))
        assert kept.columns == docs.columns and kept.where("`meta.url` = 'x' AND _key = 1").count() == kept.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0


def test_near_duplicate_rows_match_a_plain_version(docs, spark):
    texts = TEXTS + [(20 + i, " ".join(f"w{j}" for j in range(400) if j != 7 * i)) for i in range(4)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    prints = []
    for i, t in texts:
        words = (t or "").encode().lower().split()
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:  # labels spread until nothing changes
        group = [min(group[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 3) for a in range(len(texts))]
    least = {g: min((texts[k][0] for k in range(len(texts)) if group[k] == g and texts[k][0] is not None), default=None) for g in set(group)}
    want = Counter((texts[k][0], f"{prints[k]:016x}", least[group[k]]) for k in range(len(texts)))
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in near_dedup.near_duplicates(rows).collect()) == want
