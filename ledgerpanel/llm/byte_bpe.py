"""Byte-level BPE encoding and decoding of whole documents.

A text is cut into pre-tokens by the split pattern, and each pre-token is
merged into ids on its own. The pattern never looks behind its position, so
two scans that share one pre-token boundary agree from there on. Long texts
use this: overlapping chunks are scanned in parallel, and each chunk's scan
is joined to the next at the first boundary that both found in the overlap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.llm.common import arrow_schema, id_and_text, read_documents, record_batches, tokenizer_file

#: The split pattern of the vocabulary; white space is Unicode's White_Space property.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: The same pattern with its classes spelled out for characters up to U+00FF, for Python's faster ``re``.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\\t-\\r \\x85\\xa0"
LATIN_PATTERN = f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
#: Pre-tokens remembered by one worker, about 60 MB; beyond it the memory starts afresh.
REMEMBERED = 300_000


class _PackedIds(dict):
    """Pre-token to packed ids, merged when first asked for."""

    def __init__(self, merge: Callable[[str], list[int]]):
        super().__init__()
        self._merge = merge

    def __missing__(self, piece: str) -> bytes:
        ids = self._merge(piece)
        packed = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return packed


class ByteBPE:
    """Encodes texts to packed little-endian 32-bit ids and decodes them to bytes.

    ``added`` maps texts that are one token wherever they stand to their ids;
    they part the text before the pattern is used.
    """

    def __init__(self, ranks: bytes, added: dict[str, int] | None = None):
        added = added or {}
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._tokens = {rank: token for token, rank in table.items()} | {i: token.encode() for token, i in added.items()}
        self._added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._longest = max(map(len, added), default=0)
        merge = tiktoken.Encoding("ranks", pat_str=PATTERN.replace(r"\p{White_Space}", r"\s").replace(
            r"\P{White_Space}", r"\S"), mergeable_ranks=table, special_tokens={})._encode_single_piece
        self._latin = re.compile(LATIN_PATTERN)
        self._general = regex.compile(PATTERN)
        self._known = _PackedIds(lambda piece: [added[piece]] if piece in added else merge(piece))

    def pre_tokens(self, text: str) -> list[str]:
        """The added tokens and the pattern's matches between them, which cover the whole text."""
        if self._added and self._added.search(text):
            parts = self._added.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._matches(part))]
        return self._matches(text)

    def _matches(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._general.findall(text)
        return self._latin.findall(text)

    def ids(self, pre_tokens: Iterable[str]) -> bytes:
        """The packed ids of the pre-tokens, each merged separately."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        return b"".join(map(self._known.__getitem__, pre_tokens))

    def encode(self, text: str) -> bytes:
        return self.ids(self.pre_tokens(text))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def stitch(self, chunks: list[tuple[int, str, list[int]]]) -> list[str]:
        """The pre-tokens of a text from its overlapping chunks.

        A chunk is (its first character's position, its text, the positions
        where its own scan's pre-tokens start). A scan is trusted up to its
        last pre-token but one, which the chunk's end cannot have changed,
        before the length of an added token that the end may have cut.
        Where two scans share no boundary in the overlap, the scan goes on
        through the next chunk from the last trusted boundary.
        """
        start, text, bounds = chunks[0]
        out: list[str] = []
        for next_start, next_text, next_bounds in chunks[1:]:
            sure = bisect_right(bounds, start + len(text) - self._longest)
            trusted = bounds[:max(0, sure - 1)]
            shared = set(next_bounds)
            meet = next((b for b in trusted[bisect_left(trusted, next_start):] if b in shared), None)
            if meet is None:
                cut = trusted[-1] if trusted else bounds[0]
                out += _between(text, start, [b for b in bounds if b <= cut])
                text = text[cut - start:next_start - start] + next_text if cut < next_start else next_text[cut - next_start:]
                start = cut
                bounds = _starts(start, self.pre_tokens(text))
            else:
                out += _between(text, start, bounds[:bisect_left(bounds, meet) + 1])
                start, text, bounds = next_start, next_text, next_bounds[bisect_left(next_bounds, meet):]
        return out + _between(text, start, [*bounds, start + len(text)])


def _starts(start: int, pre_tokens: list[str]) -> list[int]:
    return list(accumulate(map(len, pre_tokens), initial=start))[:-1]


def _between(text: str, start: int, bounds: list[int]) -> list[str]:
    return [text[a - start:b - start] for a, b in zip(bounds, bounds[1:])]


def encode_documents(docs: DataFrame, ranks: bytes, summarise: Callable[[object, bytes, ByteBPE], Iterable[tuple]],
                     schema: str, id_col: str = "doc_id", text_col: str = "text",
                     chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS,
                     added: dict[str, int] | None = None) -> DataFrame:
    """Encode every row's whole text and return what ``summarise`` makes of (id, packed ids, the codec).

    Texts of at most ``chunk_chars`` characters are encoded where they are
    read. Longer ones are scanned as overlapping chunks spread over the
    cluster, stitched per document and then encoded. The ids themselves
    never leave the task. Null texts are empty; repeated rows each count.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast((ranks, added))
    rows = id_and_text(docs, id_col, text_col)
    out_schema = arrow_schema(schema)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBPE(*vocabulary.value)
        yield from record_batches(
            (row for batch in batches for key, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
             for row in summarise(key, codec.encode(text), codec)), out_schema)

    chunk_schema = "row long, doc_id " + rows.schema["doc_id"].dataType.simpleString() + ", start long, chunk string"
    chunk_arrow = arrow_schema(chunk_schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from record_batches(
            ((row, key, at, text[at:at + chunk_chars + overlap_chars])
             for batch in batches
             for row, key, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text")))
             for at in range(0, len(text), chunk_chars)), chunk_arrow, size=100)

    scan_schema = arrow_schema(chunk_schema + ", bounds array<long>")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBPE(*vocabulary.value)
        for batch in batches:
            starts, texts = batch["start"].to_pylist(), batch["chunk"].to_pylist()
            bounds = [_starts(a, codec.pre_tokens(t)) for a, t in zip(starts, texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bounds, pa.list_(pa.int64()))], schema=scan_schema)

    codecs: list[ByteBPE] = []

    def join(group: pd.DataFrame) -> pd.DataFrame:
        if not codecs:
            codecs.append(ByteBPE(*vocabulary.value))
        group = group.sort_values("start")
        chunks = [(a, t, list(b)) for a, t, b in zip(group["start"], group["chunk"], group["bounds"])]
        ids = codecs[0].ids(codecs[0].stitch(chunks))
        return pd.DataFrame(list(summarise(group["doc_id"].iloc[0], ids, codecs[0])), columns=out_schema.names)

    is_long = F.length("text") > chunk_chars
    short = rows.where(~is_long).mapInArrow(whole, schema)
    # Few rows are long, so their chunks are dealt out anew: one source may hold them all.
    chunks = rows.where(is_long).withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, chunk_schema)
    scanned = chunks.repartition("row", "start").mapInArrow(scan, chunk_schema + ", bounds array<long>")
    return short.unionByName(scanned.groupBy("row").applyInPandas(join, schema))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: token count and digests of its ids and of the bytes decoded from them."""
    decimal: list[str] = []

    def digests(doc_id: object, packed: bytes, codec: ByteBPE) -> list[tuple]:
        if not decimal:
            decimal.extend(map(str, range(2 ** 16)))
        ids = np.frombuffer(packed, "<u4").tolist()
        text = " ".join([decimal[i] if i < 2 ** 16 else str(i) for i in ids])
        return [(doc_id, len(ids), hashlib.sha256(text.encode()).hexdigest(), hashlib.sha256(codec.decode(packed)).hexdigest())]

    return encode_documents(read_documents(spark, data_dir), tokenizer_file(None, "byte_bpe_50k.tiktoken"), digests,
                            "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
