"""Alignment of two tokenizers: which tokens of one stand for which of the other.

Both tokenizers cut the same bytes. Tokens that overlap, directly or through
others, form a group; groups end where tokens of both end. Every token points to
the farthest token that it overlaps, and doubling these steps takes it to the
last one of its group. How many documents link two tokens is counted over the
whole corpus; the links of each document are then looked up in these counts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.packing import LONG_SPACE, ByteLevelEncoder, tokenizer_file
from vigil.session import ensure_checkpoint_dir

BLOCK_BYTES = 4_000_000  # text that is aligned at once; a longer document is a block of its own
LONG_TEXT = 1_000_000  # characters; the piece tokenizer needs some hundred bytes of memory for each
SPACE_MARK = "▁"
ROW = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
       "block long, pairs binary, times binary")


class ByteTokens:
    """A byte-level BPE that takes the strings of special tokens for plain text."""

    def __init__(self, path: str):
        self.encoder = ByteLevelEncoder(path)
        fast = self.encoder.fast
        self.texts = [b""] * fast.n_vocab
        for token in fast.token_byte_values():
            self.texts[fast.encode_single_token(token)] = token

    @cached_property
    def full(self):
        tokenizer = self.encoder.full
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= LONG_SPACE and re.search(r"\s{%d}" % LONG_SPACE, text):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, np.int64)
        return self.encoder.fast.encode_to_numpy(text).astype(np.int64)


class PieceTokens:
    """A sentencepiece model, whose pieces begin with their space."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in ids]
        self.texts = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                      for i, p in zip(ids, pieces)]
        # without pieces that hold a space further in, words can be encoded apart
        self.apart = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)

    def encode(self, text: str) -> np.ndarray:
        parts, start = [], 0
        while self.apart and len(text) - start > LONG_TEXT:
            cut = re.compile(r"(?<=\S) ").search(text, start + LONG_TEXT)
            if cut is None:
                break
            parts.append(text[start : cut.start()])
            start = cut.end()  # the next part gets its space back from the tokenizer
        return np.concatenate([np.array(self.model.encode(p), np.int64) for p in [*parts, text[start:]]])


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For all tokens, first those of A, then those of B: the last token of their group.

    ``ends_a`` and ``ends_b`` are the byte offsets where tokens end; both finish
    at the same one. A group's last token is always the one of A.
    """
    n = len(ends_a)
    over_b, over_a = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    to = np.concatenate([np.where(ends_b[over_b] > ends_a, n + over_b, np.arange(n)), over_a])
    while True:
        further = to[to]
        if np.array_equal(further, to):
            return to
        to = further


def _join_ids(ids: list[np.ndarray], groups: list[np.ndarray], names: np.ndarray) -> np.ndarray:
    """Every token's id as text with the mark that follows it, in the order of groups.

    ``names`` holds the ids followed by a comma, a bar and a semicolon.
    """
    a, b = groups
    many_a, many_b = np.bincount(a), np.bincount(b)
    before_b, until_a = np.cumsum(many_b) - many_b, np.cumsum(many_a)
    out = np.empty(len(a) + len(b), object)
    for own, group, place, mark in ((ids[0], a, before_b[a], 1), (ids[1], b, until_a[b], 2)):
        last = np.append(group[1:] != group[:-1], True)
        out[np.arange(len(own)) + place] = names[np.where(last, mark, 0), own]
    return out


def _align(ids_a: list[np.ndarray], ids_b: list[np.ndarray], sizes: tuple, names: np.ndarray):
    """Align some documents at once; yields each one's groups, links, digest and pairs with their number."""
    a, b = np.concatenate(ids_a), np.concatenate(ids_b)
    ends_a, ends_b = np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b])
    last = last_tokens(ends_a, ends_b)
    closes = last[: len(a)] == np.arange(len(a))
    group_of = np.cumsum(closes) - closes  # a last token's group
    text = _join_ids([a, b], [group_of[last[: len(a)]], group_of[last[len(a) :]]], names)
    is_end = np.zeros(ends_a[-1] + 1, bool)
    is_end[ends_a] = is_end[ends_b] = True
    ends = np.flatnonzero(is_end)  # one link ends at each
    pairs = a[np.searchsorted(ends_a, ends)] * len(sizes[1]) + b[np.searchsorted(ends_b, ends)]
    stop_a = np.cumsum([len(i) for i in ids_a])
    stop_b = np.cumsum([len(i) for i in ids_b])
    stop_links = np.searchsorted(ends, ends_a[stop_a - 1]) + 1
    from_a = from_b = from_link = 0
    for to_a, to_b, to_link in zip(stop_a.tolist(), stop_b.tolist(), stop_links.tolist()):
        joined = b"".join(text[from_a + from_b : to_a + to_b].tolist())[:-1]
        found, times = np.unique(pairs[from_link:to_link], return_counts=True)
        yield int(closes[from_a:to_a].sum()), to_link - from_link, hashlib.sha256(joined).hexdigest(), found, times
        from_a, from_b, from_link = to_a, to_b, to_link


def align_texts(docs: DataFrame, byte_bpe: str, pieces: str, id_col: str, text_col: str) -> DataFrame:
    """The groups and links of every document, as ``ROW`` names them.

    ``pairs`` are the distinct linked ids, ``times`` how often each occurs. Some
    megabytes of text in a row share a ``block``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = ByteTokens(byte_bpe), PieceTokens(pieces)
        bytes_of = [np.array(c.texts, object) for c in coders]
        sizes = tuple(np.array([len(t) for t in c.texts], np.int64) for c in coders)
        most = max(map(len, sizes))
        names = np.array([[b"%d%s" % (i, mark) for i in range(most)] for mark in (b",", b"|", b";")], object)
        number = TaskContext.get().partitionId() << 32

        def rows(block: list[tuple[int, str]]) -> pa.RecordBatch:
            nonlocal number
            number += 1
            out, ids = {}, []
            for at, (_, text) in enumerate(block):
                whole = b" " + text.encode()
                own = [coders[0].encode(" " + text), coders[1].encode(text)] if text else None
                if own and all(b"".join(t[i].tolist()) == whole for t, i in zip(bytes_of, own)):
                    ids.append((at, *own))
            aligned = _align([i[1] for i in ids], [i[2] for i in ids], sizes, names) if ids else ()
            for (at, a, b), (groups, links, digest, found, times) in zip(ids, aligned):
                out[at] = (len(a), len(b), groups, links, digest, number, found.tobytes(), times.tobytes())
            none = (0, 0, 0, 0, "", number, b"", b"")
            table = [(doc_id, *out.get(at, none)) for at, (doc_id, _) in enumerate(block)]
            kinds = [pa.int64()] * 5 + [pa.string(), pa.int64(), pa.binary(), pa.binary()]
            fields = [f.split()[0] for f in ROW.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*table), kinds)], names=fields)

        block, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                if block and held + len(text) > BLOCK_BYTES:
                    yield rows(block)
                    block, held = [], 0
                block.append((doc_id, text))
                held += len(text)
        if block:
            yield rows(block)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, ROW)


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a block's documents each pair occurs."""
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        found = [np.frombuffer(p.as_buffer(), np.int64) for p in batch.column(1)]
        for block in np.unique(blocks):
            pairs, docs = np.unique(np.concatenate([found[i] for i in np.flatnonzero(blocks == block)]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(docs)], names=["block", "pair", "docs"])


def _look_up(documents: pa.Table, known: pa.Table) -> pa.Table:
    """Sum up the counts of each document's links; ``known`` has those of its block."""
    order = np.argsort(known["pair"].to_numpy())
    pairs, counts, best = (known[c].to_numpy()[order] for c in ("pair", "docs", "best"))
    sums, bests = [], []
    for found, times in zip(documents["pairs"], documents["times"]):
        at = np.searchsorted(pairs, np.frombuffer(found.as_buffer(), np.int64))
        times = np.frombuffer(times.as_buffer(), np.int64)
        sums.append(int((counts[at] * times).sum()))
        bests.append(int(times[best[at]].sum()))
    kept = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", pa.array(bests, pa.int64())).append_column(
        "count_sum", pa.array(sums, pa.int64())).append_column("groups_sha256", documents["groups_sha256"])


def align_documents(
    docs: DataFrame, byte_bpe: str, pieces: str, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Align the tokens of two tokenizers in every document.

    ``byte_bpe`` is a byte-level BPE in a ``tokenizers`` JSON file (A), ``pieces``
    a sentencepiece model (B); the driver and every executor must be able to open both. A gets
    the text with a space before it, as B adds one itself.

    Returns ``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``: tokens of A and B, their groups, the overlapping pairs, how
    many of these are the commonest for their token of A in the corpus (ties
    included), and the sum of the pairs' counts. A pair's count is the number of
    documents that link it; repeated rows count as documents. The digest covers
    the ids of each group, as in ``a1,a2|b1;a3|b2``. Null and empty texts, and
    those that a tokenizer does not give back byte by byte, have no tokens.

    Blocks of documents look up their distinct pairs together, so the counts of
    a large vocabulary are joined, never broadcast.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    aligned = align_texts(docs, byte_bpe, pieces, id_col, text_col).checkpoint()
    asked = aligned.select("block", "pairs").mapInArrow(_block_pairs, "block long, pair long, docs long")
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("docs"))
    from sentencepiece import SentencePieceProcessor

    one_a = Window.partitionBy(F.expr(f"pair div {SentencePieceProcessor(model_file=pieces).get_piece_size()}"))
    counts = counts.withColumn("best", F.col("docs") == F.max("docs").over(one_a))
    known = asked.select("block", "pair").distinct().join(counts, "pair").select("block", "pair", "docs", "best")
    found = aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        _look_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return found.withColumnRenamed("doc_id", id_col)


def align_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, aligned between a byte-level and a sentencepiece vocabulary."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_documents(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
