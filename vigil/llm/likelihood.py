"""Document likelihood: corpus word counts backed by a subword lattice."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from vigil.llm.subwords import Lattice, load_lattice, log_rising
from vigil.llm.words import word_hashes
from vigil.session import ensure_checkpoint_dir

DISCOUNT = 0.75  # taken from each seen word's count and given to unseen ones
STRENGTH = 5_000.0  # tokens that a document's own words must outweigh
END = np.uint64(1)  # stands for the end of a text
END_SHARE = 0.01
TOKENS_PER_BUCKET = 5_000_000
SLICES = 16
# frequent words that tell English, German, French and Spanish apart
MARKERS = [
    "the of and to in is that it was with", "der die und den das ist nicht von mit ein zu",
    "le les des est et une que dans pour du", "el los las y del que por una con se"]
_MARKS = [np.sort(word_hashes(words.encode())) for words in MARKERS]


def _distinct(texts: list[bytes]) -> bytes:
    return b" ".join(set().union(*(t.lower().split() for t in texts)))


def _pack(x: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(x, "<i8").tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size * 8, codec="zstd", asbytes=True), "<i8") if size else np.zeros(0, np.int64)


def fit_lattice(texts: DataFrame, lattice: Lattice) -> int:
    """One expectation-maximisation step over all texts; returns their token count.

    Each distinct word of the corpus counts once, as the lattice is to predict
    words that the counts don't know.
    """
    shared = texts.sparkSession.sparkContext.broadcast(lattice)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [t.as_py() or b"" for t in batch.column(0)]
            words = [None, *set(_distinct(found).split())]  # the null word carries the tokens
            tokens = np.zeros(len(words), np.int64)
            tokens[0] = sum(len(t.split()) + 1 for t in found)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(tokens)], names=["word", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = shared.value
        uses, words, tokens = np.zeros(len(lattice.pieces)), 0, 0
        for batch in batches:
            tokens += int(batch.column(1).to_numpy().sum())
            words += len(lattice.words(b" ".join(batch.column(0).drop_null().to_pylist()), uses))
        parts = np.array_split(np.append(uses, [words, tokens]), SLICES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["slice", "uses"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x) for x in rows.uses)
        return pd.DataFrame({"slice": rows["slice"][:1], "uses": [total.tobytes()]})

    words = texts.mapInArrow(split, "word binary, tokens long").groupBy("word").agg(F.sum("tokens").alias("tokens"))
    summed = words.mapInArrow(run, "slice int, uses binary").groupBy("slice").applyInPandas(add, "slice int, uses binary").collect()
    if not summed:
        return 0
    *uses, words, tokens = np.concatenate([np.frombuffer(r["uses"]) for r in sorted(summed, key=lambda r: r["slice"])])
    if words:
        lattice.set_weights(np.array(uses) + 1e-3, words)
    return int(tokens)


def _word_tables(docs: DataFrame, lattice: Lattice, buckets: int) -> DataFrame:
    """Blocks of documents in one language with their distinct words.

    Rows with ``bucket >= 0`` hold a block's words in one range of hashes and
    how often they occur in training texts. The row with ``bucket = -1`` holds
    its documents as positions in the block's sorted words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lattice)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            ids, held = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            texts = [t.as_py() or b"" for t in batch.column(2)]
            hashes = [word_hashes(t) for t in texts]
            votes = np.array([[np.isin(h, m).sum() for m in _MARKS] for h in hashes]).reshape(-1, len(_MARKS))
            rows = []
            for kind in range(len(_MARKS)):
                own = np.flatnonzero(votes.argmax(axis=1) == kind).tolist()
                if not own:
                    continue
                joined = _distinct([texts[i] for i in own])
                known = np.append(word_hashes(joined), END)
                logs = np.append(shared.value.words(joined), math.log(END_SHARE))
                order = np.argsort(known)
                known, logs = known[order], logs[order].astype("<f4")
                counts, entries = np.zeros(len(known), np.int64), []
                for i in own:
                    found, many = np.unique(np.append(hashes[i], END), return_counts=True)
                    at = np.searchsorted(known, found)
                    entries.append((at, many))
                    if not held[i]:
                        counts[at] += many
                block = (part << 28 | number) * len(_MARKS) + kind
                sizes = np.array([len(a) for a, _ in entries])
                places = np.concatenate([np.diff(a, prepend=0) for a, _ in entries])
                rows.append((block, -1, len(known), int(sizes.sum()), len(own), _pack(np.array([ids[i] for i in own])),
                             _pack(np.array([held[i] for i in own])), _pack(sizes), _pack(places),
                             _pack(np.concatenate([m for _, m in entries])), logs.tobytes()))
                where = ((known >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(int)
                cuts = np.searchsorted(where, np.arange(buckets + 1))
                for b in np.unique(where).tolist():
                    a, z = cuts[b], cuts[b + 1]
                    rows.append((block, b, int(z - a), 0, 0, known[a:z].tobytes(), _pack(counts[a:z]), *[None] * 4))
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, *[pa.binary()] * 6]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=_NAMES)

    return docs.mapInArrow(run, _SCHEMA)


_NAMES = ["block", "bucket", "n_words", "n_entries", "n_docs", "a", "b", "c", "d", "e", "f"]
_SCHEMA = ("block long, bucket int, n_words long, n_entries long, n_docs long, "
           "a binary, b binary, c binary, d binary, e binary, f binary")


def _count(rows: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts of one range of words, for every block that asked."""
    sizes = rows.n_words.to_numpy()
    words = np.frombuffer(b"".join(rows.a), np.uint64)
    counts = np.concatenate([_unpack(b, n) for b, n in zip(rows.b, sizes)])
    kinds = np.repeat(rows.block.to_numpy() % len(_MARKS), sizes)
    _, place = np.unique(words, return_inverse=True)
    total = np.bincount(place, counts)
    own = np.zeros(len(words))
    stats = np.zeros((2, len(_MARKS) + 1))
    stats[:, -1] = (total > 0).sum(), total.sum()
    for kind in range(len(_MARKS)):
        mine = kinds == kind
        by_kind = np.bincount(place[mine], counts[mine], minlength=len(total))
        own[mine] = by_kind[place[mine]]
        stats[:, kind] = (by_kind > 0).sum(), by_kind.sum()
    cuts = np.cumsum(sizes)[:-1]
    empty = np.zeros(2 * len(_MARKS) + 2).tolist()
    return pd.DataFrame({
        "block": rows.block, "bucket": rows.bucket, "n_words": rows.n_words,
        "a": [_pack(x) for x in np.split(total[place], cuts)], "b": [_pack(x) for x in np.split(own, cuts)],
        "stats": [stats.ravel().tolist() if i == 0 else empty for i in range(len(rows))]})


def _smooth(counts: np.ndarray, distinct: float, total: float, other: np.ndarray) -> np.ndarray:
    """Discounted counts; what they leave is shared out by ``other``."""
    if not total:
        return other
    return (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * distinct * other) / total


def document_likelihood(docs: DataFrame, held_out: Column, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, learned from rows that aren't held out.

    ``vocabulary`` is the path of a SentencePiece file. Its pieces form a
    lattice for each word, and a forward recursion in log space sums over all
    segmentations. A word's probability is its discounted count in texts of
    the same language, backed by that in all texts, backed by the lattice.
    Within a document words repeat, so its own counts join in as in a Polya
    urn; this changes the joint probability, not that it sums to one.

    Counting is spread by ranges of word hashes. A frequent word is one entry
    for each block of documents, not one for each document.

    Returns ``id_col, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Words are lower-cased (A-Z) runs without white space; every text
    has one more token, its end. The base is a unigram model with one added to
    each count. Null texts are empty ones. Nothing to learn from leaves the
    lattice alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held"),
        F.col(text_col).cast("binary").alias("text"))
    lattice = load_lattice(vocabulary)
    tokens = fit_lattice(rows.where("not held").select("text"), lattice)
    tables = _word_tables(rows, lattice, tokens // TOKENS_PER_BUCKET + 8).checkpoint()
    counted = tables.where("bucket >= 0").select("block", "bucket", "n_words", "a", "b").groupBy("bucket").applyInPandas(
        _count, "block long, bucket int, n_words long, a binary, b binary, stats array<double>").checkpoint()
    width = 2 * len(_MARKS) + 2
    sums = counted.agg(*(F.sum(F.col("stats")[i]) for i in range(width))).first()
    stats = np.array([x or 0.0 for x in sums]).reshape(2, -1)
    distinct, total = stats[:, -1]
    shares = (stats[1, :-1] + 1) / (total + len(_MARKS))

    def score(group: pd.DataFrame) -> pd.DataFrame:
        own = group[group.bucket < 0].iloc[0]
        parts = group[group.bucket >= 0].sort_values("bucket")
        kind = int(own.block % len(_MARKS))
        everywhere, here = (np.concatenate([_unpack(x, n) for x, n in zip(parts[c], parts.n_words)]) for c in "ab")
        p = np.exp(np.frombuffer(own.f, "<f4").astype(float))
        p = _smooth(everywhere, distinct, total, np.maximum(p, 1e-300))
        p = np.maximum(_smooth(here, stats[0, kind], stats[1, kind], p), 1e-300)
        sizes, many = _unpack(own.c, own.n_docs), _unpack(own.e, own.n_entries)
        steps = np.cumsum(_unpack(own.d, own.n_entries))
        first = np.cumsum(sizes) - sizes
        at = steps - np.repeat(np.where(first > 0, steps[first - 1], 0), sizes)
        add = lambda x: np.add.reduceat(x, first)
        n = add(many)
        logs = add(log_rising(STRENGTH * p[at], many)) - log_rising(np.full(len(n), STRENGTH), n)
        return pd.DataFrame({
            "id": _unpack(own.a, own.n_docs), "held_out": _unpack(own.b, own.n_docs) > 0, "n_tokens": n,
            "n_known": add(many * (everywhere[at] > 0)), "train_tokens": int(total),
            "base_score": add(many * np.log10((everywhere[at] + 1) / (total + distinct + 1))),
            "score": logs / math.log(10) + math.log10(shares[kind])})

    blocks = tables.where("bucket < 0").unionByName(counted.drop("stats"), allowMissingColumns=True)
    scored = blocks.groupBy("block").applyInPandas(
        score, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likelihood; a seventh of the documents is held out."""
    return document_likelihood(
        spark.read.parquet(f"{data_dir}/documents.parquet"), F.expr("crc32(cast(doc_id as string)) % 7 = 2"),
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
