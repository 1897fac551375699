"""Packing documents into fixed training windows with little padding.

The lengths left over after cutting whole windows form a histogram. Shallow
combinations of lengths that fill a window exactly are its columns; a
non-negative least-squares fit says how often to repeat each combination, and
what rounding leaves over is packed greedily.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import ensure_checkpoint_dir

WINDOW = 2048
END_ID = 1
DEPTH = 6
# how a byte-level BPE splits text into words before it merges bytes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


ROWS = 1_000  # documents whose ids are handed on at once
LONG_SPACE = 100_000  # characters; the fast encoder fails on a run of a million


class ByteLevelEncoder:
    """A byte-level BPE from a ``tokenizers`` JSON file.

    The fast encoder gives the same ids as ``tokenizers`` for ordinary text. It
    knows no special tokens and fails on very long white space, so texts with
    either go to ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = [token["content"] for token in spec["added_tokens"]]
        # the file writes each byte as one printable character
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {
            chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(map(byte_of.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.path = path

    @cached_property
    def full(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> np.ndarray:
        long_space = len(text) >= LONG_SPACE and any(
            m.end() - m.start() >= LONG_SPACE for m in re.finditer(r"\s+", text))
        if long_space or self.special.search(text):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4")
        return self.fast.encode_to_numpy(text).astype("<u4")


def token_windows(
    docs: DataFrame, tokenizer: str, id_col: str, text_col: str, window: int, with_ids: bool = True
) -> DataFrame:
    """Per document: its token count, the end id included, and each window's ids with their CRC.

    The lists of ids are empty unless they are asked for.
    """

    def encoded(encoder: ByteLevelEncoder, rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [np.append(encoder.encode(text.as_py() or ""), np.array(END_ID, "<u4")) for text in rows.column(1)]
        windows = [ids[i : i + window] for ids in texts for i in range(0, len(ids), window)]
        cuts = pa.array(np.cumsum([0, *(-(-len(ids) // window) for ids in texts)]), pa.int32())
        ends = pa.array(np.cumsum([0, *map(len, windows)]), pa.int32())
        ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(texts).astype(np.int32))) if with_ids else pa.array(
            [[]] * len(windows), pa.list_(pa.int32()))
        sums = pa.array([zlib.crc32(part.tobytes()) for part in windows], pa.int64())
        return pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(map(len, texts), pa.int64()),
             pa.ListArray.from_arrays(cuts, ids), pa.ListArray.from_arrays(cuts, sums)],
            names=["doc_id", "doc_tokens", "ids", "sums"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                yield encoded(encoder, batch.slice(at, ROWS))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, doc_tokens long, ids array<array<int>>, sums array<long>")


def combinations(counts: np.ndarray, depth: int = DEPTH, each: int = 6) -> list[tuple[int, ...]]:
    """Combinations of at most ``depth`` lengths that fill the window exactly.

    For every length that occurs, partners are taken at even steps through the
    histogram, so that common lengths take part in more combinations.
    """
    window = len(counts) - 1
    there = np.flatnonzero(counts)
    if not len(there):
        return []
    share = np.cumsum(counts[there]) / counts.sum()
    found = {(window,)} if counts[window] else set()
    step = 0.0
    for a in there[::-1].tolist():
        for _ in range(each * (depth - 1)):
            parts, space = [a], window - a
            while space and len(parts) < depth:
                if counts[space] and (len(parts) == depth - 1 or step > 0.5):
                    parts.append(space)
                    space = 0
                    break
                step = (step + 0.6180339887) % 1.0
                b = int(there[min(np.searchsorted(share, step), len(there) - 1)])
                if b > space:
                    break
                parts.append(b)
                space -= b
            if not space:
                found.add(tuple(sorted(parts, reverse=True)))
    return sorted(found)


def solve_repeats(counts: np.ndarray, columns: list[tuple[int, ...]], sweeps: int = 25) -> np.ndarray:
    """Non-negative least squares by coordinate descent: repeats of each column."""
    rest, repeats = counts.astype(float).tolist(), [0.0] * len(columns)
    shapes = [[(n, c.count(n)) for n in dict.fromkeys(c)] for c in columns]
    norms = [sum(m * m for _, m in s) for s in shapes]
    for _ in range(sweeps):
        moved = 0.0
        for j, shape in enumerate(shapes):
            change = max(sum(m * rest[n] for n, m in shape) / norms[j], -repeats[j])
            if change:
                repeats[j] += change
                moved += abs(change)
                for n, m in shape:
                    rest[n] -= m * change
        if moved < 1e-3 * max(1, counts.sum()):
            break
    return np.array(repeats)


def pack_histogram(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Window fillings and how often each is used; every piece is placed once."""
    window, left, plan = len(counts) - 1, counts.copy(), []

    def use(parts: tuple[int, ...], times: int) -> None:
        times = min([times, *(int(left[n]) // parts.count(n) for n in set(parts))])
        if times > 0:
            plan.append((parts, times))
            for n in parts:
                left[n] -= times

    columns = combinations(counts)
    repeats = solve_repeats(counts, columns)
    for j in np.argsort(-repeats, kind="stable"):
        use(columns[j], round(repeats[j]))
    while left.any():  # each turn uses up at least one length
        parts, space, free = [], window, left.copy()
        while space and (fits := np.flatnonzero(free[: space + 1])).size:
            parts.append(int(fits[-1]))
            free[fits[-1]] -= 1
            space -= parts[-1]
        use(tuple(parts), int(left.max()))
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple]:
    """For each length, which ranks of its pieces go where."""
    rows, next_rank, sequence = [], {}, 0
    for parts, times in plan:
        at = 0
        for n in dict.fromkeys(parts):
            many, low = parts.count(n), next_rank.get(n, 0)
            next_rank[n] = low + many * times
            rows.append((n, low, next_rank[n], many, sequence, at))
            at += n * many
        sequence += times
    return rows


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
    with_ids: bool = True,
) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``window``.

    ``tokenizer`` is the path of a byte-level BPE in a ``tokenizers`` JSON file
    that every executor can open. A document is cut at multiples of the window; its last piece shares
    a sequence with other last pieces. The driver sees only the histogram of
    lengths, at most ``window`` numbers. A piece's place follows from its rank
    among pieces of its length, and ranks are counted in bounded groups, so a
    length that a third of all documents have is no single task.

    Returns per piece ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, ids``: the tokens themselves, their place and their CRC
    (of little-endian 32-bit numbers). Without ``with_ids`` only places and CRCs are
    returned, and no token is stored or shuffled. A null or empty text is the end id alone. Repeated
    rows are packed as often as they come; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    whole = token_windows(docs, tokenizer, id_col, text_col, window, with_ids).checkpoint()
    pieces = whole.select("doc_id", "doc_tokens", F.posexplode(F.arrays_zip("ids", "sums")).alias("part", "piece")).select(
        "doc_id", "doc_tokens", "piece.ids", F.col("piece.sums").alias("ids_crc32"), (F.col("part").cast("long") * window).alias("start"),
        F.least(F.lit(window), F.col("doc_tokens") - F.col("part") * window).cast("long").alias("length"))
    counts = np.zeros(window + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    slots = spark.createDataFrame(
        _slots(pack_histogram(counts)), "length long, low long, high long, many long, sequence long, at long")
    group = int(np.clip(counts.sum() // 4096, 500, 100_000))
    salts = spark.createDataFrame(
        [(n, int(c) // group + 1) for n, c in enumerate(counts.tolist()) if c], "length long, salts long")
    salted = pieces.join(F.broadcast(salts), "length").withColumn(
        "salt", F.expr("pmod(xxhash64(doc_id, start, ids_crc32), salts)"))
    before = salted.groupBy("length", "salt").count().select(
        "length", "salt",
        (F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")).alias("before"))
    own = Window.partitionBy("length", "salt").orderBy("doc_id", "start", "ids_crc32")
    ranked = salted.withColumn("own", F.row_number().over(own)).join(F.broadcast(before), ["length", "salt"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("own") - 1)
    placed = ranked.join(F.broadcast(slots), "length").where("rank >= low and rank < high")
    return placed.select(
        F.col("doc_id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
        F.expr("sequence + (rank - low) div many").alias("sequence_id"),
        F.expr("at + (rank - low) % many * length").alias("offset"), *(["ids"] if with_ids else []))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go in windows of 2,048, with a CRC to check them by."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file(), with_ids=False)


def pack_kept(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the packed pieces of every document that is left."""
    return pack_documents(docs, tokenizer_file())
