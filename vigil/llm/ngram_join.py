"""N-gram Jaccard join: groups of documents that share most word shingles."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.signature_tree import link_sets
from vigil.llm.words import mix, shingle_set
from vigil.session import ensure_checkpoint_dir

SetMaker = Callable[[bytes | None], np.ndarray]
MISS = 1e-7
BAND_ROWS = 6
BLOCK_SHINGLES = 1_500_000


def _band_keys(found: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Min-hash keys, one per band of ``BAND_ROWS`` permutations."""
    x, least = (found >> np.uint64(32)).astype(np.uint32), None
    for at in range(0, len(x), 2048):
        part = ((x[at : at + 2048] ^ offsets) * factors).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    rows = least.reshape(-1, BAND_ROWS).astype(np.uint64)
    keys = np.arange(len(rows), dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return keys.view(np.int64)


def set_features(docs: DataFrame, id_col: str, text_col: str, make_set: SetMaker, bands: int) -> DataFrame:
    """Per document: its set's size, a 128-bit key of the set, and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(7)
        shape = (bands * BAND_ROWS, 1)
        factors = rng.integers(0, 2**31, shape, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        offsets = rng.integers(0, 2**32, shape, dtype=np.uint32)
        for batch in batches:
            count, high, low, keys = [], [], [], []
            for text in batch.column(1):
                found = make_set(text.as_py())
                count.append(len(found))
                high.append(int(mix(found).sum().view(np.int64)) if len(found) else 0)
                low.append(int(mix(found ^ np.uint64(0x5DEECE66D)).sum().view(np.int64)) if len(found) else 0)
                keys.append(_band_keys(found, factors, offsets) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(low, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_high", "set_low", "keys"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, "id long, n_shingles long, set_high long, set_low long, keys array<long>")


def _sets(texts: DataFrame, make_set: SetMaker) -> DataFrame:
    """Replace ``text`` by ``shingles``, the packed shingle hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [make_set(t.as_py()).tobytes() for t in batch.column("text")]
            kept = [batch.column(c) for c in ("id", "component", "blocks")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(packed, pa.binary())], names=["id", "component", "blocks", "shingles"])

    return texts.select("id", "component", "blocks", "text").mapInArrow(
        run, "id long, component long, blocks int, shingles binary")


def set_components(
    docs: DataFrame, make_set: SetMaker, percent: int, id_col: str = "doc_id", text_col: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents whose sets reach ``percent`` Jaccard similarity.

    ``make_set`` turns a text's UTF-8 bytes, or None, into sorted distinct
    64-bit hashes.

    1. One pass over the texts gives each document a key of its whole set and
       min-hash band keys. Equal sets become one class, so copies cost one row.
    2. Classes that share a band key fall into one neighbourhood; a pair right
       at the threshold shares none with probability ``MISS``.
    3. Each neighbourhood is one signature tree: a dual traversal drops node
       pairs whose bitmaps and sizes can't reach the similarity, and exact
       intersections decide the rest. A neighbourhood above
       ``block_shingles`` is dealt out as pairs of blocks, so no task holds
       more than two blocks and no link between them is lost.

    Returns ``id_col, n_shingles, component_id``, one row per input row;
    ``component_id`` is the smallest id reachable by links. Null or blank
    texts have no shingles and are linked with nothing. Rows with equal ids
    are treated as one document's versions and share links. A null id gives a
    null component. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))
    features = set_features(docs, id_col, text_col, make_set, bands).checkpoint()
    key = ["set_high", "set_low", "n_shingles"]
    classes = (
        features.where("n_shingles > 0 and id is not null").groupBy(*key)
        .agg(F.min("id").alias("rep"), F.first("keys").alias("keys"))
    )
    near = classes.select("rep", F.explode("keys").alias("key"))
    first = near.groupBy("key").agg(F.min("rep").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = near.join(first.drop("n"), "key").where("rep <> first").select("rep", "first").distinct()
    around = connected_components(links, "rep", "first")

    # one row of text per class, with the number of blocks its neighbourhood needs
    reps = classes.select(F.col("rep").alias("node"), "n_shingles", "set_high", "set_low").join(around, "node")
    blocks = reps.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(block_shingles)).cast("int").alias("blocks"))
    members = reps.join(blocks, "component").select(
        F.col("node").alias("id"), "component", "blocks").distinct().checkpoint()
    many = members.count() > 1_000_000  # 20 bytes a row: beyond this the texts are shuffled instead
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    sets = _sets(texts.join(members if many else F.broadcast(members), "id"), make_set)
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = sets.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        "id", "shingles", "component", "blocks",
        F.least("mine", "other").alias("block_a"), F.greatest("mine", "other").alias("block_b"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group[group.shingles.str.len() > 0]
        if not len(group):
            return pd.DataFrame({"id": [], "linked": [], "blocks": []})
        sets = [np.frombuffer(s, np.uint64) for s in group.shingles]
        ids, linked = link_sets(group.id.to_numpy(), sets, percent)
        out = pd.DataFrame({"id": ids, "linked": linked, "blocks": group.blocks.to_numpy()})
        return out[out.id != out.linked]

    linked = dealt.groupBy("component", "block_a", "block_b").applyInPandas(
        link, "id long, linked long, blocks int").checkpoint()
    found = linked.where("blocks = 1").select("id", "linked").distinct()
    split = linked.where("blocks > 1")
    if not split.isEmpty():
        found = found.unionByName(connected_components(split, "id", "linked").toDF("id", "linked"))
    found = found.groupBy("id").agg(F.min("linked").alias("linked"))
    named = classes.drop("keys").join(found.withColumnRenamed("id", "rep"), "rep", "left")
    named = named.select(*key, F.coalesce("linked", "rep").alias("component"))
    return features.drop("keys").join(named, key, "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def ngram_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents by the Jaccard similarity of their ``words``-word shingles.

    A text with fewer words is one shingle. See ``set_components`` for the
    result and for odd rows.
    """
    return set_components(docs, lambda text: shingle_set(text, words), percent, id_col, text_col, block_shingles)


def ngram_join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, linked at 85 % of their distinct 4-word shingles."""
    return ngram_components(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: of each near-duplicate group, the smallest id stays.

    Documents that share an id are kept once, as long as one of them stays.
    """
    groups = ngram_components(docs).where("doc_id = component_id or doc_id is null")
    stay = groups.select(F.col("doc_id").alias("stays")).distinct()
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["stays"]), "left_semi")
