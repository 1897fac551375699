"""Benchmark decontamination: training passages are queries to an index of test items."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vigil.llm.words import bare_word_hashes, shingles

K1, B = 1.2, 0.75
POSTING_BLOCKS = 64
COMMON_SHARE = 0.1
ITEM_BLOCK = 5_000
PART_WORDS = 8  # six runs of three words, of which one changed word breaks three


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: the last sentence answers; a lone one is halved.

    Where a part would be under ``PART_WORDS``, the split moves, so that one
    changed word can't hide the part.
    """
    words = text.split()
    ends = [m.end() for m in re.finditer(r"[.!?:]\s+|\n+", text.strip())]
    at = len(text.strip()[: ends[-1]].split()) if ends else len(words) // 2
    least = min(PART_WORDS, len(words) // 2)
    at = min(max(at, least), len(words) - least)
    return " ".join(words[:at]), " ".join(words[at:])


def _language_key(text: str) -> str:
    """The most frequent short word, so that items in one language sort together."""
    words = [w for w in text.lower().split() if len(w) < 4]
    return max(sorted(set(words)), key=words.count, default="")


class ItemIndex:
    """BM25 postings of test items with a maximum for each block of postings.

    A weight is the term's share of the score that the item gives itself, so
    that one threshold suits short and long items.
    """

    def __init__(self, items: list[tuple[object, str]]):
        words = [bare_word_hashes(text.encode()) for _, text in items]
        keep = [i for i, w in enumerate(words) if len(w)]
        self.ids, words = [items[i][0] for i in keep], [words[i] for i in keep]
        self.longest = max(map(len, words), default=1)
        self.parts = [[self._part(p) for p in split_item(items[i][1]) if p.split()] for i in keep]
        sets = [np.unique(w, return_counts=True) for w in words]
        self.terms, df = np.unique(np.concatenate([t for t, _ in sets] or [np.zeros(0, np.uint64)]), return_counts=True)
        idf, mean = np.log1p((len(words) - df + 0.5) / (df + 0.5)), np.mean([len(w) for w in words] or [1])
        postings = []
        for item, (terms, tf) in enumerate(sets):
            at = np.searchsorted(self.terms, terms)
            weight = idf[at] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(words[item]) / mean))
            postings.append(np.array([at, np.full(len(at), item), weight / weight.sum()]))
        term, item, weight = np.concatenate(postings or [np.zeros((3, 0))], axis=1)
        order = np.lexsort((item, term))
        term, self.item, self.weight = term[order].astype(int), item[order].astype(int), weight[order]
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        # neighbours in a block share their commonest rare words, and so mostly a language
        self.block = self.item * min(POSTING_BLOCKS, len(keep)) // max(1, len(keep))
        self.block_max = np.zeros((len(self.terms), min(POSTING_BLOCKS, len(keep)) or 1), np.float32)
        np.maximum.at(self.block_max, (term, self.block), self.weight.astype(np.float32))
        # common words: what they add to any one item has a bound of its own
        common = df > COMMON_SHARE * max(1, len(keep))
        self.rare_most = np.where(common, 0, self.block_max.max(axis=1))
        of_common = np.bincount(self.item, np.where(common[term], self.weight, 0), minlength=1)
        self.common_most = float(of_common.max()) if len(of_common) else 0.0

    @staticmethod
    def _part(text: str) -> tuple[int, np.ndarray]:
        words = bare_word_hashes(text.encode())
        n = 3 if len(words) >= PART_WORDS else min(2, len(words))
        return n, np.unique(shingles(words, n))

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Every item that scores the threshold for these distinct terms."""
        at = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in terms])
        scores = np.bincount(self.item[at], self.weight[at], minlength=len(self.ids))
        found = np.flatnonzero(scores >= threshold)
        return list(zip(found.tolist(), scores[found].tolist()))

    def matches(self, text: bytes, threshold: float, overlap: float) -> dict[int, tuple]:
        """Items found in a text: score, shares of question and answer, first word.

        Weak-AND pruning in three steps: a passage goes on only if the largest
        weights of its rare terms, with the most that common terms can add,
        reach the threshold, then if its terms' largest weights in one block
        of items do; only then are its postings read.
        """
        words, found = bare_word_hashes(text), {}
        if not len(words) or not len(self.terms):
            return found
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        hit = self.terms[at] == words
        sums = np.concatenate([[0.0], np.cumsum(np.where(hit, self.rare_most[at], 0))])
        starts = np.arange(0, max(1, len(words) - self.longest), self.longest)
        ends = np.minimum(starts + 2 * self.longest, len(words))
        may = np.flatnonzero(sums[ends] - sums[starts] >= threshold - self.common_most - 1e-5)
        terms = [np.unique(at[a:b][hit[a:b]]) for a, b in zip(starts[may].tolist(), ends[may].tolist())]
        may, terms = may[[len(t) > 0 for t in terms]], [t for t in terms if len(t)]
        if not terms:
            return found
        firsts = np.concatenate([[0], np.cumsum([len(t) for t in terms])])[:-1]
        bounds = np.add.reduceat(self.block_max[np.concatenate(terms)], firsts, axis=0).max(axis=1)
        for k in np.flatnonzero(bounds >= threshold - 1e-5).tolist():
            low, high = int(starts[may[k]]), int(ends[may[k]])
            for item, score in self.search(terms[k], threshold):
                shares = [np.isin(s, shingles(words[low:high], n)).mean() for n, s in self.parts[item]]
                if min(shares) >= overlap and score > found.get(item, (0,))[0]:
                    found[item] = (score, float(shares[0]), float(shares[-1]), low)
        return found


def item_blocks(items: DataFrame, id_col: str, text_col: str, size: int = ITEM_BLOCK) -> Iterator[ItemIndex]:
    """Indexes of at most about ``size`` test items each, one after the other."""
    items = items.where(F.col(text_col).isNotNull()).select(id_col, text_col).distinct()
    blocks = items.count() // size + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(blocks)) == block)
        yield ItemIndex(sorted(map(tuple, part.collect()), key=lambda row: (_language_key(row[1]), str(row))))


def contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id: str = "item_id", item_text: str = "text", threshold: float = 0.5, overlap: float = 0.5,
) -> DataFrame:
    """Find the test items that each document contains.

    Each document is cut into passages of twice the longest item's length that
    overlap by half, so an item lies whole in one of them. A passage queries
    the index; an item at or above ``threshold`` of its own full score is
    reported if at least ``overlap`` of the three-word runs of its question
    and of its answer stand in the passage; parts under ``PART_WORDS`` words
    count runs of two. Punctuation at the edges of words doesn't matter.
    Nothing is shuffled: test items are sent out in blocks of bounded size.

    Returns ``id_col, item_id, score, question_overlap, answer_overlap,
    first_word``, one row for each document row and item. Null and blank texts
    on either side match nothing.
    """
    kind, arrow_id = items.schema[item_id].dataType.simpleString(), to_arrow_type(items.schema[item_id].dataType)
    name = "doc_id" if id_col != item_id else "id"
    rows = docs.select(F.col(id_col).alias(name), F.col(text_col).cast("binary").alias("text"))
    schema = (f"{name} {docs.schema[id_col].dataType.simpleString()}, item_id {kind}, score double, "
              "question_overlap double, answer_overlap double, first_word long")
    result = None
    for index in item_blocks(items, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                out = [
                    (i, index.ids[item], *match)
                    for i, text in enumerate(batch.column(1))
                    for item, match in index.matches(text.as_py() or b"", threshold, overlap).items()
                ]
                if out:
                    at, ids, *rest = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), pa.array(ids, arrow_id), *map(pa.array, rest)],
                        names=[name, "item_id", "score", "question_overlap", "answer_overlap", "first_word"])

        found = rows.mapInArrow(run, schema)
        result = found if result is None else result.unionByName(found)
    return result.withColumnRenamed(name, id_col)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: documents that hold a benchmark item go."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = contaminated(docs, items).select(F.col("doc_id").alias("found")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found"]), "left_anti")
