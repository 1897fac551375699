"""Quality rules whose cutoffs keep the share of wrongly rejected good texts small.

Each text is measured once: symbols, repeated lines and repeated word windows.
Labelled good documents then fix how far each measure may go. Exact binomial
bounds make the cutoffs hold for new documents of the same stratum. Everything
here is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import ensure_checkpoint_dir

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5
# rule: the count it limits and the count that it is a share of
RULES = {
    "symbols": ("n_symbols", "word_chars"), "dup_lines": ("n_dup_lines", "n_lines"), "repeat_words": ("n_repeat_words", "n_words")}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
FEW_STRATA = 10_000  # rows of cutoffs that are broadcast; more are joined by shuffling


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often the body reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _covered(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""
    def count(pairs: Column) -> Column:
        again = F.transform(pairs, lambda p, j: F.when(
            (p["h"] == F.get(pairs, j - 1)["h"]) | (p["h"] == F.get(pairs, j + 1)["h"]), p["at"]))
        starts = F.sort_array(F.filter(again, lambda at: at.isNotNull()))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, j: F.least(F.lit(WINDOW), F.coalesce(F.get(s, j + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    return _let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))), count)


def _repeat_words(words: Column) -> Column:
    last = F.size(words) - WINDOW
    hashes = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    repeats = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(0))
    return F.when(last > 0, repeats).otherwise(0)


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """``id_col, stratum`` and the counts of ``COUNTS`` for every row of ``docs``.

    A word is a run of characters other than space, tab, line feed, vertical
    tab, form feed and carriage return. ``n_repeat_words`` counts the words in
    five-word windows that the text holds twice or more; windows are compared by
    64-bit hashes. Lines without a word don't count. A null text is an empty one.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = F.struct(
        F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        _let(F.array_remove(F.split(text, SPACE), ""), lambda w: F.struct(
            F.size(w).alias("all"), F.length(F.array_join(w, "")).alias("chars"), _repeat_words(w).alias("repeated"))).alias("words"))
    rows = docs.select(F.col(id_col), F.col(stratum_col).cast("string").alias("stratum"), counts.alias("c"))
    found = {"n_words": "c.words.all", "word_chars": "c.words.chars", "n_symbols": "c.n_symbols", "n_lines": "c.lines.all",
             "n_dup_lines": F.col("c.lines.all") - F.col("c.lines.distinct"), "n_repeat_words": "c.words.repeated"}
    return rows.select(id_col, "stratum", *[
        (F.col(found[n]) if isinstance(found[n], str) else found[n]).cast("long").alias(n) for n in COUNTS])


def _share(rule: str) -> Column:
    """A measure in whole thousandths, so that few values can occur."""
    part, whole = RULES[rule]
    return F.coalesce(F.expr(f"{part} * 1000 div nullif({whole}, 0)"), F.lit(0))


def allowed_rejections(n: Column, risk: float, error: float) -> Column:
    """The most rejections among ``n`` that still show a risk of at most ``risk``.

    That is the largest k for which k or fewer rejections have a binomial
    probability of at most ``error`` if the true risk is ``risk``; null if even
    none at all proves nothing.
    """
    odds = math.log(risk / (1 - risk))
    start = F.struct((n * math.log1p(-risk)).alias("log"), F.lit(0.0).alias("below"), F.lit(-1).cast("long").alias("k"))

    def step(state: Column, k: Column) -> Column:
        below = state["below"] + F.exp(state["log"])
        return F.struct(
            (state["log"] + F.log((n - k) / (k + 1.0)) + odds).alias("log"), below.alias("below"),
            F.when(below <= error, k).otherwise(state["k"]).alias("k"))

    most = F.floor(n * risk).cast("long")  # no more than expected can ever be few
    found = F.aggregate(F.sequence(F.lit(0).cast("long"), most), start, step, lambda state: state["k"])
    return F.when(found >= 0, found)


def select_cutoffs(good: DataFrame, risk: float, error: float) -> DataFrame:
    """``stratum`` and one cutoff per rule from the measures of good documents.

    With probability ``1 - error``, in every stratum at once, the rules together
    reject at most the share ``risk`` of good documents. Each rule gets an equal
    part of the risk, and the error is divided by the number of strata and
    rules. Within a rule the share rejected only grows as the cutoff falls, so
    the lowest cutoff that passes needs no further correction. A rule without
    enough documents to prove anything has a null cutoff, and rejects nothing.
    """
    strata = max(1, good.select("stratum").distinct().count())
    values = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _share(r).alias("value")) for r in RULES]))
    counted = good.select("stratum", values.alias("v")).groupBy("stratum", "v.rule", "v.value").count()
    group = Window.partitionBy("stratum", "rule")
    above = F.sum("count").over(group.orderBy(F.desc("value"))) - F.col("count")
    limits = counted.groupBy("stratum", "rule").agg(F.sum("count").alias("n")).select(
        "stratum", "rule", allowed_rejections(F.col("n"), risk / len(RULES), error / len(RULES) / strata).alias("allowed"))
    passed = counted.withColumn("above", above).alias("c").join(
        limits.alias("l"), F.col("c.stratum").eqNullSafe(F.col("l.stratum")) & (F.col("c.rule") == F.col("l.rule")))
    lowest = F.min(F.when(F.col("above") <= F.col("allowed"), F.col("value")))
    return passed.groupBy("c.stratum").pivot("c.rule", list(RULES)).agg(lowest)


def judge_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
    label_col: str = "quality", risk: float = 0.05, error: float = 0.1,
) -> DataFrame:
    """Measure every document and reject those that fail a rule.

    Fixed rules come first: fewer than 10 words, or over a fifth of the words in
    repeated windows, make ``base_failed``. The other documents are rejected if a
    measure lies above its stratum's cutoff (see ``select_cutoffs``), chosen on
    the documents whose ``label_col`` is 1.

    Returns ``id_col, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, stratum``. Null strata form a stratum of
    their own; null labels are ignored; without labels only the fixed rules
    reject. Repeated rows are judged alike, and an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = text_measures(docs, id_col, text_col, stratum_col).withColumn("base_failed", failed).checkpoint()
    known_good = labels.where(F.col(label_col) == 1).select(F.col(id_col))
    good = measured.where("not base_failed").join(known_good, id_col, "left_semi")
    cutoffs = select_cutoffs(good, risk, error).withColumnRenamed("stratum", "of").checkpoint()
    few = F.broadcast(cutoffs) if cutoffs.count() <= FEW_STRATA else cutoffs
    above = [F.coalesce(_share(rule) > F.col(rule), F.lit(False)) for rule in RULES]
    judged = measured.join(few, F.col("stratum").eqNullSafe(F.col("of")), "left")
    kept = ~F.col("base_failed")
    for rejected in above:
        kept = kept & ~rejected
    return judged.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "stratum")


def judge_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged by the quality rules, with languages as strata."""
    return judge_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
