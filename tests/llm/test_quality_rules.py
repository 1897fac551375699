import collections
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vigil.llm.quality_rules import allowed_rejections, judge_documents, text_measures

WORD = r"[^\x20\x09-\x0D]+"


def counts(text):
    """The same counts, word by word."""
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("ab #é\n\t　", max_size=60)), max_size=40))
def test_measures_equal_a_plain_count(spark, texts):
    odd = [None, "", " \n ", "a b c d e a b c d e", "a a a a a a", "x\ny\nx\r\n x\n\nx", "w " * 3000]
    rows = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id long, text string").withColumn("lang", F.lit(None))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = {r.doc_id: tuple(r[n] for n in names) for r in text_measures(rows).collect()}
    assert found == {i: counts(t) for i, t in enumerate(texts + odd)}


def test_allowed_rejections_are_the_exact_binomial_bound(spark):
    def most(n, risk, error):
        below, best = 0.0, None
        for k in range(n + 1):
            below += math.comb(n, k) * risk**k * (1 - risk) ** (n - k)
            if below > error:
                return best
            best = k
        return best

    sizes = [0, 1, 57, 58, 59, 300, 900]
    rows = spark.createDataFrame([(n,) for n in sizes], "n long")
    found = {r.n: r.k for r in rows.select("n", allowed_rejections(F.col("n"), 0.05, 0.05).alias("k")).collect()}
    assert found == {n: most(n, 0.05, 0.05) for n in sizes}


def test_rules_reject_noise_and_few_good_documents(spark):
    """Clean and noisy texts made up for the test; the labels cover half of them."""
    clean = "the {0} river runs past {1} old mills and {2} green fields to a wide grey sea near {3}"
    rows = []
    for i in range(4000):
        text = clean.format(i, i * 7 % 1000, i * 3 % 100, i % 97)
        rows.append((i, text.replace(" ", "### ") if i % 10 == 3 else text, "xx" if i % 2 else None, 99))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    labels = docs.where("doc_id % 4 < 2").select("doc_id", F.expr("if(doc_id % 10 = 3, 0, 1)").alias("quality"), F.lit("x").alias("text"))
    kept = {r.doc_id: r.kept for r in judge_documents(docs, labels).collect()}
    assert len(kept) == 4000
    noisy = [kept[i] for i in range(4000) if i % 10 == 3]
    good = [kept[i] for i in range(4000) if i % 10 != 3]
    assert not any(noisy) and good.count(False) <= 0.05 * len(good)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "#" * 40, "en"), (2, "a b c d e f g h i j ###", "en"), (2, "a b c d e f g h i j ###", "en"),
                                  (3, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(2, None), (None, 1)], "doc_id long, quality int")
    assert sorted((r.doc_id, r.base_failed, r.kept) for r in judge_documents(docs, labels).collect()) == [
        (1, True, False), (2, False, True), (2, False, True), (3, True, False)]
    assert judge_documents(docs.limit(0), labels).count() == 0
