import hashlib

import pytest
from pyspark.sql import functions as F

from vigil.llm.manifest import audit_documents, number_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(digests, width):
    """Root of some leaves, and for each leaf its siblings as (before, after), level by level."""
    steps, below, level = [[] for _ in digests], [[i] for i in range(len(digests))], digests
    while len(level) > 1:
        runs = [range(k, min(k + width, len(level))) for k in range(0, len(level), width)]
        for run in runs:
            for j in run:
                for i in below[j]:
                    steps[i].append(("".join(level[run.start : j]), "".join(level[j + 1 : run.stop])))
        below = [[i for j in run for i in below[j]] for run in runs]
        level = [digest(*level[run.start : run.stop]) for run in runs]
    return level[0], steps


def plain_audit(recorded, current, width):
    groups = {}
    for row in sorted(recorded, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(row[1], []).append(row)
    trees = [(rows, *tree([leaf(r) for r in rows], width)) for rows in groups.values()]
    root, tops = tree([t[1] for t in trees], width)
    out = {}
    for (rows, subroot, steps), top in zip(trees, tops):
        for row, own in zip(rows, steps):
            folded = leaf(current[row[0]]) if row[0] in current else None
            for before, after in own + top:
                folded = folded and digest(before, folded, after)
            proof = digest(*[b + a for b, a in own + top])
            out[row[0]] = (leaf(row), subroot, root, proof, folded, folded == root)
    return out


@pytest.mark.parametrize("width", [2, 3, 16])
def test_audit_equals_plain_trees(spark, width):
    """Groups of one to 300 documents; every seventh is changed, every eleventh gone."""
    rows = [(i, [None, "", "é", "b", "b", "b", "b"][i % 7] if i else "alone", None if i % 5 else "en", i % 3, "Tèxt " * (i % 4) or None)
            for i in range(300)]
    current = {r[0]: (*r[:4], "changed") if r[0] % 7 == 3 else r for r in rows if r[0] % 11}
    found = audit_documents(
        spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit(1)).repartition(5),
        spark.createDataFrame(list(current.values()), SCHEMA), width=width)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain_audit(rows, current, width)


def test_field_borders_repeated_rows_and_empty_tables(spark):
    rows = [(1, "ab", "c", None, ""), (1, "ab", "c", None, ""), (2, "a", "bc", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = audit_documents(docs, docs).collect()
    assert len(found) == 3 and all(r.verified for r in found)
    assert len({r.leaf for r in found}) == 2
    assert audit_documents(docs.limit(0), docs).count() == 0


def test_rows_are_numbered_without_gaps(spark):
    rows = spark.range(5000).select((F.col("id") % 3 == 0).cast("string").alias("tree"), F.hash("id").alias("key"))
    found = number_rows(rows, "tree", ["key"]).toPandas().sort_values(["tree", "key"])
    for _, group in found.groupby("tree"):
        assert sorted(group["at"]) == list(range(len(group))) and (group["size"] == len(group)).all()
        assert group.drop_duplicates("key")["at"].is_monotonic_increasing
