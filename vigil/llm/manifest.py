"""Merkle manifest of a document table: one digest that vouches for every row.

Documents are the leaves of one hash tree per group, and the groups' roots are
the leaves of the tree above. To climb a level, nodes are joined with their
siblings, whose positions follow from their own; the first node of each run then
emits the parent. The siblings met on the way up are a document's proof: they
lead from its digest to the root, and any change of the document to another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import ensure_checkpoint_dir

WIDTH = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
STEPS = "array<struct<before:binary,after:binary>>"


def _text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def leaf_digest(fields: list[str]) -> Column:
    """The SHA-256 of a row's ``fields``.

    A field is written as its length in UTF-8 bytes, a colon and its value, so
    that no text can pass for two fields; a null one is ``-``.
    """
    def written(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return _hash(F.concat(*[written(f) for f in fields]))


def number_rows(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add each row's place in its tree, ``at`` from 0, and the tree's ``size``.

    Rows are dealt out by ranges of their order and numbered within each range,
    so a tree with a third of all rows is spread like the rest.
    """
    dealt = rows.repartitionByRange(tree, *order).withColumn("part", F.spark_partition_id()).checkpoint()
    counts = dealt.groupBy(tree, "part").count()
    parts = Window.partitionBy(tree)
    counts = counts.select(
        tree, "part", F.sum("count").over(parts).alias("size"),
        (F.sum("count").over(parts.orderBy("part")) - F.col("count")).alias("before"))
    own = F.row_number().over(Window.partitionBy(tree, "part").orderBy(*order))
    return dealt.withColumn("own", own).join(counts, [tree, "part"]).select(
        *rows.columns, (F.col("before") + F.col("own") - 1).alias("at"), "size")


def _sibling(at: Column, offset: Column, width: int) -> Column:
    """The place of the node ``offset`` slots further in the same run, which closes to a ring."""
    if width == 2:
        return at.bitwiseXOR(offset)
    return at - at % width + (at + offset) % width


def _siblings(nodes: DataFrame, width: int) -> DataFrame:
    """Each node with the joined digests before and after it in its run of ``width``.

    ``nodes`` holds ``tree, at, size, digest, own``. A tree's only node has no
    ``step``, and stays as it is on all further levels.
    """
    offsets = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(width - 1).cast("long")))
    wanted = nodes.select("tree", "at", "size", offsets.alias("offset")).select(
        "tree", "at", "size", _sibling(F.col("at"), F.col("offset"), width).alias("sibling")).where("sibling < size")
    there = nodes.select("tree", F.col("at").alias("sibling"), "digest", "own")
    met = wanted.join(there, ["tree", "sibling"]).select(
        "tree", F.expr(f"at div {width}").alias("run"), "at", "size", F.struct("sibling", "digest").alias("node"),
        F.when(F.col("at") == F.col("sibling"), F.col("own")).alias("own"))
    # dealt out by runs, as the search for a node's parent needs them again
    runs = met.repartition("tree", "run").groupBy("tree", "run", "at", "size").agg(
        F.array_sort(F.collect_list("node")).alias("nodes"), F.first("own", ignorenulls=True).alias("own"))

    def joined(side: Column) -> Column:
        return F.aggregate(side, F.lit(b""), lambda done, node: F.concat(done, node["digest"]))

    step = F.struct(
        joined(F.filter("nodes", lambda n: n["sibling"] < F.col("at"))).alias("before"),
        joined(F.filter("nodes", lambda n: n["sibling"] > F.col("at"))).alias("after"))
    digest = F.element_at(F.filter("nodes", lambda n: n["sibling"] == F.col("at")), 1)["digest"]
    return runs.select("tree", "run", "at", "size", "own", digest.alias("digest"), F.when(F.col("size") > 1, step).alias("step"))


def _fold(digest: Column, steps: Column) -> Column:
    """The root that a digest and its siblings lead to."""
    return F.aggregate(
        steps, digest, lambda own, step: _hash(F.concat(_text(step["before"]), _text(own), _text(step["after"]))))


def _steps(step: str) -> Column:
    """A node's own step as an array; empty for a tree's only node."""
    return F.filter(F.array(step), lambda s: s.isNotNull())


def climb(leaves: DataFrame, width: int = WIDTH) -> tuple[list[DataFrame], DataFrame]:
    """All levels of every tree, leaves first, and the roots as ``tree, digest``.

    ``leaves`` holds ``tree, at, size, digest`` and ``own``, anything that goes
    with a leaf. The driver sees the size of the largest tree and nothing else.
    """
    most = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves
    while most > 1 or not levels:
        levels.append(_siblings(nodes, width).checkpoint())
        nodes = levels[-1].where(f"at % {width} = 0").select(
            "tree", F.col("run").alias("at"), F.ceil(F.col("size") / width).cast("long").alias("size"),
            _fold(F.col("digest"), _steps("step")).alias("digest"), F.lit(None).cast("int").alias("own"))
        most = -(-most // width)
    return levels, nodes.select("tree", "digest")


def descend(levels: list[DataFrame], heads: DataFrame) -> DataFrame:
    """``tree, own, digest`` of every leaf, with the siblings on its way up as ``steps``.

    ``heads`` holds ``tree``, the ``steps`` above each root, and any columns that
    all leaves of the tree are to get.
    """
    extra = [c for c in heads.columns if c not in ("tree", "steps")]
    above = heads.withColumn("run", F.lit(0).cast("long"))
    for level in reversed(levels):
        paths = level.join(above, ["tree", "run"]).select(
            "tree", "at", "own", "digest", F.concat(_steps("step"), F.col("steps")).alias("steps"), *extra)
        above = paths.select("tree", F.col("at").alias("run"), "steps", *extra)
    return paths.drop("at")


def audit_documents(
    recorded: DataFrame, current: DataFrame, id_col: str = "doc_id", group_col: str = "source",
    fields: list[str] | None = None, width: int = WIDTH,
) -> DataFrame:
    """Build the manifest of ``recorded`` and check the ``current`` documents against it.

    Leaves ascend by id within their group, equal ids by digest. Every ``width``
    nodes in a row make one parent until one is left, the group's root; these,
    ordered by group with the null group first, make the last tree alike.

    Returns per recorded row ``id_col, leaf, subroot, root, proof_sha256,
    folded_root, verified``. The proof is the digest of all siblings from the
    leaf up. ``folded_root`` is the root that the current document leads to; it
    is null if there is none with that id. Of current rows with one id, the one
    with the smallest digest counts. An empty table gives no rows.
    """
    ensure_checkpoint_dir(recorded.sparkSession)
    leaf = leaf_digest(fields or FIELDS)
    now = current.select(F.col(id_col).alias("now_id"), leaf.alias("now")).groupBy("now_id").agg(F.min("now").alias("now"))
    # the prefix tells a null group from an empty name, and sorts it first
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = recorded.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"))
    leaves = leaves.join(now, F.col("id").eqNullSafe(F.col("now_id")), "left")
    numbered = number_rows(leaves.drop("now_id"), "tree", ["id", "digest"])
    levels, roots = climb(numbered.select("tree", "at", "size", "digest", F.struct("id", "now").alias("own")), width)
    tops = number_rows(roots.select(F.lit("").alias("all"), "tree", "digest"), "all", ["tree"])
    above, root = climb(tops.select(F.col("all").alias("tree"), "at", "size", "digest", F.col("tree").alias("own")), width)
    heads = descend(above, root.select("tree", F.array().cast(STEPS).alias("steps"), F.col("digest").alias("root")))
    documents = descend(levels, heads.select(F.col("own").alias("tree"), "steps", F.col("digest").alias("subroot"), "root"))
    siblings = F.aggregate(
        "steps", F.lit(b""), lambda done, step: F.concat(done, step["before"], step["after"]))
    folded = _fold(F.col("own.now"), F.col("steps"))
    return documents.select(F.col("own.id").alias(id_col), "digest", "subroot", "root", siblings.alias("met"), folded.alias("folded")).select(
        id_col, _text(F.col("digest")).alias("leaf"), _text(F.col("subroot")).alias("subroot"), _text(F.col("root")).alias("root"),
        F.sha2(_text(F.col("met")), 256).alias("proof_sha256"), _text(F.col("folded")).alias("folded_root"),
        F.coalesce(F.col("folded") == F.col("root"), F.lit(False)).alias("verified"))
