"""Merkle manifest of a table: one digest for all rows, and a proof for each.

The rows of every group (a source, say), in order, are the leaves of a tree of
runs of three, and the groups' roots are the leaves of a tree above them. A row's
proof holds the digests beside its path. Whoever trusts the root can check one
row with it, and needs no other row.

Trees are built in blocks of at most 729 rows. A row's rank within its block has
six base-3 digits; grouping them away one after another nests each run's children
in a struct, all after one shuffle. Going down the nested structs again gives all
proofs of a block at once, without a join. Only blocks, not rows, are joined with
what lies above them, so no task holds more than a block however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from threadscope.session import cut_lineage

RUN = 3
LEVELS = 6
BLOCK = RUN ** LEVELS

_PATH = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of the values, each behind its length in bytes, so that no two
    different rows spell the same input. A null is a lone ``-``."""
    def spelled(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[spelled(F.col(v) if isinstance(v, str) else v) for v in values]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and a proof."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step.left, below, step.right), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.left, step.right)), ""), 256)


def prove(rows: DataFrame, leaf: Column, group: Column, order: Column, keep: list[Column]) -> DataFrame:
    """Every row's proof: ``kept`` (a struct of the columns ``keep``), ``leaf``,
    ``subroot`` (of its group), ``root`` (of the table) and ``proof``.

    ``proof`` has one entry a level, lowest first: the digests to the left and to
    the right of the row's path within its run, joined, empty where there are none.
    Null groups form one group, before all others; null orders come first. Rows
    equal in order are sorted by their leaf and kept values, so repeated rows get
    proofs of their own. An empty table gives no rows.
    """
    # Written before it is sorted: sampling for the sort would hash all rows again.
    leaves = cut_lineage(rows.select(group.alias("group"), order.alias("order"), leaf.alias("digest"),
                                     F.struct(*keep).alias("kept")))

    def above_groups(roots: DataFrame) -> DataFrame:
        groups = _ranked(roots.select(F.lit(0).alias("group"), F.col("group").alias("order"), "digest",
                                      F.struct("group", F.col("digest").alias("subroot")).alias("kept")))
        return _climb(groups, _nothing_above).select("kept.group", "path", F.array_append(
            F.array("kept.subroot"), F.col("roots")[0]).alias("roots"))

    return _climb(_ranked(leaves), above_groups).select(
        "kept", F.col("digest").alias("leaf"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"),
        F.col("path").alias("proof"))


def check_copy(documents: DataFrame, received: Column) -> DataFrame:
    """Whether a received copy of each document's text belongs to the manifest of
    ``documents`` (doc_id, source, lang, n_chars, text; more columns are ignored).

    One row per document: ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256``, ``folded_root`` (from the received text and the original
    proof) and ``verified``. Nulls and empty texts have leaves of their own.
    """
    copy = leaf_digest("doc_id", "source", "lang", "n_chars", received)
    proofs = prove(documents, leaf_digest("doc_id", "source", "lang", "n_chars", "text"),
                   F.col("source"), F.col("doc_id"), [F.col("doc_id"), copy.alias("copy")])
    return (proofs.select("kept.doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                          folded_root(F.col("kept.copy"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def _ranked(rows: DataFrame) -> DataFrame:
    """Each row's ``rank`` in its group, from 0, and the group's ``total``.

    Rows are sorted across partitions. A rank is the row's place in its partition
    plus the group's rows in earlier ones: one small row per partition and group.
    """
    keys = ["group", "order", "digest", "kept"]
    placed = cut_lineage(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    whole = Window.partitionBy("group")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("group", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select(F.col("group").alias("of"), "part", F.sum("n").over(whole).alias("total"),
                      (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (placed.join(starts, F.col("group").eqNullSafe(F.col("of")) & (part == F.col("part")))
            .select("group", (F.col("place") + F.col("shift")).alias("rank"), "total", "digest", "kept"))


def _climb(nodes: DataFrame, above_groups: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every node's ``path`` to the top, with its ``kept``, ``digest`` and ``roots``.

    ``above_groups`` takes each group's root (``group``, ``digest``) and returns
    its ``path`` and ``roots`` from there on.
    """
    blocks = cut_lineage(_nested(nodes))
    largest = blocks.agg(F.max("total")).first()[0] or 0
    if largest <= BLOCK:
        above = above_groups(blocks.select("group", "digest")).withColumn("block", F.lit(0).cast("long"))
    else:
        upper = blocks.select("group", F.col("block").alias("rank"), _nodes_left(LEVELS).alias("total"), "digest",
                              F.struct("group", "block").alias("kept"))
        above = _climb(upper, above_groups).select("kept.group", "kept.block", "path", "roots")
    above = above.select(F.struct("group", "block").alias("at"), "path", "roots")
    return (blocks.join(above, F.struct("group", "block") == F.col("at"))
            .select("roots", F.explode(_unfolded(F.col("children"), F.col("path"), LEVELS - 1)).alias("found"))
            .select("found.*", "roots"))


def _nothing_above(roots: DataFrame) -> DataFrame:
    return roots.select("group", F.array().cast(_PATH).alias("path"), F.array("digest").alias("roots"))


def _nodes_left(level: int) -> Column:
    """How many nodes a group of ``total`` has after ``level`` levels."""
    return F.ceil(F.col("total") / RUN ** level).cast("long")


def _nested(nodes: DataFrame) -> DataFrame:
    """One row per block of a group: its ``digest`` and its nested ``children``."""
    digit = [F.floor(F.col("rank") / RUN ** level) % RUN for level in range(LEVELS)]
    tree = (nodes.select("group", F.floor(F.col("rank") / BLOCK).alias("block"), "total",
                         *[d.cast("int").alias(f"digit{level}") for level, d in enumerate(digit)], "digest",
                         F.struct("kept").alias("below"))
            .repartition("group", "block"))
    for level in range(LEVELS):
        child = F.struct(F.col(f"digit{level}").alias("digit"), "digest", "below")
        run = tree.groupBy("group", "block", "total", *[f"digit{left}" for left in range(level + 1, LEVELS)]).agg(
            F.sort_array(F.collect_list(child)).alias("children"))
        # A node that is alone in its whole group is the root already.
        digest = F.when(_nodes_left(level) > 1, F.sha2(F.array_join("children.digest", ""), 256)).otherwise(
            F.col("children")[0].digest)
        tree = run.withColumn("digest", digest).withColumn("below", F.struct("children")).drop("children")
    return tree.select("group", "block", "total", "digest", "below.children")


def _unfolded(children: Column, above: Column, level: int) -> Column:
    """All leaves below ``children`` as an array of ``kept``, ``digest`` and ``path``."""
    def beside(start: Column, length: Column) -> Column:
        return F.array_join(F.transform(F.slice(children, start, length), lambda node: node.digest), "")

    def descend(child: Column, at: Column) -> Column:
        step = F.struct(beside(F.lit(1), at).alias("left"), beside(at + 2, F.lit(RUN)).alias("right"))
        path = F.concat(F.filter(F.array(step), lambda _: _nodes_left(level) > 1), above)
        if level:
            return _unfolded(child.below.children, path, level - 1)
        return F.array(F.struct(child.below.kept.alias("kept"), child.digest.alias("digest"), path.alias("path")))

    return F.flatten(F.transform(children, descend))
