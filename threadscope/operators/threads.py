"""Comment-thread graph algorithms on the adjacency list.

Threads can be thousands of levels deep and one thread may hold a large share
of all comments, so nothing here walks a thread in one task. Chains are
resolved by pointer jumping: every round each unresolved comment replaces its
pointer with its pointer's pointer, so a chain of length L resolves in about
log2(L) rounds of one join each. Subtree sizes add up counts from below while
the pointers double. Every round's state is checkpointed to the shared folder,
which bounds lineage and lets a lost executor recompute one round only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ..session import cut_lineage
from .enrich import distinct_comments

DONE, PENDING, BROKEN = 0, 1, 2


def _jump(pending: DataFrame, known: DataFrame) -> DataFrame:
    """One pointer jump: each pending row looks up its ancestor's state and
    either settles (ancestor settled) or points twice as far."""
    look = known.select(F.col("id").alias("a_id"), F.col("status").alias("a_status"),
                        F.col("anc").alias("a_anc"), F.col("dist").alias("a_dist"),
                        F.col("root").alias("a_root"), F.col("depth").alias("a_depth"))
    st = F.col("a_status")
    return pending.join(look, F.col("anc") == F.col("a_id"), "left").select(
        "id", "sid",
        F.when(st == DONE, DONE).when(st == PENDING, PENDING).otherwise(BROKEN).alias("status"),
        F.when(st == PENDING, F.col("a_anc")).alias("anc"),
        F.when(st == PENDING, F.col("dist") + F.col("a_dist")).alias("dist"),
        F.when(st == DONE, F.col("a_root")).alias("root"),
        F.when(st == DONE, F.col("dist") + F.col("a_depth")).alias("depth"))


def _resolve(state: DataFrame) -> DataFrame:
    """Pointer-jump until no pending chain resolves any more.

    ``state``: id, status, anc, dist, root, depth. Pending rows point at
    ``anc`` ``dist`` links up. Each round the pending row nearest the end of
    its chain always settles, so a round that settles nothing leaves only
    chains that never end (loops and chains leading into loops), which stay
    pending. A chain of length L settles in about log2(L) rounds.

    Only moving rows are rewritten: each round writes the pending rows' new
    pointers once, rows settled in that round join the read-only set of
    settled rows, and the lookup side is settled rows plus pending rows. The
    first jump runs together with building the initial state.
    """
    first = _jump(state.where(F.col("status") == PENDING), state)
    state = cut_lineage(state.where(F.col("status") != PENDING).unionByName(first))
    settled = [state.where(F.col("status") != PENDING)]
    pending = state.where(F.col("status") == PENDING)
    count = pending.count()
    while count:
        known = reduce(DataFrame.unionByName, settled + [pending])
        moved = cut_lineage(_jump(pending, known))
        settled.append(moved.where(F.col("status") != PENDING))
        pending = moved.where(F.col("status") == PENDING)
        now = pending.count()
        if now == count:
            break
        count = now
    return reduce(DataFrame.unionByName, settled + [pending])


def _initial_state(comments: DataFrame, same_post: bool) -> DataFrame:
    """Pointer state before any jump. A link counts when the parent exists
    (and, with ``same_post``, belongs to the same post)."""
    nodes = distinct_comments(comments).select(F.col("comment_id").alias("id"),
                                               F.col("submission_id").alias("sid"), "parent_id")
    parents = nodes.select(F.col("id").alias("p_id"), F.col("sid").alias("p_sid"))
    # Top-level comments look up themselves: as nulls they would all meet in one task.
    linked = nodes.join(parents, F.coalesce("parent_id", "id") == F.col("p_id"), "left")
    valid = F.col("p_id").isNotNull()
    if same_post:
        valid = valid & (F.col("p_sid") == F.col("sid"))
    top = F.col("parent_id").isNull()
    return linked.select(
        "id", "sid",
        F.when(top, DONE).when(valid, PENDING).otherwise(BROKEN).alias("status"),
        F.when(~top & valid, F.col("parent_id")).alias("anc"),
        F.when(~top & valid, F.lit(1)).alias("dist"),
        F.when(top, F.col("id")).alias("root"),
        F.when(top, F.lit(1)).alias("depth"))


def comment_depths(comments: DataFrame) -> DataFrame:
    """Depth (top level = 1) and top-level ancestor of every comment.
    Chains reaching a missing parent, another post's comment or a loop get nulls."""
    state = _resolve(_initial_state(comments, same_post=True))
    ok = F.col("status") == DONE
    return state.select(F.col("id").alias("comment_id"), F.col("sid").alias("submission_id"),
                        F.when(ok, F.col("depth")).cast("int").alias("depth"),
                        F.when(ok, F.col("root")).alias("root_id"))


def thread_shape(comments: DataFrame, depths: DataFrame | None = None) -> DataFrame:
    """Per post: comments, reachable ones, orphans, maximum depth and the size
    of the largest top-level subthread."""
    d = depths if depths is not None else comment_depths(comments)
    per_root = (d.where(F.col("root_id").isNotNull())
                .groupBy("submission_id", "root_id").agg(F.count(F.lit(1)).alias("_size"))
                .groupBy("submission_id").agg(F.max("_size").alias("_largest")))
    per_post = (d.groupBy("submission_id")
                .agg(F.count(F.lit(1)).alias("comments"),
                     F.count("depth").alias("reachable"),
                     F.max("depth").alias("max_depth")))
    return (per_post.join(per_root, ["submission_id"], "left")
            .select("submission_id", "comments", "reachable",
                    (F.col("comments") - F.col("reachable")).alias("orphans"),
                    F.col("max_depth").cast("int"),
                    F.coalesce("_largest", F.lit(0)).cast("bigint").alias("largest_subthread")))


def subtree_sizes(comments: DataFrame, depths: DataFrame | None = None) -> DataFrame:
    """Direct replies and all replies beneath every comment reachable from its
    thread's top level.

    One doubling loop. Before a round, ``above`` is a comment's ancestor ``span``
    levels up and ``within`` counts the comments fewer than ``span`` levels below
    it, itself included. A round adds the counts of the comments exactly ``span``
    levels below and points twice as far up, so a thread of depth d takes about
    log2(d) rounds. Depths tell which comments still have such an ancestor: only
    those are joined.
    """
    d = depths if depths is not None else comment_depths(comments)
    state = cut_lineage(
        d.where(F.col("depth").isNotNull())
        .join(distinct_comments(comments).select("comment_id", F.col("parent_id").alias("above")), "comment_id")
        .select("comment_id", "submission_id", "depth", "above", F.lit(1).cast("bigint").alias("within"),
                F.lit(0).cast("bigint").alias("direct_replies")))
    deepest = state.agg(F.max("depth")).first()[0] or 1
    span = 1
    while span < deepest:
        lower = state.where(F.col("depth") > span)
        below = lower.groupBy(F.col("above").alias("_id")).agg(F.sum("within").alias("_below"))
        further = lower.select(F.col("comment_id").alias("_from"), F.col("above").alias("_to"))
        moved = (state.where(F.col("depth") > 2 * span).join(further, F.col("above") == F.col("_from"))
                 .withColumn("above", F.col("_to")).drop("_from", "_to"))
        ended = state.where(F.col("depth") <= 2 * span).withColumn("above", F.lit(None).cast("string"))
        added = F.coalesce("_below", F.lit(0))
        state = cut_lineage(
            moved.unionByName(ended).join(below, F.col("comment_id") == F.col("_id"), "left")
            .select("comment_id", "submission_id", "depth", "above", (F.col("within") + added).alias("within"),
                    (added if span == 1 else F.col("direct_replies")).alias("direct_replies")))
        span *= 2
    return state.select("comment_id", "submission_id", "direct_replies", (F.col("within") - 1).alias("descendants"))


def comment_cycles(comments: DataFrame) -> DataFrame:
    """Comments lying on a loop of parent links (across posts), with the
    loop's length and smallest id.

    Chains that end are resolved away first; the remaining comments each have
    exactly one successor inside the remaining set. After r doublings with
    2^r at least the set's size, every comment's 2^r-th successor lies on its
    loop, and the minimum id along a 2^r-long path from a loop member covers
    the whole loop.
    """
    state = _resolve(_initial_state(comments, same_post=False))
    rest = cut_lineage(state.where(F.col("status") == PENDING)
                       .join(distinct_comments(comments).select(F.col("comment_id").alias("id"), "parent_id"), "id")
                       .select("id", F.col("parent_id").alias("nxt"), F.col("id").alias("pmin")))
    size = rest.count()
    if size == 0:
        return state.limit(0).select(F.col("id").alias("comment_id"), F.lit(0).alias("cycle_length"),
                                     F.col("id").alias("cycle_min_id"))
    for _ in range(max(1, int(size).bit_length()) + 1):
        look = rest.select(F.col("id").alias("_i"), F.col("nxt").alias("_n"), F.col("pmin").alias("_p"))
        rest = cut_lineage(rest.join(look, F.col("nxt") == F.col("_i"))
                           .select("id", F.col("_n").alias("nxt"), F.least("pmin", "_p").alias("pmin")))
    on_loop = rest.select(F.col("nxt").alias("id")).distinct()
    members = on_loop.join(rest.select("id", "pmin"), "id")
    lengths = members.groupBy("pmin").agg(F.count(F.lit(1)).alias("cycle_length"))
    return (members.join(lengths, "pmin")
            .select(F.col("id").alias("comment_id"), F.col("cycle_length").cast("int"),
                    F.col("pmin").alias("cycle_min_id")))


def orphan_comments(comments: DataFrame) -> DataFrame:
    """Replies whose direct parent is missing or belongs to another post."""
    c = distinct_comments(comments)
    parents = c.select(F.col("comment_id").alias("_pid"), F.col("submission_id").alias("_psid"))
    return (c.where(F.col("parent_id").isNotNull())
            .join(parents, F.col("parent_id") == F.col("_pid"), "left")
            .where(F.col("_pid").isNull() | (F.col("_psid") != F.col("submission_id")))
            .select("comment_id", "submission_id", "parent_id",
                    F.when(F.col("_pid").isNull(), "missing_parent").otherwise("cross_post_parent").alias("reason")))
