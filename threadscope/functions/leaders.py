"""Leader selection: the label of a group's first row by one metric.

Rows are ordered by the metric descending with nulls last, then by the label
ascending (code-point order) with nulls last. So ties always resolve the same
way, and when every metric is null the smallest label still wins. The choice is
one ``min_by`` per leader over a sortable struct key, which Spark evaluates
with partial aggregation on each side of the shuffle, so one huge group is never
gathered in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# (output column, metric column, label column) for the five per-batch leaders.
LEADER_SPECS = [
    ("most_upvoted_author", "upvotes", "author"),
    ("higher_downvotes_title", "downvotes", "title"),
    ("most_num_comments_title", "num_comments", "title"),
    ("highest_score_title", "score", "title"),
    ("highest_comment_karma_author", "comment_karma", "author"),
]


def leader(metric: str, label: str) -> Column:
    """Label of the first row ordered by ``metric`` DESC NULLS LAST, ``label`` ASC NULLS LAST.

    Widening the metric before negating it keeps the smallest INT orderable.
    """
    m = F.col(metric).cast("bigint")
    key = F.struct(m.isNull(), -m, F.col(label).isNull(), F.col(label))
    return F.min_by(F.col(label), key)


def leader_columns(specs=LEADER_SPECS) -> list[Column]:
    return [leader(metric, label).alias(name) for name, metric, label in specs]
