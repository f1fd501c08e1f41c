"""Connected components of a link table by repeated contraction.

Every id points to its least neighbour, pointers are followed to their ends by pointer
jumping, and the links are redrawn between those ends. Each pass at least halves the ids
that still have links, and a chain of n ids needs about log2(n) jumps, so the number of
jobs grows with the logarithm of the longest path. There is no round limit: the loops end
when no link is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithweave.session import StateTables


def component_labels(links: DataFrame, name: str = "components") -> DataFrame:
    """Label every id of ``links(a, b)`` with the least id of its component.

    Returns ``(id, label)``, a table in the shared checkpoint folder. Ids may be of any
    type that can be ordered; links with a null end or between equal ids add nothing.
    """
    state = StateTables(links.sparkSession, name)
    links = state.put(links.where("a <> b").select(F.least("a", "b").alias("a"),
                                                   F.greatest("a", "b").alias("b")).distinct(), keep=None)
    labels = None
    while labels is None or not links.isEmpty():
        ends = links.select("a", "b").union(links.select("b", "a"))
        up = state.put(ends.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("up"))
                       .select("id", F.least("id", "up").alias("up"), F.lit(True).alias("moved")), keep=None)
        while not up.where("moved").isEmpty():
            over = up.select(F.col("id").alias("up"), F.col("up").alias("top"))
            up = state.put(up.join(over, "up").select("id", F.col("top").alias("up"),
                                                      (F.col("top") != F.col("up")).alias("moved")), keep=None)
        tops = up.select("id", F.col("up").alias("top"))
        if labels is None:
            labels = tops.withColumnRenamed("top", "label")
        else:
            labels = labels.join(tops.withColumnRenamed("id", "label"), "label", "left").select(
                "id", F.coalesce("top", "label").alias("label"))
        links = state.put(
            links.join(tops.withColumnRenamed("id", "a").withColumnRenamed("top", "ta"), "a")
            .join(tops.withColumnRenamed("id", "b").withColumnRenamed("top", "tb"), "b")
            .where("ta <> tb").select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b"))
            .distinct(), keep=None)
    return state.put(labels, keep=1)
