"""Connected components of an edge list.

Every round gives each vertex the smallest label among its own and its neighbours', then replaces
each label by that label's own label.  The second step doubles the distance a label travels, so a
chain of n vertices settles in about log(n) rounds.  Rounds go on until no label changes: a result is
never partial.  Each round's labels are checkpointed, so the plan does not grow with the rounds, and
neighbours meet in aggregations by minimum, which Spark combines before the shuffle, so a vertex with
very many neighbours is no large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import shared_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex of ``edges``; component is the smallest vertex of its component.

    Edges have no direction.  Repeated edges and loops change nothing; an edge with a NULL end is ignored.
    """
    shared_dir(edges.sparkSession)
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    both = ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("vertex")).agg(F.min(F.least("a", "b")).alias("label")).checkpoint()
    while True:
        offers = both.join(labels.select(F.col("vertex").alias("b"), "label"), "b").groupBy(
            F.col("a").alias("vertex")
        ).agg(F.min("label").alias("offer"))
        offered = labels.join(offers, "vertex").select(
            "vertex", F.col("label").alias("old"), F.least("label", "offer").alias("label")
        )
        jumps = offered.select(F.col("vertex").alias("label"), F.col("label").alias("further"))
        updated = offered.join(jumps, "label").select(
            "vertex", F.col("further").alias("label"), (F.col("further") < F.col("old")).alias("changed")
        ).checkpoint()
        labels = updated.select("vertex", "label")
        if updated.where("changed").isEmpty():
            return labels.withColumnRenamed("label", "component")
