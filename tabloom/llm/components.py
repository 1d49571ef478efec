"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the smallest node of its component.

    Two steps take turns: every node hands its larger neighbours to its
    smallest one, then its smaller ones. The links turn into one star for each
    component after a number of rounds that grows with the logarithm of its
    size. Links are only grouped and joined, never collected, and each round is
    written so that a lost executor doesn't repeat the earlier ones. Loops and
    repeated links do no harm.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionAll(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionAll(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = stored(links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionAll(least.select("a", F.col("m").alias("b"))).distinct())
        roots = links.select("b").distinct()
        # all stars: no node that others hang on hangs on another one itself
        if links.join(roots.withColumnRenamed("b", "a"), "a", "left_semi").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots.select(F.col("b").alias("node"), "b"))
