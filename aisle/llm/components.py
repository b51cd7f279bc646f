"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.rows import written


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    both = links.union(links.select("low", "node")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    return both.join(smallest, "node").filter("other > node").select(F.col("other").alias("node"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; needs ``node > low``."""
    smallest = links.groupBy("node").agg(F.min("low").alias("root"))
    moved = links.join(smallest, "node").filter("low > root").select(F.col("low").alias("node"), "root")
    return moved.union(smallest).toDF("node", "low").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, low): every linked node but the smallest of its component, with that smallest node.

    ``links`` has two columns of one orderable type, in any direction. Stars
    are rebuilt until nothing changes, which takes about log2 of the longest
    path rounds. Each round is written to the shared folder, so a lost
    executor never restarts the chain.
    """
    a, b = links.columns
    current = written(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                      .filter("node > low").distinct(), "components")
    state = None
    while True:
        before, state = state, current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before or not state[0]:
            return current
        current = written(_small_star(_large_star(current)), "components")
