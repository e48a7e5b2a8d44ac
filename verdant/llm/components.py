"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Name every node's component by its smallest node: (node, component).

    ``links`` has columns a and b. In every round each node learns its smallest neighbour, hands
    it to the others, and skips to that neighbour's own smallest one, so that the rounds grow
    with the logarithm of the longest chain. Only links are shuffled, and never gathered.
    """

    def measured(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = stored(edges.where("a > b").distinct(), "components")
        return edges, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, state = measured(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        pairs = edges.join(least, "a")
        pairs = pairs.select("a", F.col("low").alias("b")).unionAll(pairs.select(F.col("b").alias("a"), F.col("low").alias("b"))).where("a > b").distinct()
        skip = least.select(F.col("a").alias("b"), "low")
        edges, now = measured(pairs.join(skip, "b", "left").select("a", F.coalesce("low", "b").alias("b")))
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots.select("node", F.col("node").alias("component")))
