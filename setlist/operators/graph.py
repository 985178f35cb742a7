"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist import workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(src, dst)`` to the least node reachable from it.

    Returns ``node, component`` for all nodes but the least of each component,
    which stands for itself; so does a node without edges.  Rows with a null
    end, loops and repeated edges change nothing.

    Each round links every node's larger neighbours to its least neighbour and
    then every node to the least of its smaller ones ("large star" and "small
    star").  Long chains halve from round to round, and the loop ends when a
    round changes no edge.  A node's least neighbour is a partial aggregate
    joined back to its edges, so a hub with a large share of all edges is split
    like any skewed join.  Every round is checkpointed to the shared folder.
    """
    workspace.shared_dir(edges.sparkSession)
    pairs = (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(pairs)
    while state[0]:
        pairs = _small_star(_large_star(pairs)).checkpoint()
        previous, state = state, _fingerprint(pairs)
        if state == previous:
            break
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("a").agg(F.min("b").alias("m"))
    ends = F.explode(F.array(F.col("a"), F.col("b"))).alias("a")
    return pairs.join(least, "a").select(ends, F.col("m").alias("b")).filter(F.col("a") != F.col("b")).distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    edge = F.xxhash64("a", "b")
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(edge), F.sum(F.shiftright(edge, 20))).first())
