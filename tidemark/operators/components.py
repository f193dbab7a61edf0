"""Connected components of large graphs.

``component_labels`` works on pairs of linked nodes. It alternates two steps
(large star and small star, Kiveris et al., "Connected Components in MapReduce
and Beyond"): every node hands its neighbours to the smallest node it knows,
first the larger neighbours, then the smaller ones. Links turn into stars
around the smallest node of each component in about log(longest chain) rounds,
and their number never grows. The links are written to the session's
checkpoint folder each round, which keeps lineage short and survives lost
executors. A node with a huge number of links only costs a partial aggregate
and a join that Spark can split.

``connected_components`` does the same for nodes that share a token (a taxpayer
number, an e-mail key...), by linking every holder of a token to its smallest
holder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.workspace import materialize


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
    return tuple(row)


def component_labels(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return (node, component) for every node with a link to another one;
    ``component`` is the smallest node of its component. Pairs may repeat, stand
    in either order, or link a node to itself; pairs with a null are ignored."""
    links = materialize(
        pairs.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    before = _fingerprint(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(small.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct())
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def connected_components(edges: DataFrame, node: str = "node", token: str = "token") -> DataFrame:
    """Return (node, component, size) for nodes in components of two or more
    nodes; ``component`` is the smallest node id of the component."""
    e = materialize(edges.select(F.col(node).alias("n"), F.col(token).alias("t")).dropna().distinct())
    smallest = e.groupBy("t").agg(F.min("n").alias("m"), F.count("*").alias("k")).where("k > 1").select("t", "m")
    labels = component_labels(e.join(smallest, "t"), "n", "m")
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias(node), "component", "size")
