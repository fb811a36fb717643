"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from staysearch.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    ``links`` holds pairs ``(a, b)`` of longs in any order; pairs with a null
    or with two equal ends say nothing and are left out.  Returns
    ``(node, root)`` for every node with a link, roots included.

    Alternates two rewirings until nothing changes: every node first hangs
    its larger neighbours, then its smaller ones, under the smallest
    neighbour it sees.  Each is one partial aggregation and one join, so a
    node with millions of links is split like any other skewed join key.
    """
    links = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a is not null and b is not null and a <> b").distinct(),
        "links",
    )
    state = _fingerprint(links)
    while state[0]:
        links = stored(_hang_smaller(_hang_larger(links)), "links")
        state, before = _fingerprint(links), state
        if state == before:
            break
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(nodes.select(F.col("root").alias("node"), "root").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links, to see whether a pass changed any."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (
        both.where("b > a").join(least, "a")
        .select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
        .distinct()
    )


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
