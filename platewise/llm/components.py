"""Connected components of a link table that may hold very large components.

Links are kept as ``child -> parent`` with the parent the smaller id. A round replaces
every child's parents by its smallest one, links the other parents to that one, and lets
each child skip its parent for its grandparent. The table never grows, chains halve in
each round, and no step gathers a node's links in one task: they are only aggregated or
joined, so adaptive execution can split a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(
        links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent")), F.sum(F.col("parent").cast("double"))).first()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``child`` and ``parent``, bigint)
    that isn't itself the smallest of its component; ``component`` is that smallest node.

    Self-links, repeated links and links with a null end add nothing. An empty table gives an
    empty result.
    """
    links = materialize(
        links.where("child <> parent")
        .select(F.greatest("child", "parent").alias("child"), F.least("child", "parent").alias("parent"))
        .distinct()
    )
    state = _state(links)
    while True:
        lowest = materialize(links.groupBy("child").agg(F.min("parent").alias("parent")))
        low = lowest.select(F.col("child").alias("node"), F.col("parent").alias("low"))
        others = (
            links.join(low, F.col("child") == F.col("node"))
            .where("parent > low")
            .select(F.col("parent").alias("child"), F.col("low").alias("parent"))
        )
        links = materialize(
            lowest.union(others)
            .join(low, F.col("parent") == F.col("node"), "left")
            .select("child", F.coalesce("low", "parent").alias("parent"))
            .distinct()
        )
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("child").alias("node"), F.col("parent").alias("component"))
