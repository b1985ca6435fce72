"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.tables import ensure_checkpoint_dir


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """Link the neighbours above each node ``u``, and ``u`` itself, to the least node known to ``u``."""
    least = edges.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, named by its least node.

    ``edges`` has two columns of one integer type, ``u`` and ``v``; direction,
    repeats and loops do not matter. Returns ``node`` and ``component``.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its least neighbour, then do the same for its smaller ones.
    Every component shrinks to a star around its least node in few rounds,
    however long its chains are, and a node's neighbours are reduced to their
    least one inside each task before they are shuffled. Each round's edges
    are checkpointed to shared storage, so a lost executor costs one round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (
        edges.where("u != v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            _linked_to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        ).distinct()
        small = _linked_to_least(large)
        edges = (
            small.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(small.select("u", F.col("least").alias("v")))
            .where("u != v")
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
