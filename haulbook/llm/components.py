"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.workspace import Workspace


def _hook(edges: DataFrame, towards: str) -> DataFrame:
    """Join each node's chosen neighbours to the smallest node it sees.

    ``towards='larger'`` re-hangs a node's larger neighbours, ``'smaller'`` its
    smaller ones and the node itself. Edges are ``a > b``.
    """
    if towards == "larger":
        seen = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        least = seen.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        moved = seen.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("low").alias("b"))
    else:
        seen = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        least = seen.groupBy("u").agg(F.min("v").alias("low"))
        moved = seen.join(least, "u").select(F.col("v").alias("a"), F.col("low").alias("b"))
        moved = moved.union(least.select("u", "low"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Return ``node``, ``root`` (the smallest node of its component) for every linked node.

    ``links`` has two comparable columns. Each round re-hangs neighbours onto
    the smallest node seen, which needs a number of rounds logarithmic in the
    length of a chain; the edges of a round are written once and the previous
    round's are removed. The end is reached when a round changes no edge.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges, before = work.save(edges, "edges"), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before = mark
        contracted = work.save(_hook(_hook(edges, "larger"), "smaller"), "edges")
        work.drop(edges)
        edges = contracted
