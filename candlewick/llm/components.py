"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.stored import spread_join, stored


def _scrambled(node: str) -> F.Column:
    """An id behind its hash, to order ids at random; otherwise ids that rise along a chain would merge link by link."""
    return F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("id"))


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace a column's values by their labels; values without a label stay."""
    found = spread_join(rows, labels.select(F.col("node").alias(column), "label"), [column])
    return found.withColumn(column, F.coalesce("label", column)).select(*rows.columns)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, from links with the long columns a and b.

    Returns node and component, the smallest node that can be reached.  In each
    pass every node joins its lowest neighbour, and the links are redrawn between
    the merged nodes; each pass merges at least half of the nodes that still have links.  Repeated links and links of a node to itself do no harm.
    """
    edges = stored(links.select(_scrambled("a").alias("a"), _scrambled("b").alias("b")), "links")
    ids = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    nodes = ids.select("node", _scrambled("node").alias("group"))
    while not (edges := edges.filter("a != b")).isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
        labels = stored(lowest.filter("label < node"), "labels")
        edges = stored(_relabel(_relabel(edges, "a", labels), "b", labels).distinct(), "links")
        nodes = stored(_relabel(nodes, "group", labels), "nodes")
    components = nodes.groupBy("group").agg(F.min("node").alias("component"))
    return spread_join(nodes, components, ["group"]).select("node", "component")
