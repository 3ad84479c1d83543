"""Connected components over an edge DataFrame.

The graph is contracted until no edge is left. In each round every node
that has a smaller neighbour hooks onto the smallest one; the trees this
makes are flattened by following parents, which halves their depth each
time; then every tree becomes one node, named after its smallest member,
and edges inside a tree disappear. Of any two neighbours at least one
hooks, so each round leaves at most half of the nodes that still have
edges, whatever the shape of the graph or the order of the ids. The number
of steps grows with the logarithm of the graph's size, long chains
included, and the work of a round shrinks with the edges that are left.

Every step is joins and aggregates. A node with very many edges is
pre-aggregated before it is shuffled and split as a skewed join key by
AQE. Each step is written to the shared checkpoint folder and read back, so
a lost executor repeats one step, and Spark plans the next one from the
real, shrinking sizes. The driver reads only whether rows are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.session import new_work_dir
from pantry.sources.files import write_table


def _stored(df: DataFrame) -> DataFrame:
    return write_table(df, new_work_dir(df.sparkSession, "components"))


def _flatten(parents: DataFrame) -> DataFrame:
    """(node, parent) with every node pointing straight at its tree's root."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_above"))
        parents = _stored(
            parents.join(above, "parent", "left").select("node", F.coalesce("_above", "parent").alias("parent"), F.col("_above").isNotNull().alias("_moved"))
        )
        moved = not parents.where("_moved").isEmpty()
        parents = parents.select("node", "parent")
        if not moved:
            return parents


def _tidy(edges: DataFrame) -> DataFrame:
    """Each edge once, from its smaller to its greater end."""
    ordered = edges.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return _stored(ordered.distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that ``edges`` (columns src, dst) joins to another.

    component is the smallest node id in the node's component. Node ids may
    be of any orderable type; edges with a null end and self-loops are ignored.
    """
    left = _tidy(edges.select("src", "dst"))
    labels = left.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not left.isEmpty():
        parents = _flatten(left.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("parent")))
        labels = labels.join(parents.withColumnRenamed("node", "component"), "component", "left").select(
            "node", F.coalesce("parent", "component").alias("component")
        )
        for end in ("src", "dst"):
            left = left.join(parents.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("parent", end)).drop("parent")
        left = _tidy(left)
    return _stored(labels)
