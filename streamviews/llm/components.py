"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from streamviews.llm.corpus import store


def _nearer(edges: DataFrame, all_neighbours: bool) -> DataFrame:
    """One star step: hang the neighbours of each node below the smallest of
    them and the node itself.  Either the greater neighbours move, or the
    smaller ones together with the node."""
    if all_neighbours:
        edges = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    joined = edges.join(least, F.col("high") == F.col("node"))
    if all_neighbours:
        moved = joined.filter("low > high").select(F.col("low").alias("high"), F.least("least", "node").alias("low"))
    else:
        moved = joined.filter("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        moved = moved.union(least.select("node", "least"))
    return moved.distinct()


def _finished(edges: DataFrame) -> bool:
    """Whether each node hangs below one other, which hangs below none."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")).union(
        edges.select("low", F.lit(0), F.lit(1))
    )
    met = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return met.filter((F.col("above") > 1) | (F.col("above") * F.col("below") > 0)).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with,
    for all nodes but those smallest ones.

    ``links`` has two long columns, in any direction and with repetitions.
    Alternating star steps shorten all paths to one link in a logarithmic
    number of rounds.  Each round is written out, so a lost executor costs at
    most one round.
    """
    a, b = links.columns
    edges = store(
        links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "components"
    )
    while not _finished(edges):
        edges = store(_nearer(_nearer(edges, True), False), "components")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The ``groups`` that :func:`components` found, after further ``links``.

    Only the groups that the links connect are searched for paths, each as
    one node, so the work follows the number of new links."""
    a, b = links.columns
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    for side in ("a", "b"):
        top = groups.select(F.col("node").alias(side), F.col("component").alias("top"))
        ends = ends.join(top, side, "left").withColumn(side, F.coalesce("top", side)).drop("top")
    moved = components(ends)
    now = moved.select(F.col("node").alias("was"), F.col("component").alias("now"))
    kept = groups.join(now, F.col("component") == F.col("was"), "left").select("node", F.coalesce("now", "component").alias("component"))
    return store(kept.union(moved), "components")
