"""Connected components of a large set of links, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Label every node of (``a``, ``b``) links with the smallest node it is connected to: (``node``, ``label``).

    Each pass hooks every node to its smallest smaller neighbour, shortens the
    chains this makes, and goes on with the links between different trees. A node
    with very many links is a partial minimum, not a group. Needs a checkpoint folder.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    while not links.isEmpty():
        parents = links.groupBy("a").agg(F.min("b").alias("parent")).checkpoint()
        while True:
            up = parents.select(F.col("a").alias("parent"), F.col("parent").alias("above"))
            jumped = parents.join(up, "parent", "left")
            if jumped.where("above IS NOT NULL").isEmpty():
                break
            parents = jumped.select("a", F.coalesce("above", "parent").alias("parent")).checkpoint()
        labels = _lift(labels, "label", parents).checkpoint()
        links = _lift(_lift(links, "a", parents), "b", parents).where("a != b")
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    return labels


def _lift(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace a node by its tree's root, where it has one."""
    roots = parents.select(F.col("a").alias(column), F.col("parent").alias("root"))
    return df.join(roots, column, "left").withColumn(column, F.coalesce("root", column)).drop("root").select(*df.columns)
