"""Connected components of a link table, by contracting it to the smallest nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.session import new_run_dir, work_dir


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the work folder and read back.

    A checkpoint keeps the size Spark estimated for its plan, a product over all joins. Over many rounds
    that number gets so long that planning takes minutes; files have their true size.
    """
    path = new_run_dir(rows.sparkSession, "components")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _roots(links: DataFrame) -> DataFrame:
    """(root, of): every linked node points to its smallest neighbour, and pointers are followed to their ends."""
    both = links.select("a", "b").union(links.select("b", "a"))
    pointers = _stored(both.groupBy(F.col("a").alias("of")).agg(F.least("of", F.min("b")).alias("root")))
    while True:
        ends = pointers
        for column in ("next", "end"):  # two steps at once; all have arrived if the second leads nowhere
            ahead = pointers.select(F.col("of").alias("via"), F.col("root").alias(column))
            ends = ends.join(ahead, ends[ends.columns[-1]] == ahead.via).drop("via")
        moved = _stored(ends.select("of", F.col("end").alias("root"), "next"))
        pointers = moved.select("of", "root")
        if moved.where("root != next").isEmpty():
            return pointers


def _contracted(links: DataFrame, roots: DataFrame) -> DataFrame:
    """The links between different roots, each once; a node without a root is its own."""
    for side in ("a", "b"):
        links = links.join(roots, links[side] == roots.of, "left").withColumn(side, F.coalesce("root", side)).select("a", "b")
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Smallest node of each node's component, from links (a, b) between long ids.

    Returns (node, component) for every node that has a link. ``known`` is such a result of
    earlier links; it is carried on without them. In each round the nodes of a neighbourhood
    become one, and only links between different ones go on, so at least half of the linked
    nodes leave and a crowd's many links are read once. Each round's tables are written to
    the shared work folder.
    """
    work_dir(links.sparkSession)
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    if known is not None:
        labels = known.union(labels.join(known, "node", "left_anti"))
        links = _contracted(links, known.select(F.col("node").alias("of"), F.col("component").alias("root")))
    links = _stored(links.where("a != b"))
    while not links.isEmpty():
        roots = _roots(links)
        labels = labels.join(roots, labels.component == roots.of, "left").select("node", F.coalesce("root", "component").alias("component"))
        links = _stored(_contracted(links, roots))
    return _stored(labels)
