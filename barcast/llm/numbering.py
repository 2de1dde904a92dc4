"""Consecutive numbers for rows, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.session import work_dir


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``at``, each row's place from 0 in its group, and ``width``, the rows of the group.

    Rows are dealt by range of (group, order), so a large group spreads over many tasks. A
    row's place is its place in its task plus the group's rows in earlier tasks. The dealt
    rows are written to the shared checkpoint folder, which keeps the numbers when a task is
    run again. ``group`` holds no null; rows equal in ``order`` are numbered in any order.
    """
    work_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = dealt.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    dealt = dealt.withColumn("part", F.shiftright("row", 33))  # the upper bits are the task's number
    runs = dealt.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(group).orderBy("part")) - F.col("n")
    runs = runs.select(group, "part", (before - F.col("first")).alias("shift"),
                       F.sum("n").over(Window.partitionBy(group)).alias("width"))
    numbered = dealt.join(runs, [group, "part"])
    return numbered.select(*rows.columns, (F.col("row") + F.col("shift")).alias("at"), "width")
