"""Column names that cannot clash with those of an input."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until the frame has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without_dots(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The frame with new names for columns that have a dot in theirs, and the way back.

    Python functions over Arrow batches take a dotted name for a field of a struct.
    """
    back: dict[str, str] = {}
    for column in df.columns:
        if "." in column:
            name = free_name(df, column.replace(".", "_"))
            df = df.withColumnRenamed(column, name)
            back[name] = column
    return df, back
