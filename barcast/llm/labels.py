"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.words import parts


PART_BYTES = 1 << 20


def held_out(key: str, parts: int, part: int):
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def labelled_features(docs: DataFrame, labels: DataFrame, most: int, features: Callable[[pa.Array], dict[str, pa.Array]],
                      schema: str) -> pa.Table:
    """doc_id, label and features of at most ``most`` labelled documents, drawn by hash of the id.

    ``features`` gives the columns of ``schema`` for whole texts. It runs in the tasks, so the
    texts themselves stay there. Rows without an id or a label are left out; of repeated ids one
    label stays.
    """
    drawn = (
        labels.where("doc_id is not null and label is not null")
        .groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id")
    texts = texts.select("doc_id", "label", F.xxhash64("text").alias("text_hash"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for whole in batches for part in parts(whole, "text", PART_BYTES)):
            found = features(part["text"])
            yield pa.RecordBatch.from_arrays([*part.columns[:3], *found.values()], names=[*part.schema.names[:3], *found])

    known = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in texts.schema.fields[:3])
    return texts.mapInArrow(run, f"{known}, {schema}").orderBy("doc_id", "text_hash").limit(most).toArrow()
