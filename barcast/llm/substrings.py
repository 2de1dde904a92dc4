"""Removal of word passages that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash. Documents are dealt
into groups of bounded size; each group sends its distinct window hashes to the
task that owns their range, which counts them over the whole corpus and answers
which ones occur elsewhere. The windows found repeated merge into maximal intervals
that are cut from the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.columns import free_name, without_dots
from barcast.llm.words import WHITE_SPACE, find_words, mix, release_memory, rolling_hashes, text_buffer

WINDOW = 35
GROUP_BYTES = 4 << 20


def remove_repeated_passages(
    docs: DataFrame, text: str = "text", window: int = WINDOW, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Cut every word that lies in a ``window``-word passage occurring anywhere else too.

    Words are runs of non-white-space, compared as they are. A passage counts as
    repeated when its word sequence starts at two places or more, in one document or
    in several; all its occurrences go. Returns the input's rows and columns with
    ``text`` cut (white space between kept words stays as it was) and the added
    columns ``n_words`` and ``n_removed``, which replace columns of these names.
    A null text stays null with zero words; equal rows each stay a row; an empty
    table gives an empty one.
    """
    docs, dotted = without_dots(docs.drop("n_words", "n_removed"))
    group, bucket = free_name(docs, "group"), free_name(docs, "bucket")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = max(1, -(-size // group_bytes))
    rest = [F.col(f"`{c}`") for c, t in docs.dtypes if c != text and not t.startswith(("map", "variant"))]
    dealt = docs.withColumn(group, F.pmod(F.xxhash64(F.col(f"`{text}`"), *rest), F.lit(groups)))
    order = list(docs.columns)

    def send(docs: pa.Table) -> pa.Table:
        return _send_hashes(docs, group, bucket, text, order, window, groups)

    def count(sent: pa.Table) -> pa.Table:
        return _find_repeated(sent, group, bucket)

    def cut(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        return _cut(docs, repeated, group, bucket, text, order, window, groups)

    hashes = dealt.groupBy(group).applyInArrow(send, f"`{bucket}` long, `{group}` long, hashes binary")
    repeated = hashes.groupBy(bucket).applyInArrow(count, f"`{group}` long, `{bucket}` long, repeated binary")
    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    for field in schema.fields:
        field.nullable = True
    return dealt.groupBy(group).cogroup(repeated.groupBy(group)).applyInArrow(cut, schema).withColumnsRenamed(dotted)


def _windows(docs: pa.Table, text: str, order: list[str], window: int, buckets: int):
    """A group's documents in a fixed order, its words, and its distinct window hashes by bucket."""
    release_memory()
    keys = [c for c in order if not pa.types.is_nested(docs.schema.field(c).type)]
    docs = docs.take(pc.sort_indices(docs, [(c, "ascending") for c in keys]))
    words = find_words(*text_buffer(docs[text]), WHITE_SPACE)
    at, hashes = rolling_hashes(words.hashes(), words.first, window)
    distinct, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    owner = (mix(distinct ^ np.uint64(0x5BD1E995)) % np.uint64(buckets)).astype(np.int64)
    return docs, words, at, distinct, which, counts, owner


def _send_hashes(docs: pa.Table, group, bucket, text, order, window, buckets) -> pa.Table:
    number = docs[group][0].as_py()
    _, _, _, distinct, _, _, owner = _windows(docs, text, order, window, buckets)
    by_owner = np.argsort(owner, kind="stable")
    owners, begins = np.unique(owner[by_owner], return_index=True)
    parts = np.split(distinct[by_owner], begins[1:]) if len(owners) else []
    return pa.table(
        [pa.array(owners, pa.int64()), pa.array([number] * len(owners), pa.int64()),
         pa.array([p.tobytes() for p in parts], pa.binary())],
        names=[bucket, group, "hashes"],
    )


def _find_repeated(sent: pa.Table, group, bucket) -> pa.Table:
    """Per group, one bit for each of its hashes: set if another group sent the same."""
    release_memory()
    parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in sent["hashes"]]
    every = np.concatenate(parts)
    order = np.argsort(every)
    same = every[order][1:] == every[order][:-1]
    found = np.zeros(len(every), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    bits = np.split(found, np.cumsum([len(p) for p in parts])[:-1])
    keep = pa.array([i for i, b in enumerate(bits) if b.any()], pa.int64())
    return pa.table(
        [sent[group].take(keep), sent[bucket].take(keep),
         pa.array([np.packbits(bits[i]).tobytes() for i in keep.to_pylist()], pa.binary())],
        names=[group, bucket, "repeated"],
    )


def _cut(docs: pa.Table, repeated: pa.Table, group, bucket, text, order, window, buckets) -> pa.Table:
    docs, words, at, distinct, which, counts, owner = _windows(docs, text, order, window, buckets)
    again = counts > 1
    by_owner = np.argsort(owner, kind="stable")
    sorted_owner = owner[by_owner]
    for b, bits in zip(repeated[bucket].to_pylist(), repeated["repeated"]):
        lo, hi = np.searchsorted(sorted_owner, [b, b + 1])
        bits = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=hi - lo).astype(bool)
        again[by_owner[lo:hi][bits]] = True
    begins = at[again[which]] if len(at) else at
    depth = np.zeros(len(words.starts) + 1, np.int32)
    depth[begins] += 1
    depth[begins + window] -= 1
    removed = np.cumsum(depth[:-1]) > 0
    total = np.concatenate([[0], np.cumsum(removed)])
    gone = total[words.first[1:]] - total[words.first[:-1]]
    return (
        docs.set_column(docs.schema.get_field_index(text), text, _without(docs[text], words, removed, gone))
        .select(order)
        .append_column("n_words", pa.array(words.counts, pa.int64()))
        .append_column("n_removed", pa.array(gone, pa.int64()))
    )


def _without(texts: pa.ChunkedArray, words, removed: np.ndarray, gone: np.ndarray) -> pa.Array:
    """The texts less the removed words, each with the white space behind it."""
    out = texts.to_pylist()
    for i in np.flatnonzero(gone):
        a, b = words.first[i], words.first[i + 1]
        cut = removed[a:b]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], cut, [True]])))
        raw, kept = words.data, []
        for lo, hi in zip(edges[::2], edges[1::2]):  # runs of kept words
            end = words.starts[a + hi] if a + hi < b else words.ends[b - 1]
            kept.append(raw[words.starts[a + lo]: end].tobytes())
        out[i] = b"".join(kept).decode()
    return pa.array(out, texts.type)
