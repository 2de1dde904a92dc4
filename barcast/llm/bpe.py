"""Byte-level BPE: encoding by replaying the merges over a whole batch's vocabulary.

A batch of texts is split into pieces, and its distinct new pieces are laid out as one
sequence of byte tokens. An inverted index holds, for every pair of neighbouring
tokens that some merge joins, the places where it stands. The merges are replayed in
the order of their ranks over all places at once; each touches only the neighbours of
what it joined, which enter the index under their own merges.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.columns import free_name, without_dots
from barcast.llm.words import parts

# Contractions, words with the space before them, numbers, other signs, white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# The same pieces from Python's faster matcher, for texts in Latin letters with usual signs.
LATIN_SPLIT = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_²³¹¼½¾]+| ?[\d²³¹¼½¾]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
)
NOT_LATIN = re.compile(r"[\x1c-\x1f\u0250-\u200f\u2070-\U0010ffff]")
KEPT_PIECES = 200_000
PART_BYTES = 6 << 20
DECODED_ROWS = 2_000


class Vocabulary:
    """Tokens of a rank file: one base64 token and its rank a line."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}
        self.size = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for t, r in self.ranks.items():
            self.size[r] = len(t)
        self.begin = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.get)), np.uint8)
        pairs = [
            (self.ranks[t[:i]] << 32 | self.ranks[t[i:]], r)
            for t, r in self.ranks.items()
            for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks
        ]
        pairs.sort()
        self.pairs = np.array([p for p, _ in pairs] + [np.iinfo(np.int64).max], np.int64)
        self.merged = np.array([r for _, r in pairs] + [-1], np.int64)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair of tokens joins to, which is also the merge's rank, or -1."""
        key = left << 32 | right  # negative if the right one is missing
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.merged[at], -1)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row, and where each text's begin and end."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.size) or not self.size[ids].all()):
            raise ValueError("a token id is not in the vocabulary")
        size = self.size[ids]
        total = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(self.begin[ids] - total[:-1], size) + np.arange(total[-1])
        return self.data[at], total[np.concatenate([[0], np.cumsum(counts)])]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and the number of tokens of each."""
        sizes = np.fromiter(map(len, pieces), np.int32, len(pieces))
        token = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        n, piece = len(token), np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        after = np.arange(1, n + 2, dtype=np.int32)  # next token of the same piece, or n
        before = np.arange(-1, n, dtype=np.int32)
        ends = np.cumsum(sizes) - 1
        after[ends], after[n], before[ends - sizes + 1] = n, n, n
        token = np.append(token, -1)  # a token that was joined to the one before it is -1 too
        index: dict[int, list[np.ndarray]] = {}

        def note(places: np.ndarray) -> list[int]:
            """Enter places of pairs under their merges; returns the ranks that were absent."""
            rank = self.merge_of(token[places], token[after[places]])
            joins = rank >= 0
            places, rank = places[joins], rank[joins]
            if len(rank) > 1:
                order = np.argsort(rank, kind="stable")
                rank, places = rank[order], places[order]
                cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
                edges = [0, *cuts.tolist(), len(rank)]
            else:
                edges = [0, 1] if len(rank) else [0]
            ranks, fresh = rank[edges[:-1]].tolist(), []
            for r, lo, hi in zip(ranks, edges, edges[1:]):
                if r in index:
                    index[r].append(places[lo:hi])
                else:
                    index[r] = [places[lo:hi]]
                    fresh.append(r)
            return fresh

        heap = note(np.flatnonzero(after[:n] < n))
        heapq.heapify(heap)
        while heap:
            rank = heapq.heappop(heap)
            found = index.pop(rank)
            places = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            joined = after[places]
            still = self.merge_of(token[places], token[joined]) == rank
            if not still.all():
                places, joined = places[still], joined[still]
                if not len(places):
                    continue
            # In one piece, a merge can bring up a lower rank: the next place has to wait for it.
            own = piece[places]
            again = own[1:] == own[:-1]
            if again.any():
                again = np.append(False, again)
                index[rank] = [places[again]]
                heapq.heappush(heap, rank)
                places, joined = places[~again], joined[~again]
            token[places], token[joined] = rank, -1
            follow = after[joined]
            after[places], before[follow] = follow, places
            left = before[places]
            for r in note(np.concatenate([places, left])):
                heapq.heappush(heap, r)
        kept = np.flatnonzero(token[:n] >= 0)
        return token[kept], np.bincount(piece[kept], minlength=len(pieces))


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts; pieces seen before are looked up, new ones go through the merges."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self.vocabulary, self.split = vocabulary, regex.compile(pattern)
        self.latin = LATIN_SPLIT if pattern == SPLIT else self.split
        self.known = Numbers()
        self.ids, self.begin, self.size, self.uses = (np.zeros(0, np.int64) for _ in range(4))

    def _forget_rare(self) -> None:
        """Keep only the pieces that came up again and again."""
        kept = np.flatnonzero(self.uses > 3)
        pieces, size = list(self.known), self.size[kept]
        self.known = Numbers(zip([pieces[i] for i in kept], range(len(kept))))
        total = np.cumsum(size)
        self.ids = self.ids[np.repeat(self.begin[kept] - total + size, size) + np.arange(total[-1] if len(total) else 0)]
        self.begin, self.size, self.uses = total - size, size, self.uses[kept] // 2

    def _learn(self, pieces: list[str]) -> None:
        ranks, raw = self.vocabulary.ranks, [p.encode() for p in pieces]
        whole = np.fromiter((ranks.get(p, -1) for p in raw), np.int64, len(raw))
        size = np.ones(len(raw), np.int64)
        parts = np.flatnonzero(whole < 0)
        ids, sizes = self.vocabulary.encode_pieces([raw[i] for i in parts]) if len(parts) else (whole[:0], whole[:0])
        size[parts] = sizes
        begin = np.cumsum(size) - size
        every = np.empty(size.sum(), np.int32)
        every[begin[whole >= 0]] = whole[whole >= 0]
        every[np.repeat(whole < 0, size)] = ids
        self.begin = np.concatenate([self.begin, begin + len(self.ids)])
        self.ids, self.size = np.concatenate([self.ids, every]), np.concatenate([self.size, size])
        self.uses = np.concatenate([self.uses, np.zeros(len(size), np.int64)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        if len(self.known) > KEPT_PIECES:
            self._forget_rare()
        known, rows, counts = self.known, [], []
        for text in texts:
            text = text or ""
            pieces = (self.split if NOT_LATIN.search(text) else self.latin).findall(text)
            rows.append(np.fromiter(map(known.__getitem__, pieces), np.int32, len(pieces)))
            counts.append(len(pieces))
        fresh = list(known)[len(self.size):]
        if fresh:
            self._learn(fresh)
        piece = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        self.uses += np.bincount(piece, minlength=len(self.uses))
        size = self.size[piece]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.begin[piece] - total[:-1], size) + np.arange(total[-1])]
        ends = total[np.cumsum(counts, dtype=np.int64)] if counts else np.zeros(0, np.int64)
        return ids, np.diff(ends, prepend=0)


@lru_cache(maxsize=1)
def _encoder(name: str, pattern: str) -> Encoder:
    """One encoder for all tasks of a worker process, which keeps the pieces it has learnt."""
    return Encoder(_vocabulary(name), pattern)


def encode(docs: DataFrame, rank_file: str, text: str = "text", into: str = "ids", pattern: str = SPLIT) -> DataFrame:
    """Add column ``into``: the token ids (array<int>) of the whole text.

    ``rank_file`` holds the tokens' ranks and is shipped to the executors. Special tokens
    are not known: their strings are ordinary text. A null or empty text has no ids; the
    text column and all others stay, and a column already named ``into`` is replaced.
    """
    docs, dotted = without_dots(docs.drop(into))
    spark = docs.sparkSession
    spark.sparkContext.addFile(rank_file)
    name, schema = rank_file.rsplit("/", 1)[-1], docs.withColumn(into, F.lit(None).cast("array<int>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, pattern)
        for batch in batches:
            for part in parts(batch, text, PART_BYTES):
                ids, counts = encoder.encode(part[text].to_pylist())
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                lists = pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, into])

    return docs.mapInArrow(run, schema).withColumnsRenamed(dotted)


def decode(tokens: DataFrame, rank_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add column ``into``: the bytes that the token ids in column ``ids`` stand for.

    Null ids give no bytes; an id that the rank file lacks fails the job.
    """
    tokens = tokens.drop(into)
    tokens.sparkSession.sparkContext.addFile(rank_file)
    name, schema = rank_file.rsplit("/", 1)[-1], tokens.withColumn(into, F.lit(None).cast("binary")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            for at in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                lists = part[ids].fill_null([])
                data, ends = vocabulary.decode(lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()))
                rows = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, rows.cast(pa.binary())], names=[*part.schema.names, into])

    return tokens.mapInArrow(run, schema)


def token_digests(docs: DataFrame, rank_file: str, key: list[str], text: str = "text") -> DataFrame:
    """Per document the number of token ids, and SHA-256 of the ids and of the decoded bytes."""
    ids, back = free_name(docs, "ids"), free_name(docs, "decoded")
    both = decode(encode(docs.select(*key, text), rank_file, text, ids).drop(text), rank_file, ids, back)
    return both.select(
        *key,
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(back, 256).alias("decoded_sha256"),
    )
