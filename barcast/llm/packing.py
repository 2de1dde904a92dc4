"""Packing of training examples into sequences, under limits on tokens, segments and loss.

This is vector bin packing: an example needs tokens, one segment, and tokens that bear loss (its
prompt bears none), and a sequence has room for each. Into the open sequence goes the example
whose needs have the largest dot product with the room that is left. When no whole example fits,
one is cut to fill the rest. Every task packs the rows that it reads, a bounded pool at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barcast.llm.words import WHITE_SPACE, parts, text_buffer

END = 1
POOL_TOKENS = 1 << 19
PART_BYTES = 8 << 20
KNOWN_PIECES = 1_000_000
_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)
_KINDS = bytes(_SPACE if b in WHITE_SPACE else _OTHER if b > 127 else _DIGIT if chr(b).isdigit() else _LETTER if chr(b).isalpha() else _MARK
               for b in range(256))


@dataclass(frozen=True)
class Limits:
    """What a sequence can hold."""

    tokens: int = 2048
    segments: int = 128
    loss: int = 2048


class PieceTokens:
    """Token ids of texts, with every distinct piece of text encoded once.

    The tokenizer drops white space, ends a run of letters at the first other character and takes
    digits singly, so a text may be cut there and its pieces be encoded apart. Strings of special
    tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        words = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(words.values()) + 1, bool)
        self.ends_word[[number for word, number in words.items() if word.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.begins = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        data, offsets = text_buffer(texts)
        kind = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
        cut = np.ones(len(data) + 1, bool)
        before, after = kind[:-1], kind[1:]
        cut[1:-1] = (before == _SPACE) | ((before == _LETTER) & (after != _LETTER) & (after != _OTHER)) | (after == _DIGIT) | (
            (before == _DIGIT) & (after != _OTHER))
        cut[offsets] = True
        starts = np.flatnonzero(cut[:-1] & (kind != _SPACE))
        closing = cut[1:].copy()
        closing[:-1] |= after == _SPACE
        ends = np.flatnonzero(closing & (kind != _SPACE)) + 1
        size = np.zeros(len(starts) + 1, np.int32)
        np.cumsum(ends - starts, out=size[1:])
        pieces = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(size), pa.py_buffer(data[kind != _SPACE])])
        pieces = pieces.dictionary_encode()
        which = self._numbers(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())[pieces.indices.to_numpy()]
        count = self.begins[which + 1] - self.begins[which]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(self.begins[which] - total[:-1], count) + np.arange(total[-1])]
        of_text = total[np.searchsorted(starts, offsets)]
        return [ids[a:b] for a, b in zip(of_text, of_text[1:])]

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """The numbers under which the ids of distinct pieces are kept."""
        if len(self.number) + len(pieces) > KNOWN_PIECES:
            self.forget()
        new = [p for p in pieces if p not in self.number]
        words, others = [p for p in new if p.isalpha()], [p for p in new if not p.isalpha()]
        found = [self._encode_words(words[i: i + 1000]) for i in range(0, len(words), 1000)]
        found.append(self._encode_apart(others))
        self.number.update(zip(words + others, range(len(self.number), len(self.number) + len(new))))
        for sizes, _ in found:
            self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(sizes, dtype=np.int64)])
        self.ids = np.concatenate([self.ids, *[ids for _, ids in found]])
        return np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and the ids. The words go as one text, which is faster, unless one proves to be several."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (np.diff(ends, prepend=0), ids) if len(ends) == len(words) else self._encode_apart(words)

    def _encode_apart(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.array([len(i) for i in ids], np.int64), np.array([i for own in ids for i in own], np.uint32)


@lru_cache(maxsize=1)
def piece_tokens(name: str) -> PieceTokens:
    """The encoder of a Python worker for a file that Spark sent along; its known pieces serve all tasks."""
    return PieceTokens(SparkFiles.get(name))


def fill_sequence(start: np.ndarray, size: np.ndarray, prompt: np.ndarray, limits: Limits) -> list[tuple[int, int, int]]:
    """Pieces (example, first token, end) of one sequence; ``start`` moves on past what is taken."""
    pieces: list[tuple[int, int, int]] = []
    tokens, loss = limits.tokens, limits.loss
    while tokens and len(pieces) < limits.segments:
        silent = np.maximum(prompt - start, 0)
        take = np.minimum(np.minimum(size - start, tokens), silent + loss)
        whole = take == size - start
        fit = take / limits.tokens * (tokens / limits.tokens) + np.maximum(take - silent, 0) / limits.loss * (loss / limits.loss)
        fit += (take > 0) * (1 - len(pieces) / limits.segments) / limits.segments
        some = whole & (take > 0)
        best = int(np.argmax(np.where(some, fit, 0) if some.any() else fit))
        taken = int(take[best])
        if not taken:
            break
        pieces.append((best, int(start[best]), int(start[best]) + taken))
        tokens -= taken
        loss -= max(taken - int(silent[best]), 0)
        start[best] += taken
    return pieces


def pack_pool(start: np.ndarray, size: np.ndarray, prompt: np.ndarray, limits: Limits, last: bool) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences from a pool of examples, none of which needs padding.

    A sequence that the pool cannot fill waits for more examples. After the ``last`` ones, and
    where another limit is reached first, it is shortened to a power of two.
    """
    while True:
        left = np.flatnonzero(start < size)
        if not len(left):
            return
        at = start[left]
        pieces = [(int(left[i]), a, b) for i, a, b in fill_sequence(at, size[left], prompt[left], limits)]
        held = sum(b - a for _, a, b in pieces)
        if held < limits.tokens:
            if not last and (at == size[left]).all():
                return
            spare = held - (1 << (held.bit_length() - 1))
            while spare:
                i, a, b = pieces.pop()
                if b - a > spare:
                    pieces.append((i, a, b - spare))
                spare -= min(spare, b - a)
        for i, _, b in pieces:
            start[i] = b
        yield pieces


def pack_examples(examples: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", prompt: str | None = None,
                  limits: Limits = Limits()) -> DataFrame:
    """Cut and arrange all examples into sequences; one row for every piece.

    An example is the tokens of its ``prompt`` (a column, if any), of its ``text`` and an end
    token. ``tokenizer`` is the path of a tokenizer file. Returns ``key``, start and length
    of the piece in its example, ids (unsigned 32-bit numbers, little-endian), doc_tokens (the
    example's length), sequence_id and offset, the piece's place in the sequence. Sequences have
    ``limits.tokens`` tokens or a power of two, so none needs padding. Null and empty texts are an end
    token; repeated rows are packed as often as they stand; an empty table gives no row; other
    columns are not read.
    """
    rows = examples.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"),
                           (F.col(f"`{prompt}`").cast("string") if prompt else F.lit("")).alias("prompt"))
    examples.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]
    fields = ["start long", "length long", "ids binary", "doc_tokens long", "sequence_id long", "offset long"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_tokens(name)
        number = TaskContext.get().partitionId() << 40
        keys: list = []
        ids: list[np.ndarray] = []
        start, spoken, kind = np.zeros(0, np.int64), np.zeros(0, np.int64), None

        def pack(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal keys, ids, start, spoken, number
            size = np.array([len(i) for i in ids], np.int64)
            out = []
            for pieces in pack_pool(start, size, spoken, limits, last):
                offset = 0
                for i, a, b in pieces:
                    out.append((keys[i], a, b - a, ids[i][a:b].tobytes(), len(ids[i]), number, offset))
                    offset += b - a
                number += 1
            if out:
                kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                                 names=["key", *[f.split()[0] for f in fields]])
            left = np.flatnonzero(start < size)
            keys, ids, start, spoken = [keys[i] for i in left], [ids[i] for i in left], start[left], spoken[left]

        for batch in (part for whole in batches for part in parts(whole, "text", PART_BYTES)):
            kind = batch.schema.field("key").type
            asked, told = encoder.encode(batch["prompt"]) if prompt else None, encoder.encode(batch["text"])
            for i, (one, answer) in enumerate(zip(batch["key"].to_pylist(), told)):
                before = asked[i] if prompt else answer[:0]
                keys.append(one)
                ids.append(np.concatenate([before, answer, np.array([END], np.uint32)]))
                start, spoken = np.append(start, 0), np.append(spoken, len(before))
            if sum(map(len, ids)) - start.sum() > POOL_TOKENS:
                yield from pack(False)
        if keys:
            yield from pack(True)

    key_type = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, ", ".join([f"key {key_type}", *fields])).withColumnRenamed("key", key)
