"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like (its signs, capitals, repeated words)
and what its neighbours look like speak for a state, and states of neighbouring lines
speak for each other. The forward-backward pass gives each line's chance to be good;
the mean over a document, weighted by line length, is its quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.columns import without_dots
from barcast.llm.labels import labelled_features
from barcast.llm.words import find_words, parts, text_buffer

EXAMPLES = 5_000
STEPS = 150
RATE = 0.1
PENALTY = 1e-4
MARKS = [b"!", b"|", b"#$%&*", b".,;:", b"<>{}[]=\\/_~^", b"0123456789"]
FEATURES = 2 * len(MARKS) + 8


def line_features(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What all lines with a word in them look like, each line's length, and each text's first line."""
    data, offsets = text_buffer(texts)
    lines = find_words(data, offsets, b"\n\r")
    words = find_words(data, offsets)
    first = np.searchsorted(words.starts, lines.starts)
    last = np.searchsorted(words.starts, lines.ends)
    full = last > first
    starts, ends, first, last = lines.starts[full], lines.ends[full], first[full], last[full]
    of_text = np.concatenate([[0], np.cumsum(full)])[lines.first]
    if not len(starts):
        return np.zeros((0, FEATURES)), starts, of_text
    length, count = (ends - starts).astype(float), (last - first).astype(float)

    def share(table: bytes | range) -> np.ndarray:
        hit = np.zeros(256, np.uint8)
        hit[list(table)] = 1
        found = hit[data]
        edges = np.stack([starts, np.minimum(ends, len(data) - 1)], 1).ravel()
        total = np.add.reduceat(found, edges, dtype=np.int64)[::2].astype(float)
        return (total + np.where(ends == len(data), found[-1], 0)) / length

    hashes = words.hashes()
    again = np.zeros(len(hashes) + 1)
    again[1:-1] = hashes[1:] == hashes[:-1]
    again = np.cumsum(again)
    repeats = (again[last] - again[np.minimum(first + 1, last)]) / count
    total = np.concatenate([[0], np.cumsum(hashes)])
    line = total[last] - total[first]  # equal lines have equal sums of word hashes
    owner = np.repeat(np.arange(len(of_text) - 1), np.diff(of_text))
    order = np.lexsort((line, owner))
    twice = np.zeros(len(line))
    same = (line[order][1:] == line[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice[order[1:][same]] = 1
    twice[order[:-1][same]] = 1

    marks = [share(m) for m in MARKS]
    own = np.stack(
        [*[np.sqrt(m) for m in marks], *[(m > 0.08).astype(float) for m in marks],
         share(range(65, 91)), share(range(128, 256)), repeats, (repeats > 0.3).astype(float), twice,
         np.log1p(length) / 8, np.minimum(length / count, 40) / 10, (count < 3).astype(float)], 1)
    return own, length, of_text


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Every line's features, those of the lines before and after it in the text, and a constant."""
    inner = np.ones((max(len(own) - 1, 0), 1))
    inner[first[(first > 0) & (first < len(own))] - 1] = 0
    out = np.zeros((len(own), 3 * FEATURES + 1))
    out[:, :FEATURES] = own
    out[1:, FEATURES: 2 * FEATURES] = own[:-1] * inner
    out[:-1, 2 * FEATURES: -1] = own[1:] * inner
    out[:, -1] = 1
    return out


def forward_backward(good: np.ndarray, link: np.ndarray, first: np.ndarray):
    """Chance of the good state for every line, and the expected transitions.

    ``good`` holds each line's log-odds, ``link`` the 2x2 transition potentials. All texts
    advance together, longest first, so a step works on those that still have a line.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begins, size = first[:-1][order], size[order]
    emit = np.stack([1 / (1 + np.exp(np.clip(good, -30, 30))), 1 / (1 + np.exp(-np.clip(good, -30, 30)))], 1)
    move = np.exp(link - link.max())
    ahead, back = np.empty((len(good), 2)), np.ones((len(good), 2))
    live = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), side="right")
    for step, n in enumerate(live):
        at = begins[:n] + step
        now = emit[at] * (ahead[at - 1] @ move if step else 1.0)
        ahead[at] = now / now.sum(1, keepdims=True)
    for step in range(len(live) - 2, -1, -1):
        at = begins[: live[step + 1]] + step
        now = (emit[at + 1] * back[at + 1]) @ move.T
        back[at] = now / now.sum(1, keepdims=True)
    both = ahead * back
    chance = both[:, 1] / both.sum(1)
    inner = np.ones(len(good), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(inner)
    pair = ahead[at - 1][:, :, None] * move * (emit[at] * back[at])[:, None, :]
    return chance, (pair / pair.sum((1, 2), keepdims=True)).sum(0)


@dataclass
class QualityModel:
    weights: np.ndarray
    link: np.ndarray
    empty: float
    curve: tuple[float, float]

    def document_means(self, own: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean chance of each text's lines to be good, by line length; NaN without a line."""
        chance, _ = forward_backward(with_neighbours(own, first) @ self.weights, self.link, first)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        total = np.bincount(owner, length, len(first) - 1)
        mean = np.bincount(owner, length * chance, len(first) - 1) / np.maximum(total, 1)
        return np.where(total > 0, mean, np.nan)

    def score(self, texts) -> np.ndarray:
        mean = self.document_means(*line_features(texts))
        slope, shift = self.curve
        odds = np.log(np.clip(mean, 1e-4, 1 - 1e-4) / np.clip(1 - mean, 1e-4, 1 - 1e-4))
        return np.where(np.isnan(mean), self.empty, 1 / (1 + np.exp(-(slope * odds + shift))))


def fit_quality(lines: tuple[np.ndarray, np.ndarray, np.ndarray], good: np.ndarray, steps: int = STEPS) -> QualityModel:
    """Learn the field from documents marked good (1) or bad (0); their lines carry the mark.

    ``lines`` is what ``line_features`` gives. Maximum likelihood by gradient steps with momentum; documents weigh alike.
    """
    first = lines[2]
    features = with_neighbours(lines[0], first)
    size = np.diff(first)
    mark = np.repeat(np.asarray(good, float), size)
    weight = np.repeat(1 / np.maximum(size, 1), size)
    weights, link = np.zeros(features.shape[1]), np.zeros((2, 2))
    moved, squared = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    inner = size > 1
    seen = np.diag([(size[inner] - 1) @ (1 - good[inner]), (size[inner] - 1) @ good[inner]]) if inner.any() else link
    for step in range(1, steps + 1):
        chance, pairs = forward_backward(features @ weights, link, first)
        slope = np.concatenate([
            features.T @ ((mark - chance) * weight) / max(len(size), 1) - PENALTY * weights,
            ((seen - pairs) / max(len(mark), 1)).ravel() - 0.01 * link.ravel(),
        ])
        moved = 0.9 * moved + 0.1 * slope
        squared = 0.99 * squared + 0.01 * slope**2
        change = RATE * (moved / (1 - 0.9**step)) / (np.sqrt(squared / (1 - 0.99**step)) + 1e-8)
        weights, link = weights + change[:-4], link + change[-4:].reshape(2, 2)
    prior = (np.sum(good) + 0.5) / (len(good) + 1)
    none = size == 0
    model = QualityModel(weights, link, (np.sum(good[none]) + prior) / (none.sum() + 1), (1.0, 0.0))
    model.curve = _logistic(model.document_means(*lines)[~none], good[~none])
    return model


def _logistic(mean: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn the log-odds of line means into calibrated odds."""
    if not len(mean) or good.min() == good.max():
        return 1.0, 0.0
    x = np.clip(mean, 1e-4, 1 - 1e-4)
    x = np.stack([np.log(x / (1 - x)), np.ones(len(x))], 1)
    at = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ at))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        at = at + np.clip(np.linalg.solve(curve, x.T @ (good - p) - 1e-2 * (at - [1, 0])), -1, 1)
    return max(float(at[0]), 0.0), float(at[1])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``quality``, 0 to 1, of whole texts; a column of this name is replaced.

    Texts without a word, null ones included, get the share of good ones among such
    examples, or among all where there are none.
    """
    docs, dotted = without_dots(docs.drop("quality"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, text)):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shared.value.score(batch[text]))], names=[*batch.schema.names, "quality"])

    return docs.mapInArrow(run, docs.withColumn("quality", F.lit(0.0)).schema).withColumnsRenamed(dotted)


def quality_model(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> QualityModel:
    """Fit on at most ``examples`` labelled documents (``doc_id``, ``text``; ``doc_id``, ``label``)."""

    def lines(texts: pa.Array) -> dict[str, pa.Array]:
        own, length, first = line_features(texts)
        return {"own": pa.ListArray.from_arrays(pa.array(first * FEATURES, pa.int32()), pa.array(own.ravel(), pa.float32())),
                "lengths": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(length, pa.float64()))}

    sample = labelled_features(docs, labels, examples, lines, "own array<float>, lengths array<double>")
    lengths = sample["lengths"].combine_chunks()
    own = sample["own"].combine_chunks().flatten().to_numpy().astype(float).reshape(-1, FEATURES)
    first = np.concatenate([[0], np.cumsum(np.diff(lengths.offsets.to_numpy()))])
    return fit_quality((own, lengths.flatten().to_numpy(), first), sample["label"].to_numpy().astype(float))
