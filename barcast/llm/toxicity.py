"""Toxicity of documents by their nearest labelled examples.

Examples and documents are TF-IDF vectors over all terms of the examples; terms that do
not tell the labels apart weigh less, so a subject in common does not outweigh an insult.
The examples stand in blocks of similar ones, and an inverted index knows each term's largest
weight in every block. These weights bound the cosines that a block can reach, so blocks that
cannot hold one of the nearest examples are skipped and the search stays exact. The votes of
the nearest, weighted by cosine, give the score after calibration on the examples themselves.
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
from barcast.llm.words import NON_LETTERS, Words, find_words, parts, release_memory, text_buffer

EXAMPLES = 5_000
NEIGHBOURS = 15
STEM_BYTES = 5
TELLING = 6.0  # standard errors between the labels from which a term weighs in full
FAINT = 0.1  # weight of the other terms
COMMON = 0.1  # share of the examples from which a term's weights are kept as a row for all examples
BLOCK = 128  # examples
PIVOTS = 16
FIRST = 2  # blocks that are searched before any is skipped
ROUNDING = 1e-5
SEARCHED = 32
PART_BYTES = 1 << 20


def text_terms(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, term hash) of every word and of longer words' beginnings.

    Words are letters and digits, A-Z lower-cased; beginnings let rare forms of a word count.
    """
    words = find_words(*text_buffer(texts), NON_LETTERS)
    owner, long = words.text_of_word(), np.flatnonzero(words.ends - words.starts > STEM_BYTES)
    starts = words.starts[long]
    stems = Words(words.data, starts, starts + STEM_BYTES, words.first)
    return np.concatenate([owner, owner[long]]), np.concatenate([words.hashes(lower=True), ~stems.hashes(lower=True)])


def count_terms(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, term hash, count) of every text's different terms."""
    owner, term = text_terms(texts)
    order = np.lexsort((term, owner))
    owner, term = owner[order], term[order]
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (term[1:] != term[:-1])])[: len(owner)])
    return owner[first], term[first], np.diff(first, append=len(owner))


def _weigh(owner, at, count, n, idf):
    """The counts of every text as a unit TF-IDF vector."""
    weight = (1 + np.log(count)) * idf[at]
    return owner, at, weight / np.sqrt(np.bincount(owner, weight**2, n))[owner]


class TermNumbers:
    """Finds the places of hashes in a sorted list of them, by their upper bits and a few steps from there."""

    BITS = 19

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        edges = np.arange(1 << self.BITS, dtype=np.uint64) << np.uint64(64 - self.BITS)
        self.begins = np.append(np.searchsorted(terms, edges), len(terms)).astype(np.int32)
        self.steps = int(np.diff(self.begins).max())

    def find(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are in the list, and the places of these."""
        left = np.arange(len(asked))
        at = self.begins[asked >> np.uint64(64 - self.BITS)]
        places = np.full(len(asked), -1, np.int64)
        for _ in range(self.steps):
            inside = at < len(self.terms)
            left, at = left[inside], at[inside]
            here = self.terms[at]
            same, more = here == asked[left], here < asked[left]
            places[left[same]] = at[same]
            left, at = left[more], at[more] + 1
        known = np.flatnonzero(places >= 0)
        return known, places[known]


def _vectors(owner, term, n, numbers: TermNumbers, idf):
    """Unit TF-IDF vectors over the known terms as (text, term number, weight) of the entries."""
    known, at = numbers.find(term)
    terms = max(len(numbers.terms), 1)
    entry, count = np.unique(owner[known] * terms + at, return_counts=True)
    return _weigh(entry // terms, entry % terms, count, n, idf)


def _similar_together(matrix: np.ndarray) -> np.ndarray:
    """The examples (columns) in an order that keeps similar ones together.

    They go by the most similar of a few pivots, then of more. Each new pivot is the example least
    like those before.
    """
    most, which, keys = np.full(matrix.shape[1], -1, np.float32), np.zeros(matrix.shape[1], int), []
    for number in range(PIVOTS):
        if len(most):
            like = matrix[:, most.argmin()] @ matrix
            which[like > most] = number
            most = np.maximum(most, like)
        if number + 1 in (PIVOTS // 4, PIVOTS):
            keys.insert(0, which.copy())
    return np.lexsort(keys)


class ExampleIndex:
    """Unit vectors of the examples in a block-max inverted index, for exact search of the largest cosines.

    Terms of few examples have lists of these. Terms of many have a row with the weight in every
    example, and the largest weight in every block.
    """

    def __init__(self, owner, term, weight, n: int, terms: int):
        held = np.bincount(term, minlength=terms)
        common = np.flatnonzero(held > COMMON * n)
        self.column = np.full(terms, -1, np.int32)
        self.column[common] = np.arange(len(common))
        column = self.column[term]
        self.n, self.blocks, self.skipped = n, -(-n // BLOCK), 0
        self.matrix = np.zeros((len(common), n), np.float32)
        self.matrix[column[column >= 0], owner[column >= 0]] = weight[column >= 0]
        self.number = _similar_together(self.matrix)
        self.place = np.argsort(self.number)
        self.matrix = self.matrix[:, self.number]
        self.edges = np.arange(0, n, BLOCK)
        self.most = np.maximum.reduceat(self.matrix, self.edges, axis=1) if n else self.matrix
        rare = np.flatnonzero(column < 0)
        rare = rare[np.argsort(term[rare], kind="stable")]
        self.owner, self.weight = self.place[owner[rare]].astype(np.int32), weight[rare].astype(np.float32)
        self.begins = np.searchsorted(term[rare], np.arange(terms + 1)).astype(np.int32)

    def nearest(self, owner, term, weight, n: int, k: int, but: bool = False):
        """For each text the up to ``k`` examples of largest positive cosine and the cosines.

        The entries of the ``n`` texts are in order. Cosines equal in six places go by the
        smaller number. With ``but`` the texts are the examples themselves and are not their own
        neighbours.
        """
        for low in range(0, n, SEARCHED):
            size = min(SEARCHED, n - low)
            a, b = np.searchsorted(owner, [low, low + size])
            own = self.place[low: low + size] if but else None
            for cosines in self._search(owner[a:b] - low, term[a:b], weight[a:b], size, k, own):
                at = np.flatnonzero(cosines > 0)
                if len(at) > k:
                    at = at[cosines[at] >= np.partition(cosines[at], -k)[-k] - ROUNDING]
                best = np.lexsort((self.number[at], -np.rint(cosines[at] * 1e6)))[:k]
                yield self.number[at[best]], cosines[at[best]].astype(float)

    def _search(self, owner, term, weight, n: int, k: int, own: np.ndarray | None) -> np.ndarray:
        """Cosines with all examples that may be among the ``k`` nearest; in skipped blocks they are 0."""
        column = self.column[term]
        texts = np.zeros((n, len(self.matrix)), np.float32)
        texts[owner[column >= 0], column[column >= 0]] = weight[column >= 0]
        owner, term, weight = (x[column < 0] for x in (owner, term, weight))
        held = self.begins[term + 1] - self.begins[term]
        at = np.repeat(self.begins[term] - np.cumsum(held) + held, held) + np.arange(held.sum())
        cosines = np.bincount(np.repeat(owner * self.n, held) + self.owner[at], np.repeat(weight.astype(np.float32), held) * self.weight[at],
                              n * self.n).astype(np.float32).reshape(n, self.n)
        if own is not None:
            cosines[np.arange(n), own] = -2  # stays below 0 with what is added

        bound = np.maximum.reduceat(cosines, self.edges, axis=1) + texts @ self.most
        first = np.zeros(bound.shape, bool)
        np.put_along_axis(first, np.argpartition(-bound, min(FIRST, self.blocks) - 1, axis=1)[:, :FIRST], True, 1)
        self._complete(cosines, first, texts)
        done = np.where(np.repeat(first, BLOCK, axis=1)[:, : self.n], cosines, 0)
        cutoff = np.partition(done, -k, axis=1)[:, -k][:, None] if k < self.n else np.zeros((n, 1))
        more = ~first & (bound > np.maximum(cutoff - ROUNDING, 0))
        self._complete(cosines, more, texts)
        skipped = ~first & ~more
        self.skipped += int(skipped.sum())
        cosines[np.repeat(skipped, BLOCK, axis=1)[:, : self.n]] = 0
        return cosines

    def _complete(self, cosines: np.ndarray, wanted: np.ndarray, texts: np.ndarray) -> None:
        """Add the common terms' part to the wanted (text, block) pairs."""
        for b in np.flatnonzero(wanted.any(0)):
            rows, examples = np.flatnonzero(wanted[:, b]), slice(b * BLOCK, (b + 1) * BLOCK)
            cosines[rows, examples] += texts[rows] @ self.matrix[:, examples]


@dataclass
class ToxicityModel:
    """Labelled examples with their index, and the curve from votes to scores."""

    numbers: TermNumbers
    idf: np.ndarray
    index: ExampleIndex
    ids: np.ndarray
    toxic: np.ndarray
    without: float
    curve: tuple[np.ndarray, np.ndarray]

    def votes(self, owner, term, weight, n: int, but: bool = False):
        """Share of toxic ones among the nearest examples of every text, these and their cosines."""
        for near, cosine in self.index.nearest(owner, term, weight, n, NEIGHBOURS, but):
            pull = cosine**2
            yield (pull @ self.toxic[near] + 0.5 * self.without) / (pull.sum() + 0.5), near, cosine

    def score(self, texts) -> tuple[np.ndarray, list, list]:
        """Score, nearest examples' ids and cosines of every text."""
        scores, ids, cosines = np.full(len(texts), self.without), [[]] * len(texts), [[]] * len(texts)
        if self.index.n:
            entries = _vectors(*text_terms(texts), len(texts), self.numbers, self.idf)
            for i, (share, near, cosine) in enumerate(self.votes(*entries, len(texts))):
                if len(near):
                    scores[i], ids[i], cosines[i] = np.interp(share, *self.curve), self.ids[near].tolist(), cosine.tolist()
        return scores, ids, cosines


def fit_toxicity(counts, ids: np.ndarray, toxic: np.ndarray, frequencies=None) -> ToxicityModel:
    """Learn the terms' weights, the index and the calibration from the term counts of labelled texts.

    ``counts`` is what ``count_terms`` gives. ``frequencies`` gives for term hashes in how many
    documents each stands, and the number of documents; without it the examples are counted.
    """
    n, toxic = len(ids), np.asarray(toxic, float)
    owner, term, count = counts
    every, at = np.unique(term, return_inverse=True)
    bad = np.bincount(at, toxic[owner], len(every))
    fine = np.bincount(at, 1 - toxic[owner], len(every))
    all_bad, all_fine = max(toxic.sum(), 1), max(n - toxic.sum(), 1)
    share = (bad + fine) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / all_bad + 1 / all_fine))
    held, total = frequencies(every) if frequencies else (bad + fine, n)
    idf = np.log((1 + total) / (1 + held)) + 1
    idf *= np.where((bad / all_bad - fine / all_fine) / spread > TELLING, 1, FAINT)
    owner, at, weight = _weigh(owner, at, count, n, idf)
    empty = np.bincount(owner, minlength=n) == 0
    without = (toxic[empty].sum() + 0.5) / (empty.sum() + 10)
    model = ToxicityModel(TermNumbers(every), idf, ExampleIndex(owner, at, weight, n, len(every)), ids, toxic, without, (np.array([0.0, 1.0]),) * 2)
    votes = np.array([share for share, _, _ in model.votes(owner, at, weight, n, but=True)])
    if not empty.all():
        model.curve = _calibrate(votes[~empty], toxic[~empty])
    return model


def document_frequencies(docs: DataFrame, terms: np.ndarray, text: str = "text") -> tuple[np.ndarray, int]:
    """In how many documents each of the sorted ``terms`` stands, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(TermNumbers(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        size = len(numbers.terms)
        held = np.zeros(size + 1, np.int64)  # the last counts documents
        for batch in (part for whole in batches for part in parts(whole, text, PART_BYTES)):
            owner, term = text_terms(batch[text])
            known, at = numbers.find(term)
            held[-1] += batch.num_rows
            if size:
                held[:-1] += np.bincount(np.unique(owner[known] * size + at) % size, minlength=size)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "held"])

    counted = docs.select(text).mapInArrow(run, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toArrow()
    held = np.zeros(len(terms) + 1, np.int64)
    held[counted["term"].to_numpy()] = counted["held"].to_numpy()
    return held[:-1], int(held[-1])


def _calibrate(votes: np.ndarray, labels: np.ndarray, bins: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """A rising curve from votes to the share of toxic examples around them."""
    order = np.argsort(votes, kind="stable")
    x, y, size = [], [], []
    for part in np.array_split(order, min(bins, len(order))):
        x.append(votes[part].mean())
        y.append((labels[part].sum() + votes[part].mean()) / (len(part) + 1))
        size.append(len(part))
        while len(y) > 1 and y[-1] <= y[-2]:  # pool neighbours that do not rise
            total = size[-1] + size[-2]
            x[-2:] = [(x[-1] * size[-1] + x[-2] * size[-2]) / total]
            y[-2:] = [(y[-1] * size[-1] + y[-2] * size[-2]) / total]
            size[-2:] = [total]
    return np.array([0.0, *x, 1.0]), np.array([min(y[0], x[0]), *y, max(y[-1], x[-1])])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add toxicity (0 to 1) and the evidence: nearest examples' ids and cosines.

    Whole texts are scored. Texts without a term of the examples, empty and null ones included,
    get the share of toxic examples among such texts. Columns of these names are replaced.
    """
    docs, dotted = without_dots(docs.drop("toxicity", "example_ids", "example_cosines"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.withColumns({
        "toxicity": F.lit(0.0), "example_ids": F.lit(None).cast("array<long>"),
        "example_cosines": F.lit(None).cast("array<double>"),
    }).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, text, PART_BYTES)):
            score, ids, cosines = shared.value.score(batch[text])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array(ids, pa.list_(pa.int64())), pa.array(cosines, pa.list_(pa.float64()))],
                schema=pa.schema([*batch.schema, ("toxicity", pa.float64()), ("example_ids", pa.list_(pa.int64())),
                                  ("example_cosines", pa.list_(pa.float64()))]),
            )

    return docs.mapInArrow(run, schema).withColumnsRenamed(dotted)


def toxicity_model(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Fit on at most ``examples`` labelled documents (``doc_id``, ``text``; ``doc_id``, ``label``)."""

    def terms(texts: pa.Array) -> dict[str, pa.Array]:
        owner, term, count = count_terms(texts)
        cuts = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
        return {name: pa.ListArray.from_arrays(cuts, pa.array(values, kind))
                for name, values, kind in (("terms", term.view(np.int64), pa.int64()), ("counts", count, pa.int32()))}

    sample = labelled_features(docs, labels, examples, terms, "terms array<long>, counts array<int>")
    lists = sample["terms"].combine_chunks()
    owner = np.repeat(np.arange(len(sample)), np.diff(lists.offsets.to_numpy()))
    counts = owner, lists.flatten().to_numpy().view(np.uint64), sample["counts"].combine_chunks().flatten().to_numpy()
    ids, toxic = sample["doc_id"].to_numpy(), sample["label"].to_numpy()
    del sample, lists
    model = fit_toxicity(counts, ids, toxic, lambda terms: document_frequencies(docs, terms))
    del counts, owner
    release_memory()  # the session lives on, and fitting needed far more than the model
    return model
