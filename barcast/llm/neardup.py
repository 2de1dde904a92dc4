"""Near-duplicate documents by weighted MinHash signatures made with darts.

A document is a weighted set: its distinct five-word shingles, each as heavy as it is
frequent. Darts are thrown at every shingle's region of weight in the order of their
arrival times, at hashed places that are the same in all documents; each dart hits
one coordinate of the signature, and the earliest dart stays. Only as many darts are
made as the signature needs, so the work follows the shingles, not shingles times
coordinates. Two signatures agree in a coordinate with the probability of the
documents' weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.columns import free_name
from barcast.llm.components import connected_components
from barcast.llm.words import NON_LETTERS, find_words, mix, parts, rolling_hashes, text_buffer
from barcast.session import work_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 6
UNSURE = 0.12  # over three standard errors of a signature's estimate
SLACK = 1e-6  # for rounding, where weights are compared
BROADCAST_ROWS = 1_000_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def dart_signatures(
    owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int, coordinates: int
) -> np.ndarray:
    """Weighted MinHash signatures of ``n`` sets; sets without weight get all zeros.

    Element i with weight w covers the unit regions 0..ceil(w)-1 of its own weight
    axis, the last one in part. Darts fall on a region as a Poisson process in time.
    A set reads the process until so many darts are expected that hardly any coordinate
    is without one; sets that still miss a coordinate go on for twice as long.
    """
    weight = np.asarray(weight, float)
    total = np.bincount(owner, weight, n)
    regions = np.ceil(weight).astype(np.int64)
    rows = np.repeat(np.arange(len(element)), regions)
    level = np.arange(len(rows)) - np.repeat(np.cumsum(regions) - regions, regions)
    region = mix(element[rows] + level.astype(np.uint64) * GOLDEN)
    part = np.minimum(weight[rows] - level, 1.0)
    owner = owner[rows]
    best = np.full(n * coordinates, np.iinfo(np.uint64).max, np.uint64)
    until = np.zeros(n)
    np.divide(coordinates * (np.log(coordinates) + 3), total, out=until, where=total > 0)
    open_sets = total > 0
    while open_sets.any():
        at = np.flatnonzero(open_sets[owner])
        time, dart = np.zeros(len(at)), region[at]
        while len(at):
            dart = mix(dart + GOLDEN)
            time = time - np.log((dart >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54)
            live = time <= until[owner[at]]
            at, time, dart = at[live], time[live], dart[live]
            where = mix(dart ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            inside = (where & np.uint64(0xFFFFFF)).astype(float) * 2.0**-24 < part[at]
            slot = owner[at] * coordinates + ((where >> np.uint64(24)) % np.uint64(coordinates)).astype(np.int64)
            arrival = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(best, slot[inside], (arrival | (dart >> np.uint64(32)))[inside])
        missing = (best.reshape(n, -1) == np.iinfo(np.uint64).max).any(axis=1)
        open_sets &= missing
        until[open_sets] *= 2
    best[np.repeat(total == 0, coordinates)] = 0
    return best.astype(np.uint32).reshape(n, coordinates)


def shingle_sets(texts: pa.ChunkedArray | pa.Array, shingle: int = SHINGLE):
    """(text number, shingle hash, occurrences) of all texts' distinct shingles.

    Words are letters and digits, lower-cased in A-Z. A text with fewer words than a
    shingle has one shingle of all its words.
    """
    words = find_words(*text_buffer(texts), NON_LETTERS)
    hashes = words.hashes(lower=True)
    at, rolled = rolling_hashes(hashes, words.first, shingle)
    owner = words.text_of_word()[at]
    few = np.flatnonzero((words.counts > 0) & (words.counts < shingle))
    whole = [reduce(lambda a, b: int(mix(np.array([a], np.uint64) + b)[0]), hashes[words.first[i]: words.first[i + 1]], 1) for i in few]
    owner = np.concatenate([owner, few])
    rolled = np.concatenate([rolled, np.array(whole, np.uint64)])
    order = np.lexsort((rolled, owner)) if len(texts) > 1 << 16 else np.argsort(
        (owner.astype(np.uint64) << np.uint64(48)) | (rolled >> np.uint64(16)))
    owner, rolled = owner[order], rolled[order] >> np.uint64(16)
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (rolled[1:] != rolled[:-1])
    begins = np.flatnonzero(new)
    return owner[begins], rolled[begins], np.diff(np.append(begins, len(owner)))


def _sign(batches: Iterator[pa.RecordBatch], text: str, shingle: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in parts(whole, text)):
        owner, element, weight = shingle_sets(batch[text], shingle)
        signatures = dart_signatures(owner, element, weight, batch.num_rows, bands * rows)
        keys = np.zeros((batch.num_rows, bands), np.uint64)
        for r in range(rows):
            keys = mix(keys + signatures[:, r::rows] + GOLDEN)
        keys = mix(keys ^ np.arange(bands, dtype=np.uint64))
        node = np.zeros(batch.num_rows, np.uint64)
        for b in range(bands):
            node = mix(node * GOLDEN + keys[:, b])
        empty = np.bincount(owner, minlength=batch.num_rows) == 0
        flat = pa.array(keys.view(np.int64).ravel())
        offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * bands)
        rest = [batch[c] for c in batch.schema.names if c != text]
        yield pa.RecordBatch.from_arrays(
            [*rest, pa.array(node.view(np.int64), mask=empty), pa.ListArray.from_arrays(offsets, flat),
             pa.array([s.tobytes() for s in signatures], pa.binary())],
            names=[*[c for c in batch.schema.names if c != text], "node", "bands", "signature"],
        )


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Share of equal coordinates of the signatures of every pair."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(x.as_py() for x in batch[c]), np.uint32) for c in ("sa", "sb"))
            alike = (a == b).reshape(batch.num_rows, -1).mean(axis=1)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(alike)], names=["a", "b", "alike"])


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Shingle hashes of every text, each with its occurrences in the low 16 bits."""
    for batch in (part for whole in batches for part in parts(whole, "text")):
        owner, element, weight = shingle_sets(batch["text"], shingle)
        packed = (element << np.uint64(16)) | np.minimum(weight, 0xFFFF).astype(np.uint64)
        cuts = np.searchsorted(owner, np.arange(1, batch.num_rows))
        yield pa.RecordBatch.from_arrays(
            [batch["node"], pa.array([x.tobytes() for x in np.split(packed, cuts)], pa.binary())], names=["node", "shingles"])


def _jaccard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted Jaccard similarity of the shingle sets of every pair."""
    for batch in batches:
        alike = []
        for x, y in zip(batch["sa"], batch["sb"]):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            _, i, j = np.intersect1d(x >> np.uint64(16), y >> np.uint64(16), assume_unique=True, return_indices=True)
            x, y = ((v & np.uint64(0xFFFF)).astype(np.int64) for v in (x, y))
            common = np.minimum(x[i], y[j]).sum()
            alike.append(common / (x.sum() + y.sum() - common))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(alike, pa.float64())], names=["a", "b", "alike"])


def _holders(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """A row for every distinct shingle of every text: how often it occurs there, and the count of all shingles.

    Exact copies within a task count once.
    """
    seen: set[int] = set()
    for batch in (part for whole in batches for part in parts(whole, "text")):
        batch = batch.filter(pa.array([not (n in seen or seen.add(n)) for n in batch["node"].to_pylist()], pa.bool_()))
        owner, element, weight = shingle_sets(batch["text"], shingle)
        total = np.bincount(owner, weight, batch.num_rows).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["node"].take(pa.array(owner)), pa.array(element.view(np.int64)), pa.array(weight.astype(np.int64)), pa.array(total[owner])],
            names=["node", "shingle", "times", "total"])


def _divided_crowds(member: DataFrame, groups: DataFrame) -> DataFrame:
    """The nodes in buckets that drawn pairs neither compared in full nor joined into one group."""
    placed = member.join(groups, "node", "left").select("node", "band", F.coalesce("component", "node").alias("component"))
    buckets = placed.groupBy("band").agg(F.count("node").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(buckets.where("members > 3 and low != high").select("band"), "band", "left_semi").select("node").distinct()


def _leading_shingles(holders: DataFrame, similarity: float) -> DataFrame:
    """(shingle, node, rest, total): the shingles by which texts that are ``similarity`` alike can be found.

    Every text's shingles are put in one order, those with the fewest holders first; ``rest`` is how many of
    the ``total`` stand from the shingle to the end. All that two texts have in common stands there, in both,
    from the first shingle they share. So that one has a rest heavy enough for the similarity in either text.
    """
    together = Window.partitionBy("shingle")
    copy = F.col("node").eqNullSafe(F.lag("node").over(together.orderBy("node")))
    once = holders.withColumn("copy", copy).where("not copy")
    shared = once.withColumn("holders", F.count("node").over(together)).where("holders > 1")
    from_the_end = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle").rowsBetween(Window.unboundedPreceding, 0)
    rest = shared.withColumn("rest", F.sum("times").over(from_the_end))
    return rest.where(F.col("rest") + SLACK >= similarity * F.col("total")).select("shingle", "node", "rest", "total")


def _holders_apart(leading: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the shingles whose holders are in several components, with the one that most of them are in."""
    together = Window.partitionBy("shingle")
    placed = leading.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counted = placed.withColumn("members", F.count("node").over(Window.partitionBy("shingle", "component")))
    largest = F.max(F.struct("members", "component")).over(together).component
    return counted.withColumn("holders", F.count("node").over(together)).where("members < holders").withColumn("largest", largest)


def _typical_pairs_apart(apart: DataFrame) -> DataFrame:
    """Pairs (node, other): each holder outside a shingle's largest component with two inside.

    One is drawn by hash; the other has the least that is rarer than the shingle, which makes it the most
    alike to a crowd whose members differ by changes of their own.
    """
    def inside(by):
        member = F.when(F.col("component") == F.col("largest"), F.struct(by.alias("by"), "node"))
        return F.max(member).over(Window.partitionBy("shingle")).node

    met = apart.withColumn("typical", inside(F.col("rest") / F.col("total"))).withColumn("drawn", inside(F.xxhash64("node", "shingle")))
    return met.where("component != largest").select("node", F.explode(F.array("typical", "drawn")).alias("other"))


def _all_pairs_apart(apart: DataFrame, similarity: float) -> DataFrame:
    """All pairs (node, other) of different components that can be ``similarity`` alike."""
    others = apart.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "rest", "total")])
    enough = (1 + similarity) * F.least("rest", "other_rest") + SLACK >= similarity * (F.col("total") + F.col("other_total"))
    pairs = apart.where("component != largest").join(others, "shingle").where((F.col("component") != F.col("other_component")) & enough)
    return pairs.select("node", F.col("other_node").alias("other"))


def _with_sides(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with ``column`` of both nodes as sa and sb."""
    a = nodes.select(F.col("node").alias("a"), F.col(column).alias("sa"))
    b = nodes.select(F.col("node").alias("b"), F.col(column).alias("sb"))
    return pairs.select("a", "b").join(a, "a").join(b, "b").select("a", "b", "sa", "sb")


def _texts_of(nodes: DataFrame, docs: DataFrame, content: str, body: str) -> DataFrame:
    """(node, text) of the documents whose ``content`` hash is among those of ``nodes``."""
    nodes = nodes.checkpoint()
    nodes = F.broadcast(nodes) if nodes.count() <= BROADCAST_ROWS else nodes
    return docs.select(F.col(content).alias("content"), F.col(body).alias("text")).join(nodes, "content").select("node", "text")


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, content: str, body: str, similarity: float, shingle: int) -> DataFrame:
    """The pairs (node, other) that are ``similarity`` alike, as (a, b).

    Where the signatures leave it open on which side a pair is, its shingles decide.
    """
    pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    pair_type = "a long, b long, alike double"
    judged = _with_sides(pairs, nodes, "signature").mapInArrow(_agreement, pair_type).where(F.col("alike") > similarity - UNSURE).checkpoint()
    unsure = judged.where(F.col("alike") < similarity + UNSURE)
    asked = unsure.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("node", "content")
    sets = _texts_of(asked, docs, content, body).mapInArrow(lambda b: _sets(b, shingle), "node long, shingles binary").groupBy("node").agg(F.first("shingles").alias("shingles"))
    exact = _with_sides(unsure, sets, "shingles").mapInArrow(_jaccard, pair_type)
    return judged.where(F.col("alike") >= similarity + UNSURE).union(exact.where(F.col("alike") >= similarity)).select("a", "b").checkpoint()


def near_duplicate_groups(
    docs: DataFrame, key: list[str], text: str = "text", similarity: float = SIMILARITY,
    shingle: int = SHINGLE, bands: int = BANDS, rows: int = ROWS,
) -> DataFrame:
    """The ``key`` columns of every document with the group it belongs to.

    Documents whose shingle sets are ``similarity`` alike or more are linked, and links
    make groups. ``group`` is a long shared by the members (null for texts without a
    word, which are alike to nothing). Repeated rows and exact copies share a signature
    and are followed as one, so a group of copies costs no pairs. In each bucket of
    a band every signature is compared with two members drawn by hash, anew in each band, which
    joins most of what is alike. Members of larger buckets that are still in different groups then meet
    in all pairs that can be alike by the shingles they share, so no link is lost to the size of a bucket.
    """
    work_dir(docs.sparkSession)
    content = free_name(docs, "content")
    body = F.col(f"`{text}`").alias(free_name(docs, "body"))
    plain = docs.select(*[F.col(f"`{c}`") for c in key], F.xxhash64(body).alias(content), body)
    body = plain.columns[-1]
    schema = plain.drop(body).withColumns(
        {"node": F.lit(None).cast("long"), "bands": F.lit(None).cast("array<long>"), "signature": F.lit(None).cast("binary")}
    ).schema
    signed = plain.mapInArrow(lambda b: _sign(b, body, shingle, bands, rows), schema).checkpoint()

    # Every step below asks for the nodes; stored, they are put together once.
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.first("bands").alias("bands"), F.first("signature").alias("signature"), F.first(content).alias("content")).checkpoint()
    member = nodes.select("node", F.explode("bands").alias("band"))
    drawn = F.struct(F.xxhash64("node", "band").alias("draw"), "node")
    bucket = member.groupBy("band").agg(F.min(drawn).node.alias("low"), F.max(drawn).node.alias("high"), F.count("node").alias("members")).where("low != high")
    drawn_pairs = member.join(bucket, "band").select("node", F.explode(F.array("low", "high")).alias("other")).where("node != other")
    links = _links(drawn_pairs, nodes, plain, content, body, similarity, shingle)
    groups = connected_components(links)
    asked = _divided_crowds(member, groups).join(nodes, "node").select("node", "content")
    holders = _texts_of(asked, plain, content, body).mapInArrow(
        lambda b: _holders(b, shingle), "node long, shingle long, times long, total long")
    leading = _leading_shingles(holders, similarity).checkpoint()
    # What typical members join need not meet in all pairs.
    for pairs_apart in (_typical_pairs_apart, lambda apart: _all_pairs_apart(apart, similarity)):
        apart = _holders_apart(leading, groups).checkpoint()
        if apart.isEmpty():
            break
        links = _links(pairs_apart(apart), nodes, plain, content, body, similarity, shingle)
        groups = connected_components(links, groups)
    return signed.drop("bands", "signature").join(groups, "node", "left").select(
        *[F.col(f"`{c}`") for c in key], F.coalesce("component", "node").alias("group")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The documents that are left when each group of near-duplicates keeps one.

    The smallest ``key`` of a group stays (a row without one only where no other has
    one). Of rows repeated with key and text one stays; texts without a word all stay.
    """
    content = free_name(docs, "content")
    marked = docs.withColumn(content, F.xxhash64(F.col(f"`{text}`")))
    k, c = free_name(marked, "k"), free_name(marked, "c")
    groups = near_duplicate_groups(marked, [key, content], text, similarity).select(
        F.col(f"`{key}`").alias(k), F.col(content).alias(c), "group")
    first = F.min(F.struct(F.col(k).isNull().alias("none"), k, c)).alias("first")
    kept = groups.where("group is not null").groupBy("group").agg(first).select(f"first.{k}", f"first.{c}")
    plain = groups.where("group is null").select(k, c).distinct()
    rows = groups.join(kept.hint("shuffle_hash"), groups[k].eqNullSafe(kept[k]) & (groups[c] == kept[c]), "left_semi")
    repeated = rows.groupBy(k, c).count().where("count > 1").select(k, c).checkpoint()
    same = marked[key].eqNullSafe(F.col(k)) & (marked[content] == F.col(c))
    result = marked.join(kept.union(plain), same, "left_semi")
    if not repeated.isEmpty():
        several = result.join(repeated, same, "left_semi").dropDuplicates([key, content])
        result = result.join(repeated, same, "left_anti").union(several)
    return result.drop(content)
