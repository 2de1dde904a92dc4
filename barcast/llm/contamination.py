"""Benchmark passages in documents, found by spaced seeds.

A mask names the words of a short stretch that must agree; the others may differ. Each
stretch of a document is hashed under every mask and looked up among the benchmark's
stretches, so a passage is found although words of it were replaced. Around each hit the
two texts are then compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.columns import free_name
from barcast.llm.licenses import ascii_words
from barcast.session import work_dir

# 1: the word must agree. All masks begin with two such words, which are looked up first.
MASKS = ("11111", "110111", "1101011", "11100011")
MIN_WORDS = 10
SIMILARITY = 0.8
BLOCK_WORDS = 100_000  # of the benchmark, broadcast at once with all that the comparison needs
SCAN_WORDS = 500_000  # of the benchmark, broadcast at once as bare hashes
BROADCAST_ROWS = 1_000_000


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", masks: tuple[str, ...] = MASKS, min_words: int = MIN_WORDS, similarity: float = SIMILARITY,
) -> DataFrame:
    """Documents that share a passage with a benchmark item.

    An overlap counts when, in line with each other, a stretch of both texts agrees in
    ``min_words`` words and in a share of ``similarity``. A shorter item must agree in all
    words and counts only in documents with fewer than ``min_words`` words besides it: in a
    longer text, words like "yes" are no sign of the benchmark.
    Returns ``key``, ``item``, first_word (of the document, from 0), n_words and n_equal of
    the item's largest overlap. Clean documents, null and empty texts have no row; rows with
    the same key give one row per item. Items with fewer words than a mask are looked up
    whole. A benchmark of over BLOCK_WORDS words is taken in blocks of that size, one after the
    other, over those documents alone that share a hashed stretch with it.
    """
    items = benchmark.where(f"`{item}` is not null").select(
        F.col(f"`{item}`").alias("item"), F.array_remove(ascii_words(F.col(f"`{item_text}`")), "").alias("item_words")
    ).where("size(item_words) > 0").distinct()
    total = items.agg(F.sum(F.size("item_words"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_WORDS))
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    if blocks > 1:
        work_dir(docs.sparkSession)
        texts = _suspects(texts, items, total, masks)
    words = texts.select("key", ascii_words(F.col("text")).alias("words"))
    parts = [_overlaps(words, part, masks, min_words, similarity) for part in _blocks(items, blocks)]
    if blocks > 1:
        parts = [part.checkpoint() for part in parts]  # so that one block at a time is in memory
    found = reduce(DataFrame.union, parts)
    best = F.max(F.struct("n_equal", (-F.col("n_words")).alias("less"), (-F.col("first_word")).alias("early"))).alias("best")
    return found.groupBy("key", "item").agg(best).select(
        F.col("key").alias(key), F.col("item").alias(item), (-F.col("best.early")).cast("long").alias("first_word"),
        (-F.col("best.less")).cast("long").alias("n_words"), F.col("best.n_equal").cast("long").alias("n_equal"),
    )


def _seeds(words: str, at: Column, masks: tuple[str, ...]):
    """Hash of the stretch at a word under every mask; null where the text ends before."""
    seeds = []
    for number, mask in enumerate(masks):
        asked = [F.get(words, at + i) for i, sign in enumerate(mask) if sign == "1"]
        seeds.append(F.when(asked[-1].isNotNull(), F.xxhash64(F.lit(number), *asked)))
    return F.array(*seeds)


def _blocks(items: DataFrame, blocks: int) -> list[DataFrame]:
    if blocks == 1:
        return [items]
    return [items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block) for block in range(blocks)]


def _item_seeds(items: DataFrame, masks) -> tuple[DataFrame, DataFrame, bool]:
    """Seeds of the items with their places, the word pairs they begin with, and whether an item has one word only."""
    next_word = F.get("item_words", F.col("place") + 1)
    before = F.when(F.col("place") > 0, _seeds("item_words", F.col("place") - 1, masks))
    places = items.select("item", "item_words", F.posexplode("item_words").alias("place", "word"))
    short = F.size("item_words") < max(map(len, masks))
    seeds = (
        places.where(~short)
        .withColumns({"length": F.size("item_words"), "before": before})
        .select("item", "place", F.explode(_seeds("item_words", F.col("place"), masks)).alias("seed"), "length", "before")
        .where("seed is not null")
    )
    # An item shorter than a mask is found by its first two words (or its only one) and compared whole.
    whole = places.where(short & (F.col("place") == 0)).select(
        "item", "place", F.xxhash64("word", next_word).alias("seed"), F.size("item_words").alias("length"), F.lit(None).cast("array<bigint>").alias("before"))
    single = places.where(F.size("item_words") == 1)
    begins = places.select(F.xxhash64("word", next_word).alias("pair")).union(single.select(F.xxhash64("word"))).distinct()
    return seeds.union(whole), begins, not single.isEmpty()


def _text_seeds(words: DataFrame, begins: DataFrame, single: bool, masks) -> DataFrame:
    """Seeds of the documents' stretches that begin like a stretch of the benchmark."""
    near = words.select("*", F.posexplode("words").alias("at", "word"))
    near = near.withColumn("pair", F.xxhash64("word", F.get("words", F.col("at") + 1)))
    if single:
        near = near.withColumn("pair", F.explode(F.array("pair", F.xxhash64("word"))))
    seeds = F.array_append(_seeds("words", F.col("at"), masks), F.col("pair"))
    return near.join(F.broadcast(begins), "pair", "left_semi").select(*words.columns, "at", F.explode(seeds).alias("seed"))


def _suspects(texts: DataFrame, items: DataFrame, total: int, masks) -> DataFrame:
    """The texts with a seed of the benchmark, which is broadcast without its words and places."""
    texts = texts.withColumn("content", F.xxhash64("text"))
    words, found = texts.select("content", ascii_words(F.col("text")).alias("words")), []
    for part in _blocks(items, -(-total // SCAN_WORDS)):
        seeds, begins, single = _item_seeds(part, masks)
        asked = _text_seeds(words, begins, single, masks).select("content", "seed")
        found.append(asked.join(F.broadcast(seeds.select("seed").distinct()), "seed", "left_semi").select("content").distinct().checkpoint())
    contents = reduce(DataFrame.union, found)
    contents = F.broadcast(contents) if contents.count() <= BROADCAST_ROWS else contents
    return texts.join(contents, "content", "left_semi").drop("content").checkpoint()


def _overlaps(words: DataFrame, items: DataFrame, masks, min_words: int, similarity: float) -> DataFrame:
    seeds, begins, single = _item_seeds(items, masks)
    # A long document can have very many hits, so each takes along only the words in line with its item,
    # and of neighbouring hits in line with each other the first is enough.
    at_word, shift = F.col("at"), F.col("at") - F.col("place")
    lead = F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0)
    trail = F.when((F.size("words") > 1) & (F.get("words", F.size("words") - 1) == ""), 1).otherwise(0)
    hits = (
        _text_seeds(words, begins, single, masks)
        .join(F.broadcast(seeds), "seed")
        .where((F.col("length") >= min_words) | (F.size("words") - lead - trail < F.col("length") + min_words))
        .where(~F.coalesce(F.arrays_overlap("before", _seeds("words", at_word - 1, masks)), F.lit(False)))
        .select("key", "item", shift.alias("shift"), lead.alias("lead"),
                F.slice("words", F.greatest(shift, F.lit(0)) + 1, F.col("length") + F.least(shift, F.lit(0))).alias("beside"))
    )
    # Agreement word by word, in line with the hit; of the stretches with the asked share, the one with most equal words is kept.
    return (
        hits.join(F.broadcast(items), "item")
        .select(
            "key", "item", "shift", F.least(F.lit(min_words), F.size("item_words")).alias("least"), "lead",
            F.expr("filter(transform(item_words, (w, i) -> if(get(beside, i + least(shift, 0)) = w, i, null)), i -> i is not null)").alias("same"),
        )
        .where(F.size("same") >= F.col("least"))
        .distinct()
        .withColumn("share", F.lit(float(similarity)))
        .select("key", "item", "shift", "lead", "least", F.explode(F.array(F.expr(_LARGEST))).alias("run"))
        .where(F.col("run.equal") >= F.col("least"))
        .select(
            "key", "item", (F.col("shift") - F.col("run.early") - F.col("lead")).alias("first_word"),
            (-F.col("run.less")).alias("n_words"), F.col("run.equal").alias("n_equal"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that share no passage with a benchmark item, as find_benchmark_overlaps tells.

    Documents are told apart by a hash of their text, so missing and repeated ids do not matter.
    The hashes of the found ones are broadcast up to BROADCAST_ROWS; more are joined by shuffle.
    """
    content = free_name(docs, "content")
    marked = docs.withColumn(content, F.xxhash64(F.col(f"`{text}`")))
    leaks = find_benchmark_overlaps(marked, benchmark, content, text, item, item_text).select(content).distinct().checkpoint()
    leaks = F.broadcast(leaks) if leaks.count() <= BROADCAST_ROWS else leaks
    return marked.join(leaks, content, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


# From the a-th equal word, at place p, to the b-th, at q, the share is reached if a - share * p is at most
# b + 1 - share * (q + 1). In the order of these values, the first beginning seen so far is the best for an end.
_LARGEST = """
aggregate(
  sort_array(concat(
    transform(same, (p, i) -> named_struct('level', round(i - share * p, 6), 'end', 0, 'word', named_struct('i', i, 'p', p))),
    transform(same, (p, i) -> named_struct('level', round(i + 1 - share * (p + 1), 6), 'end', 1, 'word', named_struct('i', i, 'p', p))))),
  named_struct('from', named_struct('i', 2147483647, 'p', 0), 'best', named_struct('equal', 0, 'less', 0, 'early', 0)),
  (s, x) -> named_struct(
    'from', if(x.end = 0, least(s.from, x.word), s.from),
    'best', if(x.end = 0, s.best, greatest(s.best, named_struct(
      'equal', x.word.i - s.from.i + 1, 'less', s.from.p - x.word.p - 1, 'early', -s.from.p)))),
  s -> s.best)
"""
