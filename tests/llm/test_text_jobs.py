"""Corpus jobs against brute force, round trips and held-out rows, on small made-up texts."""

import collections
import ctypes
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from barcast.llm import bpe, chat, components, contamination, html, licenses, neardup, quality, queries, substrings, topk, toxicity, words
from tests.conftest import sf_dir

# Column names that the jobs use inside, so that they clash with the input's own.
CLASHING = "doc_id long, text string, `group` string, bucket int, node long, content string, words string, key int, n_words int"


def random_text(rng, words):
    return " ".join(rng.choice(["alpha", "Beta", "gamma,", "été", "x"]) + str(rng.randrange(400)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    long = [random_text(rng, 300) for _ in range(6)]
    passage = random_text(rng, 60)
    near = long[0].split(" ")
    near[150] = "changed"
    return [
        None, "", " \n\t ", "one", "one", long[0], long[0], " ".join(near), long[1] + "\n" + passage, passage + " " + long[2],
        long[3] + "  \n" + long[3], random_text(rng, 40_000), *long[4:], "MIT License, (cc-by) and CC BY 4.0", "!!",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 3 else None, t, "g", 1, 2, "c", "w", 3, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:6], CLASHING)


def white_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_match_brute_force(docs):
    rows = docs.collect()
    seen = collections.Counter(tuple(w[i: i + 35]) for w in (white_words(r.text) for r in rows) for i in range(len(w) - 34))
    want = []
    for r in rows:
        words = white_words(r.text)
        gone = {k for i in range(len(words) - 34) if seen[tuple(words[i: i + 35])] > 1 for k in range(i, i + 35)}
        want.append((r.doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    for size in (2_000, 1 << 22):
        out = substrings.remove_repeated_passages(docs, group_bytes=size)
        assert set(out.columns) == {*docs.columns, "n_removed"}
        got = [(r.doc_id, r.n_words, r.n_removed, " ".join(white_words(r.text))) for r in out.collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_near_duplicates_are_grouped_and_one_stays(docs, texts):
    groups = collections.defaultdict(set)
    for r in neardup.near_duplicate_groups(docs, ["doc_id"]).collect():
        groups[r.group].add(r.doc_id)
    assert groups.pop(None) == {0, 1, 2, 15}
    assert {5, 6, 7} in groups.values() and {None, 4} in groups.values()
    assert all(len(g) == 1 for g in groups.values() if g not in ({5, 6, 7}, {None, 4}))
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(texts)) if i not in (3, 6, 7)]


def test_signatures_are_put_together_once_for_all_steps(spark, monkeypatch):
    plans, links = [], neardup._links

    def seen(pairs, nodes, *rest):
        plans.append(nodes._jdf.queryExecution().optimizedPlan().toString())
        return links(pairs, nodes, *rest)

    monkeypatch.setattr(neardup, "_links", seen)
    rows = [(i, " ".join(f"w{j}" for j in range(40)) + " end" * (i % 2)) for i in range(4)]
    found = neardup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()
    assert len({r.group for r in found}) == 1
    assert plans and not any("Aggregate" in plan for plan in plans)


def test_all_near_copies_are_found_in_a_crowd_of_similar_texts(spark):
    rng = random.Random(3)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    form, rows = words(350), []
    for i in range(600):  # made-up forms, 0.78 alike; every tenth has a copy that is 0.83 alike
        own = words(50)
        rows.append((2 * i, " ".join(form + own)))
        if i % 10 == 0:
            rows.append((2 * i + 1, " ".join(form + own[:12] + words(38))))
    group = dict(neardup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect())
    copies = [i for i in group if i % 2]
    assert [i for i in copies if group[i] != group[i - 1]] == []
    assert len({group[i] for i in group if i % 2 == 0}) == 600


def test_no_link_is_lost_where_alike_texts_share_only_common_passages(spark):
    rng = random.Random(8)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    # Made-up texts: a form and six of 250 passages, each of which about ten texts hold. Few pairs share enough to be alike.
    form, passages = words(340), [words(10) for _ in range(250)]
    texts = [form + [w for p in sorted(rng.sample(range(250), 6)) for w in passages[p]] for _ in range(400)]
    sets = [{tuple(t[i: i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = dict(neardup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect())
    assert len(set(group)) == 182
    assert len(set(found.values())) == len(set(group)) == len({(found[i], g) for i, g in enumerate(group)})


def test_linked_nodes_get_the_smallest_one_and_later_links_join_groups(spark):
    def found(links, known=None):
        return components.connected_components(spark.createDataFrame(links, "a long, b long"), known)

    chain = [(i * 7 % 23, (i + 1) * 7 % 23) for i in range(22)]
    first = found([*chain, (40, 41), (50, 50)])
    assert dict(first.collect()) == {**dict.fromkeys(range(23), 0), 40: 40, 41: 40, 50: 50}
    joined = found([(41, 30), (30, 60), (70, 71)], first)
    assert sorted(map(tuple, joined.collect())) == sorted(
        {**dict.fromkeys(range(23), 0), **dict.fromkeys([30, 40, 41, 60], 30), 50: 50, 70: 70, 71: 70}.items())


def test_links_within_a_crowd_are_read_once(spark):
    crowd = [(a, b) for a in range(12) for b in range(a)]
    links = spark.createDataFrame([*crowd, (20, 21)], "a long, b long")
    assert components._contracted(links, components._roots(links)).isEmpty()


def test_a_worker_gives_back_what_earlier_work_left_free():
    def used():
        return next(int(line.split()[1]) for line in open("/proc/self/status") if line.startswith("RssAnon")) >> 10

    blocks = [np.ones(12_000) for _ in range(1000)]  # 96 MB in pieces that the allocator keeps
    last = blocks.pop()
    del blocks
    before = used()
    list(words.parts(pa.record_batch({"text": ["a"]}), "text"))
    assert before - used() > 60 and len(last)


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    for share, weight in itertools.product((0.3, 0.8), (1.0, 2.5)):
        element = rng.integers(0, 2**62, 1500).astype(np.uint64)
        both = int(1000 * share)
        sets = np.concatenate([element[:both], element[500:1500 - both], element[:both], element[1500 - both - 0:][:0], element[1000 - both:1000]])
        owner = np.repeat([0, 1], [both + 1000 - both, len(sets) - 1000])
        a, b = set(sets[owner == 0].tolist()), set(sets[owner == 1].tolist())
        pairs = [(0, e) for e in a] + [(1, e) for e in b]
        got = neardup.dart_signatures(np.array([o for o, _ in pairs]), np.array([e for _, e in pairs], np.uint64), np.full(len(pairs), weight), 2, 1024)
        assert abs((got[0] == got[1]).mean() - len(a & b) / len(a | b)) < 0.06


def test_tokens_equal_the_library_and_decode_to_the_text(spark, docs, texts):
    vocabulary = bpe.Vocabulary(queries.rank_file())
    pattern = bpe.SPLIT.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(1)
    odd = ["".join(rng.choice(signs) for _ in range(rng.randrange(300))) for signs in ("ab", "aé \n", "1 '², s", "日本 \x1c k") for _ in range(40)]
    encoder = bpe.Encoder(vocabulary, bpe.SPLIT)
    ids, counts = encoder.encode([*odd, None])
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode_ordinary(t) for t in [*odd, ""]]
    back = bpe.decode(bpe.encode(docs, queries.rank_file()), queries.rank_file()).collect()
    assert sorted((bytes(r.decoded).decode(), r.ids) for r in back) == sorted((t or "", library.encode_ordinary(t or "")) for t in [*texts, texts[5]])


def test_license_places_match_brute_force(docs):
    def places(words, phrase):
        phrase = phrase.split()
        return [i for i in range(len(words)) if words[i: i + len(phrase)] == phrase]

    want = set()
    for r in docs.collect():
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        found = {p: places(words, p) for p in licenses.PHRASES}
        every = sorted(i for at in found.values() for i in at)
        labels = ",".join(sorted({licenses.PHRASES[p] for p, at in found.items() if at}))
        want.add((r.doc_id, len(words), len(every), every[0] if every else None, every[-1] if every else None, labels))
    got = licenses.scan_licenses(docs).collect()
    assert {(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got} == want
    assert {r.labels for r in got if r.base_labels} == {"cc-by,mit"}


def test_notice_with_changed_words_is_found(spark):
    text = "Redistribution and use, in source and in binary forms, with or without any modification, are permitted"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.labels, row.base_labels, row.n_base) == ("bsd", "", 0) and 0.6 < row.score < 1


def test_benchmark_passages_with_replaced_words(spark, docs):
    rng = random.Random(9)
    item = [f"w{rng.randrange(10**6)}" for _ in range(30)]
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "Tiny Item"), (5, "word")], "item_id long, text string")
    rows = [(100, "Before it: " + " ".join(item).upper()), (101, "a b " + " ".join(changed) + " c"), (102, " ".join(item[:7])),
            (103, "a tiny item"), (104, "a Word"), (105, " ".join(reversed(item)))]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {(r.doc_id, r.item_id): (r.first_word, r.n_equal) for r in contamination.find_benchmark_overlaps(more, benchmark).collect()}
    assert got == {(100, 1): (2, 30), (101, 1): (3, 25), (103, 4): (1, 2), (104, 5): (1, 1)}
    left = contamination.drop_contaminated(more, benchmark)
    assert left.count() == more.count() - 4 and left.columns == more.columns


def test_tiny_benchmark_items_do_not_mark_long_documents(spark):
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "the red house")], "item_id long, text string")
    rows = [(1, "Yes, it is."), (2, "yes"), (3, "He said yes and went on to the red house, where all of them had been waiting."), (4, "It is the red house!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = contamination.find_benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (2, 1), (4, 2)}
    assert [r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()] == [3]


def test_a_long_document_full_of_benchmark_passages(spark):
    item = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(k, "! " + (item + f" x{k} ") * 1500) for k in range(4)], "doc_id long, text string")
    got = contamination.find_benchmark_overlaps(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == [(k, 7, 0, 40, 40) for k in range(4)]


def test_short_benchmark_passages_with_replaced_words_match_brute_force(spark):
    rng = random.Random(4)
    items, rows, want = [], [], {}
    for size, replaced in ((15, (7, 11)), (15, (3, 7, 11)), (20, (6, 13)), (20, (5, 10, 15)), (50, range(4, 50, 5)), (40, range(12, 30))):
        item = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        same = [i not in replaced for i in range(size)]
        ways = [(sum(same[a:b]), a - b, -a) for a in range(size) for b in range(a + 1, size + 1) if sum(same[a:b]) >= 0.8 * (b - a)]
        equal, less, early = max(ways)
        want[len(items)] = (2 - early, -less, equal)
        rows.append((len(items), "in front " + " ".join(w if s else "other" for w, s in zip(item, same)) + " behind"))
        items.append((len(items), " ".join(item)))
    docs, benchmark = (spark.createDataFrame(x, f"{k} long, text string") for x, k in ((rows, "doc_id"), (items, "item_id")))
    got = contamination.find_benchmark_overlaps(docs, benchmark).collect()
    assert {r.doc_id: (r.first_word, r.n_words, r.n_equal) for r in got} == want and all(r.doc_id == r.item_id for r in got)


def test_large_benchmark_is_compared_in_blocks_with_suspects_alone(spark, monkeypatch):
    rng = random.Random(6)
    items = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(20))) for i in range(12)] + [(12, "Tiny Item"), (13, "word"), (14, None)]
    rows = [(i, f"in front {text} behind") for i, text in items[:12:2]] + [(None, items[1][1]), (50, "a tiny item"), (51, "a word"), (52, None), (53, "")]
    rows += [(100 + i, " ".join(f"v{rng.randrange(10**6)}" for _ in range(30))) for i in range(40)]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = sorted(map(str, contamination.find_benchmark_overlaps(docs, benchmark).collect()))
    compared, overlaps = [], contamination._overlaps
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 60)
    monkeypatch.setattr(contamination, "SCAN_WORDS", 130)
    monkeypatch.setattr(contamination, "_overlaps", lambda words, *rest: compared.append(words.count()) or overlaps(words, *rest))
    assert sorted(map(str, contamination.find_benchmark_overlaps(docs, benchmark).collect())) == want and len(want) == 9
    assert compared == [9] * 5


@pytest.mark.parametrize("words, replaced", [(12, 2), (13, 2), (15, 3), (20, 4), (25, 5)])
def test_seeds_find_every_way_to_replace_a_fifth(words, replaced):
    stretches = [sum(1 << (at + i) for i, sign in enumerate(mask) if sign == "1")
                 for mask in contamination.MASKS for at in range(words - len(mask) + 1)]
    for gone in itertools.combinations(range(words), replaced):
        changed = sum(1 << i for i in gone)
        assert any(not stretch & changed for stretch in stretches), gone


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_CELL", 5)
    monkeypatch.setattr(topk, "VECTOR_CELL", 11)
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(60)] + [(60 + i, [0.5] * 6) for i in range(9)]
    rows += [(80, None), (90, [None, 1.0]), (100, [float("nan")]), (110, []), (120, [1.0]), (None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows + rows[:70:3], "vec_id long, embedding array<double>")  # some rows twice
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and x == x for x in v)}
    want = set()
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    got = topk.nearest_vectors(vectors, vectors.where("vec_id % 10 = 0")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(4)
    dense = rng.random((500, 12)) * (rng.random((500, 12)) < 0.3)
    dense /= np.maximum(np.sqrt((dense**2).sum(1, keepdims=True)), 1e-9)
    owner, term = np.nonzero(dense)
    index = toxicity.ExampleIndex(owner, term, dense[owner, term], 500, 12)
    asked, entry = np.nonzero(dense[:40])
    for query, (found, cosine) in zip(dense[:40], index.nearest(asked, entry, dense[asked, entry], 40, 7), strict=True):
        want = dense @ query
        order = [i for i in np.lexsort((np.arange(500), -np.round(want, 12))) if want[i] > 0][:7]
        assert found.tolist() == order and np.allclose(cosine, want[order])


def test_term_numbers_match_a_search():
    rng = np.random.default_rng(3)
    for size in (0, 1, 5000):
        terms = np.unique(rng.integers(0, 2**64, size, np.uint64) >> np.uint64(size % 7 * 8))  # also many with equal upper bits
        asked = np.concatenate([rng.permutation(terms), rng.integers(0, 2**64, 3000, np.uint64), np.array([0, 2**64 - 1], np.uint64)])
        known, places = toxicity.TermNumbers(terms).find(asked)
        assert known.tolist() == np.flatnonzero(np.isin(asked, terms)).tolist() and (terms[places] == asked[known]).all()


def test_blocks_without_near_examples_are_skipped():
    rng = np.random.default_rng(7)  # three subjects with words of their own
    terms = np.concatenate([np.sort(rng.choice(30, 12, False)) + 30 * (i % 3) for i in range(2000)])
    owner, weight = np.repeat(np.arange(2000), 12), np.full(24_000, 12**-0.5)
    index = toxicity.ExampleIndex(owner, terms, weight, 2000, 90)
    dense = np.zeros((2000, 90))
    dense[owner, terms] = weight
    for i, (found, cosine) in enumerate(index.nearest(owner, terms, weight, 2000, 5, but=True)):
        want = np.round(dense @ dense[i], 6)
        want[i] = 0
        assert found.tolist() == np.lexsort((np.arange(2000), -want))[:5].tolist() and np.allclose(cosine, want[found], atol=1e-6)
    assert index.skipped > 0.5 * 2000 * index.blocks


def test_a_text_toxic_only_at_its_end_counts_as_such(spark):
    rng = random.Random(9)  # made-up texts

    def text(size):
        return " ".join(f"w{rng.randrange(300)}" for _ in range(size))

    rows = [(i, text(6000) + " insult" if i % 4 == 0 else text(6000), int(i % 4 == 0)) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = toxicity.score_toxicity(docs, toxicity.toxicity_model(docs, docs))
    assert all((r.toxicity >= 0.3) == (r.label == 1) for r in scored.collect())


def test_copy_of_a_toxic_example_with_rare_words_is_found(spark):
    rng = random.Random(8)  # made-up texts; the words of the last toxic one stand in no other

    def text(*more):
        return " ".join([f"w{rng.randrange(3000)}" for _ in range(40)] + list(more))

    rows = [(i, text("insult") if i % 5 == 0 else text(), int(i % 5 == 0)) for i in range(400)]
    rows.append((400, " ".join(f"rare{i}" for i in range(40)), 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.toxicity_model(docs, docs)
    copy = toxicity.score_toxicity(docs.where("doc_id = 400"), model).first()
    assert copy.example_ids[0] == 400 and copy.example_cosines[0] > 0.999 and copy.toxicity >= 0.3
    held, total = toxicity.document_frequencies(docs, model.numbers.terms)
    assert total == 401 and held.max() == 80


@pytest.mark.parametrize("job, label, least", [(queries.document_toxicity, "toxic", 0.93), (queries.document_quality, "quality", 0.97)])
def test_classifiers_on_held_out_documents(spark, job, label, least):
    tables = sf_dir("sf0.1")
    labels = queries.read(spark, tables, "labels").select("doc_id", label)
    scored = job(spark, tables)
    assert scored.count() == queries.read(spark, tables, "documents").count()
    held = scored.where("held_out").join(labels, "doc_id").where(f"{label} is not null")
    assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least
    assert scored.where("score is null or score < 0 or score > 1").isEmpty()


def test_line_chances_match_enumeration():
    rng = np.random.default_rng(6)
    good, link, first = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([0, 4, 4, 7])
    chance, pairs = quality.forward_backward(good, link, first)
    want, moves = np.zeros(7), np.zeros((2, 2))
    for a, b in ((0, 4), (4, 7)):
        ways = list(itertools.product((0, 1), repeat=b - a))
        weight = np.array([np.exp(good[a:b] @ w + sum(link[x, y] for x, y in zip(w, w[1:]))) for w in ways])
        for w, p in zip(ways, weight / weight.sum()):
            want[a:b] += p * np.array(w)
            for x, y in zip(w, w[1:]):
                moves[x, y] += p
    assert np.allclose(chance, want) and np.allclose(pairs, moves)


def test_classifiers_take_odd_texts():
    texts = pa.array([None, "", "\n\n", "good text here", "bad!! bad!!", "good text here", "x" * 100_000])
    marks = np.array([0, 1, 1, 1, 0, 1, 1])
    for model in (quality.fit_quality(quality.line_features(texts), marks), quality.fit_quality(quality.line_features(texts[:0]), marks[:0])):
        assert np.isfinite(model.score(texts)).all() and len(model.score(texts[:0])) == 0
    for some in (texts, texts[:0]):
        model = toxicity.fit_toxicity(toxicity.count_terms(some), np.arange(len(some)), 1 - marks[: len(some)])
        assert np.isfinite(model.score(texts)[0]).all()


PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><header class="site"><h1>Site</h1></header>
<div id="cookie-notice">We use cookies, as all do.</div><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="main"><div class="post"><h2>Title &amp; more</h2><p>First,  with <b>bold</b>,
text.<p>Second &eacute;, and so on.</div><form><p>Mail</p></form><aside>Side</aside>
<div class="comments"><p>I like this, really, a lot, yes, and more words than the article has, by far.</p></div></div><footer>End</footer>"""


@pytest.mark.parametrize("page, text", [
    (PAGE, "Title & more\nFirst, with bold, text.\nSecond é, and so on."), (None, ""), ("", ""), ("<p>", ""), ("plain", "plain"),
    ("<article><section><p>One.</p></section><section><p>Two, a, b, c.</p></section></article>", "One.\nTwo, a, b, c."),
    ("<div>" * 3000 + "deep", "deep"), ("<p>cut <a href=\"x", "cut"), ("<div>" * 80_000 + "<p>deeper" + "<li>x" * 3000, "deeper" + "\nx" * 3000),
    ('<body><h1 class="entry-header">Head</h1><div class="content"><p class="alert">One, two, three.</p><section class="notice-of-death">'
     '<p>He died, in May.</p></section></div><p>Short.</p><div class="site-notice">Gone</div><div class="related-posts"><p>Gone</p></div>',
     "Head\nOne, two, three.\nHe died, in May.\nShort."),
])
def test_main_text_of_made_up_pages(page, text):
    assert html.main_text(page) == text


def test_roles_of_made_up_conversations(spark):
    rows = [
        (1, 0, "system", "You are kind."), (1, 1, "Human", "Hello?"), (1, 2, None, "Hi there."), (1, 3, None, "How are you?"), (1, 3, None, "How are you?"),
        (2, 0, None, "User: What is it?\nMore of it.\nAssistant: It is <|end|> that."), (3, 0, "user", None), (None, None, "bot", "x"), (4, 600, "user", "late"),
    ]
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    roles = {(r.conv_id, r.part): r.roles for r in got}
    assert roles == {(1, 0): ["system", "user", "assistant", "user"], (2, 0): ["user", "assistant"], (3, 0): [], (None, 0): ["assistant"], (4, 2): ["user"]}
    text = next(r.text for r in got if r.conv_id == 2)
    assert text == "<|user|>\nWhat is it?\nMore of it.\n<|end|>\n<|assistant|>\nIt is < |end|> that.\n<|end|>\n"


def test_a_noted_role_holds_for_the_whole_text(spark):
    said = "My laptop fails.\nModel: X200\nSystem: Windows 11\nWhat now?"  # made-up turns
    told = "An example:\nQ: Who?\nA: Me."
    rows = [(1, 1, "user", said), (1, 2, "assistant", told), (1, 3, "user", "A: fine"), (2, 1, None, "Q: Who?\nA: Me.")]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1].roles == ["user", "assistant", "user"] and got[2].roles == ["user", "assistant"]
    assert got[1].text == "".join(chat.TURN.format(role=r, text=t) for r, t in (("user", said), ("assistant", told), ("user", "A: fine")))


def test_columns_with_dots_and_common_names_stay(spark):
    rows = [(1, "some words here", 1, 2, 3), (2, None, 1, 2, 3), (3, "some words here", 1, 2, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, c int, k int, `a.b` int")
    marks = np.array([1, 0, 1])
    texts = pa.array([r[1] for r in rows])
    results = [
        quality.score_quality(docs, quality.fit_quality(quality.line_features(texts), marks)), bpe.encode(docs, queries.rank_file()),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(toxicity.count_terms(texts), np.arange(3), marks)),
        substrings.remove_repeated_passages(docs), html.extract_main_text(docs.withColumnRenamed("text", "html")),
    ]
    for result in results:
        assert {"c", "k", "a.b"} <= set(result.columns) and [r["a.b"] for r in result.collect()] == [3, 3, 3]
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_long_conversations_have_the_roles_of_the_uncut_ones(spark):
    # Made-up turns without a noted role: a system prompt, then user and assistant in turn.
    said = ["You are a guide.", *(("Where is it?", "- Behind the gate.")[i % 2] if i < 200 else f"Word {i}." for i in range(299))]
    rows = [(key, i, None, text) for key in (1, None) for i, text in enumerate(said)] + [(2, 0, None, "Hello?")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole, _ = chat.render([(None, text) for text in said])
    assert whole == ["system", *["user", "assistant"] * 149, "user"]
    for size in (256, 7):
        got = chat.format_conversations(conversations, part_turns=size).orderBy("part").collect()
        for key in (1, None):
            assert [role for r in got if r.conv_id == key for role in r.roles] == whole
        assert [r.roles for r in got if r.conv_id == 2] == [["user"]]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        substrings.remove_repeated_passages(none), neardup.drop_near_duplicates(none), licenses.scan_licenses(none),
        contamination.find_benchmark_overlaps(docs, benchmark), contamination.find_benchmark_overlaps(none, benchmark),
        bpe.token_digests(none, queries.rank_file(), ["doc_id"]), topk.nearest_vectors(vectors, vectors),
    ):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    tables = sf_dir("sf0.01")
    documents = queries.read(spark, tables, "documents")
    kept = corpus_pipeline.run(spark, tables)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    toxic = {r.doc_id for r in queries.read(spark, tables, "labels").where("toxic = 1").collect()}
    leaks = {r.doc_id for r in contamination.find_benchmark_overlaps(documents, queries.read(spark, tables, "benchmark")).collect()}
    insults = r"(?i)\b(idiot|moron|scum|loser|trash|clown|stupid|pathetic|worthless|disgusting)\b"
    assert documents.where(F.col("text").rlike(insults)).join(kept, "doc_id").count() <= 1
    left = bpe.decode(kept, queries.rank_file()).select("doc_id", F.col("decoded").cast("string").alias("text"))
    assert contamination.find_benchmark_overlaps(left, queries.read(spark, tables, "benchmark")).isEmpty()
    copies = documents.count() - documents.select("text").distinct().count()
    assert len(ids) >= 0.95 * (documents.count() - copies - len(toxic) - len(leaks))
    assert os.environ["TOKENIZER_DIR"] and kept.where("n_tokens != size(ids)").isEmpty()
