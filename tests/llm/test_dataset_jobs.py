"""Manifest, whitening and packing against plain versions of them, on small made-up rows."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers


from barcast.llm import manifest, packing, queries, whitening
from tests.conftest import sf_dir


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests):
    """Root, and the siblings before and after every leaf's ancestors."""
    nodes, paths = [(d, [i]) for i, d in enumerate(digests)], [[] for _ in digests]
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), 3):
            run = [d for d, _ in nodes[at: at + 3]]
            for k, (_, leaves) in enumerate(nodes[at: at + 3]):
                for leaf in leaves:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            parents.append((sha("".join(run)), [leaf for _, leaves in nodes[at: at + 3] for leaf in leaves]))
        nodes = parents
    return nodes[0][0], paths


def plain_proofs(rows):
    def leaf(r, text):
        values = (r.doc_id, r.source, r.lang, r.n_chars, text)
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    sources = {}
    for r in rows:
        sources.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id or 0, leaf(r, r.text), r))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([x[2] for x in sorted(sources[s], key=lambda x: x[:3])]) for s in order]
    root, above = plain_tree([subroot for subroot, _ in trees])
    out = []
    for source, (subroot, paths), upper in zip(order, trees, above):
        for (_, _, digest, r), path in zip(sorted(sources[source], key=lambda x: x[:3]), paths):
            altered = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and r.text is not None
            folded = leaf(r, r.text.replace("\n", "") if altered else r.text)
            for before, after in path + upper:
                folded = sha(before + folded + after)
            out.append((r.doc_id, digest, subroot, root, sha("".join(a + b for a, b in path + upper)), folded, folded == root))
    return sorted(out, key=str)


DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, tree string, `a.b` int, path int"


def test_proofs_match_a_plain_tree(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, f"text\n{i}", rng.choice(["de", None]), rng.choice(["hot", "hot", "hot", "é", "Z", "", None]), i, "t", 1, 2) for i in range(2400)]
    rows += [(None, None, None, None, None, "t", 1, 2), (7, "", "", "lone", 0, "t", 1, 2), *[(5, "again", "de", "hot", 5, "t", 1, 2)] * 3]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{tmp_path}/documents.parquet")
    out = queries.document_proofs(spark, str(tmp_path))
    assert out.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, out.collect()), key=str) == plain_proofs(spark.read.parquet(f"{tmp_path}/documents.parquet").collect())


def test_log_places_follow_from_subtree_sizes():
    for width in [1, 2, 3, 4, 9, 10, 28, 80, 82, 729]:
        levels = manifest.levels_over(width)
        log = manifest.append_nodes([str(i) for i in range(width)], levels)
        nodes = [str(i) for i in range(width)]
        for level in range(levels + 1):
            assert [log[manifest.place_in_log(level, i, width)] for i in range(len(nodes))] == nodes
            nodes = [sha("".join(nodes[i: i + 3])) for i in range(0, len(nodes), 3)]
        assert len(log) == manifest.place_in_log(levels, 0, width) + 1


def test_a_single_document_and_none(spark):
    one = spark.createDataFrame([(1, "a", "de", "s", 1)], "doc_id long, text string, lang string, source string, n_chars long")
    row = manifest.prove_documents(one).first()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert manifest.prove_documents(one.where("false")).collect() == []


def test_whitening_matches_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(1500, 12)) @ rng.normal(size=(12, 12)) / 8).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(good)] + [(3, good[3].tolist(), 1), (None, good[4].tolist(), 1)]
    bad = [(-1, None, 1), (-2, [None] * 12, 1), (-3, [float("nan")] * 12, 1), (-4, [float("inf")] + [0.0] * 11, 1), (-5, [], 1), (-6, [1.0], 1)]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, `at` int")
    got = whitening.whiten(vectors, 4).collect()
    x = np.floor(np.array([np.float32(v) for _, v, _ in rows]).astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    plain = centred @ (directions[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4]))
    assert len(got) == 4 * n and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    where = {key: i for i, (key, _, _) in enumerate(rows)}
    for component in range(4):
        mine = [r for r in got if r.component == component + 1]
        wanted = np.array([plain[where[r.vec_id], component] for r in mine])
        sign = np.sign(wanted[0] * mine[0].whitened)
        assert np.allclose([r.whitened * sign for r in mine], wanted, atol=1e-9)
        assert mine[0].explained == pytest.approx(variance[::-1][component] / variance.sum())
    assert all(r.deviation == sum(int(n * a - s) ** 2 for a, s in zip(x[where[r.vec_id]], sums)) for r in got[::50])


def test_vectors_without_variance_give_no_row(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).collect() == []
    assert {r.component for r in whitening.whiten(spark.createDataFrame([(1, [0.5, 2.0]), (2, [1.0, 2.0])], schema)).collect()} == {1}


@pytest.fixture(scope="module")
def tokenizer():
    found = tokenizers.Tokenizer.from_file(queries.word_file())
    found.encode_special_tokens = True
    return found


def test_pieces_of_text_give_the_tokens_of_the_whole(tokenizer):
    rng = random.Random(1)
    signs = "aB cD's't're 've'm'LL'd 12٣é́éİſKK   \n\t\x1c\x85.-,'\"<|endoftext|>日本Σς ​힣가\U0001f600½Ⅷ"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(50))) for _ in range(5000)]
    texts += [None, "", "<|endoftext|>", "word " * 3000]

    got = packing.PieceTokens(queries.word_file()).encode(pa.array(texts))
    want = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [g.tolist() for g in got] == [w.ids for w in want]


def check_packing(rows, wanted, limits):
    """Every token stands in one piece, and sequences keep the limits without padding."""
    examples, sequences = {}, {}
    for r in rows:
        examples.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for key, pieces in examples.items():
        pieces.sort(key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == wanted[key] and all(r.doc_tokens == len(wanted[key]) // 4 for r in pieces)
        assert [r.start for r in pieces] == [sum(x.length for x in pieces[:i]) for i in range(len(pieces))]
    assert examples.keys() == wanted.keys()
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        held = sum(r.length for r in pieces)
        assert [r.offset for r in pieces] == [sum(x.length for x in pieces[:i]) for i in range(len(pieces))]
        assert len(pieces) <= limits.segments and (held == limits.tokens or held < limits.tokens and held & (held - 1) == 0)
    return sequences


def test_documents_are_packed_whole_and_without_padding(spark, tokenizer):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet")
    docs = docs.unionByName(spark.createDataFrame([(-i, None if i % 2 else "") for i in range(1, 400)], "doc_id long, text string"), True)
    wanted = {r.doc_id: np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], np.uint32).tobytes()
              for r in docs.select("doc_id", "text").collect()}
    limits = packing.Limits(segments=50)
    sequences = check_packing(packing.pack_examples(docs.coalesce(2), queries.word_file(), limits=limits).collect(), wanted, limits)
    assert sum(sum(r.length for r in s) == 2048 for s in sequences.values()) > 0.8 * len(sequences)


def test_prompts_bear_no_loss(spark, tokenizer):
    rng = random.Random(3)
    rows = [(i, " ".join(["ask"] * rng.randrange(40)), " ".join(["tell"] * rng.randrange(30)), "x") for i in range(300)]
    examples = spark.createDataFrame(rows, "doc_id long, prompt string, text string, ids string").coalesce(1)
    limits = packing.Limits(tokens=64, segments=6, loss=24)
    prompt = {i: len(p.split()) for i, p, _, _ in rows}
    wanted = {i: np.array(tokenizer.encode(f"{p} {t}", add_special_tokens=False).ids + [1], np.uint32).tobytes() for i, p, t, _ in rows}
    sequences = check_packing(packing.pack_examples(examples, queries.word_file(), prompt="prompt", limits=limits).collect(), wanted, limits)
    for pieces in sequences.values():
        assert sum(max(r.start + r.length - max(r.start, prompt[r.doc_id]), 0) for r in pieces) <= 24


def test_an_empty_table_packs_to_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_examples(none, queries.word_file()).collect() == []


def test_piece_checksums(spark, tmp_path, tokenizer):
    spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = {1: [*tokenizer.encode("some words", add_special_tokens=False).ids, 1], 2: [1]}
    got = queries.packed_documents(spark, str(tmp_path)).collect()
    assert sum(r.length for r in got) == 4
    for r in got:
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start: r.start + r.length], "<u4").tobytes())
