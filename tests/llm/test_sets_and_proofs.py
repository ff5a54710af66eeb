"""Operators over whole datasets: packing, the manifest and hard negatives, against plain Python versions."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from commitlake.llm import hard_negatives, manifest, packing


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and each leaf's siblings as (before, after) on the way up."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k : k + 3]) for k in range(0, len(levels[-1]), 3)])
    paths = []
    for at in range(len(leaves)):
        path = []
        for level in levels[:-1]:
            first = at - at % 3
            path.append(("".join(level[first:at]), "".join(level[at + 1 : first + 3])))
            at //= 3
        paths.append(path)
    return levels[-1][0], paths


def test_addresses_are_a_permutation():
    for levels in range(1, 8):
        places = np.concatenate(manifest.layout(levels))
        assert sorted(places) == list(range((3**levels - 1) // 2))
    assert [p.tolist() for p in manifest.layout(3)] == [[0], [1, 5, 9], [2, 3, 4, 6, 7, 8, 10, 11, 12]]


@pytest.mark.parametrize("depth", [1, 2, 6])
def test_every_row_is_proved_and_changes_are_found(spark, depth):  # small blocks make trees of several rounds
    rng = random.Random(depth)
    rows = [(i, rng.choice(["a", "a", "a", "é", "B", "", None]), rng.choice([None, "", "te:xt", "x\ny", "z" * 3000]), i) for i in range(-3, 60)] + [(90, "alone", "t", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, place int").repartition(5)
    now = docs.where("doc_id <> 7").withColumn("text", F.translate("text", "\n", ""))
    encode = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_source = {}
    for i, source, text, _ in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(source, []).append((i, text, digest(encode(i), encode(source), encode(text))))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for *_, leaf in by_source[s]]) for s in sources}
    root, tops = plain_tree([trees[s][0] for s in sources])
    got = {r.doc_id: r for r in manifest.verified(docs, now, ["doc_id", "source", "text"], depth).collect()}
    assert len(got) == len(rows)
    for s, top in zip(sources, tops):
        for (i, text, leaf), path in zip(by_source[s], trees[s][1]):
            proof = path + top
            node = digest(encode(i), encode(s), encode(text and text.replace("\n", "")))
            for before, after in proof:
                node = digest(before, node, after)
            node = None if i == 7 else node
            expected = (leaf, trees[s][0], root, digest(*(b + a for b, a in proof)), node, node == root)
            r = got[i]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) == expected
    if depth == 6:
        assert manifest.verified(docs.limit(0), now, ["text"]).count() == 0
        repeated = manifest.verified(docs.unionByName(docs), docs, ["doc_id", "text"])
        assert repeated.count() == 2 * len(rows) and repeated.where("not verified").count() == 0


def test_packed_sequences_hold_every_token_once(make_docs, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = odd_texts + [" ".join(f"w{k}" for k in range(n)) for n in range(0, 900, 37)] + [" " * 30000]
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    for sequence in (64, 2048):
        pieces, sequences = {}, {}
        for r in packing.packed_sequences(make_docs(texts), path, 1, sequence).collect():
            own = ids[r.doc_id][r.start : r.start + r.length]
            assert len(own) == r.length and r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
            pieces.setdefault(r.doc_id, []).append((r.start, r.length))
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        gapless = lambda parts: all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:])) and min(parts)[0] == 0
        assert all(gapless(p) for p in [*pieces.values(), *sequences.values()])
        assert {i: sum(n for _, n in p) for i, p in pieces.items()} == {i: len(x) for i, x in enumerate(ids)}
        sizes = [sum(n for _, n in p) for p in sequences.values()]
        assert all(n <= sequence and n & (n - 1) == 0 for n in sizes)  # no sequence needs padding
    assert packing.packed_sequences(make_docs(texts).limit(0), path, 1).count() == 0


def test_documents_are_cut_only_for_want_of_room_and_costs_are_even():
    rng = random.Random(5)
    lengths = [rng.choice([5, 40, 300, 900, 5000]) for _ in range(3000)]
    pieces = packing.packed(lengths)
    assert len(pieces) < len(lengths) + 2 * sum(lengths) // 2048
    costs = {}
    for _, _, n, place, _ in pieces:
        costs.setdefault(place, []).append(n)
    mixed = [sum(map(packing.cost, c)) for c in costs.values() if sum(c) == 2048 and len(c) > 1]
    assert np.std(mixed) < 0.25 * np.mean(mixed)
    assert packing.packed([]) == [] and packing.packed([1, 1, 1]) == [(0, 0, 1, 0, 0), (1, 0, 1, 1, 0), (2, 0, 1, 0, 1)]


def plain_negatives(rows, anchors, positives=5, negatives=5):
    ok = [(i, y, [int(np.floor(256 * np.float64(x))) for x in v]) for i, v, y in dict.fromkeys((i, None if v is None else tuple(v), y) for i, v, y in rows) if v is not None and y is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, label, vector in (r for r in ok if anchors(r[0])):
        scored = sorted((-sum(x * z for x, z in zip(vector, v)), i, y) for i, y, v in ok if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            near = [(n, i) for n, i, y in scored if y != label and 80 * -s <= 100 * -n <= 100 * -s]
            out += [(a, p, k + 1, i, -s, -n) for k, (n, i) in enumerate(near[:negatives])]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 50)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 5))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 6] + 0.2 * rng.normal(size=5)], int(rng.integers(0, 4))) for i in range(400)]
    rows += [(400 + i, rows[3][1], i % 3) for i in range(200)]  # many equal vectors
    rows += [rows[0], rows[10], (700, None, 1), (710, [1.0, None], 1), (720, [float("nan")] * 5, 1), (730, [float("inf")] * 5, 2), (740, [1.0] * 5, None), (750, [], 1), (760, [1.0, 2.0], 2), (770, [0.0] * 5, 1), (780, [1.0] * 7, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("other")).withColumn("score", F.lit(0))
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, leaf_rows=8)
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).columns == got.columns
