"""Near duplicates, repeated passages and near vectors against plain versions, with odd rows."""

import random

import numpy as np
import plain_versions as plain

from trendlab.llm import near_duplicates, near_vectors, repeated_text
from trendlab.llm.components import connected_components

DOCS = "doc_id long, text string, source string"


def _corpus():
    """Made-up documents: originals, exact copies, copies with few or many words changed, shared passages, odd texts."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    make = lambda n: rng.choices(vocabulary, k=n)
    passage, texts = make(60), []
    for _ in range(12):
        original = make(rng.randint(30, 200))
        texts.append(original)
        for _ in range(rng.randint(0, 8)):
            copy = list(original)
            for _ in range(rng.choice([0, 1, 2, 5, 12])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(copy)
    texts += [make(20) + passage[a:] + make(20) for a in range(0, 50, 7)] + [make(3), make(4), make(5), ["a"] * 40]
    rows = [" ".join(t) for t in texts] + ["", " \t\n", None, "Über  ÄB\nc d E", "über  Äb c D e", texts[0][0]]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_near_duplicate_groups(spark):
    rows = _corpus()
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == plain.near_duplicates(rows)
    assert got.where("kept <> (doc_id = component_id)").count() == 0


def test_documents_without_id_follow_their_copies(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text, None), (3, text, None), (3, text, None), (7, text, None), (None, "", None)], DOCS)
    got = [(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 3, False), (3, 3, True), (3, 3, True), (7, 3, False), (None, None, True)], key=str)


def test_one_row_of_each_group_stays(spark):
    text, near = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(1, 61))
    other, third = " ".join(f"x{i}" for i in range(60)), " ".join(f"y{i}" for i in range(60))
    rows = [
        (3, text, "a"), (None, text, "a"), (None, "a text of its own without id", "a"),  # a copy without id, and a unique text without one
        (5, near, "a"), (5, "another text under the same id", "a"),  # one id, and only one of its texts is a copy
        (None, other, "a"), (None, other + " x60", "a"), (None, other, "b"),  # copies without any id
        (7, third, "a"), (7, third, "a"), (None, None, "a"), (None, "", "a"), (None, "", "a"),
    ]
    kept = [(r.doc_id, r.text) for r in near_duplicates.without_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()]
    of_other = [row for row in kept if row[1] and row[1].startswith(other)]
    assert len(of_other) == 1
    expected = [(3, text), (None, rows[2][1]), (5, rows[4][1]), (7, third), (None, None), (None, ""), (None, "")]
    assert sorted(kept, key=str) == sorted(expected + of_other, key=str)


def test_repeated_passages(spark):
    rows = _corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(None, rows[0][1], "x")], DOCS)
    got = repeated_text.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got if r.doc_id is not None} == plain.without_repeats(rows)
    texts = dict(rows)
    for r in got:
        for f in r.factors:
            copied = " ".join(plain.words(texts[r.doc_id])[f.start : f.start + f.length])
            assert f.source < r.doc_id and f.length >= 13
            assert f" {copied} " in f" {' '.join(plain.words(texts[f.source]))} "


def test_a_long_copy_is_one_factor(spark):
    rng = random.Random(6)
    make = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    original, other = make(900), make(50)
    # Document 2 copies 700 words of document 1, of which document 0 has a part as well; many more share that part.
    texts = [make(30) + original[300:340] + make(30), original, other + original[100:800] + make(40)]
    texts += [make(5) + original[300:340] + make(5) for _ in range(300)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(2, rows[2][1], "x"), (2, "another text", "x")], DOCS)
    got = repeated_text.without_repeats(docs).collect()
    long = [r for r in got if r.doc_id == 2 and r.n_words > 2]
    assert [[(f.start, f.length, f.source) for f in r.factors] for r in long] == [[(50, 700, 1)]] * 2
    assert all(r.n_removed == 40 for r in got if r.doc_id > 2) and sum(r.n_removed for r in got if r.doc_id < 2) == 40


def test_near_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 16))
    rows = []
    for i in range(400):
        v = centres[rng.integers(30)] + rng.normal(size=16) * rng.choice([0, 0.05, 0.15, 0.3])
        rows.append((i, v.astype(np.float32).tolist(), int(rng.integers(2))))
    odd = [[0.0] * 16, None, [], [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    odd = [(1000 + k, v, 1) for k, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    units = np.array([v for _, v, _ in rows], dtype=float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    roots = plain.components([i for i, *_ in rows + odd], zip(*map(np.ndarray.tolist, np.nonzero(linked))))
    expected = {i: (int(linked[i].sum()) if i < 400 else 0, roots[i]) for i, *_ in rows + odd}
    assert linked.any()
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vector_groups(vectors).collect()} == expected


def test_near_vectors_of_every_length(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(1000):  # pairs of near vectors, most of 8 components, some of 5, and a single longer one
        v = rng.normal(size=5 if i % 10 == 0 else 8)
        rows += [(2 * i, v.tolist(), 1), (2 * i + 1, (v * 3).tolist(), 1)]
    rows.append((5000, rng.normal(size=9).tolist(), 1))
    got = {r.vec_id: r for r in near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    for size in (5, 8, 9):
        ids = [i for i, v, _ in rows if len(v) == size]
        one = np.stack([units[i] for i in ids])
        assert [got[i].n_links for i in ids] == ((one @ one.T >= 0.98).sum(axis=1) - 1).tolist()
    assert all(got[2 * i].component_id == got[2 * i + 1].component_id for i in range(1000)) and got[5000].kept


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (50, 45)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 45: 45, 50: 45}


def test_components_of_a_chain_need_no_queries_between_their_steps(spark, monkeypatch):
    """Whether a step changed anything is counted while it is written."""
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (40, 40)], "a long, b long")
    monkeypatch.setattr(type(links), "isEmpty", None)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(21)} | {30: 30, 31: 30}
