"""Ranked search, near copies and whitening on small made-up rows, against plain versions of the same definitions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from roadstats.llm import near_copies, ranked_search, whitening

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENTS = "doc_id long, text string, score long, key string"


def made_up_words(count, seed, size=400):
    """Words drawn so that a few are very common."""
    rng = random.Random(seed)
    return [f"w{int(size * rng.random() ** 3)}" for _ in range(count)]


# --- ranked search ---------------------------------------------------------------------


def ranking(documents, items, best=10):
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(i, Counter(terms.findall((t or "").translate(CAPITALS)))) for i, t in documents]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df, found = Counter(term for _, c in counts for term in c), []
    for item, text in items:
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n // total
            wanted = set(terms.findall((text or "").translate(CAPITALS))) & set(c)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def searched():
    rows = [(n, " ".join(made_up_words(5 + n % 60, n))) for n in range(150)]
    rows += [(200 + n, rows[3][1]) for n in range(15)]  # ties
    return rows + [(300, None), (301, ""), (302, "—-!"), (303, "É é W1,w1\x00W2"), (304, " ".join(made_up_words(60000, 7))), (None, rows[3][1]), rows[5], rows[5]]


@pytest.mark.parametrize("block", [2_000_000, 50])
def test_ranking_matches_plain_scores_in_one_block_or_many(spark, monkeypatch, searched, block):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", block)
    items = [(1, searched[3][1]), (2, "w1 W1 w1, w2!"), (3, None), (4, "nowhere"), (5, "é É"), (6, searched[40][1])]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in searched], DOCUMENTS).repartition(4)
    found = ranked_search.best_documents(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == ranking(searched, items)


def test_ranking_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([("a", "w1")], "item_id string, text string")
    assert ranked_search.best_documents(docs, items).collect() == []
    assert ranked_search.best_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


# --- near copies -----------------------------------------------------------------------


def copy_classes(documents):
    sets = []
    for _, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(CAPITALS))
        sets.append({tuple(words[at : at + 4]) for at in range(len(words) - 3)} if len(words) > 3 else {tuple(words)} if words else set())
    root = list(range(len(sets)))

    def find(at):
        while root[at] != at:
            at = root[at]
        return at

    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= 80 * len(one | sets[b]):
                root[find(a)] = find(b)
    least = {}
    for at, (doc_id, _) in enumerate(documents):
        if doc_id is not None:
            least[find(at)] = min(doc_id, least.get(find(at), doc_id))
    classes = [least.get(find(at)) if sets[at] else doc_id for at, (doc_id, _) in enumerate(documents)]
    return [(doc_id, len(found), c, doc_id == c) for (doc_id, _), found, c in zip(documents, sets, classes)]


def changed(words, places, mark):
    return " ".join(f"{mark}{at}" if at in places else word for at, word in enumerate(words))


def test_near_copies_match_all_pairs(spark):
    rng, base = random.Random(4), [f"b{n}" for n in range(300)]
    texts = [" ".join(base)]
    texts += [changed(base, set(rng.sample(range(300), rng.randint(1, 14))), f"c{n}-") for n in range(60)]  # copies of one text around the limit
    texts += [changed(base, set(range(0, 6 * n, 6)), "step") for n in range(0, 40, 2)]  # a chain that leads away from it
    passage = " ".join(f"p{n}" for n in range(60))
    texts += [passage + " " + " ".join(f"q{n}-{at}" for at in range(rng.randint(15, 80))) for n in range(60)]  # a passage in common
    texts += ["A b c", "a B  c", "a b", "", None, " \t", "İ ı K", "x " * 30000, texts[0].upper(), texts[0]]
    documents = list(enumerate(texts, 100)) + [(None, texts[0]), (None, None), (100, texts[0])]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], DOCUMENTS).repartition(5)
    found = near_copies.near_copies(docs).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, copy_classes(documents)))
    assert near_copies.near_copies(docs.limit(0)).collect() == []


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(1)
    for _ in range(300):
        one = rng.integers(0, 1 << 63, near_copies.SYMBOLS, dtype=np.uint64)
        other = one.copy()
        places = rng.choice(near_copies.SYMBOLS, near_copies.DISTANCE, replace=False)
        other[places] = rng.integers(0, 1 << 63, len(places), dtype=np.uint64)
        assert np.intersect1d(*near_copies.index_keys(np.stack([one, other]))).size


def test_differences_count_values(spark):
    rng = random.Random(2)
    one = [rng.randrange(256) for _ in range(near_copies.SYMBOLS)]
    other = [value if at % 3 else (value + 1 + rng.randrange(255)) % 256 for at, value in enumerate(one)]
    packed = [np.array(values, np.uint8).view(np.int64).tolist() for values in (one, other)]
    row = spark.createDataFrame([tuple(packed)], "a array<long>, b array<long>").select(near_copies.differences("a", "b")).first()
    assert row[0] == sum(a != b for a, b in zip(one, other)) == 16


# --- whitening -------------------------------------------------------------------------


@pytest.mark.parametrize("seed", range(5))
def test_counts_and_components_match_a_full_decomposition(seed):
    rng = np.random.default_rng(seed)
    turned, _ = np.linalg.qr(rng.standard_normal((12, 12)))
    values = np.array([9.0, 9.0, 5.0, 5.0 - 1e-9, 1, 1, 1, 0.5, 0.1, 1e-3, 0, 0])  # ties and near ties
    matrix = turned @ np.diag(values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    for shift in (-1, 0.05, 0.7, 3, 7, 10):
        assert whitening.eigenvalues_above(matrix, shift) == (values > shift).sum()
    found, vectors = whitening.leading_components(matrix, 12)
    assert found == pytest.approx(values[:10], abs=1e-12)
    assert np.abs(vectors @ vectors.T - np.eye(10)).max() < 1e-9
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-12


def test_counts_where_the_diagonal_is_zero():
    assert whitening.eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert whitening.eigenvalues_above(np.zeros((3, 3)), 0.0) == 0


def test_whitening_matches_a_plain_version_and_drops_unusable_rows(spark):
    rng = np.random.default_rng(8)
    rows = [(n, (rng.standard_normal(6) * [3, 2, 1, 0.5, 0.2, 0]).tolist()) for n in range(80)]
    rows += [(100 + n, rows[0][1]) for n in range(40)] + [(None, rows[1][1]), rows[2]]
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (203, [float("inf")] * 6)]
    table = spark.createDataFrame([(i, v, 1.0) for i, v in rows + odd], "vec_id long, embedding array<float>, x double").repartition(3)
    found = whitening.whitened(table).collect()
    x = np.floor(256 * np.array([v for _, v in rows], dtype=np.float32).astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(rows) and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    by_row = {(r.vec_id, r.component): r for r in found}
    for (vec_id, _), vector in zip(rows, x):
        for component in range(1, 5):
            row = by_row[vec_id, component]
            assert row.deviation == int(((n * vector - sums) ** 2).sum())
            assert row.explained == pytest.approx(values[-component] / values.sum())
            assert abs(row.whitened) == pytest.approx(abs((vector - sums / n) @ vectors[:, -component]) / values[-component] ** 0.5, abs=1e-9)


def test_whitening_without_spread(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]):
        assert whitening.whitened(spark.createDataFrame(rows, schema)).collect() == []
    short = whitening.whitened(spark.createDataFrame([(1, [0.5]), (2, [0.5, 1.0])], schema)).collect()
    assert {(r.vec_id, r.component, round(abs(r.whitened), 9)) for r in short} == {(1, 1, 1.0), (2, 1, 1.0)}


def test_deviation_is_exact_or_null(spark):
    rows = [(1, [3e6]), (2, [-3e6]), (3, [3e38])]
    found = {r.vec_id: r.deviation for r in whitening.whitened(spark.createDataFrame(rows[:2], "vec_id long, embedding array<float>")).collect()}
    assert found == {1: (2 * 768_000_000) ** 2, 2: (2 * 768_000_000) ** 2}
    assert {r.deviation for r in whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()} == {None}
