"""Shards of made-up texts: equal in bytes, gapless, with equal texts together."""

import random
from collections import Counter, defaultdict

import pytest

from roadstats.llm import shards


def check(found, rows, n_shards, within):
    """All rows once, gapless slots, and shards that differ by ``within`` bytes at most. Gives the shards of each text."""
    size_of = lambda text: len((text or "").encode()) + shards.RECORD_BYTES
    assert Counter((r.doc_id, r.size) for r in found) == Counter((doc_id, size_of(text)) for doc_id, text in rows)
    sizes, slots, places, texts = Counter({shard: 0 for shard in range(n_shards)}), defaultdict(list), defaultdict(set), dict(rows)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[texts[r.doc_id]].add(r.shard)
    assert set(sizes) == set(range(n_shards)) and max(sizes.values()) - min(sizes.values()) <= within
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return places


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdé ", k=rng.randint(0, 400))) for _ in range(3000)]
    texts += [text for text in texts[:300] for _ in range(rng.randint(1, 6))]
    texts += ["a group of copies " * 20] * 150 + [None] * 2500 + [""] * 40
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_equal_texts_share_a_shard_and_bytes_are_even(spark, rows, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_RANGE", 500)
    found = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 8).collect()
    total = sum(r.size for r in found)
    assert all(len(places) == 1 for places in check(found, rows, 8, total / 8 / 25).values())


def test_a_group_larger_than_a_shard_is_spread(spark, rows):
    copies = [(10_000 + n, "the same text in a third of all rows " * 8) for n in range(4000)]
    found = shards.assign_shards(spark.createDataFrame(rows + copies, "doc_id long, text string"), 8).collect()
    total = sum(r.size for r in found)
    places = check(found, rows + copies, 8, total / 8 / 25)
    assert {text for text, at in places.items() if len(at) > 1} == {copies[0][1]}


def test_one_very_long_text_and_overfull_ranges(spark, rows, monkeypatch):
    monkeypatch.setattr(shards, "OVERFULL", 0.5)
    long = (-1, "x" * 3_000_000)
    found = shards.assign_shards(spark.createDataFrame([*rows, long], "doc_id long, text string"), 4).collect()
    alone = next(r for r in found if r.doc_id == -1)
    assert [r.doc_id for r in found if r.shard == alone.shard] == [-1]
    others = Counter()
    for r in found:
        others[r.shard] += r.size * (r.doc_id != -1)
    assert max(others.values()) < 1.1 * sorted(others.values())[1]


def test_shards_of_few_or_no_rows(spark):
    few = [(1, "one"), (1, "one"), (None, None), (2, "")]
    assert len(shards.assign_shards(spark.createDataFrame(few, "doc_id long, text string")).collect()) == 4
    assert shards.assign_shards(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_room_is_filled_to_one_level():
    assert shards.room_ends([0, 10, 4], 16) == [10.0, 10.0, 16.0]
    assert shards.room_ends([5, 100], 3) == [3.0, 3.0]
