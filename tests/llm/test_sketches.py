import random

import numpy as np

from roadstats.llm import near_copies
from roadstats.llm.sketches import may_be_alike, sketch


def test_sketches_rule_out_dissimilar_sets_only(spark):
    rng, rows = random.Random(5), []
    for _ in range(400):
        size = rng.randint(1, 400)
        own = rng.randint(0, size)
        hashes = np.unique(np.array([rng.getrandbits(64) for _ in range(size + own)], dtype=np.uint64))
        one, other = hashes[: size], hashes[own:]
        share = 100 * max(size - own, 0) / len(hashes)
        rows.append((sketch(one).tolist(), sketch(other).tolist(), len(one), len(other), share))
    pairs = spark.createDataFrame(rows, "a array<long>, b array<long>, n int, m int, share double")
    for percent in (80, 75):
        found = pairs.select("share", may_be_alike("a", "b", "n", "m", percent).alias("possible")).collect()
        assert all(row.possible for row in found if row.share >= percent)
        assert not any(row.possible for row in found if row.share < percent - 20)


def test_copies_that_differ_from_each_other_are_not_compared_in_full(spark, monkeypatch):
    # Made up: every copy changes other words of one text, so that most pairs of copies are less alike than the limit.
    rng, base, compared = random.Random(6), [f"w{n}" for n in range(300)], []
    texts = [" ".join(f"c{n}-{at}" if at in places else word for at, word in enumerate(base)) for n in range(80) for places in [set(rng.sample(range(300), 12))]]
    confirmed = near_copies._confirmed
    monkeypatch.setattr(near_copies, "_confirmed", lambda pairs, *rest: compared.append(pairs.distinct().count()) or confirmed(pairs, *rest))
    near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert compared[1] < len(texts)
