"""Finding the users most experienced with a set of tags."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from qamerge.plans import routing

EXPERIENCE = "archiveversion short, tag string, user_id long, answers long"
TAG_SETS = "archiveversion short, tags array<string>"


def best_by_hand(experience, tags, k):
    sums = defaultdict(int)
    for _, tag, user, answers in experience:
        sums[user] += answers if tag in tags else 0
    return sorted(((-n, user) for user, n in sums.items() if n))[:k]


@pytest.mark.parametrize("most", [1, 6])
def test_best_users_match_a_full_comparison(spark, monkeypatch, most):
    # Small limits, so that counts are left out of profiles and lists are read in several parts.
    for name, value in {"KNOWN": 2, "PART": 4, "SETS": 5}.items():
        monkeypatch.setattr(routing, name, value)
    rng = random.Random(most)
    tags = "abcdefgh"
    experience = [(1, tag, user, rng.randint(1, most)) for user in range(150) for tag in rng.sample(tags, rng.choice([1, 1, 2, 7]))]
    tag_sets = sorted({tuple(sorted(rng.sample(tags + "z", rng.randint(1, 5)))) for _ in range(60)} - {("z",)})
    found = routing.most_experienced(spark.createDataFrame([(1, list(t)) for t in tag_sets], TAG_SETS),
                                     spark.createDataFrame(experience, EXPERIENCE), 3).collect()
    got = {tuple(r["tags"]): [(-u["experience"], u["user_id"]) for u in r["best"]] for r in found}
    assert got == {t: best_by_hand(experience, t, 3) for t in tag_sets}


def test_users_with_few_answers_are_not_compared_for_every_set(spark):
    leaders = [(1, tag, user, 5) for user in range(6) for tag in "ab"]
    crowd = [(1, tag, user, 4) for tag, first in (("a", 100), ("b", 2000)) for user in range(first, first + 1000)]
    rankings = routing.tag_rankings(spark.createDataFrame(leaders + crowd, EXPERIENCE)).checkpoint()
    tag_sets = spark.createDataFrame([(1, ["a", "b"]), (1, ["a"])], TAG_SETS)
    reads = routing.reading_depths(tag_sets, rankings, 6)
    assert {r["depth"] for r in reads.collect()} == {6}
    assert routing.read_rankings(reads, rankings).select("tags", "user_id").distinct().count() == 12
