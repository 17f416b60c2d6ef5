"""Related questions, rolling responders, exact quantiles and schema derivation against plain computations."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from qamerge.operators.quantiles import exact_quantiles
from qamerge.plans.site_reports import rolling_responders, store_daily_responders
from qamerge.sources.published import read_published


def exact_neighbours(rows, least=0.5):
    bags = {i: Counter(re.findall(r"[^\W_]+", f"{t or ''} {re.sub('<[^>]*>', ' ', b or '')}".lower())) for i, t, b in rows}
    holders = Counter(w for bag in bags.values() for w in bag)
    vectors = {i: {w: n * math.log(len(bags) / holders[w]) for w, n in bag.items()} for i, bag in bags.items()}
    length = {i: math.sqrt(sum(x * x for x in v.values())) for i, v in vectors.items()}
    out = defaultdict(list)
    for i, a in vectors.items():
        for j, b in vectors.items():
            if i != j and length[i] and length[j]:
                similarity = sum(x * b.get(w, 0) for w, x in a.items()) / length[i] / length[j]
                if similarity >= least:
                    out[i].append((round(similarity, 12), j))
    return {i: sorted(found, key=lambda x: (-x[0], x[1])) for i, found in out.items()}


def test_quantiles_of_groups_that_span_many_slices(spark):
    rng = random.Random(2)
    values = {("hot", 1): [rng.choice([rng.random(), 5.0, -3.0]) for _ in range(3000)], ("one", 1): [7.5], ("two", 2): [1.0, 2.0]}
    rows = [(*g, v) for g, vs in values.items() for v in vs] + [("hot", 1, None), ("none", 1, None)]
    shares = [0.0, 0.25, 0.5, 0.99, 1.0]
    got = exact_quantiles(spark.createDataFrame(rows, "a string, b int, x double"), ["a", "b"], "x", shares).collect()
    assert {(r.a, r.b) for r in got} == set(values)
    for r in got:
        own = values[r.a, r.b]
        assert (r.n, r.lowest, r.highest) == (len(own), min(own), max(own))
        assert [r[f"q{i}"] for i in range(5)] == pytest.approx(np.quantile(own, shares).tolist())


def test_rolling_responders_come_from_stored_days(spark, tmp_path):
    rng = random.Random(5)
    start = datetime(2024, 1, 30, 8)
    rows = [(1 + i % 2, 2, rng.randint(1, 60) if i % 9 else None, start + timedelta(days=rng.choice([0, 3, 40, 41, 90])))
            for i in range(400)]
    posts = spark.createDataFrame(rows, "ArchiveVersion smallint, PostTypeId smallint, OwnerUserId long, CreationDate timestamp_ntz")
    store_daily_responders(posts.where("CreationDate < '2024-04-01'"), str(tmp_path))
    store_daily_responders(posts.where("CreationDate >= '2024-04-01'"), str(tmp_path))  # later posts come as new rows
    got = {(r.archiveversion, r.day): r.responders for r in rolling_responders(read_published(spark, str(tmp_path), "daily_responders")).collect()}
    expected = {}
    for archive in (1, 2):
        answers = [(d.date(), u) for a, _, u, d in rows if a == archive and u]
        day, last = min(answers)[0], max(answers)[0]
        while day <= last:
            expected[archive, day] = len({u for d, u in answers if day - timedelta(days=29) <= d <= day})
            day += timedelta(days=1)
    assert got == expected and expected[1, date(2024, 3, 9)] == 0
