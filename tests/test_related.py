"""Related tags against counting every pair."""

import collections
import itertools
import random

import pytest

from quarry.operators.related import related_values
from quarry.plans import artists as A
from tests.oracle import assert_matches


@pytest.mark.parametrize("k", [1, 3, 10])
def test_equals_counting_all_pairs(spark, k):
    r = random.Random(k)
    names = [f"t{i}" for i in range(60)]
    # Made-up rows: one tag on most of them, a few rows with nearly all tags, repeats, and rows without any.
    rows = [[*r.choices(names, [1 / (i + 1) for i in range(60)], k=r.choice([1, 2, 4, 12])), *["t0"] * (r.random() < 0.6)] for _ in range(300)]
    rows += [r.sample(names, 55), names, [], None, ["alone"], [None, "t1", "t1"]]
    size, both = collections.Counter(), collections.Counter()
    for row in rows:
        own = sorted({t for t in row or [] if t})
        size.update(own)
        both.update(itertools.permutations(own, 2))
    ranked = collections.defaultdict(list)
    for (a, b), n in both.items():
        ranked[a].append((-n / (size[a] + size[b] - n), -n, b))
    want = {(a, i + 1): (b, -n, -s) for a, found in ranked.items() for i, (s, n, b) in enumerate(sorted(found)[:k])}
    df = spark.createDataFrame([(row,) for row in rows], "tags array<string>").repartition(3)
    assert {(x.value, x.rank): (x.related, x.both_rows, x.similarity) for x in related_values(df, "tags", k).collect()} == want


def test_related_tags_match_sql(spark, odd):
    assert_matches(A.artist_related_tags(spark, odd), odd, A.ARTIST_RELATED_TAGS_SQL, ["tag", "rank"], rel=1e-12, abs_=0)
