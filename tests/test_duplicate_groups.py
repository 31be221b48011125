"""Near-duplicate groups against the components of all true pairs."""

import random

import numpy as np

from quarry.operators.banded import banded_groups
from quarry.operators.components import connected_components
from quarry.operators.tfidf import tfidf


def components(nodes, pairs):
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def check(got, nodes, pairs):
    """No false group, and nine tenths of the pairs or more together."""
    true = components(nodes, pairs)
    assert {*got} == {*nodes}
    assert all(true[g] == true[n] for n, g in got.items())
    assert all(g == min(n for n in nodes if got[n] == g) for g in {*got.values()})
    assert sum(got[a] == got[b] for a, b in pairs) >= 0.9 * len(pairs)


def test_groups_of_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 12))
    x = np.concatenate([c + rng.standard_normal((n, 12)) * 0.12 for c, n in zip(centres, [200, 60, *[5] * 38], strict=True)])
    x = np.concatenate([x, x[:30] * 2, np.zeros((3, 12))])
    unit = x / np.maximum(np.linalg.norm(x, axis=1), 1e-300)[:, None]
    pairs = [(int(a), int(b)) for a, b in zip(*np.nonzero(1 - unit @ unit.T < 0.05), strict=True) if a < b and unit[a].any()]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    got = {r.id: r.group_id for r in banded_groups(df, "id", "v", 0.05).collect()}
    check(got, range(len(x) - 3), pairs)
    assert all(got[i] == got[len(x) - 33 + i] for i in range(30))
    assert banded_groups(df.limit(0), "id", "v", 0.05).count() == 0


def test_components_of_paths_and_hubs(spark):
    r = random.Random(1)
    names = r.sample(range(10_000), 400)
    pairs = [*zip(names[:150], names[1:151], strict=True), *[(names[200], n) for n in names[201:300]], (7, 7), (names[0], names[1])]
    got = {x.node: x.component for x in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    nodes = {n for p in pairs if p[0] != p[1] for n in p}
    assert got == components(nodes, [p for p in pairs if p[0] != p[1]])
