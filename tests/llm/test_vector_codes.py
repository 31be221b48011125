"""Vector codes against a plain computation with Python integers; all vectors are made up for the test."""

import math
import random

import numpy as np
import pytest

from quarry.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def by_hand(rows, parts=8, entries=16, rounds=6):
    """Codebooks and ``{vec_id: (code, error)}`` for rows ``(id, vector)`` of one length."""
    width = len(rows[0][1]) // parts
    cut = {i: [[math.floor(4096 * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for i, v in rows}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for v in cut.values():
                own[best(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(o) for c in zip(*o, strict=True)] if o else entry for o, entry in zip(own, book, strict=True)]
    found = {i: [best(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return books, {i: ("".join(f"{k:02x}" for _, k in f), sum(e for e, _ in f)) for i, f in found.items()}


@pytest.mark.parametrize(("size", "n"), [(64, 300), (24, 40), (8, 5)])
def test_equals_plain_integers(spark, size, n):
    r = random.Random(size)
    vectors = [np.float32([r.choice([r.gauss(0, 0.2), 0.25, -0.5]) for _ in range(size)]).tolist() for _ in range(n)]
    vectors[n // 2] = vectors[0]
    rows = [(3 * i + 1, v, i % 3 or None, "x") for i, v in enumerate(vectors)]
    bad = [(0, None, 1, "x"), (2, [None, *vectors[0][1:]], 1, "x"), (5, [math.nan, *vectors[0][1:]], 1, "x"), (8, [math.inf, *vectors[0][1:]], 1, "x")]
    table = spark.createDataFrame(rows + bad, SCHEMA).repartition(4)
    books, codes = by_hand([(i, v) for i, v, _, _ in rows])
    learned = vector_codes.codebooks(table)
    assert learned.tolist() == books
    got = vector_codes.encode(table, learned).collect()
    assert {g.vec_id: (g.code, g.error) for g in got} == codes and len(got) == n


def test_transform_keeps_distances_and_orders_by_changes_of_sign():
    patterns = vector_codes.walsh_hadamard(np.eye(8, dtype=np.int64)).T
    assert [np.count_nonzero(np.diff(p)) for p in patterns] == [*range(8)]
    values = np.random.default_rng(1).integers(-99, 99, (50, 8))
    assert ((vector_codes.walsh_hadamard(values) ** 2).sum(1) == 8 * (values**2).sum(1)).all()


def test_nearest_takes_the_first_of_equal_entries():
    entries = np.array([[5, 5, 5], [1, 2, 3], [1, 2, 3], [0, 0, 0]])
    own, error = vector_codes.nearest(np.array([[1, 2, 3], [0, 0, 1], [9, 9, 9]]), entries)
    assert own.tolist() == [1, 3, 0] and error.tolist() == [0, 1, 48]


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    books = vector_codes.codebooks(empty)
    assert books.size == 0 and vector_codes.encode(empty, books).count() == 0
    ragged = spark.createDataFrame([(None, [1.0], None, "x"), (1, [], 2, "x"), (1, [1.0] * 16, 2, "x"), (2, [3e38] * 16, 2, "x")], SCHEMA)
    got = vector_codes.encode(ragged, vector_codes.codebooks(ragged)).collect()
    assert len(got) == 4 and all(g.error == 0 for g in got)
