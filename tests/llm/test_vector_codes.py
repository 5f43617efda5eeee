"""Vector codes against a plain integer computation, on rows made here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ridelake.llm import vector_codes

PARTS, ENTRIES = 4, 8


def plain_codes(rows, rounds=2, scale=256):
    """Codes, errors and codebooks, one part and one entry after the other."""
    kept = sorted((i, [math.floor(x * scale) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // PARTS
    cut = [[v[p * width:(p + 1) * width] for _, v in kept] for p in range(PARTS)]
    books = [points[:ENTRIES] for points in cut]

    def best(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(PARTS):
            members = {}
            for point in cut[p]:
                members.setdefault(best(point, books[p])[1], []).append(point)
            books[p] = [[sum(c) // len(members[e]) for c in zip(*members[e])] if e in members else entry
                        for e, entry in enumerate(books[p])]
    found = [[best(cut[p][i], books[p]) for p in range(PARTS)] for i in range(len(kept))]
    return ({i: ("".join(f"{e:02x}" for _, e in row), sum(g for g, _ in row)) for (i, _), row in zip(kept, found)}, books)


def coded(spark, rows, **columns):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string, error string").repartition(3)
    books = vector_codes.fit_codebooks(table, parts=PARTS, entries=ENTRIES)
    return books, {r.vec_id: (r.code, r.error) for r in vector_codes.encode_vectors(table, books).collect()}


@pytest.mark.parametrize("size", [8, 12])
def test_codes_equal_a_plain_computation(spark, size):
    """Ties are frequent among the small whole components; odd rows take no part."""
    rng = random.Random(size)
    rows = [(i, [rng.choice([-1.0, -0.5, 0.0, 0.001, 0.5, rng.uniform(-1, 1)]) for _ in range(size)]) for i in range(200)]
    rows[7] = (7, [0.0] * size)
    odd = [None, [], [1.0], [1.0] * (size - 1) + [None], [math.nan] * size, [math.inf] * size]
    table = [(*row, 1, "x", "x") for row in rows] + [(1000 + i, v, None, None, None) for i, v in enumerate(odd)]
    expected, plain_books = plain_codes(rows)
    books, found = coded(spark, table)
    assert [book.tolist() for book in books] == plain_books
    assert found == expected


def test_huge_components_stay_exact(spark):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-1, 1) * 10.0 ** rng.choice([0, 3, 12, 30]) for _ in range(8)]) for i in range(60)]
    expected, plain_books = plain_codes(rows)
    books, found = coded(spark, [(*row, 1, None, None) for row in rows])
    assert [book.tolist() for book in books] == plain_books
    assert found == {i: (code, error if error < 1 << 63 else None) for i, (code, error) in expected.items()}


def test_no_vectors_give_no_codes(spark):
    books, found = coded(spark, [(1, None, 1, None, None)])
    assert found == {} and all(len(book) == 0 for book in books)


def test_nearest_entry_equals_a_full_comparison():
    rng = np.random.default_rng(2)
    for width in (1, 3, 4, 6):
        parts, entries = rng.integers(-9, 9, (300, width)), rng.integers(-9, 9, (20, width))
        gaps = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        entry, least = vector_codes.nearest_entries(parts, entries)
        assert (entry == gaps.argmin(axis=1)).all() and (least == gaps.min(axis=1)).all()


def test_decoded_vectors_are_as_far_as_the_error_says(spark):
    rng = np.random.default_rng(5)
    whole = rng.integers(-200, 200, (80, 8))
    table = spark.createDataFrame([(i, (v / 256).tolist(), 1) for i, v in enumerate(whole)],
                                  "vec_id long, embedding array<double>, label int")
    books = vector_codes.fit_codebooks(table, parts=PARTS, entries=ENTRIES)
    rows = vector_codes.decode_vectors(vector_codes.encode_vectors(table, books), books).collect()
    assert len(rows) == 80
    for r in rows:
        assert r.error == round((((np.array(r.decoded) * 256) - whole[r.vec_id]) ** 2).sum())


def test_job_sums_errors_by_label(spark, odd_dir):
    rows = vector_codes.run_vector_codes(spark, odd_dir).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()}
    assert len({r.codebooks_sha256 for r in rows}) == 1 and all(len(r.code) == 32 for r in rows)
    sums = {}
    for r in rows:
        sums[labels[r.vec_id]] = sums.get(labels[r.vec_id], 0) + r.error
    repeated = len(labels) < spark.read.parquet(f"{odd_dir}/embeddings.parquet").count()
    assert repeated or all(r.label_error == sums[labels[r.vec_id]] for r in rows)
