"""Codebooks and codes equal Lloyd's method in plain Python, and members stay where their owner is."""

import math
import random

import numpy as np
import pytest

from adquality.llm import vector_codes


def made_up_vectors(count=120, dims=6, seed=2):
    """Made-up vectors, a third of them equal, with rows among them that take no part."""
    dice = random.Random(seed)
    rows = [(dice.randrange(1000), [round(dice.gauss(0, 1), 2) for _ in range(dims)], dice.choice("ab")) for _ in range(count)]
    rows += [(2000 + at, [0.5] * dims, None) for at in range(count // 2)]
    good = rows + rows[:3]
    odd = [(1, None, "a"), (2, [1.0] * 5 + [None], "a"), (3, [math.nan] * dims, "a"), (4, [math.inf] * dims, "b")]
    return good, odd + [(5, [], "a"), (6, [1.0] * 3, "b"), (None, [1.0] * dims, "b")]


def expected(rows, parts, entries, rounds, scale):
    width = len(rows[0][1]) // parts
    cut = [[[math.floor(scale * x) for x in row[1][at : at + width]] for at in range(0, parts * width, width)] for row in rows]
    smallest = sorted(range(len(rows)), key=lambda at: (rows[at][0], cut[at]))[:entries]
    books = [[cut[at][part] for at in smallest] for part in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for position, book in enumerate(books):
            members = [[] for _ in book]
            for row in cut:
                members[nearest(row[position], book)[1]].append(row[position])
            books[position] = [[sum(xs) // len(of) for xs in zip(*of)] if of else old for of, old in zip(members, book)]
    codes = []
    for row, of in zip(cut, rows):
        found = [nearest(part, book) for part, book in zip(row, books)]
        codes.append((of[0], of[2] or "", "".join(f"{at:02x}" for _, at in found), sum(far for far, _ in found)))
    return sorted(codes), books


@pytest.mark.parametrize("parts, entries, rounds", [(3, 7, 6), (2, 1, 2), (1, 500, 1), (2, 16, 10)])
def test_codes_equal_a_plain_computation(spark, parts, entries, rounds):
    good, odd = made_up_vectors()
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>, label string").repartition(3)
    entries = min(entries, 256)
    codes, books = vector_codes.vector_codes(table, keep=("label",), parts=parts, entries=entries, rounds=rounds, rows_per_owner=20)
    want, want_books = expected(good, parts, entries, rounds, 4096)
    assert books.tolist() == want_books
    assert sorted((row[0], row[1] or "", *row[2:]) for row in codes.collect()) == want


def test_members_that_keep_their_entry_are_not_shuffled(spark):
    book = np.array([[[0], [10]]])
    members = spark.sparkContext.parallelize([((0, 0, salt), np.array([[1], [9]])) for salt in range(5)])
    members = members.partitionBy(7, vector_codes.owner)
    after, _ = vector_codes.moved(members, book, False)
    assert after.getNumPartitions() == 7
    places = after.mapPartitionsWithIndex(lambda at, blocks: [(key, at, part.tolist()) for key, part in blocks]).collect()
    assert sorted(places) == sorted(
        ((0, entry, salt), vector_codes.owner((0, entry, salt)) % 7, [[value]]) for entry, value in ((0, 1), (1, 9)) for salt in range(5)
    )


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    codes, books = vector_codes.vector_codes(table)
    assert codes.count() == 0 and books.size == 0
