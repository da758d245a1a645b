"""Title pairs one edit apart equal those found by comparing all titles."""

import random

from termtally.plans.titles import one_edit_apart


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def test_pairs_equal_brute_force(spark):
    letters = random.Random(5)
    titles = {"".join(letters.choices("aAé𝒳 ", k=letters.randint(1, 6))) for _ in range(300)}
    titles |= {"x" * 400, "x" * 401, "x" * 200 + "y" + "x" * 199, "Law", "Lwa"}
    rows = [(title, i) for i, title in enumerate(sorted(titles))]
    got = sorted(map(tuple, one_edit_apart(spark.createDataFrame(rows, "course string, sections long")).collect()))
    # Python orders strings by code point, as the pairs must be.
    assert got == sorted((a, b, i, j) for a, i in rows for b, j in rows if a < b and _one_edit(a, b))
    assert len(got) > 100


def test_no_titles(spark):
    assert one_edit_apart(spark.createDataFrame([], "course string, sections long")).count() == 0
