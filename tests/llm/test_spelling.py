"""Spelling variants, against a comparison of every two words."""

import random

import pytest

from rowcraft.llm.spelling import count_words, letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts):
    forms, found = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit(word, w))
        if near and -near[0][0] >= 2 * n:
            forms[word] = near[0][1]
        found[word] = len(near)
    result = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        result.add((word, form, root, n, found[word], counts.get(form)))
    return result


def random_words(seed, letters, size):
    r = random.Random(seed)
    return {"".join(r.choices(letters, k=r.randint(1, 7))): r.choice([3, 4, 8, 16, 50, 50, 400]) for _ in range(size)}


@pytest.mark.parametrize("counts", [
    random_words(1, "abc", 400), random_words(2, "abcdeéß\U0001f600", 300),
    {"a" * n: 2 ** n for n in range(1, 14)},                       # a long way to the root
    {"x" * 40_000: 3, "x" * 40_001: 9, "x" * 20_000 + "y" + "x" * 20_000: 1},
    {"": 5, "a": 10, "b": 10, "c": 2}, {"alone": 3}, {}])
def test_variants_equal_a_comparison_of_all_words(spark, counts):
    rows = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n long, near string")
    assert {tuple(r) for r in spelling_variants(rows).collect()} == brute_force(counts)


def test_null_words_are_ignored(spark):
    rows = spark.createDataFrame([(None, 7), ("word", 3), ("ward", 9)], "word string, n long")
    assert {r["word"] for r in spelling_variants(rows).collect()} == {"word", "ward"}


def test_runs_keep_accented_capitals(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ it's ABC-d"), (2, None), (3, ""), (4, "Plain Words")], "doc_id long, text string")
    assert sorted((r["id"], r["word"]) for r in letter_runs(docs).collect()) == sorted(
        [(1, "Été"), (1, "ÉtÉ"), (1, "it"), (1, "s"), (1, "abc"), (1, "d"), (4, "plain"), (4, "words")])


def test_counts_leave_out_short_and_rare_words(spark):
    words = spark.createDataFrame([("often",)] * 3 + [("twice",)] * 2 + [("tiny",)] * 5 + [(None,)] * 4, "word string")
    assert [tuple(r) for r in count_words(words).collect()] == [("often", 3)]
