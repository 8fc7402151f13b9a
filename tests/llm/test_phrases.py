"""Phrase mining, against counting in plain Python."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowcraft.llm import phrases
from rowcraft.llm.queries import phrases_job


def counted(rows):
    """Per group: how often each run of one to five words occurs, and the number of words."""
    found, sizes = defaultdict(Counter), Counter()
    for group, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            sizes[group or "und"] += len(words)
            for size in range(1, 6):
                found[group or "und"].update(words[i:i + size] for i in range(len(words) - size + 1))
    return found, sizes


def brute_force(rows, least, top, percent=100):
    result = set()
    for group, n in counted(rows)[1].items():
        f = counted([r for r in rows if (r[0] or "und") == group])[0][group]
        frequent = {w: a for w, a in f.items() if len(w) > 1 and a >= least}
        covered = {w[i:j] for w, a in frequent.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1)
                   if j - i < len(w) and 100 * a >= percent * f[w[i:j]]}
        ranked = []
        for w, a in frequent.items():
            if w not in covered:
                score, cut = min((1000 * a * n // (f[w[:k]] * f[w[k:]]), k) for k in range(1, len(w)))
                ranked.append((-score, -a, " ".join(w).encode(), f[w[:cut]], f[w[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.add((group, rank, phrase.decode(), -a, left, right, n, -score))
    return result


def texts(seed, count, words):
    r = random.Random(seed)
    vocabulary = ["the", "The", "of", "a", "é", "naïve", "\U0001f600", "x1", "ÉTÉ", "of the", "once upon a time there was", "again. ", "so,so", "\n"]
    return [(r.choice(["en", "fr", None]), " ".join(r.choices(vocabulary, k=words))) for _ in range(count)]


@pytest.fixture(params=["as it is", "rarer words by hash", "few rows a task"])
def settings(request, monkeypatch):
    if request.param == "rarer words by hash":
        monkeypatch.setattr(phrases, "COMMON_WORD", 0.05)
    if request.param == "few rows a task":
        monkeypatch.setattr(phrases, "SUFFIXES_PER_TASK", 300)
        monkeypatch.setattr(phrases, "HOT_PREFIX", 0.02)
        monkeypatch.setattr(phrases, "SLICE_BYTES", 500)


def test_phrases_equal_plain_counts(spark, settings):
    rows = [*texts(1, 60, 40), *texts(2, 3, 800), ("en", ""), (None, None), ("de", "one"), ("en", "same line here and on") ] + [("fr", "same line here and on")] * 40
    docs = spark.createDataFrame([(g, t, 1) for g, t in rows], "lang string, text string, n int").repartition(3)
    found = [tuple(r) for r in phrases.mine_phrases(docs, least=5, top=150).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows, 5, 150)


def test_no_texts(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.mine_phrases(empty).collect() == []
    assert phrases.mine_phrases(spark.createDataFrame([("en", None), ("en", "too rare")], "lang string, text string")).collect() == []


def test_scores_beyond_64_bits_are_exact(spark):
    counts = [(10**14 + 7, 10**15 - 1, 10**14 + 9, 3 * 10**14 + 1), (5, 7, 5, 6), (999, 10**12 + 1, 999, 1000)]
    rows = spark.createDataFrame(counts, "a long, n long, l long, r long")
    ratio = phrases.chance_ratio(*(F.col(c) for c in "anlr"))
    assert {tuple(r) for r in rows.select("a", ratio).collect()} == {(a, 1000 * a * n // (l * r)) for a, n, l, r in counts}


def test_sorting_abandons_only_rare_phrases():
    r = np.random.default_rng(3)
    words = r.integers(1, 6, (5, 3000))
    for i in range(2, 5):
        words[i, (words[i - 1] == 0) | (r.random(3000) < 0.2)] = 0
    n = r.integers(1, 4, 3000)
    expected = Counter()
    for column, count in zip(words.T.tolist(), n.tolist()):
        for size in range(2, 6):
            if column[size - 1]:
                expected[tuple(column[:size])] += count
    found = {tuple(words[:size, row].tolist()): count for size, row, count in phrases.sort_phrases(words, n, np.full(3000, 2), 40)}
    assert found == {w: c for w, c in expected.items() if c >= 40}


def test_job_on_small_tables(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("lang", "text").collect()]
    assert {tuple(r) for r in phrases_job(spark, base).collect()} == brute_force(rows, 100, 2000)
