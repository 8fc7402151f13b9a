"""Secrets in texts, against plain Python.  All credentials here are made up for the tests."""

import hashlib
import math
import os
import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rowcraft.llm.queries import secrets_job
from rowcraft.llm.secrets import ALLOWED, RANDOM_STRINGS, find_secrets, highest_entropy


def by_pattern(text):
    """(start, order of the kind, kind, end) of what the three patterns find."""
    assigned = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assigned, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24])


def entropy(text, window):
    def bits(part):
        return -sum(n / window * math.log2(n / window) for n in Counter(part).values())
    return max((bits(text[i:i + window]) for i in range(len(text) - window + 1)), default=None)


def with_random_strings(text):
    found = by_pattern(text)
    for order, kind in enumerate(RANDOM_STRINGS, 3):
        for m in re.finditer(f"[{re.escape(kind.letters)}]+", text):
            free = all(m.end() <= s[0] or s[3] <= m.start() for s in found if s[1] < order)
            if (free and len(m[0]) >= kind.window and all(re.search(r, m[0]) for r in kind.needs)
                    and not any(re.search(r, m[0]) for r in ALLOWED) and entropy(m[0], kind.window) >= kind.bits):
                found.append((m.start(), order, kind.kind, m.end()))
    return sorted(found)


def random_key(seed, letters, length):
    return "".join(random.Random(seed).choices(letters, k=length))


WORDS = ["token=", 'API_KEY: "', "secret = token:", "passwd:'", "\U0001f600", "é", " ", "\n", ",", "AKIA", "abc", "x" * 30, "=", "0123456789",
         random_key(1, string.ascii_letters + string.digits, 40), random_key(2, string.hexdigits, 32), random_key(3, "0123456789abcdef", 30),
         "AKIA" + random_key(4, string.ascii_uppercase, 16), "/usr/local/share/Some_Long_File_Name_22", "AnExampleKeyWith1Number99",
         "3f2b8c1d-77aa-4b0e-9c3d-0a1b2c3d4e5f", "internationalisation", "Aa1" * 12]


@pytest.fixture(scope="module")
def texts():
    mixed = ["".join(random.Random(s).choices(WORDS, k=12)) for s in range(150)]
    return [*mixed, *WORDS, "", " ".join(WORDS) * 30, "token=abcdef " * 3000, random_key(5, string.ascii_letters + string.digits, 5000)]


def test_spans_equal_plain_python(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    found = defaultdict(list)
    for r in find_secrets(docs).collect():
        found[r["doc_id"]].append((r["start"], r["kind"], r["end"]))
    expected = {i: [(s, k, e) for s, _, k, e in with_random_strings(t)] for i, t in enumerate(texts)}
    assert {i: sorted(x) for i, x in found.items()} == {i: sorted(x) for i, x in expected.items() if x}
    assert {k for x in expected.values() for _, k, _ in x} == {"assign", "access", "hex", "random_hex", "random_text"}


def test_nulls_repeated_rows_and_shared_ids(spark):
    rows = [(1, "token=abcdef"), (1, "token=abcdef"), (1, "no, but token=ghijkl"), (None, "token=mnopqr"), (2, None), (3, "")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["start"], r["end"]) for r in found.collect()) == [(0, 0, 12), (1, 0, 12), (1, 8, 20)]


def test_entropy_of_windows(spark):
    texts = [random_key(s, "abcdef0123", n) for s in range(8) for n in (5, 6, 7, 60)] + ["aaaaaaaaaa"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, bits in rows.select("text", highest_entropy(F.col("text"), "abcdef0123456789", 6)).collect():
        assert bits == pytest.approx(entropy(text, 6)) if len(text) >= 6 else bits is None


def test_job_on_odd_tables(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    result = {r["doc_id"]: r for r in secrets_job(spark, base).collect()}
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    assert len(result) == len(docs)
    for doc_id, text in docs:
        listed = lambda spans: ",".join(f"{k}:{s}:{e}" for s, _, k, e in spans)
        spans, row = by_pattern(text or ""), result[doc_id]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(s[1] == n for s in spans) for n in range(3)]
        assert row["base_sha256"] == hashlib.sha256(listed(spans).encode()).hexdigest()
        assert row["spans"] == listed(with_random_strings(text or ""))
