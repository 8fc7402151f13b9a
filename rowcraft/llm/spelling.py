"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Their letters, counted as a multiset, are sets of (letter, how many
of it so far), and near words differ in at most two members of these sets.  The
members are dealt into ``PARTS`` parts; what differs lies in two parts at most,
so near words agree on all the others.  Each word therefore gets one signature
for every choice of parts to leave out, equal signatures meet in a join, and the
words themselves are compared.

A word one letter longer than another has exactly one more member, so there
leaving out one part is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcraft.llm.arrow_columns import map_column
from rowcraft.llm.shared_tables import stored
from rowcraft.llm.wordhash import mix

PARTS = 6
#: So many of the commonest members are dealt into parts by how common they are, the others by their hash.
DEALT = 1000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A run of letters, those of western European languages included.
LETTERS = r"[A-Za-zÀ-ÿ]+"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id``, ``word``) of every run of letters, lower-cased in A-Z only; null texts have none."""
    text = F.col(text_col)
    plain = F.octet_length(text) == F.length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(``word``, ``n``) of the words of so many letters that occur so often."""
    return (words.filter(F.length("word") >= least_length).groupBy("word")
            .agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))


def _members(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words as set members, word after word, and the bounds of each word."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    bounds = np.append(0, np.cumsum(sizes))
    word = np.repeat(np.arange(len(sizes)), sizes)
    letters = letters[np.lexsort((letters, word))]
    first = np.ones(len(letters), dtype=bool)
    first[1:] = (letters[1:] != letters[:-1]) | (word[1:] != word[:-1])
    place = np.arange(len(letters))
    before = place - np.maximum.accumulate(np.where(first, place, 0))
    return letters << np.uint64(32) | before.astype(np.uint64), bounds


def _common_members(counts: DataFrame) -> np.ndarray:
    """The ``DEALT`` members that most words have, commonest first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member, n = np.unique(_members(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(member.view(np.int64)), pa.array(n)], names=["member", "n"])

    found = (counts.select("word").mapInArrow(count, "member long, n long").groupBy("member").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "member").limit(DEALT).toArrow())
    return found.column(0).to_numpy().view(np.uint64)


def _signatures(words: DataFrame, common: np.ndarray, left_out: int, shorter_by: int = 0) -> DataFrame:
    """``words`` with a row for every choice of ``left_out`` parts to ignore.

    Its ``signature`` covers the letters in all other parts and the word's
    length less ``shorter_by``.
    """
    known = np.sort(common)
    turn = np.arange(len(common)) % (2 * PARTS)  # there and back, so that all parts are about equally common
    known_part = np.minimum(turn, 2 * PARTS - 1 - turn)[np.argsort(common)]

    def sign(column: pa.Array) -> Iterator[pa.Array]:
        member, bounds = _members(column)
        value = mix(member)
        part = (value % np.uint64(PARTS)).astype(np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, member), len(known) - 1)
            part = np.where(known[at] == member, known_part[at], part)
        sums = []
        for p in range(PARTS):
            running = np.append(np.uint64(0), np.cumsum(np.where(part == p, value, np.uint64(0)), dtype=np.uint64))
            sums.append(running[bounds[1:]] - running[bounds[:-1]])
        size = (np.diff(bounds) - shorter_by).astype(np.uint64) << np.uint64(8)
        keys = [mix(mix(sum(sums[p] for p in range(PARTS) if p not in out)) + size + np.uint64(n))
                for n, out in enumerate(combinations(range(PARTS), left_out))]
        flat = np.stack(keys, axis=1).reshape(-1).view(np.int64)
        yield pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * len(keys), pa.int32()), pa.array(flat))

    signed = map_column(words, "word", "signatures", T.ArrayType(T.LongType()), sign)
    return signed.withColumn("signature", F.explode("signatures")).drop("signatures")


def near_words(counts: DataFrame) -> DataFrame:
    """(``word``, ``near``, ``near_n``) of every two near words in ``counts`` (``word``, ``n``), in both directions."""
    common = _common_members(counts)
    middle = F.shiftright(F.length("word"), 1)
    halves = counts.withColumns({"head": F.hash(F.substring("word", F.lit(1), middle)),
                                 "tail": F.hash(F.substring("word", middle + 1, F.length("word")))})
    one, other = (_signatures(halves, common, 2).alias(x) for x in "ab")
    # A replaced letter leaves the first half or the second one as it is; the dearer comparison comes after that.
    replaced = one.hint("merge").join(other, F.expr("""a.signature = b.signature AND a.word < b.word AND
        CASE WHEN a.head = b.head OR a.tail = b.tail THEN levenshtein(a.word, b.word, 1) = 1 ELSE false END"""))
    one, other = _signatures(counts, common, 1).alias("a"), _signatures(counts, common, 1, shorter_by=1).alias("b")
    inserted = one.hint("merge").join(other, F.expr("a.signature = b.signature AND levenshtein(a.word, b.word, 1) = 1"))
    pairs = replaced.select("a.word", "a.n", "b.word", "b.n").union(inserted.select("a.word", "a.n", "b.word", "b.n"))
    pairs = pairs.toDF("a", "a_n", "b", "b_n").distinct()
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): where following ``forms`` (``word``, ``form``) ends.

    Every round doubles the steps taken, so rounds grow with the logarithm of
    the longest way.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling")
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(counts: DataFrame, dominance: int = 2) -> DataFrame:
    """Which word each word is probably a variant of.

    ``counts`` has different words as ``word`` and how often they occur as
    ``n``; other columns are ignored, and so are null words.  Per word:
    ``n_near``, the number of near words; ``form``, the commonest of them (the
    first by code points of equally common ones) if it is at least ``dominance``
    times as common as the word, with its count ``form_n``; and ``root``, where
    following forms from the word ends.  Words without a form are their own root.
    """
    counts = stored(counts.filter("word IS NOT NULL").select("word", "n"), "spelling")
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    form = -F.col("best.n") >= dominance * F.col("n")
    found = stored(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form, F.col("best.near")).alias("form"), F.when(form, -F.col("best.n")).alias("form_n")), "spelling")
    return found.join(_roots(found.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
