"""Removing long passages that occur more than once in a corpus, word for word.

Word sequences form a de Bruijn graph whose edges are runs of ``EDGE_WORDS``
words.  A window of ``window`` words holds several edges; the one with the
least hash stands for it, so neighbouring windows mostly share theirs and form
one path around it, stored as a single row.

* An edge that occurs once rules out all windows of its path.
* An edge whose paths are all alike doesn't branch: all its windows repeat, and
  the path is settled as a whole.
* Where paths of an edge differ, their coordinates lead back to the texts and
  their windows are compared one by one.

Counting is pre-aggregated per task.  Every later join is keyed by a second
hash, so that both sides are dealt out for it and Spark can split hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcraft.llm.wordhash import Hasher, Words, mix, text_buffers, word_slices
from rowcraft.session import ship_python_code

EDGE_WORDS = 12
_PLACE_BITS = np.uint64(28)
#: A span of windows travels as one number: its first word, then in so many bits how many windows.
_COUNT_BITS = 20


def _paths(words: Words, window: int, edge_words: int) -> tuple[np.ndarray, ...]:
    """(text, first word, windows, edge hash, path hash) of each path of the texts."""
    grams, bounds = words.grams(edge_words)
    across = window - edge_words + 1
    places = np.arange(len(grams), dtype=np.uint64)
    least, reach = grams >> _PLACE_BITS << _PLACE_BITS | places, 1
    while reach < across:  # the least of ``reach`` edges, from each on
        step = min(reach, across - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = np.arange(len(least))
    start = start[start + across <= bounds[text[:len(least)] + 1]]
    text, at = text[start], (least[start] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(start), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    new = np.flatnonzero(new)
    windows = np.diff(np.append(new, len(start)))
    text, at, start = text[new], at[new], start[new]
    first = start - bounds[text]
    begin = first + words.bounds[text]
    path = words.hasher.runs(words.hashes, begin, begin + windows + window - 1)
    return text, first, windows, grams[at], mix(path + (at - start).astype(np.uint64))


def _repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Per ``id`` of a text with repeated windows, the list of their ``spans``."""
    ship_python_code()

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start, _, words in word_slices(batch.column(1), hasher):
                if len(words.hashes) >= window:
                    text, first, count, edge, path = _paths(words, window, min(EDGE_WORDS, window))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[start + text]), pa.array(first << _COUNT_BITS | count),
                         pa.array(edge.view(np.int64)), pa.array((path >> np.uint64(16)).view(np.int64))],
                        names=["id", "span", "edge", "path"])

    found = texts.filter("id IS NOT NULL AND text IS NOT NULL").mapInArrow(paths, "id long, span long, edge long, path long")
    edges = (found.groupBy("edge").agg(F.count("*").alias("n"), F.min("path").alias("a"), F.max("path").alias("b"))
             .filter("n > 1").select(F.xxhash64("edge").alias("key"), (F.col("a") != F.col("b")).alias("branches")))
    shared = found.select("id", "span", F.xxhash64("edge").alias("key")).join(edges, "key").drop("key")

    branches = shared.filter("branches").groupBy("id").agg(F.collect_list("span").alias("spans"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            span_bounds, first, count = _spans(batch.column(2))
            for start, end, words in word_slices(batch.column(1), hasher):
                grams, bounds = words.grams(window)
                own = slice(span_bounds[start], span_bounds[end])
                text = np.repeat(np.arange(end - start), np.diff(span_bounds[start:end + 1]))
                text, place = np.repeat(text, count[own]), _ranges(first[own], count[own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[start + text]), pa.array(place << _COUNT_BITS | 1),
                     pa.array(grams[bounds[text] + place].view(np.int64))], names=["id", "span", "words"])

    # No filter here: texts are dealt out by id just as for the final cut, so Spark writes that shuffle once.
    windows = (texts.join(branches, "id", "left").withColumn("text", F.when(F.col("spans").isNotNull(), F.col("text")))
               .mapInArrow(hashes, "id long, span long, words long"))
    again = windows.groupBy("words").count().filter("count > 1").select(F.xxhash64("words").alias("key"))
    single = windows.select("id", "span", F.xxhash64("words").alias("key")).join(again, "key")
    return (shared.filter("NOT branches").select("id", "span").union(single.select("id", "span"))
            .groupBy("id").agg(F.collect_list("span").alias("spans")))


def _spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds per row, first words and numbers of windows of a column of span lists."""
    sizes = np.array([0 if n is None else n for n in column.value_lengths().to_pylist()], dtype=np.int64)
    flat = column.flatten().to_numpy()
    return np.append(0, np.cumsum(sizes)), flat >> _COUNT_BITS, flat & (1 << _COUNT_BITS) - 1


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first``, ``first + 1``, ... ``count`` numbers of each, joined."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Documents without the words that a repeated window of ``window`` words covers.

    Returns the id, ``kept_text`` (the other words, one space between them),
    ``n_words`` and ``n_removed``.  Every occurrence of a passage goes, the
    first included; windows are judged on the input.  One row per input row;
    null and empty texts have no words.  Ids are whole numbers; texts without an
    id are neither compared nor cut.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = _repeated_spans(texts, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, first, count = _spans(batch.column(2))
            data, offsets = text_buffers(batch.column(1))
            data, kept, n_words, n_removed = data.tobytes(), [], [], []
            for row in range(len(batch)):
                words = data[offsets[row]:offsets[row + 1]].split()
                n_words.append(len(words))
                a, b = bounds[row], bounds[row + 1]
                if a < b:
                    steps = np.bincount(first[a:b], minlength=len(words) + 1)
                    steps = steps - np.bincount(first[a:b] + count[a:b] + window - 1, minlength=len(words) + 1)
                    keep = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
                    words = [words[i] for i in keep.tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64())], names=["id", "kept_text", "n_words", "n_removed"])

    return (texts.join(spans, "id", "left")
            .mapInArrow(cut, "id long, kept_text string, n_words long, n_removed long")
            .withColumnRenamed("id", id_col))
