"""Mining phrases whose words stand together more often than chance would have it.

Every word starts a suffix: itself and the up to four words after it within the
same piece of text.  Suffixes are dealt out by their leading words, so all that
share them meet in one task.  There a multikey quicksort orders pointers to them:
it splits them by one word into less, equal and more; a phrase is a partition of
equal ones, its size is the phrase's count, and the partition goes on with the
next word.  Partitions too small to hold a frequent phrase are abandoned.

* Suffixes end before the first word that is itself too rare.
* Equal suffixes of a slice of text travel as one with a count, and all that go
  to one task travel together, ordered and compressed.
* Leading words that start very many suffixes are dealt out by one word more, and
  the counts of these few phrases are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcraft.llm.shared_tables import stored
from rowcraft.llm.wordhash import Hasher, Words, mix, slices, text_buffers
from rowcraft.operators.sequence import assign_sequence_ids
from rowcraft.session import ship_python_code

LONGEST = 5
SLICE_BYTES = 1 << 22
#: Words with this share of all words get short numbers, which every task knows: 1 / share at most.
COMMON_WORD = 1e-6
#: Rarer words that are frequent enough are known by a bit for so many remainders of their hashes.
RARE_BITS = 1 << 26
#: Leading words with this share of a slice's suffixes are dealt out by one word more: 1 / share at most a slice.
HOT_PREFIX = 1 / 2000
SUFFIXES_PER_TASK = 1_500_000

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(10, 14)]] = True
_SPACED = np.where(_BREAKS, 32, np.arange(256)).astype(np.uint8)
WORD_COLUMNS = [f"w{i}" for i in range(LONGEST)]


class _Slice:
    """Words of some texts, as hashes of word and group, and how many words their piece has from each on."""

    def __init__(self, hasher: Hasher, data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> None:
        words = Words(hasher, _SPACED[data], offsets, lower=True)
        self.starts, self.ends = words.starts, words.ends
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
        self.keys = mix(words.hashes + group[self.text].view(np.uint64))
        piece = np.cumsum(_BREAKS[data])[self.starts]
        last = np.ones(len(piece), dtype=bool)
        last[:-1] = (piece[1:] != piece[:-1]) | (self.text[1:] != self.text[:-1])
        ends = np.flatnonzero(last)
        self.left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(piece)) + 1

    def prefixes(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the ``size`` words from each place in ``at`` on."""
        found = np.zeros(len(at), dtype=np.uint64)
        for i in range(size):
            found = mix(found * np.uint64(3) + self.keys[at + i])
        return found

    def hot_prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and counts of prefixes of two words or more, but not of whole suffixes, that start very many."""
        at, keys, counts = np.arange(len(self.left)), [], []
        for size in range(2, LONGEST):
            at = at[self.left[at] >= size]
            own = self.prefixes(at, size)
            key, where, n = np.unique(own, return_inverse=True, return_counts=True)
            hot = n >= HOT_PREFIX * len(self.left)
            keys.append(key[hot])
            counts.append(n[hot])
            at = at[hot[where]]
        return np.concatenate(keys), np.concatenate(counts)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Slice, np.ndarray, pa.Array]]:
    """Slices of batches (group, its hash, text), with their bytes and the group of each text."""
    hasher = Hasher()
    for batch in batches:
        data, offsets = text_buffers(batch.column(2))
        group = batch.column(1).to_numpy()
        for first, last in slices(offsets, SLICE_BYTES):
            own = data[offsets[first]:offsets[last]]
            if len(own):
                yield (_Slice(hasher, own, offsets[first:last + 1] - offsets[first], group[first:last]), own,
                       batch.column(0).slice(first, last - first))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different words of each slice with their counts; hot prefixes follow as rows without a word."""
    for part, data, group in _slices(batches):
        keys, at, counts = np.unique(part.keys, return_index=True, return_counts=True)
        sizes = part.ends[at] - part.starts[at]
        bounds = np.append(0, np.cumsum(sizes))
        letters = data[np.arange(bounds[-1]) + np.repeat(part.starts[at] - bounds[:-1], sizes)]
        upper = (letters >= 65) & (letters <= 90)
        words = pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters + 32 * upper.astype(np.uint8)))
        hot, hot_counts = part.hot_prefixes()
        none = pa.nulls(len(hot), pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([group.take(pa.array(part.text[at])), none]), pa.concat_arrays([words, none]),
             pa.array(np.concatenate([keys, hot]).view(np.int64)), pa.array(np.concatenate([counts, hot_counts]))],
            names=["group", "word", "key", "n"])


def sort_phrases(words: np.ndarray, counts: np.ndarray, dealt_by: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, a row that starts with it, count) of each phrase of two words or more that occurs ``least`` times.

    Row i stands for ``counts[i]`` suffixes with the words ``words[:, i]``; 0
    ends a suffix.  Phrases shorter than their rows' ``dealt_by`` are left out,
    since other tasks have some of their rows.
    """
    waiting = [(np.arange(words.shape[1]), 0)] if words.shape[1] else []
    while waiting:
        at, depth = waiting.pop()
        own = words[depth][at]
        pivot = own[len(own) // 2]
        equal = own == pivot
        less = own < pivot
        for part in (at[less], at[~(less | equal)]):
            if len(part) and counts[part].sum() >= least:
                waiting.append((part, depth))
        part = at[equal]
        total = int(counts[part].sum())
        if pivot and total >= least:
            if depth and depth + 1 >= dealt_by[part[0]]:
                yield depth + 1, int(part[0]), total
            if depth + 1 < len(words):
                waiting.append((part, depth + 1))


def _pack(rows: np.ndarray) -> bytes:
    """Whole numbers in ``LONGEST + 2`` rows, compressed; the first bytes of all numbers come together, then the second ones."""
    return pa.compress(np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True) \
        + rows.shape[1].to_bytes(8, "little")


def _unpack(block: bytes) -> np.ndarray:
    size, rows = int.from_bytes(block[-8:], "little"), LONGEST + 2
    flat = np.frombuffer(pa.decompress(block[:-8], size * rows * 8, "zstd"), dtype=np.uint8)
    return np.ascontiguousarray(flat.reshape(rows, 8, size).transpose(0, 2, 1)).view(np.int64).reshape(rows, size)


def frequent_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases of up to ``LONGEST`` words that occur ``least`` times in a group of ``texts`` (``group``, ``text``).

    Returns (phrases: ``words``, a list of word numbers, and ``n``; vocabulary:
    ``number``, ``group``, ``word``; sizes: all words ``n`` per ``group``).
    """
    ship_python_code()
    spark = texts.sparkSession
    texts = texts.select("group", F.xxhash64("group").alias("key"), "text")
    counts = stored(texts.mapInArrow(_count_words, "group string, word string, key long, n long")
                    .groupBy("group", "word", "key").agg(F.sum("n").alias("n")), "phrases")
    sizes = stored(counts.filter("word IS NOT NULL").groupBy("group").agg(F.sum("n").alias("n")), "phrases")
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hot = np.sort(counts.filter("word IS NULL").filter(F.col("n") >= HOT_PREFIX * total / 2).select("key").toArrow()
                  .column(0).to_numpy().view(np.uint64))

    frequent = counts.filter("word IS NOT NULL").filter(F.col("n") >= least)
    common_from = max(least, COMMON_WORD * total)
    common = assign_sequence_ids(frequent.filter(F.col("n") >= common_from), [F.desc("n"), "key"], "number")
    rare = frequent.filter(F.col("n") < common_from)
    vocabulary = stored(common.unionByName(rare.withColumn("number", F.col("key"))), "phrases")
    known = vocabulary.filter(F.col("n") >= common_from).select("key", "number").toArrow()
    known_keys, numbers = known.column(0).to_numpy().view(np.uint64), known.column(1).to_numpy()
    order = np.argsort(known_keys)
    bit = F.pmod("key", F.lit(RARE_BITS))
    bits = np.zeros(RARE_BITS // 8 if common_from > least else 0, dtype=np.uint8)
    for block, found in (rare.groupBy(F.shiftright(bit, 15)).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(32767)))).collect()
                         if len(bits) else []):  # RARE_BITS bits in all
        bits[block * len(found):(block + 1) * len(found)] = np.frombuffer(found, dtype=np.uint8)
    tasks = int(total // SUFFIXES_PER_TASK) + 1
    shared = spark.sparkContext.broadcast((known_keys[order], numbers[order], bits, hot))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers, bits, hot = shared.value
        for part, _, _ in _slices(batches):
            if not len(known) or not len(part.keys):
                continue
            at = np.minimum(np.searchsorted(known, part.keys), len(known) - 1)
            number = np.where(known[at] == part.keys, numbers[at], 0)
            if len(bits):
                place = (part.keys & np.uint64(RARE_BITS - 1)).astype(np.int64)
                maybe = (number == 0) & (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0)
                number[maybe] = part.keys[maybe].view(np.int64)
            at = np.flatnonzero((number[:-1] != 0) & (number[1:] != 0) & (part.left[:-1] > 1))
            words, going = [number[at], number[at + 1]], np.ones(len(at), dtype=bool)
            for i in range(2, LONGEST):
                going = going & (part.left[at] > i)
                words.append(np.where(going, number[np.minimum(at + i, len(number) - 1)], 0))
                going = words[-1] != 0
            dealt_by = np.full(len(at), 2)
            held = np.arange(len(at))
            for size in range(2, LONGEST) if len(hot) else ():
                held = held[part.left[at[held]] >= size]
                own = part.prefixes(at[held], size)
                held = held[hot[np.minimum(np.searchsorted(hot, own), len(hot) - 1)] == own]
                dealt_by[held] = size + 1
            whole, task = mix(dealt_by.astype(np.uint64)), np.zeros(len(at), dtype=np.uint64)
            for i, column in enumerate(words):
                whole = mix(whole * np.uint64(3) + column.view(np.uint64))
                task = np.where(dealt_by > i, whole, task)
            _, first, n = np.unique(whole, return_index=True, return_counts=True)
            task = (task[first] % np.uint64(tasks)).astype(np.int64)
            order = np.lexsort((words[1][first], words[0][first], task))
            rows, task = np.stack([*(w[first] for w in words), dealt_by[first], n])[:, order], task[order]
            bounds = np.flatnonzero(np.diff(task, prepend=-1, append=tasks))
            yield pa.RecordBatch.from_arrays(
                [pa.array(task[bounds[:-1]].astype(np.int32)), pa.array([_pack(rows[:, i:j]) for i, j in zip(bounds, bounds[1:])], pa.binary())],
                names=["task", "suffixes"])

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [_unpack(block.as_py()) for batch in batches for block in batch.column(1)]
        if not blocks:
            return
        rows = np.concatenate(blocks, axis=1)
        del blocks
        words, dealt_by, n = rows[:LONGEST], rows[LONGEST], rows[LONGEST + 1]
        found = list(sort_phrases(words, n, dealt_by, least))
        for size in range(2, LONGEST):  # phrases that several tasks hold: count what is here, however little
            at = np.flatnonzero((dealt_by > size) & (words[size - 1] != 0))
            _, first, where = np.unique(words[:size, at], axis=1, return_index=True, return_inverse=True)
            found += zip([size] * len(first), at[first].tolist(), np.bincount(where.reshape(-1), n[at]).astype(int).tolist())
        if found:
            size, row, count = np.array(found).T
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(np.where(size > i, words[i][row], 0)) for i in range(LONGEST)], pa.array(count)], names=[*WORD_COLUMNS, "n"])

    longs = "".join(f"{w} long, " for w in WORD_COLUMNS)
    found = (texts.mapInArrow(suffixes, "task int, suffixes binary").repartitionById(tasks, "task").mapInArrow(phrases, f"{longs}n long")
             .groupBy(*WORD_COLUMNS).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
             .select(F.array_remove(F.array(*WORD_COLUMNS), F.lit(0).cast("long")).alias("words"), "n"))
    single = vocabulary.select(F.array("number").alias("words"), "n")
    return stored(found.union(single), "phrases"), vocabulary.select("number", "group", "word"), sizes


def chance_ratio(together: Column, all_words: Column, left: Column, right: Column, scale: int = 1000) -> Column:
    """``scale * together * all_words / (left * right)`` rounded down, exact while counts stay below 10**15."""
    def exact(count: Column, digits: int) -> Column:
        return count.cast(f"decimal({digits},0)")

    return F.call_function("div", exact(together * scale, 18) * exact(all_words, 19), exact(left, 18) * exact(right, 19))


def mine_phrases(docs: DataFrame, group_col: str = "lang", text_col: str = "text", least: int = 100, top: int = 2000,
                 covered_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of two to five words of each group, by how much more often they occur than by chance.

    A phrase of count ``a`` is cut in two; with counts ``l`` and ``r`` of its
    parts and ``n`` words in the group its ``score`` is 1000 * a * n / (l * r),
    rounded down, for the cut that makes it lowest (the first of equal ones).
    Phrases inside a longer one that occurs at least ``covered_percent`` as
    often are left out.  Equal scores go by higher ``a``, then by phrase.

    Case in A-Z doesn't count; punctuation and line ends separate pieces of
    text.  Null groups count as ``und``, null texts as empty; repeated rows
    count each time.
    """
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"), F.col(text_col).alias("text"))
    counted, vocabulary, sizes = frequent_phrases(texts, least)
    size = F.size("words")
    phrases = counted.filter(size > 1).withColumnRenamed("n", "a")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.slice("words", start, length))))
    covering = phrases.filter(size > 2).select(F.explode(inner).alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    phrases = (phrases.join(covering, "words", "left")
               .filter(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))))

    spelt = (phrases.select("words", "a", F.posexplode("words").alias("place", "number")).join(vocabulary, "number")
             .groupBy("words", "a", "group").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelt"))
             .withColumn("phrase", F.array_join(F.col("spelt.word"), " ")))
    cuts = (spelt.select("words", "a", "group", "phrase", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .withColumns({"left": F.slice("words", F.lit(1), F.col("cut")), "right": F.slice("words", F.col("cut") + 1, size)}))
    scored = (cuts.join(counted.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
              .join(counted.select(F.col("words").alias("right"), F.col("n").alias("r")), "right").join(sizes, "group")
              .withColumn("score", chance_ratio(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
              .groupBy("group", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")))
    best = Window.partitionBy("group").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select(F.col("group").alias(group_col), F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n",
                    "lowest.score"))
