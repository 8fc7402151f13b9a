"""Scoring texts by context-tree weighting over bytes, beside a word-frequency baseline.

The model predicts each byte of a text, and its end, from the bytes before it.
A byte is eight binary decisions; each has its own context tree, in which every
node is a context of 0 to ``DEPTH`` previous bytes with a Krichevsky-Trofimov
estimate from all training texts.  Context-tree weighting mixes the estimates
of all depths, each by how well it codes the training texts.

Counts come from every training text.  In the tree, contexts that make up less
than ``RARE_CONTEXT`` of all positions stand together as one "other" child of
their parent, which bounds it to ``DEPTH / RARE_CONTEXT`` nodes at any size of
the corpus, so it can be broadcast.

Every rarer context, down to one seen once, refines what the context a byte
shorter says, by Witten-Bell smoothing from the tree's estimate on.  These
estimates form a table by byte run.  Texts look its most frequent runs up in a
broadcast part, and all others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcraft.llm.shared_tables import stored
from rowcraft.llm.wordhash import Hasher, Words, mix, slices, text_buffers
from rowcraft.session import ship_python_code

DEPTH = 6
RARE_CONTEXT = 1e-5
#: Next bytes whose probabilities in the tree are weighed by one task; a power of 2.
BLOCK = 32
#: Byte runs that make up less of all positions are looked up by a join, the others broadcast.
RARE_RUN = 5e-8
#: A task finds the broadcast byte runs in two tables, with two to these powers places.
SLOT_BITS = 21, 19
#: Byte runs whose contexts are counted or weighed at a time, about.
WEIGHED_RUNS = 100_000
#: Marks keys of the table of byte runs that stand for a context alone; its length is added.
CONTEXT = 8
#: Words that make up less of all training tokens are looked up by a join, the others broadcast (1 / share at most).
RARE_WORD = 1e-6
#: Bytes of text scored at a time; few, so that they stay in the processor's cache.
SCORED_BYTES = 1 << 18
#: A byte that UTF-8 never has: it stands before the start of a text and is its end.
END = 255
#: What a row of a scored text stands for: the text itself, a rare word of it or a byte run to be looked up.
OWN, WORD, RUN = range(3)
END_WORD = int(mix(np.array([END], dtype=np.uint64)).view(np.int64)[0])


@dataclass
class LanguageModel:
    """``words``: training count by word hash.  ``log10``: per context and next byte.

    ``children`` leads from a context to the one a byte longer; its columns
    stand for the bytes that any kept context has, which ``columns`` gives by byte.
    ``runs`` has the estimates of all rarer contexts (see ``_weigh_rare``), and
    ``shared`` the context tree as tasks get it (see ``_packed_tree``), which is
    unpacked here only when asked for.
    """

    words: DataFrame
    train_tokens: int
    vocabulary: int
    positions: int
    runs: DataFrame
    shared: Broadcast

    @cached_property
    def _tree(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _unpacked(*self.shared.value)

    @property
    def columns(self) -> np.ndarray:
        return self._tree[0]

    @property
    def children(self) -> np.ndarray:
        return self._tree[1]

    @property
    def log10(self) -> np.ndarray:
        return self._tree[2]


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with ``DEPTH`` end bytes around each; the places of bytes to predict, and their bounds per text."""
    sizes = np.diff(offsets)
    begins = offsets[:-1] - offsets[0] + DEPTH * np.arange(1, len(sizes) + 1)
    stream = np.full(int(offsets[-1] - offsets[0]) + DEPTH * (len(sizes) + 1), END, dtype=np.uint8)
    bounds = np.append(0, np.cumsum(sizes + 1))
    places = np.arange(bounds[-1]) + np.repeat(begins - bounds[:-1], sizes + 1)
    inside = np.ones(bounds[-1], dtype=bool)
    inside[bounds[1:] - 1] = False
    stream[places[inside]] = data[offsets[0]:offsets[-1]]
    return stream, places, bounds


def _runs(stream: np.ndarray) -> np.ndarray:
    """The ``DEPTH + 1`` bytes up to each place of ``stream`` as one number; the first ``DEPTH`` have none."""
    runs = np.zeros(len(stream), dtype=np.uint64)
    for back in range(DEPTH, -1, -1):
        runs[DEPTH:] <<= np.uint64(8)
        runs[DEPTH:] |= stream[DEPTH - back:len(stream) - back]
    return runs


class _Tally:
    """Counts by key; once ``MOST`` different keys have come together they are to be taken out."""

    MOST = 500_000

    def __init__(self) -> None:
        self.keys, self.counts, self.size = [], [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> bool:
        """Whether it is full."""
        self.keys.append(keys)
        self.counts.append(counts)
        self.size += len(keys)
        if self.size > 2 * self.MOST and len(self.keys) > 1:
            self.add(*self.take())
        return self.size > self.MOST and len(self.keys) == 1

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys with their counts; nothing is left."""
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        self.__init__()
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return keys[starts], np.add.reduceat(counts[order], starts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes and runs of ``DEPTH + 1`` bytes, with counts; what a task finds may come in several parts."""
    hasher, words, runs = Hasher(), _Tally(), _Tally()

    def taken(tally: _Tally) -> Iterator[pa.RecordBatch]:
        keys, counts = tally.take()
        for start in range(0, len(keys), 100_000):
            part = keys[start:start + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part), tally is words)), pa.array(part.view(np.int64)),
                 pa.array(counts[start:start + 100_000])], names=["is_word", "key", "n"])

    for batch in batches:
        data, offsets = text_buffers(batch.column(0))
        for first, last in slices(offsets):
            own = offsets[first:last + 1]
            stream, places, _ = _padded(data, own)
            if runs.add(*np.unique(_runs(stream)[places], return_counts=True)):
                yield from taken(runs)
            found = Words(hasher, data[own[0]:own[-1]], own - own[0], lower=True).hashes
            words.add(np.array([END_WORD]).view(np.uint64), np.array([last - first]))
            if words.add(*np.unique(found, return_counts=True)):
                yield from taken(words)
    for tally in (words, runs):
        if tally.keys:
            yield from taken(tally)


def fit_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count all words and byte contexts of ``docs`` and weight the context tree.

    Words are lower-cased in A-Z, and each text adds one end token; null counts
    as empty.  Without training texts every byte is equally likely.
    """
    ship_python_code()
    counts = stored(docs.select(text_col).mapInArrow(_count, "is_word boolean, key long, n long")
                    .groupBy("is_word", "key").agg(F.sum("n").alias("n")), "language_model")
    totals = {r.is_word: r for r in counts.groupBy("is_word").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    tokens, vocabulary = (totals[True].n, totals[True].kinds) if totals else (0, 0)
    positions = totals[False].n if totals else 0
    words = counts.filter("is_word").select(F.col("key").alias("word"), "n")
    runs = counts.filter("NOT is_word").select("key", "n")
    shared = docs.sparkSession.sparkContext.broadcast(_packed_tree(_common_contexts(runs, RARE_CONTEXT * positions)))
    return LanguageModel(words, tokens, vocabulary, positions, _weigh_rare(runs, shared), shared)


def _context_counts(key: np.ndarray, n: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    """Counts of the bytes after each context that is seen ``least`` times in byte runs sorted by context, nearest byte first.

    The first and last context of each length may go on in other runs, so they are always there.
    """
    for depth in range(DEPTH + 1):
        own = key & (1 << 8 * depth + 8) - 1
        starts = np.flatnonzero(np.append(True, own[1:] >> 8 != own[:-1] >> 8))
        kept = np.add.reduceat(n, starts) >= least
        kept[[0, -1]] = True
        kept = np.repeat(kept, np.diff(np.append(starts, len(own))))
        kinds, kind = np.unique(own[kept], return_inverse=True)
        seen = np.bincount(kind, n[kept]).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(kinds), depth)), pa.array(kinds >> 8), pa.array(kinds & 255), pa.array(seen)],
            names=["depth", "context", "byte", "n"])


def _common_contexts(runs: DataFrame, least: float) -> DataFrame:
    """``depth``, ``context``, ``byte`` and ``n``: counts after all contexts of 0 to ``DEPTH`` bytes seen ``least`` times.

    Sorted by context, nearest byte first, the runs of a context of any length
    stand together.  So one pass counts all lengths, and Spark's driver plans
    one small query however long contexts are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += len(batch)
            if rows >= WEIGHED_RUNS:
                yield from _context_counts(*(np.concatenate([b.column(i).to_numpy() for b in waiting]) for i in range(2)), least)
                waiting, rows = [], 0
        if rows:
            yield from _context_counts(*(np.concatenate([b.column(i).to_numpy() for b in waiting]) for i in range(2)), least)

    nearest_first = reduce(Column.bitwiseOR, (
        F.shiftleft(F.shiftright("key", 8 * back).bitwiseAND(255), 8 * (DEPTH - back)) for back in range(1, DEPTH + 1)))
    counts = (runs.repartitionByRange(nearest_first).sortWithinPartitions(nearest_first)
              .mapInArrow(count, "depth long, context long, byte long, n long")
              .groupBy("depth", "context", "byte").agg(F.sum("n").alias("n")))
    total = F.sum("n").over(Window.partitionBy("depth", "context"))
    return counts.withColumn("total", total).filter(F.col("total") >= least).drop("total")


def _packed_tree(contexts: DataFrame) -> tuple:
    """The context tree in little space, since every executor stores a copy of what is broadcast.

    Tasks weigh it, each for one block of next bytes.
    """
    spark, rows = contexts.sparkSession, contexts.toArrow()
    counts = tuple(rows.column(i).to_numpy() for i in range(4))
    seen = spark.sparkContext.broadcast(counts)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in batch.column(0).to_pylist():
                log10 = pa.compress(weigh_contexts(*seen.value, first).tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([log10])], names=["first", "log10"])

    blocks = spark.range(0, 256, BLOCK, 256 // BLOCK).mapInArrow(weigh, "first long, log10 binary").collect()
    seen.unpersist()
    columns, children = link_contexts(*counts[:2])
    used = np.flatnonzero(children)
    return columns, children.shape, used, children.ravel()[used], [bytes(b.log10) for b in sorted(blocks)]


def _unpacked(columns: np.ndarray, shape: tuple[int, int], used: np.ndarray, nodes: np.ndarray,
              blocks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``columns``, ``children`` and ``log10`` of a ``LanguageModel``."""
    children, log10 = np.zeros(shape, dtype=np.int32), np.empty((shape[0], 256), dtype=np.float32)
    children.put(used, nodes)
    for i, block in enumerate(blocks):
        plain = pa.decompress(block, shape[0] * BLOCK * 4, "zstd")
        log10[:, i * BLOCK:(i + 1) * BLOCK] = np.frombuffer(plain, dtype=np.float32).reshape(-1, BLOCK)
    return columns, children, log10


def _in_tree(tree: tuple[np.ndarray, np.ndarray, np.ndarray], runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of the longest context in the tree for each byte run, and its log10 probability of the last byte."""
    columns, children, log10 = tree
    at = node = np.ones(len(runs), dtype=np.int32)
    depth = np.zeros(len(runs), dtype=np.int64)
    for back in range(1, DEPTH + 1):
        at = children[at, columns[runs >> 8 * back & 255]]
        node = np.where(at, at, node)
        depth += at != 0
    return depth, log10[node, runs & 255].astype(np.float64)


def _refine(tree: tuple[np.ndarray, np.ndarray, np.ndarray], runs: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of ``_weigh_rare`` for byte runs that hold all those of their rare contexts."""
    depth, log10 = _in_tree(tree, runs)
    chance, left = 10.0 ** log10, np.zeros(len(runs))
    for d in range(1, DEPTH + 1):
        own = np.flatnonzero(depth < d)
        kinds, first, kind = np.unique(runs[own] & (1 << 8 * d + 8) - 1, return_index=True, return_inverse=True)
        seen = np.bincount(kind, n[own], minlength=len(kinds))
        contexts, start, context = np.unique(kinds >> 8, return_index=True, return_inverse=True)
        total, bytes_seen = np.bincount(context, seen), np.bincount(context)
        refined = (seen + bytes_seen[context] * chance[own[first]]) / (total + bytes_seen)[context]
        left[own] += np.log10(bytes_seen / (total + bytes_seen))[context[kind]]
        chance[own] = refined[kind]
        rest = left[own[first]]
        values = np.log10(refined)
        if d < DEPTH:
            kinds, seen, values = kinds | d << 56, np.zeros(len(kinds)), values - rest
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(kinds, contexts | CONTEXT + d << 56)),
             pa.array(np.append(seen, np.zeros(len(contexts))).astype(np.int64)),
             pa.array(np.append(values, rest[start]).astype(np.float32))], names=["key", "n", "log10"])


def _weigh_rare(runs: DataFrame, shared: Broadcast) -> DataFrame:
    """Estimates of all contexts that the tree doesn't hold: ``key``, ``n`` and ``log10``.

    A key of ``DEPTH + 1`` bytes is a run of the training texts, seen ``n``
    times, with the log10 probability of its last byte.  The other keys serve
    runs that were never seen, and have the length of their context in the top
    byte: a context's own value is the share that it and the shorter rare ones
    leave to bytes never seen after them, and a shorter run's is its
    probability over that share.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _unpacked(*shared.value)
        for batch in batches:
            key = batch.column(0).to_numpy()
            depth, _ = _in_tree(tree, key)
            shortest = key >> 8 & (1 << 8 * depth + 8) - 1 | depth << 56
            yield pa.RecordBatch.from_arrays([pa.array(shortest), *batch.columns], names=["family", "key", "n"]).filter(
                pa.array(depth < DEPTH))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, waiting, rows = _unpacked(*shared.value), [], 0
        for batch in batches:
            waiting.append(batch)
            rows += len(batch)
            if rows >= WEIGHED_RUNS:
                family, key, n = (np.concatenate([b.column(i).to_numpy() for b in waiting]) for i in range(3))
                whole = int(np.searchsorted(family, family[-1]))  # the last family may go on
                if whole:
                    yield from _refine(tree, key[:whole], n[:whole])
                waiting = [pa.RecordBatch.from_arrays([pa.array(x[whole:]) for x in (family, key, n)], names=batch.schema.names)]
                rows = 0 if whole else -len(family)  # a large family waits until it has doubled
        if waiting:
            yield from _refine(tree, *(np.concatenate([b.column(i).to_numpy() for b in waiting]) for i in (1, 2)))

    families = runs.mapInArrow(place, "family long, key long, n long")  # by shortest rare context: less than RARE_CONTEXT each
    return stored(families.repartition("family").sortWithinPartitions("family")
                  .mapInArrow(weigh, "key long, n long, log10 float"), "language_model")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x > 0, by Stirling's series from x + 8 on."""
    y, product = x + 8, np.ones_like(x)
    for i in range(8):
        product = product * (x + i)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(product)


def _decisions(byte: int, bit: int) -> tuple[int, int]:
    """Of the decisions on this bit: the first that bytes of the block from ``byte`` on meet, and how many they meet."""
    return byte >> 8 - bit, max(1, BLOCK >> 8 - bit)


def _seen(row: np.ndarray, byte: np.ndarray, n: np.ndarray, rows: int, first: int) -> np.ndarray:
    """Zeros and ones seen by each of ``rows`` contexts at every decision that bytes of a block meet."""
    seen = []
    for bit in range(8):
        start, width = _decisions(first, bit)
        half = (byte >> 7 - bit) - 2 * start
        own = (half >= 0) & (half < 2 * width)
        seen.append(np.bincount(row[own] * 2 * width + half[own], n[own], minlength=rows * 2 * width).reshape(rows, width, 2))
    return np.concatenate(seen, axis=1)


def _estimate(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ln of the Krichevsky-Trofimov probability of all that was seen, and the estimate of a one."""
    used = seen.any(axis=2)
    zeros, ones = seen[used].T
    block, one = np.zeros(used.shape), np.full(used.shape, 0.5)
    block[used] = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
    one[used] = (ones + 0.5) / (zeros + ones + 1)
    return block, one


def _levels(depth: np.ndarray, context: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The kept contexts of each length in order, and the place of each one's parent, a byte shorter."""
    levels = [np.unique(context[depth == d]) for d in range(DEPTH + 1)]
    if not len(levels[0]):
        levels[0] = np.zeros(1, dtype=np.int64)
    parents = [np.zeros(1, dtype=np.int64)]
    parents += [np.searchsorted(levels[d - 1], levels[d] & (1 << 8 * d - 8) - 1) for d in range(1, DEPTH + 1)]
    return levels, parents


def link_contexts(depth: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``columns`` and ``children`` of a ``LanguageModel``, from the length and bytes of each kept context.

    A context's last byte is its lowest.  In the result context 1 is the empty
    one, and context 0, which leads only to itself, means that a longer one isn't kept.
    """
    levels, parents = _levels(depth, context)
    firsts = np.append(1, 1 + np.cumsum([len(x) for x in levels]))
    before = [levels[d] >> 8 * d - 8 for d in range(1, DEPTH + 1)]
    used = np.unique(np.concatenate(before))
    columns = np.zeros(256, dtype=np.int32)
    columns[used] = np.arange(1, len(used) + 1)  # column 0: no kept context has this byte
    children = np.zeros((firsts[-1], len(used) + 1), dtype=np.int32)
    for d in range(1, DEPTH + 1):
        children[firsts[d - 1] + parents[d], columns[before[d - 1]]] = firsts[d] + np.arange(len(levels[d]))
    return columns, children


def weigh_contexts(depth: np.ndarray, context: np.ndarray, byte: np.ndarray, n: np.ndarray, first: int) -> np.ndarray:
    """``log10`` of a ``LanguageModel`` for the ``BLOCK`` bytes from ``first`` on.

    The other arguments hold the count of each byte after each kept context.
    Every binary decision has its own tree, so blocks need nothing of each other.
    """
    levels, parents = _levels(depth, context)
    own_weight, estimates, others = ([None] * (DEPTH + 1) for _ in range(3))
    below = longer = None
    for d in range(DEPTH, -1, -1):  # weighted probabilities, from the deepest contexts up
        own = depth == d
        seen = _seen(np.searchsorted(levels[d], context[own]), byte[own], n[own], len(levels[d]), first)
        block, estimates[d] = _estimate(seen)
        if d == DEPTH:
            own_weight[d], others[d], weighted = np.ones(block.shape), estimates[d], block
        else:
            rest, weighted = seen.copy(), np.zeros(block.shape)
            np.subtract.at(rest, parents[d + 1], longer)
            np.add.at(weighted, parents[d + 1], below)
            other, others[d] = _estimate(rest)
            both = np.logaddexp(block, weighted + other)
            own_weight[d] = np.exp(block - both)
            weighted = both - np.log(2)
        below, longer = weighted, seen
    log10 = [np.zeros((1, BLOCK), dtype=np.float32)]
    for d in range(DEPTH + 1):
        chain = others[d]
        for up in range(d, -1, -1):
            at = np.arange(len(levels[d])) if up == d else parents[up + 1][at]
            chain = own_weight[up][at] * estimates[up][at] + (1 - own_weight[up][at]) * chain
        total, column = np.zeros((len(chain), BLOCK)), 0
        for bit in range(8):
            start, width = _decisions(first, bit)
            ones = chain[:, column:column + width]
            decision = np.log10(np.stack([1 - ones, ones], axis=2)).reshape(len(ones), 2 * width)
            total += decision[:, (np.arange(first, first + BLOCK) >> 7 - bit) - 2 * start]
            column += width
        log10.append(total.astype(np.float32))
    return np.concatenate(log10)


def _slots(runs: np.ndarray, table: int) -> np.ndarray:
    """The place of each byte run in one of the two tables."""
    return (runs * np.uint64((0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)[table]) >> np.uint64(64 - SLOT_BITS[table])).view(np.int64)


def _frequent_runs(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Byte runs to broadcast and their log10 probabilities, the most frequent last."""
    rows = model.runs.filter((F.col("n") > 0) & (F.col("n") >= RARE_RUN * model.positions)).toArrow()
    order = np.argsort(rows.column(1).to_numpy())
    return rows.column(0).to_numpy()[order].view(np.uint64), rows.column(2).to_numpy()[order]


def _slotted(runs: np.ndarray, log10: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Both tables of byte runs; of those that share a place the most frequent has it, and the second table takes the others."""
    tables = []
    for table in range(2):
        known = np.full(1 << SLOT_BITS[table], -1, dtype=np.int64).view(np.uint64)
        values, slots = np.zeros(len(known), dtype=np.float32), _slots(runs, table)
        known[slots], values[slots] = runs, log10  # the last one stays
        lost = known[slots] != runs
        runs, log10 = runs[lost], log10[lost]
        tables.append((known, values))
    return tables


def _log10_texts(tree: tuple[np.ndarray, np.ndarray, np.ndarray], frequent: list[tuple[np.ndarray, np.ndarray]],
                 data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """log10 probability of each text, its end included, but for byte runs to be looked up; those, and the text of each."""
    columns, children, log10 = tree
    stream, places, bounds = _padded(data, offsets)
    column, width = columns[stream], children.shape[1]
    at = node = np.ones(len(places), dtype=np.int32)
    for back in range(1, DEPTH + 1):
        at = children.take(at * width + column[places - back])
        node = np.where(at, at, node)
    logs = log10.take(node * 256 + stream[places]).astype(np.float64)
    rare = np.flatnonzero(at == 0)
    runs = _runs(stream)[places[rare]]
    for table, (known, values) in enumerate(frequent):
        slots = _slots(runs, table)
        logs[rare] = values.take(slots)
        other = known.take(slots) != runs
        rare, runs = rare[other], runs[other]
    logs[rare] = 0
    return np.add.reduceat(logs, bounds[:-1]), runs.view(np.int64), np.searchsorted(bounds, rare, side="right") - 1


def _log10_unseen(runs: DataFrame, model: LanguageModel) -> DataFrame:
    """``unseen`` and ``log10``: probability of the last byte of runs that the training texts don't hold."""
    shared = model.shared

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _unpacked(*shared.value)
        for batch in batches:
            run = batch.column(0).to_numpy()
            depth, log10 = _in_tree(tree, run)
            for d in range(1, DEPTH + 1):
                own = depth < d
                shorter = run[own] & (1 << 8 * d + 8) - 1
                for key in (shorter >> 8 | CONTEXT + d << 56, shorter | d << 56):
                    yield pa.RecordBatch.from_arrays([pa.array(run[own]), pa.array(key), pa.array(log10[own])],
                                                     names=["unseen", "key", "in_tree"])

    of_context = F.col("key") >= CONTEXT << 56
    longest = F.max_by("log10", F.when(~of_context & F.col("log10").isNotNull(), F.col("key")))
    left = F.min(F.when(of_context, F.col("log10")))  # the longest context leaves least
    return (runs.mapInArrow(keys, "unseen long, key long, in_tree double").join(model.runs, "key", "left")
            .groupBy("unseen").agg((F.coalesce(longest.cast("double"), F.max("in_tree")) + F.coalesce(left, F.lit(0.0))).alias("log10")))


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per id: ``score``, the model's log10 probability of the whole text, and the baseline.

    The baseline adds up log10((c + 0.1) / (N + 0.1 (V + 1))) over a text's
    words and end as ``base_score``, for a token seen c times among N training
    tokens of V kinds; ``n_tokens`` counts them and ``n_known`` those with
    c > 0.  Null texts count as empty.  Rows that share an id (or have none)
    add up to one result.
    """
    ship_python_code()
    spark = docs.sparkSession
    common = model.words.filter(F.col("n") >= RARE_WORD * model.train_tokens).toArrow()
    order = np.argsort(common.column(0).to_numpy())
    known = common.column(0).to_numpy()[order], common.column(1).to_numpy()[order]
    shared = spark.sparkContext.broadcast((known, _frequent_runs(model)))
    shared_tree = model.shared
    total = model.train_tokens + 0.1 * (model.vocabulary + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (word, seen), frequent = shared.value[0], _slotted(*shared.value[1])
        tree = _unpacked(*shared_tree.value)
        hasher = Hasher()
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for first, last in slices(offsets, SCORED_BYTES):
                part = offsets[first:last + 1]
                words = Words(hasher, data[part[0]:part[-1]], part - part[0], lower=True)
                tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], END_WORD)
                sizes = np.diff(words.bounds) + 1
                text = np.repeat(np.arange(last - first), sizes)
                at = np.minimum(np.searchsorted(word, tokens), max(len(word) - 1, 0))
                common = word[at] == tokens if len(word) else np.zeros(len(tokens), dtype=bool)
                logs = np.log10((seen[at[common]] + 0.1) / total)
                rare, rare_text = tokens[~common], text[~common]
                logs_of_texts, runs, run_text = _log10_texts(tree, frequent, data, part)
                keys = np.concatenate([np.arange(last - first) * 0x5851F42D4C957F2D + first, rare, runs])  # each text's own row meets no word
                rows = len(keys)
                kinds = np.repeat(np.array([OWN, WORD, RUN], dtype=np.int8), [last - first, len(rare), len(runs)])
                sums = [pa.array(np.append(values, np.zeros(rows - len(values), dtype=values.dtype))) for values in (
                    sizes, np.bincount(text[common], minlength=last - first),
                    np.bincount(text[common], logs, minlength=last - first).astype(np.float64), logs_of_texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate([np.arange(last - first), rare_text, run_text]) + first)),
                     pa.array(keys), pa.array(kinds), *sums],
                    names=["id", "key", "kind", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    parts = docs.select(id_col, text_col).mapInArrow(
        score, f"id {kind}, key long, kind byte, n_tokens long, n_known long, base_score double, score double")
    tables = (model.words.select(F.col("word").alias("key"), F.col("n").alias("seen"), F.lit(None).cast("float").alias("log10"))
              .union(model.runs.filter("n > 0").select("key", F.lit(None).cast("long"), "log10")))
    rare_word, rare_run = F.col("kind") == WORD, F.col("kind") == RUN
    log = F.log10((F.coalesce("seen", F.lit(0)) + 0.1) / F.lit(total))
    sums = stored(parts.join(tables, "key", "left")
                  .groupBy("id", F.when(rare_run & F.col("log10").isNull(), F.col("key")).alias("unseen"))
                  .agg(F.sum("n_tokens").alias("n_tokens"),
                       F.sum(F.col("n_known") + (rare_word & F.col("seen").isNotNull()).cast("long")).alias("n_known"),
                       F.sum(F.col("base_score") + F.when(rare_word, log).otherwise(0.0)).alias("base_score"),
                       F.sum(F.col("score") + F.when(rare_run, F.coalesce(F.col("log10").cast("double"), F.lit(0.0))).otherwise(0.0)).alias("score"),
                       F.count("*").alias("times")), "language_model")
    unseen = sums.filter("unseen IS NOT NULL")
    found = unseen.join(_log10_unseen(unseen.select("unseen").distinct(), model), "unseen")
    columns = ["n_tokens", "n_known", "base_score", "score"]
    return (sums.filter("unseen IS NULL").select("id", *columns)
            .union(found.select("id", *columns[:3], F.col("times") * F.col("log10")))
            .groupBy(F.col("id").alias(id_col)).agg(*(F.sum(c).alias(c) for c in columns)))
