"""Byte-level BPE encoding and decoding of whole texts.

Merging works on a queue of merge ranks.  Every rank has a bucket of positions
in a linked list of tokens, and a three-level bitmap marks the buckets in use,
so the next rank is found by find-first-set whatever the length of a
pre-token.  Entries are never removed: a popped position whose pair has
changed meanwhile is stale and is skipped.  All new pre-tokens of a slice of
text share one queue, which lets numpy merge a rank's positions together.

Ids equal those of tiktoken's ``encode_ordinary`` with the same ranks and
split pattern.  Null and empty texts have no ids; decoding returns bytes, since
a run of ids may end inside a character.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcraft.llm.arrow_columns import map_column
from rowcraft.llm.wordhash import slices, text_buffers

#: How texts split into pre-tokens, as the public 50k byte-level vocabularies expect.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Unicode white space before a space: there, a space may not start a pre-token.
_RUNS = [c + " " for c in "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))]
#: Encoded chunks that a Python worker remembers before it starts afresh.
REMEMBERED = 300_000
TEXT_SLICE = 4 << 20
_NONE = np.int64(1 << 40)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a ``.tiktoken`` rank file, by id."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class RankQueue:
    """Positions waiting in a bucket per rank, lowest rank first."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.top, self.middle, self.low = 0, [0] * 64, [0] * 4096

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        firsts = [0, *cuts.tolist()]
        for rank, first, last in zip(ranks[firsts].tolist(), firsts, [*firsts[1:], len(ranks)], strict=True):
            bucket = self.buckets.get(rank)
            if bucket is None:
                self.buckets[rank] = [positions[first:last]]
                self.low[rank >> 6] |= 1 << (rank & 63)
                self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
                self.top |= 1 << (rank >> 12)
            else:
                bucket.append(positions[first:last])

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank in use with its positions, in order."""
        a = (self.top & -self.top).bit_length() - 1
        b = a << 6 | (self.middle[a] & -self.middle[a]).bit_length() - 1
        rank = b << 6 | (self.low[b] & -self.low[b]).bit_length() - 1
        self.low[b] &= self.low[b] - 1
        if not self.low[b]:
            self.middle[a] &= self.middle[a] - 1
            if not self.middle[a]:
                self.top &= self.top - 1
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.unique(np.concatenate(bucket))


class Encoder:
    """Encodes texts by the ranks of ``tokens``.

    A space between other characters always starts a pre-token, so a text is
    cut there first and the ids of each chunk are remembered; only new chunks
    meet the split pattern and the queue.
    """

    def __init__(self, tokens: list[bytes]) -> None:
        import regex

        self.split = regex.compile(SPLIT_PATTERN).findall
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.width = len(tokens) + 1
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {self.ids[t[:i]] * self.width + self.ids[t[i:]]: rank for rank, t in enumerate(tokens)
                 for i in range(1, len(t)) if t[:i] in self.ids and t[i:] in self.ids}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int64)
        self.forget()

    def forget(self) -> None:
        self.known = _Numbered()
        self.flat, self.bounds = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], _NONE)

    def merge(self, pieces: list[bytes], singly: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and their bounds per piece.

        A rank's positions merge together, left to right.  Where one of several
        merges in a piece makes a pair of lower rank, order matters, and the
        piece is done again ``singly``, one merge at a time.
        """
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        ends = np.cumsum(sizes)
        n = int(ends[-1])
        token = np.append(self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)], self.width - 1)
        piece = np.repeat(np.arange(len(pieces)), sizes)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = before[ends - sizes] = n  # position n stands for none
        rank_at = self._ranks(token, token[np.minimum(after, n)])
        alive, again = np.ones(n + 1, dtype=bool), set()
        queue = RankQueue()
        waiting = np.flatnonzero(rank_at[:n] != _NONE)
        if len(waiting):
            queue.push(rank_at[waiting], waiting)
        while queue.top:
            rank, at = queue.pop()
            at = at[rank_at[at] == rank]
            if len(at) > 1:
                if singly:
                    queue.push(np.full(len(at) - 1, rank), at[1:])
                    at = at[:1]
                else:  # of overlapping pairs, every other one
                    apart = np.append(True, after[at[:-1]] != at[1:])
                    if not apart.all():
                        places = np.arange(len(at))
                        at = at[(places - np.maximum.accumulate(np.where(apart, places, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            token[at] = rank
            alive[gone] = False
            rank_at[gone] = _NONE
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            left = left[left != n]
            changed = np.concatenate([left, at])
            ranks = self._ranks(token[changed], token[after[changed]])
            rank_at[changed] = ranks
            new = ranks != _NONE
            if new.any():
                queue.push(ranks[new], changed[new])
                if not singly and len(at) > 1 and (lower := ranks < rank).any():
                    busy = piece[at]
                    busy = busy[1:][busy[1:] == busy[:-1]]
                    again.update(np.intersect1d(piece[changed[lower]], busy).tolist())
        alive = alive[:n]
        ids, counts = token[:n][alive], np.bincount(piece[alive], minlength=len(pieces))
        if again:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in again:
                parts[i] = self.merge([pieces[i]], singly=True)[0]
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids.astype(np.int32), np.append(0, np.cumsum(counts))

    def _chunks(self, text: str) -> list[str]:
        """The text in chunks; one that doesn't follow a space has a space at its end as a mark."""
        if any(run in text for run in _RUNS):
            return [piece + " " for piece in self.split(text)]
        chunks = text.split(" ")
        if chunks[0]:
            chunks[0] += " "
            return chunks
        return chunks[1:]

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and their bounds per text."""
        if len(self.known) > REMEMBERED:
            self.forget()
        split = [self._chunks(t) for t in texts]
        sizes = np.array([len(s) for s in split], dtype=np.int64)
        places = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), dtype=np.int64,
                             count=int(sizes.sum()))
        if new := self.known.take_new():
            split = [self.split(c[:-1] if c[-1:] == " " else " " + c) for c in new]
            pieces = [p.encode() for s in split for p in s]
            whole = [self.ids.get(p) for p in pieces]
            flat, bounds = self.merge([p if i is None else b"\0" for p, i in zip(pieces, whole, strict=True)])
            known = np.array([-1 if i is None else i for i in whole])
            flat[bounds[:-1][known >= 0]] = known[known >= 0]
            bounds = bounds[np.cumsum([len(s) for s in split])]
            self.flat = np.concatenate([self.flat, flat])
            self.bounds = np.concatenate([self.bounds, bounds + self.bounds[-1]])
        counts = self.bounds[places + 1] - self.bounds[places]
        ends = np.cumsum(counts)
        ids = self.flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.bounds[places] - ends + counts, counts)]
        return ids, np.append(0, ends)[np.append(0, np.cumsum(sizes))]


class _Numbered(dict):
    """Numbers chunks as they are first looked up."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk)
        return number

    def take_new(self) -> list[str]:
        new, self.new = self.new, []
        return new


def encode_texts(docs: DataFrame, tokens: list[bytes], text_col: str = "text",
                 ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as ``ids_col``; all other columns stay.

    The vocabulary is fixed, so it is broadcast; each Python worker builds one
    encoder from it and keeps it for its later tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"tokens": tokens})

    def encode(texts: pa.Array) -> Iterator[pa.Array]:
        held = shared.value
        if "encoder" not in held:
            held["encoder"] = Encoder(held["tokens"])
        texts = texts.fill_null("")
        for first, last in slices(text_buffers(texts)[1], TEXT_SLICE):
            ids, bounds = held["encoder"].encode(texts[first:last].to_pylist())
            yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))

    return map_column(docs, text_col, ids_col, T.ArrayType(T.IntegerType()), encode)


def decode_ids(docs: DataFrame, tokens: list[bytes], ids_col: str = "token_ids",
               bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for; null and empty lists give no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def decode(ids: pa.Array) -> Iterator[pa.Array]:
        token = shared.value.__getitem__
        yield pa.array((b"".join(map(token, row.values.to_numpy().tolist())) if row.is_valid else b""
                        for row in ids), pa.binary())

    return map_column(docs.withColumn(ids_col, F.coalesce(ids_col, F.array().cast("array<int>"))),
                      ids_col, bytes_col, T.BinaryType(), decode)
