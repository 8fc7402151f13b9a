"""Language identification by cross-parsing entropy.

Labelled text of each language becomes a suffix automaton.  A text is parsed
greedily into the longest phrases that occur in that language's sample; a
sample of n bytes codes a phrase in log2(n) bits, and the language that codes
the text in the fewest bits wins.

Texts are lower-cased, and ASCII characters other than letters count as
spaces.  They are parsed in pieces of ``PIECE`` bytes, each starting a new
phrase, so that numpy steps through many pieces at once whatever a text's
length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcraft.llm.arrow_columns import map_column
from rowcraft.llm.wordhash import slices, text_buffers

#: Labelled bytes per language that the automata are built from, and the texts drawn for them.
SAMPLE_BYTES = 40_000
SAMPLE_TEXTS = 60
UNKNOWN = "und"
PIECE = 256
_SYMBOLS = np.arange(256, dtype=np.uint8)
_SYMBOLS[:128] = [b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 else 32 for b in range(128)]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions by state of the least automaton that reads every substring; state 0 starts."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at, last = last, state
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:  # a state for the shorter of the target's substrings
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[state] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
    return moves


def _phrase_steps(samples: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbol by byte, the steps of all automata in one array, and where each automaton starts in it.

    A step is twice the place of the next state's row, plus 1 if it begins a
    new phrase.  Symbol 0 is padding and 1 a byte that no sample has.
    """
    used = np.unique(np.frombuffer(b"".join(samples), dtype=np.uint8))
    symbol = np.ones(256, dtype=np.uint8)
    symbol[used] = np.arange(2, len(used) + 2)
    width, tables, starts, first = len(used) + 2, [], [], 0
    for sample in samples:
        moves = suffix_automaton(symbol[np.frombuffer(sample, dtype=np.uint8)].tolist())
        fresh = np.full(width, first * 2 + 1, dtype=np.int64)
        for s, state in moves[0].items():
            fresh[s] = (first + state * width) * 2 + 1
        table = np.tile(fresh, (len(moves), 1))
        for state, move in enumerate(moves):
            table[state, 0] = (first + state * width) * 2
            for s, target in move.items():
                table[state, s] = (first + target * width) * 2
        starts.append(first)
        first += table.size
        tables.append(table.ravel())
    return symbol, np.concatenate(tables).astype(np.int64 if first >= 1 << 30 else np.int32), np.array(starts)


def _count_phrases(steps: tuple[np.ndarray, np.ndarray, np.ndarray], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Phrases of each text by each automaton."""
    symbol, table, starts = steps
    sizes = np.diff(offsets)
    pieces = -(-sizes // PIECE)
    bounds = np.append(0, np.cumsum(pieces))
    grid = np.zeros((bounds[-1], PIECE), dtype=np.uint8)
    places = np.arange(offsets[-1] - offsets[0]) + np.repeat(bounds[:-1] * PIECE - (offsets[:-1] - offsets[0]), sizes)
    grid.ravel()[places] = symbol[_SYMBOLS[data[offsets[0]:offsets[-1]]]]
    state = np.repeat(starts[:, None], len(grid), axis=1).astype(table.dtype)
    phrases = np.ones(state.shape, dtype=np.int32)
    for column in np.ascontiguousarray(grid.T):
        step = table.take(state + column)
        phrases += step & 1
        state = step >> 1
    total = np.concatenate([np.zeros((len(starts), 1), np.int64), np.cumsum(phrases, axis=1)], axis=1)
    return total[:, bounds[1:]] - total[:, bounds[:-1]]


def language_samples(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                     id_col: str = "doc_id") -> dict[str, bytes]:
    """About ``SAMPLE_BYTES`` of lower-cased labelled text per language, from whole texts drawn by a hash of the id.

    The rates are broadcast: they have one row per language, far less than the
    automata that every worker holds.
    """
    labelled = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    rates = labelled.groupBy(F.col(lang_col).alias("lang")).agg((F.lit(2.0 * SAMPLE_TEXTS) / F.count("*")).alias("rate"))
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30)
    texts = (labelled.select(F.col(lang_col).alias("lang"), draw.alias("draw"), F.lower(text_col).alias("text"))
             .join(F.broadcast(rates), "lang").filter("draw < rate").select("lang", "draw", "text").toArrow().to_pylist())
    samples: dict[str, bytes] = {}
    for row in sorted(texts, key=lambda r: (r["draw"], r["text"])):
        text, sample = row["text"].encode(), samples.get(row["lang"], b"")
        if not sample or len(sample) + len(text) <= SAMPLE_BYTES:
            samples[row["lang"]] = sample + text + b" "
    return samples


def identify_languages(docs: DataFrame, samples: dict[str, bytes], text_col: str = "text",
                       target: str = "language") -> DataFrame:
    """Add ``target``: the language of each whole text as ``lang``, and as ``score`` its share of 1.

    The share is that of 2 ** -bits among all languages.  Null texts and those
    without a letter are ``und`` with score 0, as are all texts if there are no
    samples.  Ties go to the first language by name.
    """
    names = sorted(samples)
    clean = [_SYMBOLS[np.frombuffer(samples[n], dtype=np.uint8)].tobytes() for n in names]
    shared = docs.sparkSession.sparkContext.broadcast((_phrase_steps(clean) if clean else None,
                                                       np.log2([max(len(c), 2) for c in clean])))
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])

    def identify(texts: pa.Array) -> Iterator[pa.Array]:
        steps, phrase_bits = shared.value
        letters = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
        data, offsets = text_buffers(pc.utf8_lower(texts.fill_null("")))
        for first, last in slices(offsets):
            known = letters[first:last] & bool(names)
            if names:
                bits = _count_phrases(steps, data, offsets[first:last + 1]) * phrase_bits[:, None]
                best = np.argmin(bits, axis=0)
                share = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
            else:
                best, share = np.zeros(last - first, dtype=int), np.zeros(last - first)
            yield pa.StructArray.from_arrays(
                [pa.array([names[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist(), strict=True)], pa.string()),
                 pa.array(np.where(known, share, 0.0))], names=["lang", "score"])

    return map_column(docs, text_col, target, kind, identify)

