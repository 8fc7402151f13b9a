"""A small byte-level convolutional network that rates the quality of texts.

Each byte becomes ``EMBED`` learned numbers.  Filters ``STRIDE * TAPS`` bytes
wide slide over overlapping chunks that cover the whole document; the greatest
response of each filter in a chunk counts, and its mean and maximum over the
document's chunks combine, with the document's length, into one probability.  Training and scoring are numpy
code; training uses a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcraft.llm.arrow_columns import map_column
from rowcraft.llm.wordhash import slices, text_buffers

#: Documents drawn per label for training, and the bytes of them used in all.
SAMPLE_PER_LABEL = 800
SAMPLE_BYTES = 6_000_000
EMBED, FILTERS, STRIDE, TAPS = 8, 24, 4, 3
#: Chunks of so many steps of ``STRIDE`` bytes begin every ``CHUNK_STEP`` steps.
CHUNK, CHUNK_STEP = 128, 96
EPOCHS, BATCH, RATE, DECAY = 10, 16, 0.01, 1e-4

Model = dict[str, np.ndarray]


def _responses(model: Model, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Bytes by step, filter responses by step, and the chunks' bounds and text."""
    sizes = np.diff(offsets)
    steps = np.maximum(-(-sizes // STRIDE), 1)
    begins = np.append(0, np.cumsum(steps + TAPS - 1))
    padded = np.zeros(begins[-1] * STRIDE, dtype=np.uint8)
    places = np.arange(offsets[-1] - offsets[0]) + np.repeat(begins[:-1] * STRIDE - (offsets[:-1] - offsets[0]), sizes)
    padded[places] = data[offsets[0]:offsets[-1]]
    rows = model["embed"][padded].reshape(-1, STRIDE * EMBED)
    reach = len(rows) - TAPS + 1
    out = reduce(np.add, (rows[t:t + reach] @ model["filters"][t] for t in range(TAPS))) + model["bias"]
    chunks = np.maximum(-(-(steps - (CHUNK - CHUNK_STEP)) // CHUNK_STEP), 1)
    text = np.repeat(np.arange(len(sizes)), chunks)
    place = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    first = begins[text] + place * CHUNK_STEP
    return padded, out, first, np.minimum(first + CHUNK, begins[text] + steps[text]), text


def _pool(out: np.ndarray, first: np.ndarray, end: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greatest response per chunk and filter; per text, the mean and maximum of those and its size."""
    bounds = np.stack([first, np.minimum(end, len(out) - 1)], axis=1).ravel()
    peaks = np.maximum(np.maximum.reduceat(out, bounds)[::2], 0)
    if end[-1] == len(out):
        peaks[-1] = np.maximum(out[first[-1]:].max(axis=0), 0)
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    counts = np.diff(np.append(starts, len(text)))[:, None]
    mean = np.add.reduceat(peaks, starts) / counts
    size = np.log2(np.add.reduceat(end - first, starts))[:, None] / 8
    return peaks, counts, np.concatenate([mean, np.maximum.reduceat(peaks, starts), size], axis=1).astype(np.float32)


def _probability(model: Model, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ model["weights"] + model["offset"], -30, 30)))


def _gradients(model: Model, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> Model:
    padded, out, first, end, text = _responses(model, data, offsets)
    peaks, counts, features = _pool(out, first, end, text)
    error = ((_probability(model, features) - labels) * weight / len(labels)).astype(np.float32)
    grad = {"weights": features.T @ error, "offset": error.sum(keepdims=True)}
    back = error[:, None] * model["weights"]
    best = peaks == features[text, FILTERS:-1]
    at_peak = (back[:, :FILTERS] / counts)[text] + back[text, FILTERS:-1] * best
    chunk, kernel = np.nonzero((peaks > 0) & (at_peak != 0))
    step = np.stack([f + out[f:e].argmax(axis=0) for f, e in zip(first.tolist(), end.tolist(), strict=True)])[chunk, kernel]
    pull = at_peak[chunk, kernel]
    by_kernel = np.zeros((FILTERS, len(step)), dtype=np.float32)
    by_kernel[kernel, np.arange(len(step))] = pull
    grad["bias"] = np.bincount(kernel, pull, minlength=FILTERS)
    seen = padded.reshape(-1, STRIDE)
    grad["filters"], grad["embed"] = np.zeros_like(model["filters"]), np.zeros_like(model["embed"])
    for tap in range(TAPS):
        bytes_ = seen[step + tap]
        inputs = model["embed"][bytes_].reshape(len(step), -1)
        grad["filters"][tap] = (by_kernel @ inputs).T
        pulls = (model["filters"][tap].T[kernel] * pull[:, None]).reshape(-1, EMBED)
        for i in range(EMBED):
            grad["embed"][:, i] += np.bincount(bytes_.ravel(), pulls[:, i], minlength=256)
    return grad


def train_quality_model(texts: list[bytes], labels: list[int], good_share: float = 0.5, seed: int = 7) -> Model:
    """Fit the network to texts labelled 1 (good) or 0, of which good ones make up ``good_share`` where it is used.

    With texts of one label only, or none, the model gives the same probability to all.
    """
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 1, shape)
    model = {"embed": draw(256, EMBED) * 0.5, "filters": draw(TAPS, STRIDE * EMBED, FILTERS) * 0.2,
             "bias": np.zeros(FILTERS), "weights": draw(2 * FILTERS + 1) * 0.1, "offset": np.zeros(1)}
    model = {k: v.astype(np.float32) for k, v in model.items()}
    target = np.array(labels, dtype=np.float32)
    if len(set(labels)) < 2:
        model["weights"][:] = 0
        model["offset"][:] = 2 * target[0] - 1 if len(target) else 0
        return model
    weight = np.where(target == 1, good_share / target.mean(), (1 - good_share) / (1 - target.mean())).astype(np.float32)
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    steps, total = 0, EPOCHS * -(-len(texts) // BATCH)
    for _ in range(EPOCHS):
        order = random.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            rows, steps = order[start:start + BATCH], steps + 1
            parts = [texts[i] for i in rows]
            grad = _gradients(model, np.frombuffer(b"".join(parts), dtype=np.uint8),
                              np.append(0, np.cumsum([len(p) for p in parts])), target[rows], weight[rows])
            rate = RATE * (1 - steps / total) + 1e-5
            for k, g in grad.items():  # Adam
                g = g + DECAY * model[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                move = first[k] / (1 - 0.9 ** steps) / (np.sqrt(second[k] / (1 - 0.99 ** steps)) + 1e-8)
                model[k] = (model[k] - rate * move).astype(np.float32)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality") -> tuple[list[bytes], list[int], float]:
    """About ``SAMPLE_PER_LABEL`` whole texts for each of the labels 0 and 1, drawn by a hash of the id.

    Also returns the share of 1 among all labels.  Texts that would exceed ``SAMPLE_BYTES`` together are left out.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, label_col)
    counts = dict(known.groupBy(label_col).count().collect())
    rates = F.lit(float(SAMPLE_PER_LABEL)) / F.when(F.col(label_col) == 1, counts.get(1, 1)).otherwise(counts.get(0, 1))
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30)
    drawn = known.withColumns({"draw": draw, "rate": rates}).filter("draw < rate")
    rows = (docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(drawn), id_col)
            .select("text", F.col(label_col).alias("label"), (F.col("draw") / F.col("rate")).alias("place")).toArrow().to_pylist())
    texts, targets, size = [], [], 0
    for row in sorted(rows, key=lambda r: (r["place"], r["text"])):
        text = row["text"].encode()
        if size + len(text) <= SAMPLE_BYTES:
            texts.append(text)
            targets.append(int(row["label"]))
            size += len(text)
    return texts, targets, counts.get(1, 0) / max(sum(counts.values()), 1)


def score_quality(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """Add the probability that a whole text is good; null counts as empty, which scores like a text of padding."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> Iterator[pa.Array]:
        data, offsets = text_buffers(texts)
        for first, last in slices(offsets):
            _, out, *chunks = _responses(shared.value, data, offsets[first:last + 1])
            yield pa.array(_probability(shared.value, _pool(out, *chunks)[2]).astype(np.float64))

    return map_column(docs, text_col, score_col, T.DoubleType(), score)
