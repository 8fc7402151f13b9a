"""Groups of documents whose word shingles have a high Jaccard similarity.

Equal shingle sets count once.  The others are cut into parts by a hash of the
shingle, into more parts than two similar sets of a size band can have
differences; so similar sets have equal parts, whose hashes are the keys by
which documents meet.  Documents that meet, directly or through others, form a
cluster.

Clusters are compared exactly, in tiles of up to ``TILE`` documents of similar
size.  In a tile, hashed bitmaps bound the overlap of two sets from above, and
only pairs that may still be similar have their sorted shingles intersected.
Documents that are already linked are not compared again.

Very small parts would make unrelated documents meet, and long texts have more
parts than needed; those are left out, and small sets are cut several times
instead.  Two similar sets miss each other with a probability below 1e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcraft.llm.components import connected_components
from rowcraft.llm.shared_tables import stored
from rowcraft.llm.wordhash import Hasher, Words, mix, word_slices
from rowcraft.session import ship_python_code

TILE = 400
KEPT_PARTS = 40
#: Times that a set is cut into parts, by its size.
_CUTS = ((7, 16), (24, 8), (44, 4), (200, 3))
_BITMAP_BITS = 4096


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; of all its words if they are fewer."""
    grams, bounds = words.grams(size)
    for text, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if start < end:
            yield np.unique(grams[start:end])
        else:
            first, last = words.bounds[text:text + 2]
            yield words.hasher.runs(words.hashes, np.array([first]), np.array([last])) if first < last else grams[:0]


def _bands(percent: int) -> np.ndarray:
    """Upper sizes of bands so wide that similar sets are in the same or neighbouring ones."""
    bounds = [1]
    while percent < 100 and bounds[-1] < 1 << 40:  # a set is similar to none of more than 100 / percent times its size
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 100 // percent))
    return np.array(bounds, dtype=np.float64)


def _part_keys(shingles: np.ndarray, percent: int, bands: np.ndarray) -> np.ndarray:
    """Hashes of the parts by which a set meets similar ones."""
    size = len(shingles)
    if size * 100 < percent * (size + 1):  # only an equal set is similar
        return shingles[:0]
    band, keys = int(np.searchsorted(bands, size)), []
    cuts = next((n for most, n in _CUTS if size < most), 1)
    for top in (band, band + 1):
        parts = int((100 - percent) / (100 + percent) * 2 * bands[top]) + 1
        for cut in range(cuts):
            hashes = mix(shingles + np.uint64(top * 16 + cut))
            part = hashes % np.uint64(parts)
            hashes, part = hashes[part < KEPT_PARTS], part[part < KEPT_PARTS]
            order = np.argsort(part, kind="stable")
            part = part[order]
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else part.astype(np.int64)
            enough = np.diff(np.append(starts, len(part))) >= (2 if size < 40 else 3)
            if len(starts):
                keys.append(mix(np.add.reduceat(mix(hashes[order]), starts) + part[starts])[enough])
    return np.concatenate(keys) if keys else shingles[:0]


def _links(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs that link all similar sets, without pairs of one side if there are two."""
    sizes = np.array([len(s) for s in sets])
    bitmaps = np.zeros((len(sets), _BITMAP_BITS), dtype=bool)
    for row, shingles in enumerate(sets):
        bitmaps[row, shingles % np.uint64(_BITMAP_BITS)] = True
    bitmaps = np.packbits(bitmaps, axis=1).view(np.uint64)
    group, links, crossing = np.arange(len(sets)), [], sides.min() != sides.max()
    for one in range(len(sets) - 1):
        others = np.arange(one + 1, len(sets))
        others = others[(group[others] != group[one]) & ((sides[others] != sides[one]) | (not crossing))]
        only_one = np.bitwise_count(bitmaps[one] & ~bitmaps[others]).sum(axis=1, dtype=np.int64)
        only_other = np.bitwise_count(~bitmaps[one] & bitmaps[others]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[one] - only_one, sizes[others] - only_other)
        for other in others[most * 100 >= percent * (sizes[one] + sizes[others] - most)].tolist():
            if group[other] != group[one]:
                shared = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
                if shared * 100 >= percent * (sizes[one] + sizes[other] - shared):
                    links.append((one, other))
                    group[group == group[other]] = group[one]
    return links


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the least id that it is linked with.

    Words are lower-cased in A-Z; a text of fewer than ``words`` words has one
    shingle.  Documents link if their sets' intersection is at least
    ``percent`` per cent of the union.  Null and empty texts have no shingles
    and no links, nor have rows without an id.  Ids are unique whole numbers.
    """
    ship_python_code()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bands = _bands(percent)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for first, last, part in word_slices(batch.column(1), hasher, lower=True):
                sets = list(shingle_sets(part, words))
                found = [_part_keys(s, percent, bands) for s in sets]
                digests = mix(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(k) for k in found])), pa.int32()),
                                              pa.array(np.concatenate(found).view(np.int64)))],
                    names=["id", "n_shingles", "digest", "keys"])

    base = stored(texts.mapInArrow(keys, "id long, n_shingles long, digest long, keys array<long>"), "similar_documents")
    single = stored(base.filter("n_shingles > 0 AND id IS NOT NULL").groupBy("n_shingles", "digest")
                    .agg(F.min("id").alias("id")), "similar_documents")
    meeting = base.select("id", "keys").join(single.select("id"), "id").select("id", F.explode("keys").alias("part"))
    leaders = (meeting.groupBy("part").agg(F.min("id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
               .select(F.xxhash64("part").alias("key"), "leader"))
    met = (meeting.select("id", F.xxhash64("part").alias("key")).join(leaders, "key").filter("id > leader")
           .select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct())
    clusters = connected_components(met)
    clusters = stored(clusters.union(clusters.select("component", "component").distinct())
                      .join(single, "id").select("id", "component", "n_shingles"), "similar_documents")

    # Small clusters share tiles; a large one is cut by size, and its cuts meet in pairs.
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    small = sizes.filter(F.col("n") <= TILE).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    packed = (clusters.join(sizes.filter(F.col("n") <= TILE).select("component"), "component")
              .select("id", "component", F.pmod(F.xxhash64("component"), F.lit(small // TILE + 1)).alias("i"),
                      F.lit(-1).cast("long").alias("j"), F.lit(0).alias("side")))
    large = sizes.filter(F.col("n") > TILE)
    shares = clusters.join(F.broadcast(large), "component")  # clusters over TILE documents are few for their rows
    bands_of = shares.groupBy("component", "n_shingles").agg(F.count("*").alias("rows"))
    before = bands_of.select("component", "n_shingles", "rows", F.expr(
        "sum(rows) OVER (PARTITION BY component ORDER BY n_shingles) - rows").alias("first"))
    cut = (shares.join(before, ["component", "n_shingles"])
           .withColumn("block", ((F.col("first") + F.pmod(F.xxhash64("id"), F.col("rows"))) / (TILE // 2)).cast("long")))
    ranges = stored(cut.groupBy("component", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high")),
                    "similar_documents")
    pairs = (ranges.alias("x").join(ranges.alias("y"), "component")
             .filter(F.expr(f"x.block <= y.block AND x.high * 100 >= y.low * {percent}"))
             .select("component", F.col("x.block").alias("i"), F.col("y.block").alias("j")))
    sides = pairs.select("component", "i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    tiled = cut.select("id", "component", "block").join(sides, ["component", "block"]).select(
        "id", "component", "i", "j", (F.col("block") == F.col("j")).cast("int").alias("side"))
    tiles = packed.union(tiled).withColumn("tile", F.when(F.col("j") >= 0, F.col("component")).otherwise(-1))

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        ids, cluster, side = (tile.column(n).to_numpy() for n in ("id", "component", "side"))
        hasher, sets, found = Hasher(), [], []
        for chunk in tile.column("text").chunks:
            for _, _, part in word_slices(chunk, hasher, lower=True):
                sets.extend(shingle_sets(part, words))
        order = np.argsort(cluster, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            found += [(ids[rows[a]], ids[rows[b]]) for a, b in _links([sets[r] for r in rows], side[rows], percent)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    links = (texts.join(tiles, "id").select("id", "text", "component", "side", "tile", "i", "j")
             .groupBy("tile", "i", "j").applyInArrow(compare, "a long, b long"))
    linked = connected_components(links)
    named = single.join(linked, "id", "left").select(
        F.xxhash64("n_shingles", "digest").alias("key"), F.coalesce("component", "id").alias("component_id"))
    return (base.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.xxhash64("n_shingles", "digest"))
                        .otherwise(F.xxhash64("id")).alias("key")).join(named, "key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id"))
                    .otherwise(F.col("id")).alias("component_id")))


def drop_similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                           percent: int = 80) -> DataFrame:
    """The documents with the least id of their component; all columns stay."""
    gone = similar_documents(docs, id_col, text_col, words, percent).filter(F.col("component_id") != F.col(id_col))
    return docs.join(gone.select(id_col), id_col, "left_anti")
