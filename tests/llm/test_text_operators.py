"""The text operators on small made-up documents, odd ones included."""

import collections
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowcraft.llm import (
    byte_bpe,
    components,
    decontamination,
    exact_dedup,
    language_id,
    language_model,
    passages,
    quality,
    sharding,
    similar_documents,
    tool_calls,
)

SCHEMA = "doc_id long, text string, lang string, component string"
VOCABULARY = [a + b + c for a in ("ka", "ro", "mi", "tes", "lun") for b in ("do", "ve", "", "sha") for c in ("n", "r", "li", "")]


def invented(seed, words):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def changed(text, places):
    words = text.split()
    for p in places:
        words[p] = "changed"
    return " ".join(words)


LONG = invented(1, 400)
TEXTS = [
    LONG, LONG, LONG.replace(" ", "\n  ", 5), changed(LONG, [50]), changed(LONG, [50, 200]), "", None, " \t", "one", "one",
    "One two", invented(2, 60) + " " + invented(3, 80), invented(3, 80), "naïve 東京 \U0001f600 'll", invented(4, 30_000),
    "same " * 300, *[invented(s, 40) for s in range(10, 30)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "aa" if i % 2 else None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def words_of(text, lower=False):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def test_exact_duplicates(docs, empty):
    got, groups = by_id(exact_dedup.exact_duplicates(docs)), collections.defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub("[\x20\x09-\x0d]+", " ", t or "")].append(i * 3)
    for ids in groups.values():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(ids), len(ids), i == min(ids))
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns


def similar_by_brute_force(size, percent):
    sets = {}
    for i, t in enumerate(TEXTS):
        w = words_of(t, lower=True)
        sets[i * 3] = {tuple(w[k:k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if b < a and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {k: new if c == old else c for k, c in component.items()}
    return {i: (len(s), component[i]) for i, s in sets.items()}


@pytest.mark.parametrize("tile", [400, 2])
def test_similar_documents_equal_all_pairs(docs, empty, monkeypatch, tile):
    monkeypatch.setattr(similar_documents, "TILE", tile)  # 2: a cluster is cut and its cuts meet
    got = by_id(similar_documents.similar_documents(docs, words=4, percent=85))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == similar_by_brute_force(4, 85)
    if tile == 400:
        assert similar_documents.similar_documents(empty).count() == 0


@pytest.mark.parametrize("percent", [80, 85, 90])
def test_similar_sets_of_neighbouring_sizes_meet(percent):
    bands, made = similar_documents._bands(percent), np.random.default_rng(percent)
    for size in range(2, 40):
        fewer = -(-size * percent // 100)
        for _ in range(50):
            shingles = made.integers(0, 1 << 63, size, dtype=np.uint64)
            one, other = (similar_documents._part_keys(np.sort(s), percent, bands) for s in (shingles, shingles[:fewer]))
            assert fewer == size or np.intersect1d(one, other).size, (fewer, size)


def test_components_of_a_path_and_a_loop(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    got = {r.id: r.component for r in components.connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 31)}, 51: 50}


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages_equal_all_windows(docs, empty, window):
    words = {i * 3: words_of(t) for i, t in enumerate(TEXTS)}
    seen = collections.Counter(tuple(w[k:k + window]) for w in words.values() for k in range(len(w) - window + 1))
    got = by_id(passages.remove_repeated_passages(docs, window))
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(window)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (got[i].kept_text, got[i].n_words, got[i].n_removed) == (kept, len(w), len(gone))
    assert passages.remove_repeated_passages(empty).count() == 0


def test_shards_are_even_and_keep_equal_keys_together(docs, empty):
    records = docs.select("doc_id", F.xxhash64("text").alias("key"), F.lit("clash").alias("shard"),
                          F.coalesce(F.length("text"), F.lit(0)).alias("size")).filter("size < 5000")
    got = sharding.balanced_shards(records, 3, "doc_id", "key", "size").collect()
    slots, sizes, shards = collections.defaultdict(list), collections.Counter(), collections.defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        shards[r.key].add(r.shard)
    assert len(got) == records.count() and set(slots) == {0, 1, 2}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.5 * min(sizes.values())
    hot = records.withColumn("key", F.lit(7).cast("long"))  # one key with all records is subdivided
    assert sharding.balanced_shards(hot, 3, "doc_id", "key", "size").select("shard").distinct().count() == 3
    assert sharding.balanced_shards(records.limit(0), 3, "doc_id", "key", "size").count() == 0


def test_a_giant_text_splits_no_other_group(spark):
    rows = [(i, (i % 2000) * 7919 % 2003, 100, "kept") for i in range(6000)] + [(6000, 1001, 150_000, "kept")]
    records = spark.createDataFrame(rows, "doc_id long, key long, bytes long, part string")
    got = sharding.balanced_shards(records, 24, "doc_id", "key", "bytes").collect()
    shards = collections.defaultdict(set)
    for r in got:
        shards[r.key].add(r.shard)
        assert r.part == "kept"
    assert len(got) == len(rows)
    assert [k for k, s in shards.items() if len(s) > 1] in ([], [1001])  # only the giant's own key outweighs half a shard


def test_benchmark_overlaps_tolerate_replaced_words(spark, docs, empty):
    item = invented(99, 30)
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, invented(98, 20))], "item_id long, text string")
    held = spark.createDataFrame([(1000, LONG + " " + changed(item, [4, 11, 19]).upper() + "! " + LONG, "", ""), (1001, item, "", ""),
                                  (1002, " ".join(item.split()[:7]) + " " + LONG, "", "")], SCHEMA)
    got = decontamination.benchmark_overlaps(docs.union(held), items).collect()
    assert {(r.doc_id, r.item_id, r.matched_words) for r in got} == {(1000, 1, 27), (1001, 1, 30)}
    assert decontamination.benchmark_overlaps(empty, items).count() == 0
    assert decontamination.benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_at_any_place(spark):
    items = spark.createDataFrame([(n, invented(90 + n, n)) for n in (8, 9, 10)], "item_id long, text string")
    held = spark.createDataFrame([(before, " ".join([invented(80, before), *(invented(90 + n, n) for n in (8, 9, 10))]), "", "")
                                  for before in range(4)], SCHEMA)
    got = decontamination.benchmark_overlaps(held, items).collect()
    assert {(r.doc_id, r.item_id, r.matched_words) for r in got} == {(d, n, n) for d in range(4) for n in (8, 9, 10)}


def test_benchmark_items_of_few_words_must_stand_in_full(spark):
    items = spark.createDataFrame([(1, "Lonely"), (2, "four words in line"), (3, "seven of them a b c d"), (4, "?!")], "item_id long, text string")
    held = spark.createDataFrame([(1, "so lonely.", "", ""), (2, "Four words, in line: seven of them a b c d", "", ""),
                                  (3, "four words in a line; seven of them a b c", "", "")], SCHEMA)
    got = decontamination.benchmark_overlaps(held, items).collect()
    assert {(r.doc_id, r.item_id, r.matched_words, r.item_words) for r in got} == {(1, 1, 1, 1), (2, 2, 4, 4), (2, 3, 7, 7)}


@pytest.mark.parametrize("words, left", [(15, 9), (20, 12), (38, 13)])
def test_items_with_just_enough_words_left_are_found(spark, words, left):
    made, rows = random.Random(words), []
    for i in range(400):
        item = [f"w{made.randrange(5000)}" for _ in range(words)]
        places = made.sample(range(words), words - left)
        rows.append((i, " ".join(item), "before it " + changed(" ".join(item), places) + " and after"))
    made_up = spark.createDataFrame(rows, "id long, item string, text string")
    got = decontamination.benchmark_overlaps(made_up.select("id", "text"), made_up.selectExpr("id item_id", "item text"), "id")
    assert got.filter("id = item_id").count() >= 0.95 * len(rows)


def test_token_ids_equal_tiktoken_and_decode(docs, empty):
    tiktoken = pytest.importorskip("tiktoken")
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pattern = byte_bpe.SPLIT_PATTERN.replace(r"[^\p{White_Space}", r"[^\s").replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    plain = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, tokens)
    for r in byte_bpe.decode_ids(encoded, tokens).collect():
        assert r.token_ids == plain.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    encoder = byte_bpe.Encoder(tokens)
    odd = ["a" * 9999, "ab" * 999, "  x\n\n y", "\x1c\x85 z", "0" * 50, "<|endoftext|>", "=" * 77 + "-" * 33]
    ids, bounds = encoder.encode(odd)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [plain.encode_ordinary(t) for t in odd]
    assert byte_bpe.encode_texts(empty, tokens).count() == 0


def test_text_probabilities_add_up(docs, empty):
    model = language_model.fit_language_model(docs)
    assert np.allclose((10.0 ** model.log10[1:].astype(float)).sum(axis=1), 1, atol=1e-5)
    got, counts = by_id(language_model.score_texts(docs, model)), collections.Counter()
    for t in TEXTS:
        counts.update([*words_of(t, lower=True), None])
    total, kinds = sum(counts.values()), len(counts)
    for i, t in enumerate(TEXTS):
        tokens = [*words_of(t, lower=True), None]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens)
        assert got[i * 3].base_score == pytest.approx(base) and got[i * 3].n_known == got[i * 3].n_tokens == len(tokens)
    untrained = language_model.score_texts(docs, language_model.fit_language_model(empty))
    assert by_id(untrained)[24].score == pytest.approx(-4 * np.log10(256))  # "one" and its end


def test_the_sixth_byte_before_counts(spark):
    rows = [(i, text, "", "") for i, text in enumerate(["a12345x", "b12345y"] * 100 + ["a12345y"])]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = by_id(language_model.score_texts(docs, language_model.fit_language_model(docs.filter("doc_id < 200"))))
    assert got[0].score > got[200].score + 1


def test_rare_contexts_count_as_plainly_computed(spark, monkeypatch):
    monkeypatch.setattr(language_model, "RARE_CONTEXT", 0.02)
    monkeypatch.setattr(language_model, "RARE_RUN", 0.004)
    depth, made = language_model.DEPTH, random.Random(5)
    texts = ["".join(made.choices("abc ", [5, 3, 1, 2], k=30)) for _ in range(60)] + ["a12345x", "b12345y"] * 3 + ["a12345y", "zzz", ""]
    docs = spark.createDataFrame([(i, text, "", "") for i, text in enumerate(texts)], SCHEMA)
    model = language_model.fit_language_model(docs.filter("doc_id < 66 AND doc_id % 7 > 0"))
    after = collections.defaultdict(collections.Counter)

    def contexts(text):
        padded = b"\xff" * depth + text.encode() + b"\xff"
        return [(padded[i - depth:i], padded[i]) for i in range(depth, len(padded))]

    for context, byte in (c for i, text in enumerate(texts[:66]) if i % 7 for c in contexts(text)):
        for d in range(depth + 1):
            after[context[depth - d:]][byte] += 1

    def chance(context, byte):
        node, d = 1, 0
        while d < depth and model.children[node, model.columns[context[-d - 1]]]:
            node, d = model.children[node, model.columns[context[-d - 1]]], d + 1
        p = 10.0 ** float(model.log10[node, byte])
        for longer in (context[depth - i:] for i in range(d + 1, depth + 1)):
            if seen := after.get(longer):
                p = (seen[byte] + len(seen) * p) / (sum(seen.values()) + len(seen))
        return p

    got = by_id(language_model.score_texts(docs, model))
    for i, text in enumerate(texts):
        assert got[i].score == pytest.approx(sum(np.log10(chance(*c)) for c in contexts(text)), abs=1e-3)
    assert sum(chance(b"a12345", byte) for byte in range(256)) == pytest.approx(1, abs=1e-4)
    assert got[61].score > got[66].score + 0.3  # "a12345y" was never seen


def test_bytes_never_seen_keep_a_probability_in_a_large_corpus():
    counts = [np.array([x]) for x in (0, 0, 97, 10 ** 9)]  # depth, context, byte, n
    log10 = np.concatenate([language_model.weigh_contexts(*counts, first)
                            for first in range(0, 256, language_model.BLOCK)], axis=1)[1:]
    assert np.isfinite(log10).all() and log10[:, 98].max() < -8
    assert np.allclose((10.0 ** log10.astype(float)).sum(axis=1), 1)


def test_the_context_tree_is_not_weighed_in_the_calling_process(spark, monkeypatch):
    monkeypatch.setattr(language_model, "RARE_CONTEXT", 1e-7)
    docs = spark.createDataFrame([(i, invented(i, 200), "", "") for i in range(20)], SCHEMA)
    language_model.fit_language_model(docs.limit(1))
    tracemalloc.start()
    model = language_model.fit_language_model(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.log10) > 2000 and peak < 2 * model.log10.nbytes


def test_contexts_of_all_lengths_are_counted_in_few_jobs(spark, docs):
    context = spark.sparkContext
    context.setJobGroup("fit", "contexts of all lengths")
    language_model.fit_language_model(docs)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("fit")) <= 15


def test_languages_are_told_apart(spark, empty):
    first, second = VOCABULARY[::2], ["zu", "wyk", "gorp", "ufti", "ebb", "quoz"]
    make = lambda words, seed: " ".join(random.Random(seed).choices(words, k=50))
    rows = [(i, make(first if i % 2 else second, i), "one" if i % 2 else "two", "") for i in range(60)]
    samples = language_id.language_samples(spark.createDataFrame(rows[:40], SCHEMA))
    asked = rows[40:] + [(100, None, None, ""), (101, "12 !?", None, ""), (102, "", None, "")]
    got = by_id(language_id.identify_languages(spark.createDataFrame(asked, SCHEMA), samples))
    assert [got[r[0]].language.lang for r in asked] == [r[2] or "und" for r in asked]
    assert language_id.language_samples(empty) == {}
    assert by_id(language_id.identify_languages(spark.createDataFrame(asked, SCHEMA), {}))[41].language.lang == "und"


def test_quality_network_learns_marks_of_bad_texts(docs):
    good = [invented(s, 60).encode() for s in range(60)]
    bad = [invented(s, 60).replace(" ", "$$$ ").encode() for s in range(60)]
    model = quality.train_quality_model(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    spark = docs.sparkSession
    rows = [(i, t.decode(), "", "") for i, t in enumerate(good[40:] + bad[40:])]
    got = by_id(quality.score_quality(spark.createDataFrame(rows, SCHEMA), model))
    assert np.mean([(got[i].quality_score >= 0.5) == (i < 20) for i in got]) >= 0.95
    assert all(0 <= r.quality_score <= 1 for r in quality.score_quality(docs, model).collect())


def test_tool_calls_are_ordered_checked_and_canonical(spark):
    # made-up calls: c uses b, b uses a; x and y use each other
    calls = spark.createDataFrame([
        (1, 1, "c", "add", '{"b": 2,  "a": 1}', ["b"]), (1, 2, "b", "add", '{"a": "one"}', ["a", "gone"]),
        (1, 3, "a", "nothing", "{}", None), (1, 4, "x", "add", "[1", ["y"]), (1, 5, "y", "add", None, ["x"]),
        (1, 3, "a", "nothing", "{}", None)],
        "conv_id long, turn long, call_id string, name string, arguments string, uses array<string>")
    results = spark.createDataFrame([(1, "c", 'say "3"'), (2, "a", "other")], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("add", [("a", "integer", True), ("b", "integer", False)])],
                                  "name string, parameters array<struct<name: string, type: string, required: boolean>>")
    got = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert {k: r.depth for k, r in got.items()} == {"a": 0, "b": 1, "c": 2, "x": None, "y": None}
    assert got["c"].record == '{"arguments":{"a":1,"b":2},"call_id":"c","name":"add","result":"say \\"3\\""}'
    assert {k: r.problems for k, r in got.items()} == {
        "a": ["unknown tool"], "b": ["a is not of type integer"], "c": [],
        "x": ["arguments are not a JSON object"], "y": ["arguments are not a JSON object"]}


def test_calls_of_earlier_turns_need_no_rounds(spark, monkeypatch):
    # made-up calls: two chains, a long and a short one, and a conversation that uses a later turn's result
    tables = []
    monkeypatch.setattr(tool_calls, "stored", lambda df, name: tables.append(name) or df)
    chains = [(conv, turn, f"t{turn}", "f", "{}", [f"t{turn - 1}"]) for conv, length in ((1, 200), (2, 3)) for turn in range(length)]
    calls = spark.createDataFrame(chains, "conv_id long, turn int, call_id string, name string, arguments string, uses array<string>")
    assert {(r.conv_id, r.call_id): r.depth for r in tool_calls._depths(calls).collect()} == {(c[0], c[2]): c[1] for c in chains}
    assert len(tables) == 1
    late = spark.createDataFrame([(3, 1, "a", "f", "{}", ["b"]), (3, 2, "b", "f", "{}", [])], calls.schema)
    found = {(r.conv_id, r.call_id): r.depth for r in tool_calls._depths(calls.union(late)).collect()}
    assert (found[3, "a"], found[3, "b"], found[1, "t199"], len(found)) == (1, 0, 199, 205)


def test_different_tool_calls_with_one_id_or_none_all_stay(spark):
    # made-up calls: two different ones are named a, two have no id, and b uses a
    calls = spark.createDataFrame([
        (1, 1, "a", "f", '{"n":1}', None), (1, 1, "a", "f", '{"n":2}', None), (1, 1, "a", "f", '{"n":2}', None),
        (1, 2, None, "f", '{"n":3}', None), (1, 2, None, "f", '{"n":4}', None), (1, 3, "b", "f", '{"n":5}', ["a"])],
        "conv_id long, turn long, call_id string, name string, arguments string, uses array<string>")
    results = spark.createDataFrame([], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("f", [("n", "integer", True)])],
                                  "name string, parameters array<struct<name: string, type: string, required: boolean>>")
    got = tool_calls.link_tool_calls(calls, results, tools).collect()
    assert sorted((r.record[14:19], r.depth, *r.problems) for r in got) == [
        ('"n":1', 0, "id shared by different calls"), ('"n":2', 0, "id shared by different calls"),
        ('"n":3', None, "no id"), ('"n":4', None, "no id"), ('"n":5', 1)]


def test_counts_do_not_depend_on_parts(docs, monkeypatch):
    def counted():
        model = language_model.fit_language_model(docs)
        return sorted(map(tuple, model.words.collect())), model.children, model.log10

    whole = counted()
    monkeypatch.setattr(language_model._Tally, "MOST", 500)
    parts = counted()
    assert parts[0] == whole[0] and all(np.array_equal(a, b) for a, b in zip(parts[1:], whole[1:]))
