"""Exact and near copies against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from corpus_rows import documents, stored_documents
from visitml.llm import near_copies
from visitml.llm.components import connected_components
from visitml.llm.exact_dedup import bucket_texts, directory, drop_copies, find_copies, write_index
from visitml.llm.near_copies import keep_one_of_each, linked_sets, near_copy_groups
from visitml.llm.shingles import shingle_sets
from pyspark.sql import functions as F


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def near_copies_of(rows):
    """Compares every pair."""
    sets = {i: shingles(t) for i, t in rows}
    head = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and head[i] != head[j]:
                low, high = sorted((head[i], head[j]))
                head = {k: low if h == high else h for k, h in head.items()}
    return {i: (len(sets[i]), head[i]) for i in sets}


def edited_texts(seed=5):
    """Made-up families of texts with some words changed, and odd rows."""
    draw, rows = random.Random(seed), []
    for family in range(12):
        words = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([3, 8, 40, 200]))]
        for copy in range(draw.choice([1, 3, 9])):
            changed = [f"x{draw.randrange(9000)}" if draw.random() < 0.02 * (copy % 4) else w for w in words]
            rows.append(" ".join(changed))
    shared = " ".join(f"common{k}" for k in range(30))
    rows += [f"{shared} {' '.join(f'own{d}-{k}' for k in range(60))}" for d in range(15)]
    rows += ["", None, " \n\t", "One", "one", "one two", "ONE  two", "Ünï cödé Ä", "ünï cödé ä", "a b c d e", "a b c d e f", "z " * 3000, "z " * 5000]
    draw.shuffle(rows)
    return list(enumerate(rows))


def test_near_copies_are_those_of_all_pairs(stored_documents):
    rows = edited_texts()
    found = near_copy_groups(stored_documents(rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == near_copies_of(rows)
    assert near_copy_groups(stored_documents([])).count() == 0


def test_one_of_each_group_stays(stored_documents):
    rows = edited_texts(6)
    docs = stored_documents(rows)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {c for _, c in near_copies_of(rows).values()}


def test_links_across_blocks():
    draw = np.random.default_rng(3)
    base = np.arange(100, dtype=np.int64)
    sets = [np.sort(np.concatenate([base[draw.random(100) > 0.1], draw.integers(1000, 10 ** 9, n)])) for n in draw.integers(0, 25, 70)]
    sets = [np.unique(s) for s in sets]
    head = list(range(70))
    for i in range(35):
        for j in range(35, 70):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared) and head[i] != head[j]:
                low, high = sorted((head[i], head[j]))
                head = [low if h == high else h for h in head]
    assert linked_sets(sets, np.arange(35), np.arange(35, 70)).tolist() == head


def family_sets(spark, copies):
    """Made-up shingle sets that are all near copies of each other."""
    return spark.createDataFrame([(d, [*range(1, 41), 1000 + d // 2]) for d in range(copies)], "doc_id long, shingles array<long>").repartition(4)


def test_each_set_of_a_large_family_is_sent_once(spark, monkeypatch):
    def count_sets(percent):
        return lambda rows: rows[["doc_id"]].rename(columns={"doc_id": "a"}).assign(b=0)

    monkeypatch.setattr(near_copies, "_join_blocks", count_sets)
    assert near_copies.link_sets(family_sets(spark, 400)).count() == 400


def test_near_copies_in_many_blocks(stored_documents, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 300)
    texts = [t for _, t in edited_texts(7)]
    for n in range(40, 100, 3):  # shortened copies that just link, or just don't
        words = [f"s{n}-{k}" for k in range(140)]
        whole = (n - 4) * 4 // 3 + 4
        texts += [" ".join(words[:k]) for k in (n, whole, whole + 1)]
    random.Random(8).shuffle(texts)
    rows = list(enumerate(texts))
    found = near_copy_groups(stored_documents(rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == near_copies_of(rows)


def test_shingle_counts_of_sliced_columns():
    texts = pa.array(["skipped text", "a b c d e f", None, "", "A b C d e", "b"])
    sizes = [n for _, _, offsets in shingle_sets(texts.slice(1)) for n in np.diff(offsets)]
    assert sizes == [2, 0, 0, 1, 1]


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 90), (7, 7), (90, 100)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(1, 41)} | {100: 90}


def test_exact_copies(stored_documents):
    rows = [*enumerate(["A b", "a B", "a b ", "", None, "É", "é", "É", "x" * 100_000, "X" * 100_000])]
    docs = stored_documents(rows)
    groups = defaultdict(list)
    for i, text in rows:
        groups[lowered(text)].append(i)
    found = {r["doc_id"]: r for r in find_copies(docs).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        same = groups[lowered(text)]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(same), len(same), i == max(same))
        assert found[i]["text_sha256"] == hashlib.sha256(lowered(text).encode()).hexdigest()
    kept = drop_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {max(g) for g in groups.values()}
    assert find_copies(stored_documents([])).count() == 0


def test_colliding_keys_are_chained(spark):
    texts = spark.createDataFrame([(0, 7, "a", 1), (0, 7, "b", 2), (0, 7, "a", 3)], "bucket long, key long, body string, doc_id long")
    entries = bucket_texts(texts).collect()
    assert sorted((e["key"], e["keep_id"], e["group_size"]) for e in entries) == [(7, 2, 1), (7, 3, 2)]


def test_overfull_buckets_split(spark):
    keys = spark.range(1000).select(F.when(F.col("id") < 900, F.col("id")).otherwise(F.xxhash64("id")).alias("key"))
    leaves = directory(keys, bits=6, bucket_entries=50).collect()
    assert {r["depth"] for r in leaves if r["prefix"] == 0} == {6}  # one prefix holds most and can't split further
    assert any(r["depth"] < 6 for r in leaves)
    assert len({r["prefix"] for r in leaves}) == len(leaves)
    assert all(r["bucket"] == r["prefix"] >> (6 - r["depth"]) << (6 - r["depth"]) for r in leaves)


def test_new_documents_are_looked_up_in_their_buckets(stored_documents):
    texts = [f"text {k % 700}" for k in range(1000)]
    index = write_index(stored_documents(list(enumerate(texts))), bucket_entries=20)
    held = index.entries.groupBy("bucket").count().collect()
    assert len(held) > 30 and max(r["count"] for r in held) <= 20
    assert any("bucket=" in f for f in index.entries.inputFiles())
    found = find_copies(stored_documents([(5000, "TEXT 3"), (5001, "text 650"), (5002, "not held")]), index).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found} == {5000: (703, 2), 5001: (650, 1)}
