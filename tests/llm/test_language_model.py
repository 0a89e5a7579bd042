"""The language model: exact counts, true probabilities, and texts that it hasn't seen."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from corpus_rows import documents, stored_documents
from pyspark.sql import functions as F
from visitml.llm import language_model
from visitml.llm.language_model import CONTEXTS, Bucket, Totals, score_documents, seat, token_groups


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def invented_texts(seed=1, number=300):
    """Sentences of a made-up grammar: what follows depends on the word before."""
    draw, rows = random.Random(seed), []
    after = {f"w{k}": [f"w{draw.randrange(80)}" for _ in range(4)] for k in range(80)}
    for _ in range(number):
        word, words = "w0", []
        for _ in range(draw.randrange(5, 60)):
            word = draw.choice(after[word])
            words.append(word)
        rows.append(" ".join(words))
    return [*enumerate([*rows, "", None, " \t", "Unseen É é words", "W1\nw1", "w2 " * 50_000])]


def test_counts_and_base_scores_are_exact(stored_documents, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 1 << 16)  # several buckets, one with a very frequent word
    rows = invented_texts()
    found = {r["doc_id"]: r for r in score_documents(stored_documents(rows), F.col("doc_id") % 5 != 1).collect()}
    counts = Counter(t for i, text in rows if i % 5 != 1 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for i, text in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
    unseen = [found[i] for i, text in rows if i % 5 == 1 and i < 300]
    assert sum(r["score"] for r in unseen) > 0.8 * sum(r["base_score"] for r in unseen)


def test_probabilities_of_all_words_add_up_to_one():
    batch = pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in invented_texts()], "text": [t for _, t in invented_texts()]})
    hashes, context = (np.concatenate(x) for x in zip(*((h, c) for _, _, h, c in token_groups(iter([batch])))))
    words, sizes, contexts, n = language_model._merged(hashes, context, np.ones(len(hashes), np.int64))
    bucket, history = Bucket(0, words, sizes, contexts.astype(np.int64), n), []
    for _ in range(3):
        sums = bucket.sums()
        history.append(Totals.of({int(k): int(sums[k]) for k in np.flatnonzero(sums)}))
        every = np.arange(len(words) + 1)
        for c in [0, int(contexts[5]), CONTEXTS - 1]:
            assert math.isclose(bucket.chances(history[-1], every, np.full(len(every), c)).sum(), 1, rel_tol=1e-9)
        bucket.sweep(history[-1])


def test_tables_follow_the_restaurant_process():
    draw = np.random.default_rng(0)
    for customers, opening, discount in [(2, 0.5, 0.3), (30, 1.0, 0.5), (400, 2.0, 0.2)]:
        tables = seat(np.full(20_000, customers), np.full(20_000, opening), discount, draw)
        expected, seated = 1.0, 1  # the mean when one customer comes at a time
        while seated < customers:
            expected += (opening) / (opening + seated - discount * expected)
            seated += 1
        assert abs(tables.mean() - expected) < 0.05 * expected
        assert tables.min() >= 1 and tables.max() <= customers


def test_odd_tables(stored_documents):
    assert score_documents(stored_documents([]), F.lit(True)).count() == 0
    untrained = score_documents(stored_documents([(1, "a b"), (2, None)]), F.lit(False)).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["score"], 9)) for r in untrained) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    twice = score_documents(stored_documents([(1, "a b"), (1, "a b")]), F.lit(True)).collect()
    assert len(twice) == 2 and twice[0] == twice[1]
