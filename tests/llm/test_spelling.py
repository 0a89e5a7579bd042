"""Spelling variants against all pairs of words."""

import random
from collections import Counter

from corpus_rows import documents, stored_documents
from visitml.llm.spelling import decompose, group_spellings, lists_to_merge, near_pairs


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def words_one_edit_apart(seed=2):
    """Made-up words of few letters, so that many are near, some of them very long."""
    draw, words = random.Random(seed), set()
    for size in [6] * 60 + [7] * 60 + [8] * 40 + [12] * 20 + [63, 64, 65, 66, 300]:
        word = "".join(draw.choice("abé") for _ in range(size))
        words.add(word)
        for _ in range(3):
            k = draw.randrange(size)
            words |= {word[:k] + "b" + word[k + 1:], word[:k] + "a" + word[k:], word[:k] + word[k + 1:]}
    return sorted(w for w in words if len(w) >= 6)


def test_near_words_are_those_of_all_pairs(spark, tmp_path):
    words = words_one_edit_apart()
    path = str(tmp_path / "words")
    spark.createDataFrame([(w, k) for k, w in enumerate(words)], "word string, n long").write.parquet(path)
    found = {frozenset((r["a"], r["b"])) for r in near_pairs(spark.read.parquet(path)).collect()}
    assert found == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}


def test_merged_lists_do_not_overlap():
    grams = {"aba": 9, "abab": 7, "ababa": 5, "bab": 9, "baba": 6}
    assert decompose("abababx", grams) == [(0, 5), (2, 6), (4, 7)]
    for word in ["ababab", "abababab", "xyzabab", "ab" * 50]:
        end, start = lists_to_merge(word, grams)
        assert 3 <= end <= start <= len(word) - 3


def test_forms_lead_to_the_most_frequent_spelling(stored_documents):
    counts = {"receive": 200, "recieve": 5, "receiv": 30, "receeve": 39, "receives": 40, "Gebäude": 50, "gebude": 6, "seldom": 4, "Élysée": 5, "élysée": 25}
    text = " ".join(" ".join([w] * n) for w, n in counts.items())
    rows = group_spellings(stored_documents([(1, text), (2, None), (3, ""), (4, "1234567 short ok")])).collect()
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert "seldom" not in found and "gebäude" in found
    assert found["receiv"] == ("receive", "receive", 30, 1, 200)
    assert found["receeve"][:2] == ("receive", "receive")
    assert found["receives"][:2] == ("receive", "receive")
    assert found["receive"] == (None, "receive", 200, 3, None)
    assert found["recieve"] == ("receeve", "receive", 5, 1, 39)
    assert found["gebude"] == ("gebäude", "gebäude", 6, 1, 50)
    assert found["Élysée"] == ("élysée", "élysée", 5, 1, 25)
    assert group_spellings(stored_documents([])).count() == 0


def test_forms_are_followed_and_ties_go_to_the_first_word(stored_documents):
    counts = Counter({"abcdef": 5, "abcdeg": 25, "abcdhg": 125, "abcdxf": 25})
    rows = group_spellings(stored_documents([(k, f"{w} " * n) for k, (w, n) in enumerate(counts.items())])).collect()
    found = {r["word"]: (r["form"], r["root"]) for r in rows}
    assert found == {"abcdef": ("abcdeg", "abcdhg"), "abcdeg": ("abcdhg", "abcdhg"), "abcdhg": (None, "abcdhg"), "abcdxf": (None, "abcdxf")}
