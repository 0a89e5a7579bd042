import pytest
from conftest import oracle
from helpers import assert_same

from visitml.plans import words as W

ORACLE = [
    (W.word_fragment_frequency, W.FRAGMENT_FREQUENCY_SQL),
    (W.word_exact_lookup, W.EXACT_LOOKUP_SQL),
    (W.corpus_vocabulary_summary, W.CORPUS_SUMMARY_SQL),
    (W.top_words_per_corpus, W.TOP_WORDS_SQL),
    (W.words_in_one_corpus, W.SINGLE_CORPUS_WORDS_SQL),
    (W.word_totals_case_folded, W.CASE_FOLDED_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), oracle(data_dir), sql)


def small_words(spark):
    rows = [("raisin", 1), ("raising", 2), ("raising", 3), ("praising", 4), ("Raisin", 7),
            ("plum", 5), ("plum", 1), (None, 9)]
    return spark.createDataFrame(rows, "word string, word_count bigint")


def test_fragment_is_case_sensitive_and_sums_repeats(spark):
    got = {r["word"]: r["count"] for r in W.fragment_frequency(small_words(spark), "raisin").collect()}
    assert got == {"raisin": 1, "raising": 5, "praising": 4}


def test_lookup_keeps_repeats_and_empty_result_keeps_schema(spark):
    assert W.exact_lookup(small_words(spark), "plum").count() == 2
    none = W.exact_lookup(small_words(spark), "huzzah")
    assert none.count() == 0 and none.columns == ["word"]


def test_case_folding_laws(spark):
    composed, decomposed = "caf\u00e9", "cafe\u0301"
    rows = [(" The", 1, "a"), ("the ", 2, "b"), ("THE", 3, "a"), (composed, 4, "a"), (decomposed, 5, "b"),
            ("STRASSE", 1, "a"), ("straße", 1, "a"), ("  ", 9, "a"), ("\tthe\n", 1, "c")]
    df = spark.createDataFrame(rows, "word string, word_count bigint, corpus string")
    got = {r["word_key"]: (r["total"], r["corpora"]) for r in W.case_folded_totals(df).collect()}
    assert got == {"the": (7, 3), composed: (9, 2), "strasse": (1, 1), "straße": (1, 1)}


def test_top_words_tie_break_and_short_corpus(spark):
    rows = [("b", 5, "x"), ("a", 5, "x"), ("c", 1, "x"), ("z", 2, "y")]
    df = spark.createDataFrame(rows, "word string, word_count bigint, corpus string")
    got = [tuple(r) for r in W.top_words(df, k=2).orderBy("corpus", "rank").collect()]
    assert got == [("x", 1, "a", 5), ("x", 2, "b", 5), ("y", 1, "z", 2)]


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r[0]: r[1] for r in oracle(sf001).sql(W.DISTINCT_WORDS_PER_YEAR_SQL).fetchall()}
    got = {r[0]: r[1] for r in W.approx_distinct_words(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
