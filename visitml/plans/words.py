"""Word-count searches and corpus summaries over ``word_counts``.

Words are exact strings: case, blanks and Unicode form matter everywhere
except in ``word_totals_case_folded``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitml.functions.text import with_word_key
from visitml.operators.ranking import top_k_per_group
from visitml.sources.tables import read_words


def fragment_frequency(words: DataFrame, fragment: str) -> DataFrame:
    """Total count of every distinct word containing ``fragment`` as a substring.

    ``contains`` is the plain substring test that ``LIKE '%fragment%'``
    simplifies to; it is case-sensitive, and NULL words never match.
    """
    return (words.where(F.col("word").contains(fragment))
                 .groupBy("word")
                 .agg(F.sum("word_count").cast("bigint").alias("count")))


def exact_lookup(words: DataFrame, word: str) -> DataFrame:
    """Every stored row whose word equals ``word``; repeats stay."""
    return words.where(F.col("word") == F.lit(word)).select("word")


def case_folded_totals(words: DataFrame) -> DataFrame:
    """Totals and corpus spread per word key (trimmed, NFC, lower-cased).

    Rows are first summed per exact (word, corpus), so the key is computed
    once per distinct pair rather than per stored row, and only non-ASCII
    words take the Python path.
    """
    per_word = words.groupBy("word", "corpus").agg(F.sum("word_count").alias("total"))
    keyed = with_word_key(per_word).where(F.length("word_key") > 0)
    return keyed.groupBy("word_key").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.countDistinct("corpus").cast("bigint").alias("corpora"))


def corpus_summary(words: DataFrame) -> DataFrame:
    return words.groupBy("corpus").agg(
        F.max("corpus_date").cast("bigint").alias("corpus_date"),
        F.countDistinct("word").cast("bigint").alias("distinct_words"),
        F.sum("word_count").cast("bigint").alias("total_words"))


def top_words(words: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent words of every corpus, ties by word."""
    totals = words.groupBy("corpus", "word").agg(F.sum("word_count").cast("bigint").alias("count"))
    ranked = top_k_per_group(totals, ["corpus"], "count", k, tiebreak=["word"])
    return ranked.select("corpus", F.col("rank").cast("int").alias("rank"), "word", "count")


def single_corpus_words(words: DataFrame) -> DataFrame:
    """Words whose rows all carry one corpus, with that corpus and their total.

    Comparing the smallest and largest corpus keeps the aggregate partial, so
    a word present in every corpus never gathers its rows in one task.
    """
    per_word = words.groupBy("word").agg(
        F.min("corpus").alias("corpus"), F.max("corpus").alias("_last"),
        F.sum("word_count").cast("bigint").alias("count"))
    return per_word.where(F.col("corpus") == F.col("_last")).select("word", "corpus", "count")


def distinctive_words(words: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each corpus apart: their count there times the
    logarithm of how rare they are across corpora. Words of all corpora are left out."""
    per_corpus = words.groupBy("corpus", "word").agg(F.sum("word_count").alias("count"))
    keyed = with_word_key(per_corpus).where(F.length("word_key") > 0)
    counts = keyed.groupBy("corpus", "word_key").agg(F.sum("count").cast("bigint").alias("count"))
    spread = counts.groupBy("word_key").agg(F.count(F.lit(1)).alias("_held"))
    corpora = words.agg(F.countDistinct("corpus").alias("_corpora"))  # one row
    scored = counts.join(spread, "word_key").crossJoin(F.broadcast(corpora)).where("_held < _corpora")
    scored = scored.select("corpus", "word_key", "count", F.round(F.col("count") * F.log(F.col("_corpora") / F.col("_held")), 6).alias("score"))
    return top_k_per_group(scored, ["corpus"], "score", k, tiebreak=["word_key"]).select("corpus", "rank", "word_key", "count", "score")


def approx_distinct_per_year(words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per corpus year; ``rsd`` 0.01 keeps
    estimates well inside 5% of the exact count."""
    return words.groupBy("corpus_date").agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))


def word_fragment_frequency(spark: SparkSession, data_dir: str, fragment: str = "raisin") -> DataFrame:
    """Total count of every distinct word containing a fragment (default "raisin"), case-sensitive."""
    return fragment_frequency(read_words(spark, data_dir), fragment)


def word_exact_lookup(spark: SparkSession, data_dir: str, word: str = "huzzah") -> DataFrame:
    """Every stored row whose word equals a word exactly (default "huzzah"); repeats stay."""
    return exact_lookup(read_words(spark, data_dir), word)


def word_totals_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and corpus spread per word ignoring case, surrounding blanks and Unicode form."""
    return case_folded_totals(read_words(spark, data_dir))


def corpus_vocabulary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus: its year, distinct exact words and total occurrences."""
    return corpus_summary(read_words(spark, data_dir))


def top_words_per_corpus(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent words of every corpus, ranked, ties by word."""
    return top_words(read_words(spark, data_dir), k)


def words_in_one_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that occur in exactly one corpus, with that corpus and their total."""
    return single_corpus_words(read_words(spark, data_dir))


def corpus_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each corpus apart from the others."""
    return distinctive_words(read_words(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per corpus year (HyperLogLog++, within a few per cent)."""
    return approx_distinct_per_year(read_words(spark, data_dir))


# DuckDB SQL stating the exact results, over views named after the tables.
FRAGMENT_FREQUENCY_SQL = """
SELECT word, CAST(SUM(word_count) AS BIGINT) AS count
FROM word_counts WHERE contains(word, 'raisin') GROUP BY word
"""

EXACT_LOOKUP_SQL = "SELECT word FROM word_counts WHERE word = 'huzzah'"

CORPUS_SUMMARY_SQL = """
SELECT corpus, CAST(MAX(corpus_date) AS BIGINT) AS corpus_date,
       CAST(COUNT(DISTINCT word) AS BIGINT) AS distinct_words,
       CAST(SUM(word_count) AS BIGINT) AS total_words
FROM word_counts GROUP BY corpus
"""

TOP_WORDS_SQL = """
SELECT corpus, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT corpus, word, count,
         row_number() OVER (PARTITION BY corpus ORDER BY count DESC, word ASC) AS rank
  FROM (SELECT corpus, word, CAST(SUM(word_count) AS BIGINT) AS count
        FROM word_counts GROUP BY corpus, word))
WHERE rank <= 10
"""

SINGLE_CORPUS_WORDS_SQL = """
SELECT word, MIN(corpus) AS corpus, CAST(SUM(word_count) AS BIGINT) AS count
FROM word_counts GROUP BY word HAVING COUNT(DISTINCT corpus) = 1
"""

CASE_FOLDED_TOTALS_SQL = """
SELECT word_key, CAST(SUM(word_count) AS BIGINT) AS total,
       CAST(COUNT(DISTINCT corpus) AS BIGINT) AS corpora
FROM (SELECT lower(nfc_normalize(trim(word))) AS word_key, word_count, corpus FROM word_counts)
WHERE length(word_key) > 0 GROUP BY word_key
"""

DISTINCT_WORDS_PER_YEAR_SQL = """
SELECT corpus_date, CAST(COUNT(DISTINCT word) AS BIGINT) AS distinct_words
FROM word_counts GROUP BY corpus_date
"""

DISTINCTIVE_WORDS_SQL = """
WITH c AS (
  SELECT corpus, lower(nfc_normalize(trim(word))) AS word_key, CAST(SUM(word_count) AS BIGINT) AS count
  FROM word_counts GROUP BY ALL HAVING length(word_key) > 0),
s AS (
  SELECT *, round(count * ln((SELECT COUNT(DISTINCT corpus) FROM word_counts) / COUNT(*) OVER (PARTITION BY word_key)), 6) AS score,
    COUNT(*) OVER (PARTITION BY word_key) AS held FROM c)
SELECT corpus, CAST(row_number() OVER (PARTITION BY corpus ORDER BY score DESC, word_key) AS INTEGER) AS rank, word_key, count, score
FROM s WHERE held < (SELECT COUNT(DISTINCT corpus) FROM word_counts) QUALIFY rank <= 10
"""
