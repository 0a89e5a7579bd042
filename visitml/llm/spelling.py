"""Group spelling variants: words of a corpus one edit apart, under their common form.

Words that differ by one inserted, deleted or replaced letter are joined
through an index of variable-length grams:

1. A dictionary holds the grams that many words have. A gram is made longer only
   while it stays frequent, so no list of the index is much longer than others.
2. Every word is decomposed into the longest dictionary gram at each place.
3. One edit affects only grams that overlap its place. Two grams apart from
   each other can't both be affected, so a near word still has one of them, and
   two lists are all that must be merged for a word: the earlier gram with all
   before it, as an edit behind it moves neither, and the later one with all after it.
4. What the lists bring together is verified by its edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitml.llm.scratch import stored
from visitml.llm.text_slices import text_slices

#: Words have at least this many letters and occurrences.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A near word is the right form if it occurs this many times as often.
FORM_FACTOR = 5
LEAST_GRAM, LONGEST_GRAM = 3, 6
#: A gram is in the dictionary if it makes up at least one in so many of all grams,
#: so the dictionary has at most this many grams of each length.
DICTIONARY_GRAMS = 20_000
#: Grams are taken from so many letters at either end of a word.
END_LETTERS = 32


def count_runs(texts: pa.Array, least_letters: int = LEAST_LETTERS) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of some texts and how often each occurs."""
    runs = re.compile("[a-z\u00C0-\u00FF]{%d,}" % least_letters)
    found = [pa.array(runs.findall(text) if text else [], pa.string()) for text in pc.ascii_lower(texts).to_pylist()]
    words = pa.concat_arrays([pa.array([], pa.string()), *found]).dictionary_encode()
    return words.dictionary, np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))


def frequent_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of whole texts with A-Z in lower case: word, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, counts = count_runs(part.column("text"), least_letters)
                yield pa.RecordBatch.from_arrays([words, pa.array(counts, pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def gram_dictionary(words: DataFrame, most: int = DICTIONARY_GRAMS) -> dict[str, int]:
    """How many places of the words' ends hold each frequent gram.

    A gram stays if it has at least one in ``most`` of all places, so at most
    ``most`` grams of each length come to the driver, whatever the words.
    """
    ends = F.when(F.char_length("word") <= 2 * END_LETTERS, F.array("word")).otherwise(
        F.array(F.substring("word", 1, END_LETTERS), F.expr(f"right(word, {END_LETTERS})")))
    part = words.select(F.explode(ends).alias("part"))
    each = part.select("part", F.explode(F.sequence(F.lit(1), F.char_length("part") - LEAST_GRAM + 1)).alias("place"))
    places = max(1, each.count())
    sized = each.withColumn("size", F.explode(F.sequence(
        F.lit(LEAST_GRAM), F.least(F.lit(LONGEST_GRAM), F.char_length("part") - F.col("place") + 1))))
    grams = sized.groupBy(F.expr("substring(part, place, size)").alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    return {r["gram"]: r["n"] for r in grams.filter(F.col("n") * most >= places).collect()}


def decompose(word: str, grams: dict[str, int], longest: int = LONGEST_GRAM) -> list[tuple[int, int]]:
    """A word's grams as (start, end): at each place the longest of the dictionary,
    or the shortest allowed if it has none, without those inside an earlier one."""
    found, covered, size = [], 0, len(word)
    for start in range(size - LEAST_GRAM + 1):
        end = start + LEAST_GRAM
        while end - start < longest and end < size and word[start:end + 1] in grams:
            end += 1
        if end > covered:
            found.append((start, end))
            covered = end
    return found


def lists_to_merge(word: str, grams: dict[str, int]) -> tuple[int, int]:
    """Where a word's two lists are cut: the earlier gram's end and the later gram's start.

    Of the grams that one edit can't affect together, the rarest two are taken.
    In a short word long grams may all overlap; it is then decomposed into
    shorter ones. Six letters always have two of three.
    """
    size = len(word)
    inner = max(0, size - 2 * END_LETTERS)
    ends = word if not inner else word[:END_LETTERS] + "\0" + word[-END_LETTERS:]
    for longest in range(LONGEST_GRAM, LEAST_GRAM - 1, -1):
        found = [(a, b) for a, b in decompose(ends, grams, longest) if "\0" not in ends[a:b]]
        count = [grams.get(ends[a:b], 0) for a, b in found]
        apart = [(m + n, b, c) for (_, b), m in zip(found, count) for (c, _), n in zip(found, count)
                 if b <= c and b <= END_LETTERS and len(ends) - c <= END_LETTERS]
        if apart:
            _, end, start = min(apart)
            return end, start if not inner else start - 1 + inner
    raise ValueError(f"{word!r} is too short")


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, each once: a, n_a, b, n_b.

    ``words`` must be a stored table of distinct words of six letters or more.
    """
    grams = words.sparkSession.sparkContext.broadcast(gram_dictionary(words))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cuts = [lists_to_merge(w, grams.value) for w in batch["word"]]
            yield batch.assign(head=[c[0] for c in cuts], tail=[c[1] for c in cuts])

    size = F.char_length("word")
    indexed = words.mapInPandas(cut, "word string, n long, head int, tail int")
    # a pair is found from its shorter word, or from the first of two of one length
    lists = indexed.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(F.array(size, size + 1)).alias("size"), F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.expr("substring(word, 1, head)").alias("part")),
        F.struct(F.lit(1).alias("side"), F.expr("substring(word, tail + 1)").alias("part")))).alias("list")).select(
            "a", "n_a", F.xxhash64("size", "list.side", "list.part").alias("key"))
    reach = F.least(size - LEAST_GRAM, F.lit(END_LETTERS))
    probes = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), size.alias("size"), F.explode(F.sequence(F.lit(LEAST_GRAM), reach)).alias("kept"))
    probes = probes.select("b", "n_b", "size", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.expr("substring(b, 1, kept)").alias("part")),
        F.struct(F.lit(1).alias("side"), F.expr("right(b, kept)").alias("part")))).alias("list")).select(
            "b", "n_b", F.xxhash64("size", "list.side", "list.part").alias("key"))
    first = (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))
    met = lists.join(probes, "key").filter(first & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "n_a", "b", "n_b").distinct()


def spelling_forms(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """Every word with its form, the near word that occurs most, if often enough.

    Returns word, form, root (the last word that forms lead to), n, n_near and
    form_n. Of near words that occur equally often the first in code-point order
    counts. ``words`` must be a stored table of distinct words with their counts.
    """
    pairs = stored(near_pairs(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("n_b").alias("other_n"), F.col("b").alias("other")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("n_a").alias("other_n"), F.col("a").alias("other")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("best"))
    frequent = -F.col("best.minus") >= factor * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.minus")).alias("form_n")), "word-forms")
    return with_roots(formed, factor)


def with_roots(formed: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """Follow forms to the last one.

    Each form occurs ``factor`` times as often as its word, so a 64-bit count
    bounds the length of a chain, and with it the number of doublings.
    """
    steps = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    longest = 1
    while factor ** longest < 1 << 63:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
        longest *= 2
    return formed.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants of all words in a corpus, as ``spelling_forms`` returns them.

    Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) of six or more
    that occur five times or more. Null and empty texts have none, an empty
    table gives no rows, repeated rows count as often as they occur, and other
    columns are ignored.
    """
    return spelling_forms(stored(frequent_words(docs), "frequent-words"))
