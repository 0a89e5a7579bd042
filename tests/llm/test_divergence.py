"""The audit of sources against a plain computation over all terms."""

import random
import re
from collections import Counter, defaultdict

import pytest
from visitml.llm.divergence import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def audited(rows, top):
    documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang in sources:
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}

        every = shares(sum((counts[lang, s] for s in sources[lang]), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources[lang]}

        def gap(p, q):
            return (p - q) * (p - q) // q

        for s in sources[lang]:
            pairs = [(-sum(gap(own[s][t], own[o][t]) for t in kept), o.encode(), o) for o in sources[lang] - {s}]
            terms = [(-gap(own[s][t], every[t]), t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > every[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, k + 1) for k, (value, _, item) in enumerate(values)}
    return out


def made_up_rows(seed=4):
    """Invented texts in three languages, one of them copied over and over, and odd rows."""
    draw, rows = random.Random(seed), []
    for _ in range(150):
        lang, source = draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", "ä", None])
        words = [draw.choice(["The", "the", "Üben", "x1y", "öl", *(f"w{chr(97 + k)}" for k in range(26))]) for _ in range(draw.randrange(30))]
        rows.append((" ".join(words), lang, source))
    rows += [("copied Copied text, the text", "en", s) for s in "aaaaaaaabbbz"] * 9
    return rows + [(None, "en", "a"), ("", "xx", "only"), ("rare words", "yy", "p"), (None, "yy", "q"), ("long " * 60_000, "de", "a")]


@pytest.fixture
def table(spark, tmp_path):
    def build(rows):
        path = str(tmp_path / f"rows{len(rows)}")
        spark.createDataFrame([(k, *row, "mine", 1) for k, row in enumerate(rows)], SCHEMA).repartition(4).write.parquet(path)
        return spark.read.parquet(path)
    return build


def test_audit_is_that_of_all_terms(table):
    rows = made_up_rows()
    found = audit_sources(table(rows), top_terms=5)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in found.collect()} == audited(rows, 5)


def test_audit_of_no_documents(table):
    assert audit_sources(table([])).count() == 0
