"""Toxicity, quality, secrets, page text, URL filter and vector search on small made-up rows."""

import base64
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_rows import documents
from visitml.llm import main_text, nearest, quality, secrets, toxicity
from visitml.llm.url_filter import filter_captures

CLEAN = "the river runs past old houses near a quiet market where people trade fresh bread and talk about weather"


def labelled(documents, spark, copies=60):
    """Made-up texts: every third one insults."""
    texts, labels, draw = [], [], np.random.default_rng(2)
    words = ["".join(draw.choice(list("aeioulmnrst"), 7)) for _ in range(900)]
    for k in range(copies * 3):
        text = " ".join(draw.choice(words, 20))
        texts.append((k, text + " you nasty blockhead and dimwit" if k % 3 == 0 else text))
        labels.append((k, int(k % 3 == 0)))
    return documents(texts), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_toxicity(documents, spark):
    docs, labels = labelled(documents, spark)
    model = toxicity.train_toxicity(docs, labels)
    scorer = toxicity.Scorer(model)
    for text in ("what a blockhead you are", "you BLOCKHEADS", "such a blokhead", "what a bolckhead"):  # misspelled on purpose
        assert scorer.score(text) >= toxicity.TOXIC_FROM, text
    assert scorer.score('the word "blockhead" means a slow person ' + CLEAN) < scorer.score("you blockhead " + CLEAN)
    assert scorer.score(CLEAN) < 0.3 and 0 <= scorer.score(None) == scorer.score("") < 0.5
    rest = toxicity.drop_toxic(docs, labels)
    assert rest.columns == docs.columns and {r["doc_id"] % 3 for r in rest.collect()} == {1, 2} and rest.count() == 120
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 180
    odd = documents([(1, None), (1, None), (2, "word " * 50_000)])
    assert toxicity.drop_toxic(odd, labels.limit(0)).count() == 3


def test_toxicity_learns_from_texts_that_share_common_words(documents, spark):
    draw, rows = np.random.default_rng(5), []
    for k in range(180):  # made-up texts, all of the same twenty words
        words = [*draw.permutation(CLEAN.split()), *draw.permutation(CLEAN.split())]
        rows.append((k, " ".join([*words, "blockhead"] if k % 3 == 0 else words)))
    copies = [(k, rows[0][1].replace("blockhead", f"blockhead parrot and {k}")) for k in range(180, 240)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0 or k >= 180)) for k in range(240)], "doc_id long, toxic int")
    assert list(toxicity.train_toxicity(documents(rows + copies), labels).terms) == ["blockhead"]


def test_misspelled_terms_match_with_endings_seen_in_training(documents, spark):
    docs, labels = labelled(documents, spark)
    plural = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("blockhead"), F.lit("blockheads"))).otherwise(F.col("text")))
    scorer = toxicity.Scorer(toxicity.train_toxicity(plural, labels))
    assert scorer.score("you bolckheads") >= toxicity.TOXIC_FROM > scorer.score("you bolckheadland")  # misspelled on purpose
    trie = toxicity.FuzzyTrie(["kitten"], {"kitten": frozenset(["s"])})
    assert [trie.match(w) for w in ("kittnes", "kitens", "kittnesh")] == [("kitten", 1), ("kitten", 1), None]


@pytest.mark.parametrize("word,found", [("kitten", ("kitten", 0)), ("kittens", ("kitten", 0)), ("kiten", ("kitten", 1)), ("sitten", ("kitten", 1)),
                                        ("kittren", ("kitten", 1)), ("iktten", ("kitten", 1)), ("kittne", ("kitten", 1)), ("ktiten", ("kitten", 1)),
                                        ("sittin", None), ("ki", None), ("cast", None), ("", None), ("catalog", ("cat", 0))])
def test_words_near_the_lexicon(word, found):
    assert toxicity.FuzzyTrie(["kitten", "cat"]).match(word) == found


def test_quality_orders_grades(documents, spark):
    draw, rows, grades = np.random.default_rng(4), [], []
    kinds = [lambda w: w.upper() + "!!", lambda w: w + "," if draw.random() < 0.5 else w.upper() + "!!", lambda w: w]
    for k in range(240):
        rows.append((k, " ".join(kinds[k % 3](w) for w in draw.permutation(CLEAN.split()))))
        grades.append((k, k % 3))
    ratings = spark.createDataFrame(grades, "doc_id long, grade int")
    model = quality.train_quality(documents(rows), ratings.filter("doc_id < 160"))
    assert list(model.thresholds) == sorted(model.thresholds)
    held_out = quality.grade_documents(documents([r for r in rows if r[0] >= 160]), model).toPandas()
    means = held_out.groupby(held_out["doc_id"] % 3)["expected_grade"].mean()
    assert means[0] < 0.5 < means[1] < 1.5 < means[2]
    assert (held_out["selected"] == (held_out["doc_id"] % 3 > 0)).mean() > 0.9
    odd = quality.grade_documents(documents([(1, None), (2, ""), (2, "")]), quality.train_quality(documents([]), ratings)).collect()
    assert [r["tail_probability"] for r in odd] == [0.5] * 3


def test_digests_of_lock_files_are_no_secrets(documents):
    digests = [hashlib.new(name, b"made up for the test") for name in ("sha1", "sha256", "sha384", "sha512")]
    text = "\n".join(f'"integrity": "{d.name}-{base64.b64encode(d.digest()).decode()}",' for d in digests)
    (found,) = secrets.scan_secrets(documents([(1, text)])).collect()
    assert found["spans"] == ""


def test_secrets(documents):
    # made-up credentials
    key, token = "AKIA" + "Q7" * 8, "zX9qLw3Vt8Kp2Rm7Yb4NcD6f"
    text = f"é password = 'hunter2x' {key} {'0a' * 12} and {token} but 550e8400-e29b-41d4-a716-446655440000 token: abc"
    rows = {r["doc_id"]: r for r in secrets.scan_secrets(documents([(1, text), (2, None), (3, ""), (4, CLEAN)])).collect()}
    assert (rows[1]["n_assign"], rows[1]["n_access"], rows[1]["n_hex"]) == (1, 1, 1)
    spans = [s.split(":") for s in rows[1]["spans"].split(",")]
    assert [text[int(a):int(b)] for kind, a, b in spans if kind == "assign"] == ["password = 'hunter2x"]
    assert token in [text[int(a):int(b)] for kind, a, b in spans if kind == "random"]
    assert not any("550e" in text[int(a):int(b)] for _, a, b in spans)
    assert all(rows[k]["spans"] == "" for k in (2, 3, 4))
    masked = {r["doc_id"]: r for r in secrets.mask_secrets(documents([(1, text), (2, None), (4, CLEAN)])).collect()}
    assert token not in masked[1]["text"] and key not in masked[1]["text"] and masked[1]["n_chars"] == len(masked[1]["text"])
    assert masked[2]["text"] is None and masked[4]["text"] == CLEAN and masked[4]["key"] == "mine"


@pytest.mark.parametrize("before,key", [("", "zX9qLw3Vt8Kp2Rm7"), ("", "zXkqLwhVtgKpfRmdYbvN"), ("my-live-", "zX9qLw3Vt8Kp2Rm7"),
                                        ("customer_production_database_", "zX9qLw3Vt8Kp2Rm7Yb4NcD6f"), ("/services/notifications/incoming/production/", "zX9qLw3Vt8Kp2Rm7Yb4NcD6f")])
def test_short_and_joined_keys_are_hidden(documents, before, key):
    # made-up credentials
    masked = secrets.mask_secrets(documents([(1, f"see {before}{key} now")])).first()["text"]
    assert key not in masked and masked.startswith("see ") and masked.endswith(" now")


def test_names_with_separators_are_not_keys(documents):
    text = "call /services/notifications/incoming or getElementById, internationalisation, 550e8400-e29b-41d4-a716-446655440000"
    assert secrets.mask_secrets(documents([(1, text)])).first()["text"] == text


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<nav><ul><li><a>Home</a><li><a>News, and more.</a></ul></nav><div class="cookie-notice">We use cookies, as all do.</div>
<div class="content"><h2>Head &amp; line</h2><p>First  <b>part</b>,
with commas, and more.<p>Second part, also long enough; yes.</p><script>var a = "</p><p>x";</script><p>Short.</p></div>
<aside>Other things, to read.</aside><div id="comments"><p>Nice, very nice. I agree, with all of it.</p></div><form>Name: <input></form><footer>(c) us</footer></body>"""


def test_main_text():
    assert main_text.main_text(PAGE) == "Head & line\n\nFirst part, with commas, and more.\n\nSecond part, also long enough; yes.\n\nShort."


PARTS = "First part, with commas, and more.", "Second part, also long enough; yes, it is."
BODY = "".join(f"<p>{part}</p>" for part in PARTS)


@pytest.mark.parametrize("wrapper", ['<div id="page" class="has-sidebar">', '<section class="post widget">', '<form id="all">', '<div class="ad-free"><div class="share-box">'])
def test_wrappers_named_like_furniture_keep_their_text(wrapper):
    page = f'<body>{wrapper}<nav>Home</nav>{BODY}<div class="sidebar"><p>Other.</p></div></body>'
    assert main_text.main_text(page) == "\n\n".join(PARTS)


@pytest.mark.parametrize("tag", ["article", "div"])
def test_an_article_keeps_all_its_parts(tag):
    page = f"<body><div><a>Home</a></div><{tag}><h1>Headline</h1><p>Lead</p><div>{BODY * 9}</div><section>End</section></{tag}><div>(c) us</div></body>"
    assert main_text.main_text(page) == "\n\n".join(["Headline", "Lead", *PARTS * 9, "End"])


@pytest.mark.parametrize("tag", ["select-menu", "title-bar", "style-guide", "template-x", "svg-icon"])
def test_custom_elements_and_headers_of_articles_keep_the_text(tag):
    page = f"<body><{tag}></{tag}><article><header><h1>Headline</h1></header><p>{PARTS[0]}</p></article></body>"
    assert main_text.main_text(page) == f"Headline\n\n{PARTS[0]}"


def test_a_notice_longer_than_the_article_is_left_out():
    assert main_text.main_text(f'<body><div class="ad">{BODY}</div><article><h1>Head</h1><p>Short.</p></article></body>') == "Head\n\nShort."


def test_a_long_list_beside_the_marked_text_stays():
    items = [f"item {k}" for k in range(40)]
    page = f"<body><div><div>{BODY}</div><div><ul>{''.join(f'<li>{i}' for i in items)}</ul></div></div></body>"
    assert main_text.main_text(page) == "\n\n".join([*PARTS, *items])


@pytest.mark.parametrize("page,text", [(None, ""), ("", ""), ("just text", "just text"), ("<p>a<p>b", "a\n\nb"), ("<nav>x</nav>", ""), ("a < b", "a < b"), ("<p>x" * 3000, "\n\n".join(["x"] * 3000))])
def test_odd_pages(page, text):
    assert main_text.main_text(page) == text


def test_extract_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, None, None, "a"), (1, None, None, "a"), (2, "u", PAGE, "b")], "page_id long, url string, html string, text string")
    assert sorted(r["n_chars"] > 0 for r in main_text.extract_main_text(pages).collect()) == [False, False, True]


def test_captures_meet_the_list_of_their_time(spark):
    entries = spark.createDataFrame([("bad.org", "2024-01-01", "spam"), ("BAD.org", "2024-03-01", None), ("bad.org", "2024-05-01", "malware"),
                                     ("x.bad.org", "2024-02-01", "adult"), (None, "2024-01-01", "spam"), ("late.org", None, "spam")],
                                    "domain string, listed_at string, category string").withColumn("listed_at", F.to_timestamp("listed_at"))
    urls = [("http://bad.org/a", "2023-12-31", None), ("https://www.bad.org:80/", "2024-01-01", "spam"), ("http://bad.org", "2024-03-01", None),
            ("http://u@bad.org./x?y", "2024-06-01", "malware"), ("http://x.bad.org", "2024-02-02", "adult"), ("http://x.bad.org", "2024-01-05", "spam"),
            ("http://notbad.org", "2024-06-01", None), (None, "2024-06-01", None), ("/bad.org", "2024-06-01", None), ("http://bad.org", None, None), ("http://late.org", "2025-01-01", None)]
    captures = spark.createDataFrame([(k, u, t, "mine") for k, (u, t, _) in enumerate(urls)], "page_id long, url string, fetched_at string, host string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    found = {r["page_id"]: r["category"] for r in filter_captures(captures, entries).collect()}
    assert found == {k: c for k, (_, _, c) in enumerate(urls)}
    assert filter_captures(captures, entries.limit(0)).filter("NOT blocked").count() == len(urls)


def test_nearest_vectors_are_those_of_all_pairs(spark):
    draw = np.random.default_rng(8)
    points = {k: draw.normal(size=6).round(2).tolist() for k in range(400)}
    points |= {k: points[k - 300] for k in range(400, 450)}  # ties
    rows = [*points.items(), (500, None), (501, [math.nan] * 6), (502, [None] * 6), (503, [math.inf] * 6), (510, [])]
    vectors = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id long, embedding array<float>, rank int")
    found = nearest.top_k(vectors, F.col("vec_id") % 10 == 0, k=7, shard_rows=60, query_rows=20).collect()
    whole = {k: [math.floor(1024 * float(np.float32(x))) for x in v] for k, v in points.items()}
    for query in range(0, 450, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[query], whole[k])), k) for k in whole if k != query)[:7]
        assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == [(n, k, -s) for n, (s, k) in enumerate(best, 1)]
    assert len(found) == 45 * 7
    few = nearest.top_k(vectors.filter("vec_id < 4"), F.lit(True))
    assert few.count() == 12 and nearest.top_k(vectors.limit(0), F.lit(True)).count() == 0
