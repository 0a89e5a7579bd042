import duckdb
import pytest
from conftest import oracle
from helpers import assert_same

from visitml.plans import journeys as J
from visitml.plans import words as W

JOBS = [(J.page_navigation_flow, J.PAGE_FLOW_SQL), (J.products_viewed_together, J.PRODUCTS_TOGETHER_SQL),
        (W.corpus_distinctive_words, W.DISTINCTIVE_WORDS_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), oracle(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_credits_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {r[0]: r[1:] for r in oracle(data_dir).sql(J.ATTRIBUTION_SQL).fetchall()}
    found = {r[0]: tuple(r)[1:] for r in J.channel_attribution(spark, data_dir).collect()}
    assert found.keys() == expected.keys()
    for channel, credits in found.items():
        assert credits == pytest.approx(expected[channel], rel=1e-12)


def test_a_session_of_many_products_is_paired_in_parts(spark):
    """Invented sessions; one of them views far more products than a part holds."""
    hit = "struct<eCommerceAction: struct<action_type: string>, product: array<struct<productSKU: string>>>"
    rows = [("v", 1, [(("2",), [(f"p{k:02d}",) for k in range(40)])]), ("v", 2, [(("2",), [("p01",), ("p00",), (None,)])]),
            ("w", 1, [(("2",), [("p39",)]), (("1",), [("p00",)])]), (None, 1, [(("2",), [("p05",), ("p06",)])])]
    sessions = spark.createDataFrame(rows, f"fullVisitorId string, visitId long, hits array<{hit}>")
    split, whole = (sorted(J.products_together(sessions, 50, parts).collect()) for parts in (7, 1000))
    assert split == whole and len(split) == 40 * 39
    assert tuple(split[0]) == ("p00", 1, "p01", 2, 1.0)


def test_credits_add_up(spark, sf001):
    total = duckdb.connect().sql(f"""SELECT COUNT(*), SUM(r) FROM (
        SELECT MAX(totals.transactionRevenue) AS r FROM '{sf001}/web_sessions.parquet' WHERE fullVisitorId IS NOT NULL
        GROUP BY fullVisitorId, visitId HAVING BOOL_OR(totals.transactions > 0))""").fetchall()[0]
    rows = J.channel_attribution(spark, sf001).collect()
    for method in ("first", "last", "linear"):
        assert sum(r[f"{method}_purchases"] for r in rows) == pytest.approx(total[0])
        assert sum(r[f"{method}_revenue"] for r in rows) == pytest.approx(float(total[1]))
