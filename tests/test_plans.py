"""The physical plans the jobs are meant to have."""

import contextlib
import io

from visitml.operators.model import predict
from visitml.operators.training import fit_fixed_step
from visitml.plans import quality as Q
from visitml.plans import sessions as S
from visitml.plans import traffic as T
from visitml.plans import words as W
from visitml.sources.tables import read_sessions


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_shard_range_is_pushed_to_the_scan(spark, sf001):
    text = plan(Q.shard_range_row_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(table_suffix), GreaterThanOrEqual(table_suffix,20170101)" in text


def test_rich_set_reads_one_leaf_of_hits(spark, sf001):
    text = plan(S.first_visit_rich_set_job(spark, sf001))
    assert "hits:array<struct<eCommerceAction:struct<action_type:string>>>" in text
    assert "product" not in text


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    text = plan(W.top_words_per_corpus(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
    first_limit, first_exchange = text.index("WindowGroupLimit ("), text.index("Exchange (")
    assert first_limit < first_exchange


def test_top_k_is_a_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(T.country_revenue_ranking(spark, sf001))


def test_scoring_has_no_python_and_no_shuffle(spark, sf001):
    rows = S.purchase_rows(read_sessions(spark, sf001), "20170101", "20170131")
    model = fit_fixed_step(rows, "label", ["pageviews"], ["os", "is_mobile", "country"], steps=1, rate=0.1)
    scored = predict(model, rows)
    scored.collect()  # the plan that ran
    text = plan(scored)
    assert "Python" not in text and "Exchange" not in text.replace("BroadcastExchange", "")
    assert "[codegen id" in text


def test_partial_aggregation_before_visitor_shuffle(spark, sf001):
    text = plan(T.visitor_lifetime_summary(spark, sf001))
    assert "partial_min_by" in text
