import numpy as np
import pytest
from conftest import oracle
from brute_force_models import auc, design, fixed_steps, newton_fit, probabilities

from visitml.functions.columns import grade_value
from visitml.operators.metrics import evaluation_values
from visitml.operators.model import load_model, predict, store_model
from visitml.operators.training import fit_converged, fit_fixed_step
from visitml.plans import purchase as PU
from visitml.plans import return_buyer as RB
from visitml.plans import sessions as S


def test_fixed_steps_match_hand_values(spark):
    df = spark.createDataFrame([(-1.0, 0), (-1.0, 1), (1.0, 1), (1.0, 1)], "x double, label int")
    expected = {1: (0.0225, 0.025), 2: (0.044381362, 0.049375112), 5: (0.106490274, 0.118914267)}
    for steps, (w, b) in expected.items():
        m = fit_fixed_step(df, "label", ["x"], [], steps=steps, rate=0.1, l1=0.1, l2=0.1)
        assert m.numeric[0].weight == pytest.approx(w, abs=1e-9)
        assert m.intercept == pytest.approx(b, abs=1e-9)


def test_metrics_and_grades(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.6), (0, 0.6), (1, 0.5), (0, 0.1)]
    df = spark.createDataFrame(rows, "label int, p double")
    df = df.selectExpr("label", "p", "CAST(p > 0.5 AS INT) AS pred")
    v = evaluation_values(df, "label", "p", "pred")
    expected = {"precision": 0.5, "recall": 0.666667, "accuracy": 0.5, "f1_score": 0.571429,
                "log_loss": 0.656737, "roc_auc": 0.611111}
    for k, e in expected.items():
        assert v[k] == pytest.approx(e, abs=1e-6), k
    assert [grade_value(a) for a in (0.91, 0.9, 0.8, 0.7, 0.6, None)] == [
        "good", "fair", "decent", "not great", "poor", "poor"]
    from visitml.operators.metrics import graded

    assert [graded(spark, a).first()["model_quality"] for a in (0.91, 0.9, 0.8, 0.7, 0.6, None)] == [
        "good", "fair", "decent", "not great", "poor", "poor"]


def test_single_class_auc_is_null(spark):
    df = spark.createDataFrame([(1, 0.3, 0), (1, 0.7, 1)], "label int, p double, pred int")
    v = evaluation_values(df, "label", "p", "pred")
    assert v["roc_auc"] is None and v["precision"] == 1.0


@pytest.mark.parametrize("rows,message", [
    ([], "no training rows"), ([(1.0, 1), (2.0, 1)], "single class"), ([(1.0, 2), (2.0, 0)], "neither 0 nor 1")])
def test_training_refuses_bad_rows(spark, rows, message):
    df = spark.createDataFrame(rows, "x double, y int")
    with pytest.raises(ValueError, match=message):
        fit_fixed_step(df, "y", ["x"], [], steps=1, rate=0.1)
    with pytest.raises(ValueError, match=message):
        fit_converged(df, "y", ["x"], [])


def mixed_rows(spark):
    rng = np.random.default_rng(3)
    cats = ["a", "b", "", None]
    rows = []
    for _ in range(400):
        c = cats[rng.integers(4)]
        m = [True, False, None][rng.integers(3)]
        x = None if rng.random() < 0.1 else int(rng.integers(0, 20))
        logit = 0.2 * (x or 0) - 2 + (1.0 if c == "a" else 0.0)
        rows.append((c, m, x, int(rng.random() < 1 / (1 + np.exp(-logit)))))
    return rows, spark.createDataFrame(rows, "c string, m boolean, x long, y int")


def test_trainers_match_numpy(spark):
    rows, df = mixed_rows(spark)
    dicts = [dict(zip(["c", "m", "x", "y"], r)) for r in rows]
    X = design(dicts, ["x"], ["c", "m"])
    y = np.array([r["y"] for r in dicts], float)
    fixed = fit_fixed_step(df, "y", ["x"], ["c", "m"], steps=5, rate=0.1, l1=0.1, l2=0.1)
    p_fixed = probabilities(X, fixed_steps(X, y, 5, 0.1, 0.1, 0.1))
    got = [r["predicted_y_probability"] for r in predict(fixed, df).collect()]
    assert np.max(np.abs(np.array(got) - p_fixed)) < 1e-12
    conv = fit_converged(df, "y", ["x"], ["c", "m"])
    got = [r["predicted_y_probability"] for r in predict(conv, df).collect()]
    assert np.max(np.abs(np.array(got) - probabilities(X, newton_fit(X, y)))) < 1e-6


def test_many_values_are_fitted_like_few(spark, monkeypatch):
    """With few guide weights the other ones are found by Hessian products."""
    from visitml.operators import training

    draw = np.random.default_rng(8)
    rows = [(f"v{draw.zipf(1.3) % 500}", float(draw.normal()), int(draw.random() < 0.3)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "c string, x double, y int").repartition(3, "c")
    dicts = [dict(zip("cxy", r)) for r in rows]
    X, y = design(dicts, ["x"], ["c"]), np.array([r[2] for r in rows], float)
    expected = {(r[0], r[1]): p for r, p in zip(rows, probabilities(X, newton_fit(X, y, l2=0.01)))}
    monkeypatch.setattr(training, "GUIDE_WEIGHTS", 20)
    for r in predict(fit_converged(df, "y", ["x"], ["c"], l2=0.01), df).collect():
        assert r["predicted_y_probability"] == pytest.approx(expected[r["c"], r["x"]], abs=1e-6)


def test_stored_model_reloads_and_scores_the_same(spark):
    _, df = mixed_rows(spark)
    model = fit_fixed_step(df, "y", ["x"], ["c", "m"], steps=3, rate=0.5)
    store_model(spark, model, "model_roundtrip", "m")
    store_model(spark, model, "model_roundtrip", "m")
    again = load_model(spark, "model_roundtrip", "m")
    a = [r["predicted_y_probability"] for r in predict(model, df).collect()]
    b = [r["predicted_y_probability"] for r in predict(again, df).collect()]
    assert a == b


def test_prediction_binds_features_by_name_and_passes_columns(spark):
    _, df = mixed_rows(spark)
    model = fit_fixed_step(df, "y", ["x"], ["c", "m"], steps=3, rate=0.5)
    shuffled = df.select("m", "x", "c").withColumnRenamed("m", "m").withColumn("extra", df.x * 0)
    out = predict(model, shuffled)
    assert out.columns == ["m", "x", "c", "extra", "predicted_y", "predicted_y_probability"]
    with pytest.raises(ValueError, match="lacks"):
        predict(model, df.drop("c"))


def _numpy_grades(data_dir):
    con = oracle(data_dir)

    def rows(sql):
        rel = con.sql(sql)
        return [dict(zip(rel.columns, r)) for r in rel.fetchall()]

    tests = "'20170501' AND '20170630'"
    basic_tr = rows(S.FIRST_VISIT_BASIC_SQL)
    basic_te = rows(S.FIRST_VISIT_BASIC_SQL.replace("'20160801' AND '20170430'", tests))
    rich_sql = S.FIRST_VISIT_RICH_SQL.replace("'-' ||", "")
    rich_tr, rich_te = rows(rich_sql), rows(rich_sql.replace("'20160801' AND '20170430'", tests))
    L = S.LABEL
    out = {}
    X = design(basic_tr, S.BASIC_FEATURES, [])
    Xt = design(basic_te, S.BASIC_FEATURES, [], basic_tr)
    out["basic"] = auc(np.array([r[L] for r in basic_te]), probabilities(Xt, newton_fit(X, np.array([r[L] for r in basic_tr], float))))
    X = design(rich_tr, S.RICH_NUMERIC, S.RICH_CATEGORIES)
    Xt = design(rich_te, S.RICH_NUMERIC, S.RICH_CATEGORIES, rich_tr)
    y, yt = np.array([r[L] for r in rich_tr], float), np.array([r[L] for r in rich_te])
    out["rich"] = auc(yt, probabilities(Xt, newton_fit(X, y, l2=RB.RICH_PENALTY)))
    out["fixed"] = auc(yt, probabilities(Xt, fixed_steps(X, y, 20, 1.0)))
    return out


def test_return_buyer_grades_match_numpy(spark, sf001):
    expected = _numpy_grades(sf001)
    basic = RB.return_basic_model_grade(spark, sf001).first()
    rich = RB.return_rich_model_grade(spark, sf001).first()
    fixed = RB.return_rich_fixed_step_grade(spark, sf001).first()
    assert basic["roc_auc"] == pytest.approx(expected["basic"], abs=1e-6)
    assert rich["roc_auc"] == pytest.approx(expected["rich"], abs=1e-6)
    assert fixed["roc_auc"] == pytest.approx(expected["fixed"], abs=1e-6)
    assert basic["model_quality"] == grade_value(basic["roc_auc"])


def test_scoring_puts_buyers_first(spark, sf001):
    rows = RB.return_buyer_scoring(spark, sf001).collect()
    classes = [r["predicted_will_buy_on_return_visit"] for r in rows]
    assert classes == sorted(classes, reverse=True)
    assert all(r["predicted_will_buy_on_return_visit"] == int(r["predicted_will_buy_on_return_visit_probability"] > 0.5)
               for r in rows)


def test_session_purchase_model_matches_numpy(spark, sf001):
    con = oracle(sf001)
    rel = con.sql(S.PURCHASE_TRAINING_SET_SQL)
    rows = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    X = design(rows, PU.NUMERIC, PU.CATEGORIES)
    beta = fixed_steps(X, np.array([r["label"] for r in rows], float), 5, 0.1, 0.1, 0.1)
    table = {(r["feature"], r["value"]): r["weight"] for r in PU.session_purchase_model_train(spark, sf001).collect()}
    assert table[("(intercept)", None)] == pytest.approx(beta[0], abs=1e-12)
    assert table[("pageviews", None)] == pytest.approx(beta[1], abs=1e-12)
    metrics = PU.session_purchase_evaluate(spark, sf001).first()
    assert 0.0 <= metrics["roc_auc"] <= 1.0 and metrics["log_loss"] > 0


def test_score_deciles_cover_every_row_in_order(spark, sf001):
    got = sorted(tuple(r) for r in PU.purchase_score_deciles(spark, sf001).collect())
    scored = PU.session_purchase_scoring(spark, sf001)
    assert sum(r[1] for r in got) == scored.count()
    means = [r[2] for r in got]
    assert means == sorted(means)
    assert all(1 <= r[0] <= 10 and 0.0 <= r[3] <= 1.0 for r in got)


def test_unreadable_archives_are_reported(spark, tmp_path):
    from visitml.plans.names import unreadable_archives

    folder = tmp_path / "data"
    folder.mkdir()
    rows = spark.createDataFrame([("/a/ok.zip", b"PK\x05\x06" + b"\x00" * 18), ("/a/bad.zip", b"nope")],
                                 "path string, content binary")
    rows.write.parquet(str(folder / "name_archives.parquet"))
    got = [r["archive"] for r in unreadable_archives(spark, str(folder)).collect()]
    assert got == ["/a/bad.zip"]


def test_return_buyer_deciles_cover_the_evaluation_rows(spark, sf001):
    got = RB.return_buyer_score_deciles(spark, sf001).collect()
    rows = RB._rich_test_rows(spark, sf001, RB.Periods()).count()
    assert sum(r["visits"] for r in got) == rows
    assert [r["mean_probability"] for r in sorted(got)] == sorted(r["mean_probability"] for r in got)


def test_labs_agree_with_their_steps(spark, sf001):
    lab = {(r["section"], r["name"]): r["value"] for r in PU.session_purchase_lab(spark, sf001).collect()}
    metrics = PU.session_purchase_evaluate(spark, sf001).first().asDict()
    for k, v in metrics.items():
        assert lab[("evaluation", k)] == (pytest.approx(v) if v is not None else None)
    countries = {r["country"]: r["total_predicted_purchases"] for r in PU.predicted_purchases_by_country(spark, sf001).collect()}
    assert {n: v for (sec, n), v in lab.items() if sec == "country"} == countries
    report = {r["model"]: r for r in RB.return_buyer_lab(spark, sf001).collect()}
    assert report[RB.BASIC_MODEL]["roc_auc"] == pytest.approx(RB.return_basic_model_grade(spark, sf001).first()["roc_auc"])
    assert report[RB.RICH_MODEL]["scored_visits"] == RB.return_buyer_scoring(spark, sf001).count()


def _purchase_reference(sf001):
    """NumPy fit of the session-purchase model and its July scores."""
    con = oracle(sf001)

    def rows(sql):
        rel = con.sql(sql)
        return [dict(zip(rel.columns, r)) for r in rel.fetchall()]

    train = rows(S.PURCHASE_TRAINING_SET_SQL)
    july = rows(S.PURCHASE_TRAINING_SET_SQL.replace("'20170101' AND '20170131' LIMIT 50000", "'20170701' AND '20170801'"))
    X = design(train, PU.NUMERIC, PU.CATEGORIES)
    beta = fixed_steps(X, np.array([r["label"] for r in train], float), 5, 0.1, 0.1, 0.1)
    p = probabilities(design(july, PU.NUMERIC, PU.CATEGORIES, train), beta)
    return train, july, beta, p


def test_purchase_weights_encoding_scores_and_metrics(spark, sf001):
    train, july, beta, p = _purchase_reference(sf001)
    names = [("pageviews", None)]
    for c in PU.CATEGORIES:
        def text(v):
            return None if v is None else (str(v).lower() if isinstance(v, bool) else v)
        values = sorted({text(r[c]) for r in train}, key=lambda v: (v is not None, v or ""))
        names += [(c, v) for v in values]
    table = {(r["feature"], r["value"]): r["weight"] for r in PU.session_purchase_model_train(spark, sf001).collect()}
    assert table.pop(("(intercept)", None)) == pytest.approx(beta[0], abs=1e-12)
    assert set(table) == set(names)
    for i, key in enumerate(names):
        assert table[key] == pytest.approx(beta[1 + i], abs=1e-12), key
    encoding = {(r["feature"], r["value"]): r["rows"] for r in PU.session_purchase_feature_encoding(spark, sf001).collect()}
    assert encoding[("pageviews", None)] == len(train)
    assert encoding[("country", "")] == sum(1 for r in train if r["country"] == "")
    scored = sorted(r["predicted_label_probability"] for r in PU.session_purchase_scoring(spark, sf001).collect())
    assert np.max(np.abs(np.array(scored) - np.sort(p))) < 1e-12
    y = np.array([r["label"] for r in july])
    m = PU.session_purchase_evaluate(spark, sf001).first()
    pred = (p > 0.5).astype(int)
    tp, fp = int(((pred == 1) & (y == 1)).sum()), int(((pred == 1) & (y == 0)).sum())
    clipped = np.clip(p, 1e-15, 1 - 1e-15)
    assert m["accuracy"] == pytest.approx(float((pred == y).mean()))
    assert m["precision"] == (None if tp + fp == 0 else pytest.approx(tp / (tp + fp)))
    assert m["log_loss"] == pytest.approx(float(-(y * np.log(clipped) + (1 - y) * np.log(1 - clipped)).mean()))
    assert m["roc_auc"] == pytest.approx(auc(y, p), abs=1e-9)


def test_return_buyer_scores_match_newton(spark, sf001):
    con = oracle(sf001)

    def rows(sql):
        rel = con.sql(sql)
        return [dict(zip(rel.columns, r)) for r in rel.fetchall()]

    train = rows(S.FIRST_VISIT_RICH_SQL.replace("'-' ||", ""))
    score = rows(S.FIRST_VISIT_RICH_SQL.replace("'20160801' AND '20170430'", "'20170701' AND '20170801'"))
    X = design(train, S.RICH_NUMERIC, S.RICH_CATEGORIES)
    beta = newton_fit(X, np.array([r[S.LABEL] for r in train], float), l2=RB.RICH_PENALTY)
    p = probabilities(design(score, S.RICH_NUMERIC, S.RICH_CATEGORIES, train), beta)
    expected = {tuple(r[c] for c in S.RICH_COLUMNS): q for r, q in zip(score, p)}
    got = RB.return_buyer_scoring(spark, sf001).collect()
    assert len(got) == len(expected)
    for r in got:
        key = tuple(r[c] for c in S.RICH_COLUMNS)
        assert r["predicted_will_buy_on_return_visit_probability"] == pytest.approx(expected[key], abs=1e-6)


def test_purchase_rankings_of_a_model_that_predicts_buyers(spark):
    from visitml.plans.purchase import purchases_by

    scored = spark.createDataFrame([("b", 1), ("b", 1), ("a", 1), ("a", 0), ("c", 1), ("c", 1), ("d", 0)], "country string, predicted_label long")
    assert [tuple(r) for r in purchases_by(scored, "country", 3).collect()] == [("b", 2), ("c", 2), ("a", 1)]


def test_training_again_stores_a_new_model(spark, sf001):
    from visitml.plans import purchase
    from visitml.sources.catalog import open_table

    purchase.session_purchase_model_train(spark, sf001)
    first = open_table(spark, purchase.DATASET, purchase.MODEL).inputFiles()
    purchase.session_purchase_evaluate(spark, sf001)
    assert open_table(spark, purchase.DATASET, purchase.MODEL).inputFiles() == first
    purchase.session_purchase_model_train(spark, sf001)
    assert open_table(spark, purchase.DATASET, purchase.MODEL).inputFiles() != first
