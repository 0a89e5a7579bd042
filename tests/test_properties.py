"""Property checks on generated inputs."""

import numpy as np
from brute_force_models import design, fixed_steps, probabilities
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from visitml.operators.model import predict
from visitml.operators.training import fit_fixed_step

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "", None]), st.one_of(st.none(), st.integers(0, 50)), st.integers(0, 1)),
    min_size=4, max_size=60,
).filter(lambda rs: 0 < sum(r[2] for r in rs) < len(rs))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, steps=st.integers(1, 6), rate=st.sampled_from([0.1, 0.5, 1.0]),
       l1=st.sampled_from([0.0, 0.1]), l2=st.sampled_from([0.0, 0.1]))
def test_fixed_steps_equal_numpy(spark, data, steps, rate, l1, l2):
    df = spark.createDataFrame(data, "c string, x long, y int")
    model = fit_fixed_step(df, "y", ["x"], ["c"], steps=steps, rate=rate, l1=l1, l2=l2)
    dicts = [{"c": c, "x": x, "y": y} for c, x, y in data]
    X = design(dicts, ["x"], ["c"])
    beta = fixed_steps(X, np.array([r["y"] for r in dicts], float), steps, rate, l1, l2)
    got = [r["predicted_y_probability"] for r in predict(model, df).collect()]
    assert np.max(np.abs(np.array(got) - probabilities(X, beta))) < 1e-12
