"""Histogram quantiles equal NumPy's linear interpolation, per group and overall."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelroute.operators.quantiles import quantile_table

PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
NAMES = ("q0", "q25", "q50", "q75", "q100")

values = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6))),
    min_size=0,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(rows=values, resolution=st.sampled_from([1, 4, 64]))
def test_matches_numpy(spark, rows, resolution):
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in quantile_table(df, F.col("x"), PROBS, NAMES, by=["g"], resolution=resolution).collect()}
    groups = {}
    for g, x in rows:
        groups.setdefault(g, [])
        if x is not None:
            groups[g].append(x)
    # a group whose values are all NULL is kept, with NULL quantiles
    assert set(got) == set(groups)
    for g, xs in groups.items():
        if not xs:
            assert all(got[g][n] is None for n in NAMES)
            continue
        expected = np.percentile(np.array(xs), [p * 100 for p in PROBS])
        for name, e in zip(NAMES, expected):
            assert math.isclose(got[g][name], e, rel_tol=1e-9, abs_tol=1e-6), (g, name, got[g][name], e)
    overall = quantile_table(df, F.col("x"), PROBS, NAMES, resolution=resolution).collect()
    assert len(overall) == 1
    all_x = [x for _, x in rows if x is not None]
    if not all_x:
        assert all(overall[0][n] is None for n in NAMES)
    else:
        expected = np.percentile(np.array(all_x), [p * 100 for p in PROBS])
        for name, e in zip(NAMES, expected):
            assert math.isclose(overall[0][name], e, rel_tol=1e-9, abs_tol=1e-6), (name, overall[0][name], e)
