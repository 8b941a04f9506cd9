"""Nearest vectors in tables with hardly more rows than are asked for."""

import numpy as np
import pytest

from rollcall.llm import nearest


@pytest.mark.parametrize("size", [2, 15, 25])
def test_small_tables_give_all_candidates(spark, size):
    points = np.random.default_rng(size).standard_normal((size, 16))
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)],
                               "vec_id long, embedding array<double>")
    found = nearest.nearest(df, every=1).groupBy("query_id").count().collect()
    assert len(found) == size and {r["count"] for r in found} == {min(20, size - 1)}
