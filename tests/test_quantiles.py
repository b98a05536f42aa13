import numpy as np
import pytest

from clearwatch.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_exact_quantiles_match_numpy(spark, partitions):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.exponential(0.2, 997), np.full(50, 0.5), [0.0, 1e-9]])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, "x", probs, partitions=partitions)
    expected = np.quantile(values, probs)
    assert np.allclose(got, expected, rtol=0, atol=1e-12)


def test_exact_quantiles_of_nothing_and_one_value(spark):
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(empty, "x", [0.5]) == [None]
    one = spark.createDataFrame([(3.0,)], "x double")
    assert exact_quantiles(one, "x", [0.25, 0.75]) == [3.0, 3.0]
