import numpy as np
import pytest

from jobsignal.llm.whitening import fit_whitening, identity_error, whiten


def vectors_of(spark, rows):
    return spark.createDataFrame([(k, r if r is None else [None if x is None else float(x) for x in r]) for k, r in enumerate(rows)], "id long, vector array<double>").repartition(5)


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(0)
    rows = np.floor(rng.normal(size=(700, 12)) @ np.diag(2.0 ** np.arange(12)) @ rng.normal(size=(12, 12))) + 1_000_000
    df = vectors_of(spark, rows.tolist())
    model = fit_whitening(df)
    values, columns = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert model.rows == 700
    assert np.array_equal(model.rows * model.origin + model.sums, rows.sum(axis=0))
    np.testing.assert_allclose(model.variances, values[::-1], rtol=1e-7)
    np.testing.assert_allclose(np.abs((model.components * columns[:, ::-1]).sum(axis=0)), 1, atol=1e-9)
    found = whiten(df, model, components=5)
    assert identity_error(found) < 1e-9
    expected = (rows - rows.mean(axis=0)) @ model.components[:, :5] / np.sqrt(model.variances[:5])
    got = np.array([r["whitened"] for r in found.orderBy("id").collect()])
    np.testing.assert_allclose(got, expected, atol=1e-8)


def test_vectors_in_a_subspace_have_fewer_components(spark):
    rng = np.random.default_rng(1)
    flat = rng.normal(size=(300, 3)) @ rng.normal(size=(3, 8))
    flat[:, 5] = 7.0
    df = vectors_of(spark, flat.tolist())
    model = fit_whitening(df)
    assert model.components.shape == (8, 3)
    assert identity_error(whiten(df, model)) < 1e-8


@pytest.mark.parametrize("rows", [[], [None, [None, 1.0]], [[2.0, 3.0]] * 4])
def test_nothing_to_learn_from(spark, rows):
    df = vectors_of(spark, rows)
    model = fit_whitening(df)
    assert model.components.shape[1] == 0
    found = whiten(df, model)
    assert found.count() == len(rows) and identity_error(found) == 0


def test_unusable_vectors_stay_without_coordinates(spark):
    rows = [[1, 2], [3, 5], [4, 1], None, [1, None], [float("nan"), 1], [float("inf"), 1], [1, 2, 3], [], [3, 5]]
    df = vectors_of(spark, rows).selectExpr("*", "'mine' AS row", "1 AS whitened", "2 AS v")
    model = fit_whitening(df)
    found = {r["id"]: r for r in whiten(df, model).collect()}
    assert model.rows == 4
    assert [k for k in sorted(found) if found[k]["whitened"] is not None] == [0, 1, 2, 9]
    assert found[1]["whitened"] == found[9]["whitened"] and found[3]["row"] == "mine"
