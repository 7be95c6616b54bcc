"""Whitened embeddings against a plain eigenvalue decomposition, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorwatch.llm import jobs
from sensorwatch.llm.whitening import fit_whitening, one_sided_jacobi, pivoted_cholesky

EMBEDDINGS = "vec_id long, embedding array<float>, label int, x string"


@pytest.mark.parametrize("size,rank", [(1, 1), (5, 5), (8, 3), (33, 33), (4, 0)])
def test_factor_and_rotations_give_the_eigenvalues(size, rank):
    rows = np.random.default_rng(3).normal(size=(rank, size)) * np.logspace(0, -4, size)
    matrix = rows.T @ rows
    factor = pivoted_cholesky(matrix)
    assert factor.shape[0] == size and np.allclose(factor @ factor.T, matrix, atol=1e-12)
    turned = one_sided_jacobi(factor)
    found = np.sort(np.square(turned).sum(axis=0))[::-1]
    assert np.allclose(found[:rank], np.linalg.eigvalsh(matrix)[::-1][: len(found)][:rank], rtol=1e-7, atol=1e-15)
    products = turned.T @ turned
    assert np.allclose(products, np.diag(products.diagonal()), atol=1e-14)


def _written(spark, tmp_path, rows):
    table = [(i, None if v is None else [None if c is None else float(c) for c in v], 0, "y") for i, v in rows]
    spark.createDataFrame(table, EMBEDDINGS).write.parquet(str(tmp_path / "embeddings.parquet"))
    return str(tmp_path)


def test_whitened_rows_match_plain_algebra(spark, tmp_path):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40)) * 0.1).astype(np.float32)
    vectors[7] = vectors[8]
    odd = [(900, None), (901, [1.0] * 39 + [None]), (902, [float("nan")] * 40), (903, [float("inf")] * 40), (904, []), (905, [1.0, 2.0])]
    found = jobs.whitened_embeddings(spark, _written(spark, tmp_path, [*enumerate(vectors), *odd])).toPandas()

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    sums, centred = x.sum(axis=0), x - x.mean(axis=0)
    values, parts = np.linalg.eigh(centred.T @ centred / 300)
    wanted = centred @ parts[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert len(found) == 300 * 32 and set(found["n"]) == {300}
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-8)
    deviation = found.drop_duplicates("vec_id").set_index("vec_id")["deviation"]
    assert all(deviation[i] == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums)) for i in range(300))
    explained = found.drop_duplicates("component").sort_values("component")["explained"]
    assert np.allclose(explained, values[::-1][:32] / values.sum(), rtol=1e-9)
    assert found["identity_error"].max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 1.0])], [(1, [0.5, 1.0])] * 5])
def test_vectors_that_do_not_vary_have_no_components(spark, tmp_path, rows):
    assert jobs.whitened_embeddings(spark, _written(spark, tmp_path, rows)).count() == 0


def test_few_directions_give_few_components(spark):
    rows = spark.range(50).select(F.array(F.col("id").cast("double"), F.col("id") * 2.0, F.lit(3.0)).alias("v"))
    model = fit_whitening(rows, "v")
    assert model.components.shape == (3, 1) and np.allclose(np.abs(model.components[:, 0]), np.array([1, 2, 0]) / 5**0.5)
