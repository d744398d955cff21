"""Laws of the fitted models and clusterings on the smallest source folder."""

from __future__ import annotations

import numpy as np
import pytest

from mercato.jobs import response as RJ
from mercato.plans import response as R


def _arr(df, cols):
    return np.array([[r[c] for c in cols] for r in df.select(*cols).collect()], dtype=float)


@pytest.fixture(scope="module")
def split(spark, sf0001):
    train, test = RJ.train_test(spark, sf0001)
    return train, test


def test_design_matrix_is_read_from_the_response_table(spark, sf0001):
    files = RJ.response_design_matrix(spark, sf0001).inputFiles()
    assert files and all("promotion_response_data" in path for path in files)


def test_linear_and_ridge_match_numpy(spark, sf0001, split):
    train, test = split
    x = _arr(train, R.FEATURES)
    y = _arr(train, ["amount"])[:, 0]
    m, s = x.mean(axis=0), x.std(axis=0)
    z = np.where(s > 0, (x - m) / np.where(s > 0, s, 1), 0.0)
    design = np.column_stack([np.ones(len(z)), z])
    ids = [r["transaction_id"] for r in test.select("transaction_id").collect()]
    xt = _arr(test, R.FEATURES)
    zt = np.column_stack([np.ones(len(xt)), np.where(s > 0, (xt - m) / np.where(s > 0, s, 1), 0.0)])
    for alpha, job in [(0.0, RJ.linear_response), (1.0, RJ.ridge_response)]:
        reg = design.T @ design + alpha * np.diag([0.0] + [1.0] * z.shape[1])
        coef = np.linalg.lstsq(reg, design.T @ y, rcond=None)[0]
        want = dict(zip(ids, zt @ coef))
        got = {r["transaction_id"]: r["predicted"] for r in job(spark, sf0001).collect()}
        assert set(got) == set(want)
        assert all(abs(got[k] - want[k]) <= 1e-6 * max(1.0, abs(want[k])) for k in got)


def test_tree_models_beat_the_mean_and_stay_in_range(spark, sf0001, split):
    train, _ = split
    y = _arr(train, ["amount"])[:, 0]
    for job in (RJ.forest_response, RJ.boosted_response):
        pred = _arr(job(spark, sf0001), ["actual", "predicted"])
        base = np.sqrt(np.mean((pred[:, 0] - y.mean()) ** 2))
        rmse = np.sqrt(np.mean((pred[:, 0] - pred[:, 1]) ** 2))
        assert rmse <= base
    forest = _arr(RJ.forest_response(spark, sf0001), ["predicted"])[:, 0]
    assert forest.min() >= y.min() - 1e-9 and forest.max() <= y.max() + 1e-9


def test_leaderboard_follows_from_predictions(spark, sf0001):
    board = {r["model"]: r for r in RJ.model_leaderboard(spark, sf0001).collect()}
    assert set(board) == {"linear", "ridge", "forest", "boosting"}
    p = _arr(RJ.linear_response(spark, sf0001), ["actual", "predicted"])
    err = p[:, 0] - p[:, 1]
    r2 = 1 - (err ** 2).sum() / ((p[:, 0] - p[:, 0].mean()) ** 2).sum()
    assert np.isclose(board["linear"]["mae"], np.abs(err).mean())
    assert np.isclose(board["linear"]["rmse"], np.sqrt((err ** 2).mean()))
    assert np.isclose(board["linear"]["r2"], r2)
    imp = {r["feature"]: r["importance"] for r in RJ.feature_importance(spark, sf0001).collect()}
    assert len(imp) == 13 and np.isclose(sum(imp.values()), 1.0) and min(imp.values()) >= 0
    sc = {r["scenario"]: r for r in RJ.discount_scenarios(spark, sf0001).collect()}
    assert set(sc) == {"no promotion", "5%", "10%", "15%", "20%"} and sc["no promotion"]["lift_pct"] == 0.0
