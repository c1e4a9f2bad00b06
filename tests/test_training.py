"""Split, fill values, weights, reports and the classifier on hand-built rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitalflow.constants import MODEL_FEATURES
from vitalflow.operators import evaluation, model, stats, training

from .compare import assert_same_rows

SPLIT_SCHEMA = "subject_id bigint, date date, entry_id bigint, risk_level string"


def scored_rows(spark, per_subject: dict[int, int]):
    rows = []
    for s, n in per_subject.items():
        for i in range(n):
            rows.append((s, dt.date(2030, 1, 1) + dt.timedelta(days=i), s * 1000 + i, "low"))
    return spark.createDataFrame(rows, SPLIT_SCHEMA)


def test_split_sizes(spark):
    split = training.chronological_split(scored_rows(spark, {1: 19, 2: 20, 3: 21})).toPandas()
    sizes = split.groupby(["subject_id", "split"]).size().to_dict()
    assert sizes == {(2, "test"): 4, (2, "train"): 16, (3, "test"): 5, (3, "train"): 16}
    first_test = split[(split.subject_id == 3) & (split.split == "test")]["position"].min()
    assert first_test == 17


def test_guard(spark):
    with pytest.raises(training.NotEnoughRowsError, match="19.*20"):
        training.require_eligible(scored_rows(spark, {1: 19, 2: 5}))
    training.require_eligible(scored_rows(spark, {1: 20}))


def test_median_uses_training_rows_only(spark):
    rows = [("train", v) for v in (1.0, 2.0, 3.0, 10.0, None)] + [("test", 1000.0), ("test", None)]
    df = spark.createDataFrame(rows, "split string, sleep_hours double")
    train = df.where(F.col("split") == "train")
    got = training.median_fill_values(train, ["sleep_hours"]).collect()[0]
    assert got["median"] == 2.5 and got["values"] == 4


def test_exact_quantiles_against_numpy(spark):
    """The distributed order-statistic search matches an in-memory percentile, ties and skew included."""
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(50, 10, 5000).round(1), np.full(3000, 42.0), rng.exponential(3, 2000)])
    groups = np.array(["a"] * 6000 + ["b"] * 4000)
    pdf = pd.DataFrame({"g": groups, "v": values})
    df = spark.createDataFrame(pdf)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = stats.exact_quantiles(df, ["g"], "v", probs, accuracy=100).toPandas()
    assert len(got) == 2 * len(probs)
    for (g, p), q in zip(zip(got["g"], got["p"]), got["q"]):
        want = np.percentile(pdf[pdf.g == g]["v"], p * 100)
        assert q == pytest.approx(want, abs=1e-9), (g, p)


def test_weights(spark):
    rows = [("low",)] * 12 + [("medium",)] * 3 + [("high",)]
    got = training.balanced_class_weights(spark.createDataFrame(rows, "risk_level string")).toPandas()
    w = dict(zip(got["risk_level"], got["weight"]))
    assert w == pytest.approx({"low": 16 / 36, "medium": 16 / 9, "high": 16 / 3})


def test_report_and_confusion(spark):
    pairs = spark.createDataFrame(
        [("low", "low"), ("low", "low"), ("low", "medium"), ("medium", "medium")],
        "risk_level string, predicted_level string")
    conf = evaluation.confusion_matrix(spark, pairs).toPandas()
    cells = {(a, p): r for a, p, r in conf.itertuples(index=False)}
    assert cells[("low", "low")] == 2 and cells[("low", "medium")] == 1
    assert cells[("medium", "medium")] == 1 and sum(cells.values()) == 4 and len(cells) == 9
    report = evaluation.classification_report(spark, evaluation.confusion_matrix(spark, pairs))
    expected = pd.DataFrame(
        [("low", 1.0, 2 / 3, 0.8, 4 - 1), ("medium", 0.5, 1.0, 2 / 3, 1), ("high", 0.0, 0.0, 0.0, 0),
         ("accuracy", None, None, 0.75, 4), ("macro", 0.5, 5 / 9, (0.8 + 2 / 3) / 3, 4),
         ("weighted", 0.875, 0.75, (3 * 0.8 + 2 / 3) / 4, 4)],
        columns=["row", "precision", "recall", "f1", "support"])
    assert_same_rows(report, expected, key=["row"])


def test_stand_in_prediction_takes_the_previous_row(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2030, 1, d), d, lvl, s) for d, lvl, s in
         [(1, "low", "train"), (2, "high", "train"), (3, "medium", "test"), (4, "low", "test")]],
        "subject_id bigint, date date, entry_id bigint, risk_level string, split string")
    got = evaluation.previous_level_prediction(df).orderBy("entry_id").collect()
    assert [(r.risk_level, r.predicted_level) for r in got] == [("medium", "high"), ("low", "medium")]


def newton_logistic(X: np.ndarray, y: np.ndarray, w: np.ndarray, k: int, iters: int = 100) -> np.ndarray:
    """Minimise |W|^2/2 + sum(w * -log softmax) with unpenalised intercepts, by Newton's method.

    Returns (k, d + 1) parameters, the intercept last; two classes use one sigmoid row.
    """
    n, d = X.shape
    Xb = np.hstack([X, np.ones((n, 1))])
    rows = 1 if k == 2 else k
    theta = np.zeros((rows, d + 1))
    pen = np.ones(d + 1)
    pen[-1] = 0.0
    for _ in range(iters):
        z = Xb @ theta.T
        if k == 2:
            p = 1 / (1 + np.exp(-z[:, 0]))
            g = Xb.T @ (w * (p - (y == 1))) + pen * theta[0]
            H = (Xb * (w * p * (1 - p))[:, None]).T @ Xb + np.diag(pen)
            theta[0] -= np.linalg.solve(H, g)
        else:
            z -= z.max(axis=1, keepdims=True)
            P = np.exp(z)
            P /= P.sum(axis=1, keepdims=True)
            Y = np.eye(k)[y]
            G = ((P - Y) * w[:, None]).T @ Xb + theta * pen
            H = np.zeros((k * (d + 1), k * (d + 1)))
            for a in range(k):
                for b in range(k):
                    s = w * P[:, a] * ((a == b) - P[:, b])
                    blk = (Xb * s[:, None]).T @ Xb
                    if a == b:
                        blk += np.diag(pen)
                    H[a * (d + 1):(a + 1) * (d + 1), b * (d + 1):(b + 1) * (d + 1)] = blk
            step = np.linalg.lstsq(H, G.reshape(-1), rcond=None)[0]
            theta -= step.reshape(k, d + 1)
    if k > 2:
        theta[:, -1] -= theta[:, -1].mean()
    return theta


@pytest.mark.parametrize("levels", [["low", "medium", "high"], ["low", "medium"]])
def test_classifier_matches_newton(spark, levels, scratch):
    rng = np.random.default_rng(11)
    n = 300
    X = np.column_stack([rng.normal(7, 1.5, n), rng.normal(0, 6, n), rng.normal(0, 4, n),
                         rng.normal(200, 60, n), rng.integers(1, 11, n), rng.integers(1, 11, n)]).astype(float)
    score = (X[:, 0] < 6) * 2 + (X[:, 4] >= 8) * 2 + (X[:, 5] >= 8) * 2 + rng.integers(0, 2, n)
    lab = np.where(score <= 2, "low", np.where(score <= 5, "medium", "high"))
    if len(levels) == 2:
        lab = np.where(lab == "high", "medium", lab)
    pdf = pd.DataFrame(X, columns=MODEL_FEATURES)
    pdf["risk_level"] = lab
    train = spark.createDataFrame(pdf)
    fill = {f: float(np.median(X[:, i])) for i, f in enumerate(MODEL_FEATURES)}
    fitted, got_levels = model.fit_risk_model(train, fill)
    assert got_levels == sorted(levels)
    coef = model.coefficients(spark, fitted, got_levels).toPandas()

    idx = {lvl: i for i, lvl in enumerate(got_levels)}
    y = np.array([idx[v] for v in lab])
    counts = np.bincount(y, minlength=len(got_levels))
    w = n / (len(got_levels) * counts[y])
    theta = newton_logistic(X, y, w, len(got_levels))
    modelled = got_levels[1:] if len(got_levels) == 2 else got_levels
    for r, lvl in enumerate(modelled):
        for j, term in enumerate(MODEL_FEATURES + ["intercept"]):
            c = coef[(coef.risk_level == lvl) & (coef.term == term)]["coefficient"].iloc[0]
            assert c == pytest.approx(theta[r, j], abs=2e-4, rel=2e-4), (lvl, term)

    # The saved unit reloads and predicts the same without a label column.
    path = os.path.join(scratch, "model")
    model.save_model(fitted, path)
    features_only = train.drop("risk_level").withColumn("entry_id", F.monotonically_increasing_id())
    before = model.predict(fitted, features_only, ["entry_id"]).toPandas().sort_values("entry_id")
    after = model.predict(model.load_model(path), features_only, ["entry_id"]).toPandas().sort_values("entry_id")
    assert list(before["predicted_level"]) == list(after["predicted_level"])


def test_single_level_fails(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "low")] * 5,
                               ", ".join(f"{f} double" for f in MODEL_FEATURES) + ", risk_level string")
    with pytest.raises(model.SingleClassError):
        model.fit_risk_model(df, {f: 0.0 for f in MODEL_FEATURES})
