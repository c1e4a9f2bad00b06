"""The overload-risk classifier: median fill, weighted L2 logistic regression.

The objective is ``|W|^2 / 2 + sum(weight * -log p(level))`` over raw, unscaled
features with unpenalised intercepts and balanced class weights
``n / (k * n_level)``. MLlib minimises ``sum(w * loss) / sum(w) + regParam *
|W|^2 / 2``; balanced weights sum to ``n``, so ``regParam = 1 / n`` with
``standardization=False`` gives the same optimum. Levels present in training
are indexed alphabetically: two levels give one sigmoid model for the later
level, three a softmax model. Fitting is distributed: each optimiser iteration
is one aggregation of gradients over the training partitions.

The saved unit is a ``PipelineModel``: a ``SQLTransformer`` holding the fill
values, the feature assembler, the fitted classifier and the decoding of the
predicted index into a level. Scoring needs no label or weight column.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.constants import MAX_ITER, MODEL_FEATURES, TARGET

FILLED_SUFFIX = "__filled"


class SingleClassError(ValueError):
    """Training rows hold a single risk level; there is nothing to discriminate."""


def fill_stage(fill: dict[str, float], features: list[str] = MODEL_FEATURES) -> SQLTransformer:
    """Adds ``<feature>__filled``: the feature, or its training median when null."""
    exprs = ", ".join(
        f"coalesce(CAST(`{f}` AS DOUBLE), CAST({float(fill[f])!r} AS DOUBLE)) AS `{f}{FILLED_SUFFIX}`"
        for f in features
    )
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def fit_risk_model(train: DataFrame, fill: dict[str, float], features: list[str] = MODEL_FEATURES,
                   max_iter: int = MAX_ITER, tol: float = 1e-8) -> tuple[PipelineModel, list[str]]:
    """Fit the saved unit on training rows holding ``features`` and the target level.

    Returns the fitted pipeline and the modelled levels in index order.
    """
    counts = {r[TARGET]: r["n"] for r in train.groupBy(TARGET).agg(F.count(F.lit(1)).alias("n")).collect()}
    levels = sorted(lvl for lvl in counts if lvl is not None)
    if len(levels) < 2:
        raise SingleClassError(f"training rows hold {len(levels)} risk level(s); at least 2 are needed")
    n = sum(counts[lvl] for lvl in levels)
    k = len(levels)
    label = F.lit(None).cast("double")
    weight = F.lit(None).cast("double")
    for i, lvl in enumerate(levels):
        is_lvl = F.col(TARGET) == lvl
        label = F.when(is_lvl, F.lit(float(i))).otherwise(label)
        weight = F.when(is_lvl, F.lit(n / (k * counts[lvl]))).otherwise(weight)
    labelled = train.where(F.col(TARGET).isNotNull()).withColumns({"label": label, "weight": weight})
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight",
        regParam=1.0 / n, elasticNetParam=0.0, standardization=False, fitIntercept=True,
        maxIter=max_iter, tol=tol, family="binomial" if k == 2 else "multinomial",
        predictionCol="prediction_index",
    )
    pipeline = Pipeline(stages=[
        fill_stage(fill, features),
        VectorAssembler(inputCols=[f + FILLED_SUFFIX for f in features], outputCol="features"),
        lr,
        IndexToString(inputCol="prediction_index", outputCol="predicted_level", labels=levels),
    ])
    return pipeline.fit(labelled), levels


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``predicted_level`` for each row; no label needed."""
    return model.transform(rows).select(*keep, "predicted_level")


def coefficients(spark: SparkSession, model: PipelineModel, levels: list[str],
                 features: list[str] = MODEL_FEATURES) -> DataFrame:
    """One row per modelled level and term (features, then ``intercept``).

    Softmax intercepts are shifted to sum to zero; a two-level model reports the
    later level only.
    """
    lr = model.stages[2]
    rows = []
    if len(levels) == 2:
        coef = lr.coefficients.toArray()
        rows += [(levels[1], f, float(c)) for f, c in zip(features, coef)]
        rows.append((levels[1], "intercept", float(lr.intercept)))
    else:
        mat = lr.coefficientMatrix.toArray()
        icpt = lr.interceptVector.toArray()
        icpt = icpt - icpt.mean()
        for i, lvl in enumerate(levels):
            rows += [(lvl, f, float(c)) for f, c in zip(features, mat[i])]
            rows.append((lvl, "intercept", float(icpt[i])))
    return spark.createDataFrame(rows, "risk_level string, term string, coefficient double")


def save_model(model: PipelineModel, path: str) -> None:
    """Save the fill values and classifier as one unit, replacing what was at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a unit saved by ``save_model``; it scores feature rows without a label."""
    return PipelineModel.load(path)
