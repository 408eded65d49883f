"""Modelling with MLlib: classifiers, regressors, clustering, PCA, cross-validation,
confusion and ROC tables, and batch scoring with a caller's model.

Features arrive as ``array<double>`` columns and are turned into MLlib vectors here.
Model fitting is distributed by MLlib; the only driver-side numeric work is on
objects whose size is set by the number of features (a covariance matrix), never
by the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_vector(df: DataFrame, col: str, name: str = "_vec") -> DataFrame:
    """The feature column as an MLlib vector: array<double> columns are converted,
    vector columns (for example sparse TF-IDF) are used as they are."""
    if isinstance(df.schema[col].dataType, VectorUDT):
        return df.withColumn(name, F.col(col))
    return df.withColumn(name, array_to_vector(col))


def fit_classifier(df: DataFrame, features: str, label: str, kind: str = "logistic", **params):
    """Fit a binary classifier (``logistic`` or ``forest``) on an array feature column."""
    data = as_vector(df, features)
    if kind == "logistic":
        est = LogisticRegression(featuresCol="_vec", labelCol=label, **params)
    elif kind == "forest":
        est = RandomForestClassifier(featuresCol="_vec", labelCol=label, **params)
    else:
        raise ValueError(kind)
    return est.fit(data)


def fit_regressor(df: DataFrame, features: str, label: str, kind: str = "linear", **params):
    """Fit a regressor (``linear``: least squares, or ``forest``) on an array feature
    column."""
    data = as_vector(df, features)
    if kind == "linear":
        est = LinearRegression(featuresCol="_vec", labelCol=label, **params)
    elif kind == "forest":
        est = RandomForestRegressor(featuresCol="_vec", labelCol=label, **params)
    else:
        raise ValueError(kind)
    return est.fit(data)


def predict(model, df: DataFrame, features: str) -> DataFrame:
    """Apply a fitted MLlib model to an array feature column."""
    out = model.transform(as_vector(df, features))
    if "probability" in out.columns:
        out = out.withColumn("score", vector_to_array("probability")[1])
    return out.drop("_vec", "rawPrediction", "probability")


def cluster(df: DataFrame, features: str, k: int, seed: int = 0, max_iter: int = 200, tol: float = 0.0):
    """K-means (k-means|| start) on an array feature column; returns the model and the
    rows with ``cluster`` and ``distance`` to the mean of the cluster's members."""
    data = as_vector(df, features)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_vec", predictionCol="cluster").fit(data)
    assigned = model.transform(data).drop("_vec")
    dim = len(model.clusterCenters()[0])
    cent = assigned.groupBy("cluster").agg(
        F.array(*[F.avg(F.col(features)[i]) for i in range(dim)]).alias("_c")
    )
    out = assigned.join(F.broadcast(cent), "cluster")
    dist = F.sqrt(F.aggregate(F.zip_with(features, "_c", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v))
    return model, out.withColumn("distance", dist).drop("_c").withColumn("cluster", F.col("cluster").cast("int"))


def covariance_matrix(df: DataFrame, features: str, dim: int) -> np.ndarray:
    """Sample covariance of an array column, as one aggregate of dim*(dim+1)/2 terms."""
    aggs = []
    for i in range(dim):
        for j in range(i, dim):
            aggs.append(F.covar_samp(F.col(features)[i], F.col(features)[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    cov = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    return cov


def project_pca(df: DataFrame, features: str, k: int, dim: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Principal components of an array column: the unit eigenvectors of its
    covariance with the ``k`` largest eigenvalues, each signed so that its
    largest-magnitude loading is positive. Adds ``pc1..pck`` and returns the
    components and the explained variance shares."""
    cov = covariance_matrix(df, features, dim)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = []
    for i in range(k):
        v = vecs[:, i]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    total = float(vals.sum())
    shares = np.array([float(vals[i]) / total if total > 0 else 0.0 for i in range(k)])
    out = df
    for i, v in enumerate(comps):
        out = out.withColumn(
            f"pc{i + 1}", sum((F.col(features)[j] * F.lit(float(v[j])) for j in range(dim)), F.lit(0.0))
        )
    return out, np.array(comps), shares


def confusion_table(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Counts per (label, prediction) with row shares (recall) and column shares
    (precision); only cells with n > 0."""
    cells = df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))
    row_tot = F.sum("n").over(Window.partitionBy(label))
    col_tot = F.sum("n").over(Window.partitionBy(prediction))
    return cells.select(label, prediction, "n", (F.col("n") / row_tot).alias("row_share"), (F.col("n") / col_tot).alias("col_share"))


def roc_table(df: DataFrame, label: str, score: str, bins: int = 100) -> DataFrame:
    """TPR, FPR and precision at thresholds b / bins for b = 0..bins-1 (predicted
    positive when score >= threshold).

    Each score is placed in the highest bin whose threshold it reaches (an exact
    comparison against b / bins, not a rounded product), counted per bin in one
    aggregate, and the counts at or above each threshold are suffix sums over at most
    ``bins`` rows.
    """
    s = F.col(score).cast("double")
    j0 = F.floor(s * bins)
    j = F.when(s < j0 / F.lit(float(bins)), j0 - 1).when(s >= (j0 + 1) / F.lit(float(bins)), j0 + 1).otherwise(j0)
    j = F.least(F.greatest(j, F.lit(-1)), F.lit(bins - 1)).cast("int")
    y = F.col(label) == 1
    hist = df.select(j.alias("bin"), y.alias("y")).groupBy("bin").agg(
        F.count(F.when(F.col("y"), 1)).alias("pos"), F.count(F.when(~F.col("y"), 1)).alias("neg")
    )
    grid = df.sparkSession.range(-1, bins).select(F.col("id").cast("int").alias("bin"))
    full = grid.join(hist, "bin", "left").fillna(0, ["pos", "neg"])
    w = Window.orderBy(F.desc("bin"))
    suffix = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = full.select(
        "bin",
        F.sum("pos").over(suffix).alias("tp"),
        F.sum("neg").over(suffix).alias("fp"),
        F.sum("pos").over(everything).alias("P"),
        F.sum("neg").over(everything).alias("N"),
    ).where(F.col("bin") >= 0)
    tp, fp = F.col("tp"), F.col("fp")
    return out.select(
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("threshold"),
        F.when(F.col("P") > 0, tp / F.col("P")).alias("tpr"),
        F.when(F.col("N") > 0, fp / F.col("N")).alias("fpr"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
    )


def auc(df: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve (MLlib's evaluator)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label)))


def cross_validate(
    df: DataFrame,
    estimator,
    grid: list,
    label: str,
    folds: int = 3,
    key: str | None = None,
    seed: int = 0,
    parallelism: int = 4,
) -> list[float]:
    """k-fold cross-validation of ``estimator`` (a model or a whole ``Pipeline``, so
    feature stages are refitted on each training part) over ``grid``; folds come from
    a hash of ``key``, so they are stable across runs. Settings are fitted
    ``parallelism`` at a time. Returns the mean ROC AUC per grid entry."""
    data = df.withColumn(label, F.col(label).cast("double"))
    fold_key = F.col(key) if key else F.monotonically_increasing_id()
    data = data.withColumn("_fold", F.pmod(F.xxhash64(fold_key, F.lit(seed)), F.lit(folds)).cast("int")).cache()
    ev = BinaryClassificationEvaluator(labelCol=label, metricName="areaUnderROC")
    cv = CrossValidator(
        estimator=estimator, estimatorParamMaps=grid, evaluator=ev, foldCol="_fold", numFolds=folds,
        parallelism=parallelism,
    )
    metrics = [float(m) for m in cv.fit(data).avgMetrics]
    data.unpersist()
    return metrics


def score_model(df: DataFrame, features: Sequence[str], make_predict_fn: Callable, batch_size: int = 1024, return_type=T.DoubleType()) -> Column:
    """A column of scores from a caller's trained model, run on executors in Arrow
    batches. ``make_predict_fn()`` loads the model once per Python worker and returns a
    function from a NumPy batch (rows x features) to a score per row."""
    udf = predict_batch_udf(
        make_predict_fn, return_type=return_type, batch_size=batch_size, input_tensor_shapes=[[len(features)]]
    )
    return udf(F.array(*[F.col(c).cast("double") for c in features]))
