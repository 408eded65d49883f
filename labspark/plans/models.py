"""Modelling jobs on county profiles and the article corpus.

Models are fitted by MLlib on the executors; fitted parameters and models are
saved under the session's shared folder for reuse.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.functions.codes import region_code
from labspark.operators.features import apply_feature_prep, feature_names, fit_feature_prep
from labspark.operators.latest import latest_by_key
from labspark.operators.models import (
    auc,
    cluster,
    confusion_table,
    cross_validate,
    fit_classifier,
    fit_regressor,
    predict,
    project_pca,
    roc_table,
    score_model,
)
from labspark.plans.common import effective
from labspark.plans.text import article_tokens
from labspark.session import table, work_path

NUMERIC = ["median_age", "pct_over_65", "median_income", "density"]
CATEGORICAL = ["urban_class"]

# Words that mark clinical content, for the keyword baseline of relevance.
CLINICAL_WORDS = ["patients", "clinical", "treatment", "virus", "viral", "infection"]


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """County profiles with population density (NULL when the area is NULL or 0)."""
    p = table(spark, data_dir, "region_profiles")
    density = F.when(F.col("land_area_sqkm") != 0, F.col("population") / F.col("land_area_sqkm"))
    return p.withColumn("density", density)


def region_features(spark: SparkSession, data_dir: str, standardize: bool = True, save: bool = False) -> tuple[DataFrame, DataFrame]:
    """(rows with ``features``, fitted one-row parameter table)."""
    p = profiles(spark, data_dir)
    params = fit_feature_prep(p, NUMERIC, CATEGORICAL).cache()
    if save:
        params.write.parquet(work_path(spark, "region_feature_params", fresh=True))
    return apply_feature_prep(p, params, NUMERIC, CATEGORICAL, standardize=standardize), params


def region_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed, standardized numeric profile columns followed by the urban-class
    one-hot, per county; the fitted parameters are saved for reuse."""
    rows, _ = region_features(spark, data_dir, save=True)
    return rows.select("region_code", "features")


FEATURE_MATRIX_SQL = """
WITH p AS (SELECT region_code, median_age AS a, pct_over_65 AS b, median_income AS c,
                  CASE WHEN land_area_sqkm <> 0 THEN population / land_area_sqkm END AS d, urban_class FROM region_profiles),
m AS (SELECT avg(a) AS ma, avg(b) AS mb, avg(c) AS mc, avg(d) AS md, count(*) AS n,
             sqrt(var_pop(a) * count(a) / (count(*) - 1)) AS sa, sqrt(var_pop(b) * count(b) / (count(*) - 1)) AS sb,
             sqrt(var_pop(c) * count(c) / (count(*) - 1)) AS sc, sqrt(var_pop(d) * count(d) / (count(*) - 1)) AS sd,
             list_sort(list(DISTINCT urban_class) FILTER (WHERE urban_class IS NOT NULL)) AS lv FROM p)
SELECT region_code, [
  CASE WHEN sa = 0 THEN 0.0 ELSE (coalesce(a, ma) - ma) / sa END,
  CASE WHEN sb = 0 THEN 0.0 ELSE (coalesce(b, mb) - mb) / sb END,
  CASE WHEN sc = 0 THEN 0.0 ELSE (coalesce(c, mc) - mc) / sc END,
  CASE WHEN sd = 0 THEN 0.0 ELSE (coalesce(d, md) - md) / sd END] ||
  list_transform(lv, lambda x: CASE WHEN urban_class = x THEN 1.0 ELSE 0.0 END) AS features
FROM p, m
"""


def region_pca(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Counties projected on the first principal components of their standardized
    numeric profile features."""
    p = profiles(spark, data_dir)
    params = fit_feature_prep(p, NUMERIC)
    rows = apply_feature_prep(p, params, NUMERIC, name="z").cache()
    out, _, shares = project_pca(rows, "z", k, len(NUMERIC))
    explained = F.array(*[F.lit(float(s)) for s in shares])
    return out.select("region_code", *[F.col(f"pc{i + 1}") for i in range(k)], explained.alias("explained"))


def region_clusters(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Counties grouped into ``k`` k-means clusters of their prepared features; the
    centroids are saved."""
    rows, _ = region_features(spark, data_dir)
    model, out = cluster(rows.select("region_code", "features").cache(), "features", k, seed)
    model.save(work_path(spark, "region_clusters", fresh=True))
    return out.select("region_code", "cluster", "distance")


def death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county with population > 0 and at least one effective report: deaths per
    100,000 (``y``) and its profile."""
    eff = effective(spark, data_dir, "region_code", "deaths").withColumn("region_code", region_code("region_code"))
    d = eff.groupBy("region_code").agg(F.sum("deaths").alias("d"))
    p = profiles(spark, data_dir).where(F.col("population") > 0)
    return p.join(d, "region_code").withColumn("y", F.coalesce("d", F.lit(0)) * F.lit(100000.0) / F.col("population"))


REGRESSION_TERMS = ["intercept", "median_age", "pct_over_65", "median_income_k"]


def region_death_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of county death rate on median age, share over 65 and
    income in thousands."""
    rows = death_rates(spark, data_dir).dropna(subset=["median_age", "pct_over_65", "median_income"])
    rows = rows.withColumn(
        "x", F.array(F.col("median_age").cast("double"), F.col("pct_over_65").cast("double"), F.col("median_income") / 1000.0)
    ).cache()
    model = fit_regressor(rows, "x", "y", "linear", regParam=0.0, elasticNetParam=0.0, solver="normal", standardization=False)
    n = rows.count()
    coefs = [float(model.intercept)] + [float(c) for c in model.coefficients]
    return spark.createDataFrame(list(zip(REGRESSION_TERMS, coefs, [n] * 4)), "term string, coefficient double, n bigint")


def _is_test_county(code: str = "region_code"):
    return F.col(code).endswith("7") | F.col(code).endswith("9")


def fit_death_rate_forest(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 0):
    """Train the forest on training counties; returns (model, feature names, test
    metrics row with ``rmse``, ``baseline_rmse`` and ``n_test``)."""
    rows = death_rates(spark, data_dir).dropna(subset=["median_age", "pct_over_65", "median_income"])
    params = fit_feature_prep(rows.where(~_is_test_county()), NUMERIC, CATEGORICAL)
    feats = apply_feature_prep(rows, params, NUMERIC, CATEGORICAL, standardize=False).cache()
    train = feats.where(~_is_test_county())
    test = feats.where(_is_test_county())
    # County death rates have a long upper tail (small populations), so trees stay
    # shallow with at least ten counties per leaf to predict better than the mean.
    model = fit_regressor(train, "features", "y", "forest", numTrees=trees, seed=seed, maxDepth=3, minInstancesPerNode=10)
    pred = predict(model, test, "features")
    mean_y = train.agg(F.avg("y")).first()[0]
    metrics = pred.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("y")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean_y) - F.col("y")) ** 2)).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("n_test"),
    ).first()
    return model, feature_names(params, NUMERIC, CATEGORICAL), metrics


def region_death_rate_forest(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 0) -> DataFrame:
    """Random-forest regression of county death rate on profile features; returns
    feature importances and saves the model and the test RMSE beside the RMSE of
    predicting the training mean."""
    model, names, metrics = fit_death_rate_forest(spark, data_dir, trees, seed)
    base = work_path(spark, "region_death_rate_forest", fresh=True)
    spark.createDataFrame([metrics.asDict()]).write.parquet(f"{base}/metrics")
    model.save(f"{base}/model")
    imp = model.featureImportances.toArray()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)], "feature string, importance double")


def labeled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles with tokens and the latest annotator label (only labeled papers)."""
    labels = latest_by_key(table(spark, data_dir, "article_labels"), ["paper_id"], ["labeled_at", "label_id"], cols=["relevant"])
    return article_tokens(spark, data_dir).join(labels.select("paper_id", F.col("relevant").cast("int").alias("label")), "paper_id")


def text_feature_stages(width: int = 1 << 17) -> list:
    """Term counts hashed to ``width`` columns, so that no term is dropped, weighted by IDF, as a
    sparse vector ``features`` (never made dense)."""
    return [HashingTF(inputCol="tokens", outputCol="_tf", numFeatures=width), IDF(inputCol="_tf", outputCol="features")]


def article_relevance_classifier(spark: SparkSession, data_dir: str, reg_param: float = 0.01) -> DataFrame:
    """Logistic regression on TF-IDF of article tokens, trained on papers whose id
    does not end in 'e' or 'f'; every labeled paper gets a relevance probability.
    Saves the whole fitted pipeline, which scores any table with ``tokens``, and the test ROC AUC."""
    rows = labeled_articles(spark, data_dir).withColumn(
        "is_test", F.col("paper_id").endswith("e") | F.col("paper_id").endswith("f")
    ).cache()
    train = rows.where(~F.col("is_test"))
    features = Pipeline(stages=text_feature_stages()).fit(train)
    classifier = fit_classifier(features.transform(train), "features", "label", "logistic", regParam=reg_param, maxIter=50)
    model = PipelineModel(stages=[*features.stages, classifier.setFeaturesCol("features")])
    scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1]).select(
        "paper_id", "label", "score", (F.col("score") >= 0.5).cast("int").alias("prediction"), "is_test"
    ).cache()
    base = work_path(spark, "article_relevance", fresh=True)
    model.save(f"{base}/model")
    test = scored.where("is_test")
    if test.select("label").distinct().count() == 2:
        spark.createDataFrame([(auc(test, "label", "score"),)], "test_auc double").write.parquet(f"{base}/metrics")
    return scored


def classifier_cross_validation(spark: SparkSession, data_dir: str, reg_params=(0.0, 0.001, 0.01, 0.1, 1.0), folds: int = 3) -> DataFrame:
    """Mean ROC AUC per regularization setting over k folds of the labeled articles
    (folds by a hash of paper_id). The IDF is refitted inside each fold."""
    rows = labeled_articles(spark, data_dir).select("paper_id", "tokens", F.col("label").cast("double").alias("label")).cache()
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, tol=1e-4)
    pipeline = Pipeline(stages=[*text_feature_stages(), lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).build()
    metrics = cross_validate(rows, pipeline, grid, "label", folds, key="paper_id", parallelism=len(grid))
    out = [(float(p), m, folds) for p, m in zip(reg_params, metrics)]
    return spark.createDataFrame(out, "reg_param double, mean_auc double, folds int")


def keyword_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each labeled article's tokens that are clinical words (0 without
    tokens)."""
    rows = labeled_articles(spark, data_dir)
    hits = F.size(F.filter("tokens", lambda t: t.isin(CLINICAL_WORDS)))
    score = F.when(F.size("tokens") > 0, hits / F.size("tokens")).otherwise(F.lit(0.0))
    return rows.select("paper_id", "label", score.alias("score"))


def relevance_confusion(spark: SparkSession, data_dir: str, threshold: float = 0.02) -> DataFrame:
    """Annotator labels against the keyword baseline's prediction."""
    s = keyword_scores(spark, data_dir).withColumn("prediction", (F.col("score") >= threshold).cast("int"))
    return confusion_table(s, "label", "prediction")


def relevance_roc(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """ROC and precision points of the keyword score at ``bins`` thresholds."""
    return roc_table(keyword_scores(spark, data_dir), "label", "score", bins)


def clinical_share_model():
    """A stand-in for a caller's trained model: a logistic function of the clinical
    word share and article length, loaded once per Python worker."""
    weights = np.array([40.0, 0.0005])
    bias = -1.5

    def predict_batch(x: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-(x @ weights + bias)))

    return predict_batch


def article_model_scoring(spark: SparkSession, data_dir: str, make_predict_fn=clinical_share_model) -> DataFrame:
    """Run a caller's model over every article in Arrow batches and attach scores."""
    from labspark.session import ship_package

    ship_package(spark)
    toks = article_tokens(spark, data_dir)
    hits = F.size(F.filter("tokens", lambda t: t.isin(CLINICAL_WORDS)))
    feats = toks.select(
        "paper_id",
        F.when(F.size("tokens") > 0, hits / F.size("tokens")).otherwise(F.lit(0.0)).alias("clinical_share"),
        F.col("n_tokens").cast("double").alias("n_tokens"),
    )
    return feats.withColumn("score", score_model(feats, ["clinical_share", "n_tokens"], make_predict_fn))
