"""Feature preparation: mean imputation, standardization and one-hot encoding.

Fitting is one aggregate pass that yields a one-row parameter table (means, sample
standard deviations of the imputed columns, and sorted level lists); applying it is a
broadcast join of that row and array expressions, so prepared features stay JVM
expressions and the fitted parameters can be saved and reused on new rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_feature_prep(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = ()) -> DataFrame:
    """One row: ``mean_<c>`` and ``sd_<c>`` per numeric column, ``levels_<c>`` per
    categorical column.

    The standard deviation is that of the column after NULLs are replaced by the mean
    (imputed values add no deviation): sqrt(var_pop(x) * count(x) / (rows - 1)).
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in numeric:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.var_pop(c).alias(f"_vp_{c}"), F.count(c).alias(f"_n_{c}")]
    for c in categorical:
        aggs.append(F.array_sort(F.collect_set(c)).alias(f"levels_{c}"))
    raw = df.agg(*aggs)
    cols = []
    for c in numeric:
        sd = F.sqrt(F.col(f"_vp_{c}") * F.col(f"_n_{c}") / (F.col("rows") - 1))
        cols += [F.col(f"mean_{c}"), F.when(F.col("rows") > 1, sd).alias(f"sd_{c}")]
    cols += [F.col(f"levels_{c}") for c in categorical]
    return raw.select(*cols)


def _z(c: str) -> Column:
    x = F.coalesce(F.col(c).cast("double"), F.col(f"mean_{c}"))
    sd = F.col(f"sd_{c}")
    return F.when((sd.isNull()) | (sd == 0), F.lit(0.0)).otherwise((x - F.col(f"mean_{c}")) / sd)


def _one_hot(c: str) -> Column:
    return F.transform(F.col(f"levels_{c}"), lambda lv: F.when(F.col(c) == lv, F.lit(1.0)).otherwise(F.lit(0.0)))


def apply_feature_prep(
    df: DataFrame, params: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = (), name: str = "features", standardize: bool = True
) -> DataFrame:
    """Add ``name``: the standardized (or only imputed) numeric values followed by the
    one-hot blocks of each categorical column (all zeros for NULL or unseen)."""
    joined = df.crossJoin(F.broadcast(params))
    num = [_z(c) if standardize else F.coalesce(F.col(c).cast("double"), F.col(f"mean_{c}")) for c in numeric]
    parts = [F.array(*num)] if numeric else []
    parts += [_one_hot(c) for c in categorical]
    feats = F.concat(*parts) if len(parts) > 1 else parts[0]
    return joined.withColumn(name, feats).drop(*params.columns)


def feature_names(params: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = ()) -> list[str]:
    """Names of the feature vector's slots (reads the one-row parameter table)."""
    row = params.first()
    names = list(numeric)
    for c in categorical:
        names += [f"{c}={lv}" for lv in row[f"levels_{c}"]]
    return names
