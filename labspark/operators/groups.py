"""Split-apply-combine with a caller's pandas function."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from labspark.session import ship_package


def apply_by_group(df: DataFrame, by: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Run ``fn`` on each group as one pandas frame (``applyInPandas``).

    A group is materialized in one task, so use it for groups of bounded size (one
    series, one site); aggregate or salt first when a group can hold a large share
    of the rows.
    """
    ship_package(df.sparkSession)
    return df.groupBy(*by).applyInPandas(fn, schema)
