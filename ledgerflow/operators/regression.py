"""Per (user, expense category) least-squares models of amount on calendar parts.

Each group is reduced to its moments by an ordinary aggregate (means,
population covariances), so a category with millions of rows costs one
partial aggregate row per task.  The 3 x 3 systems are then solved in an
Arrow-batched pandas UDF over one row per group, with a pseudo-inverse so
that constant or collinear inputs get the minimum-norm slopes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerflow.functions.calendar import day_of_week
from ledgerflow.session import ship_package

MIN_ROWS = 10
X = ["month", "day_of_week", "hour_of_day"]
_PAIRS = [(i, j) for i in range(3) for j in range(i, 3)]


SLOPES = StructType([StructField(n, DoubleType())
                     for n in ("slope_month", "slope_day_of_week", "slope_hour")])


@pandas_udf(SLOPES)
def _solve(cov: pd.Series, cxy: pd.Series) -> pd.DataFrame:
    parts, m = np.array(cov.tolist(), float).reshape(-1, len(_PAIRS)), np.zeros((len(cov), 3, 3))
    for k, (i, j) in enumerate(_PAIRS):
        m[:, i, j] = m[:, j, i] = parts[:, k]
    slopes = np.linalg.pinv(m, rcond=1e-10, hermitian=True) @ np.array(cxy.tolist(), float).reshape(-1, 3, 1)
    return pd.DataFrame(slopes[:, :, 0], columns=["slope_month", "slope_day_of_week", "slope_hour"])


def category_amount_models(tx: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Intercept and slopes on (month, weekday, hour), mean and sample deviation."""
    d = F.col("date")
    rows = tx.where((F.col("type") == "Expense") & d.isNotNull()).select(
        "user_id", "category", F.col("amount").cast("double").alias("y"),
        F.month(d).cast("double").alias("month"), day_of_week(d).cast("double").alias("day_of_week"),
        F.hour(d).cast("double").alias("hour_of_day"))
    m = (rows.groupBy("user_id", "category")
         .agg(F.count(F.lit(1)).alias("rows"),
              F.avg("y").alias("avg_amount"), F.stddev_samp("y").alias("std_amount"),
              *[F.avg(x).alias(f"mean_{x}") for x in X],
              F.array(*[F.covar_pop(X[i], X[j]) for i, j in _PAIRS]).alias("cov"),
              F.array(*[F.covar_pop(x, "y") for x in X]).alias("cxy"))
         .where(F.col("rows") >= min_rows))
    ship_package(tx.sparkSession)
    s = m.withColumn("_b", _solve("cov", "cxy"))
    slopes = [F.col("_b.slope_month"), F.col("_b.slope_day_of_week"), F.col("_b.slope_hour")]
    intercept = F.col("avg_amount") - sum((b * F.col(f"mean_{x}") for b, x in zip(slopes, X)),
                                          F.lit(0.0))
    return s.select("user_id", "category", intercept.alias("intercept"),
                    slopes[0].alias("slope_month"), slopes[1].alias("slope_day_of_week"),
                    slopes[2].alias("slope_hour"), "avg_amount", "std_amount", "rows")


def category_spend_estimates(models: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply the (user, category) model to each request; NULL where none exists."""
    j = requests.join(models, ["user_id", "category"], "left")
    pred = (F.col("intercept") + F.col("slope_month") * F.col("month")
            + F.col("slope_day_of_week") * F.col("day_of_week")
            + F.col("slope_hour") * F.col("hour_of_day"))
    return j.select("request_id", "user_id", "category", pred.alias("predicted"),
                    "avg_amount", "std_amount")
