"""A linear forecast from yesterday and last week, fitted for every entity at once.

Least squares with two inputs needs only means, variances and covariances,
which are window aggregates over the partitioning that the features already
have: no join, no further shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.series import whole_entity

# Spreads below this part of a series' size are rounding errors.
ROUNDING = 1e-12


def linear_lag_predictions(model_rows: DataFrame) -> DataFrame:
    """Test-day predictions of ``y = a + b * lag_1 + c * lag_7``, fitted on the training rows.

    Inputs that do not vary get no weight; of two inputs that move as one,
    only the first is used.  A constant training series predicts itself.
    """
    def over_training(aggregate, *names: str) -> Column:
        return aggregate(*[F.when(~F.col("is_test"), F.col(n)) for n in names]).over(whole_entity())

    columns = {"_y": ("y",), "_1": ("lag_1",), "_7": ("lag_7",)}
    stats = [over_training(F.avg, *names).alias(f"mean{key}") for key, names in columns.items()]
    stats += [over_training(F.var_pop, *names).alias(f"var{key}") for key, names in columns.items()]
    stats += [over_training(F.covar_pop, "lag_1", "lag_7").alias("cov_17"),
              over_training(F.covar_pop, "lag_1", "y").alias("cov_1y"),
              over_training(F.covar_pop, "lag_7", "y").alias("cov_7y")]
    fitted = model_rows.select("entity", "date", "y", "is_test", "lag_1", "lag_7", *stats).where("is_test")

    def varies(key: str) -> Column:
        return F.sqrt(f"var{key}") > ROUNDING * F.abs(f"mean{key}")

    v1, v7, c17, c1y, c7y = (F.col(c) for c in ("var_1", "var_7", "cov_17", "cov_1y", "cov_7y"))
    independent = 1 - (c17 / v1) * (c17 / v7)
    both = varies("_1") & varies("_7")
    zero = F.lit(0.0)
    slope_1 = (F.when(~varies("_y") | ~varies("_1"), zero)
               .when(both & (independent > ROUNDING), (c1y / v1 - (c17 / v1) * (c7y / v7)) / independent)
               .otherwise(c1y / v1))
    slope_7 = (F.when(~varies("_y") | ~varies("_7"), zero)
               .when(~varies("_1"), c7y / v7)
               .when(independent > ROUNDING, (c7y / v7 - (c17 / v7) * (c1y / v1)) / independent)
               .otherwise(zero))
    prediction = (F.col("mean_y") + slope_1 * (F.col("lag_1") - F.col("mean_1"))
                  + slope_7 * (F.col("lag_7") - F.col("mean_7")))
    return fitted.select("entity", "date", F.lit("LinearLag").alias("model"), F.col("y").alias("actual"),
                         prediction.alias("prediction"))
