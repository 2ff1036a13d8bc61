"""Models: per-window simple regression scored as of time, and multiple linear regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def window_regressions(df: DataFrame, keys: Sequence[str], period: str, x: str, y: str,
                       min_distinct_x: int = 2) -> DataFrame:
    """Fit ``y = a + b * x`` by least squares per key and period."""
    return (df.groupBy(*keys, period)
            .agg(F.regr_intercept(y, x).alias("a"), F.regr_slope(y, x).alias("b"),
                 F.count_distinct(x).alias("__dx"))
            .filter(F.col("__dx") >= min_distinct_x).drop("__dx"))


def score_with_previous_model(df: DataFrame, models: DataFrame, keys: Sequence[str],
                              period: str, model_period: str = "model_period") -> DataFrame:
    """Join each row to the model of the latest earlier period of its key.

    The as-of step runs on the small table of distinct (key, period) pairs: a
    running ``max`` of model periods over earlier periods, then one equi-join.
    """
    periods = (df.select(*keys, period).distinct().withColumn("__has_model", F.lit(False))
               .unionByName(models.select(*keys, period).withColumn("__has_model", F.lit(True))))
    w = Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    asof = (periods.groupBy(*keys, period).agg(F.max("__has_model").alias("__has_model"))
            .withColumn(model_period, F.max(F.when(F.col("__has_model"), F.col(period))).over(w))
            .filter(F.col(model_period).isNotNull()).drop("__has_model"))
    m = models.withColumnRenamed(period, model_period)
    return df.join(asof, [*keys, period]).join(m, [*keys, model_period])


def fit_linear_regression(train: DataFrame, features: Sequence[str], label: str,
                          categorical: Sequence[str] = ()):
    """Fit a multiple linear regression (ordinary least squares) with one-hot categoricals."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec", dropLast=True,
                                    handleInvalid="keep"))
        encoded.append(f"{c}__vec")
    stages.append(VectorAssembler(inputCols=[*features, *encoded], outputCol="__features"))
    stages.append(LinearRegression(featuresCol="__features", labelCol=label, predictionCol="prediction",
                                   regParam=0.0, solver="normal"))
    return Pipeline(stages=stages).fit(train)
