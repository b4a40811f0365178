"""Daily request forecasts per city."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, month

from recadero.analytics.demand import daily_requests
from recadero.domain import Calendar
from recadero.functions.temporal import iso_weekday
from recadero.operators.reshape import grand_total
from recadero.session import materialize
from recadero.warehouse.star import StarLocation, open_star

DEFAULT_FIRST_DAY = date(2025, 10, 1)

# Half-life of the exponential decay applied to requests when computing each city's share.
SHARE_HALF_LIFE_DAYS = 180


def demand_forecast(
    spark: SparkSession,
    source: StarLocation,
    *,
    first_day: date = DEFAULT_FIRST_DAY,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Forecast requests per city from ``first_day`` to the calendar's end, using only earlier days.

    Most cities have too few requests to model individually, so the forecast is top-down: the
    national total is forecast first, then allocated by each city's recent share of it.
    """
    daily_df = materialize(daily_requests(open_star(spark, source, calendar)))
    age_days = datediff(lit(first_day), "day")
    history_df = daily_df.filter(age_days > 0)
    horizon_df = daily_df.filter(age_days <= 0)

    city_weights = history_df.groupBy("ciudad_id").agg(
        F.sum(col("requests") * F.pow(0.5, age_days / SHARE_HALF_LIFE_DAYS)).alias(
            "weight"
        )
    )
    city_shares = city_weights.filter(col("weight") > 0).withColumn(
        "share", col("weight") / grand_total(city_weights, "weight")
    )
    daily_totals = (
        daily_df.groupBy("day")
        .agg(F.sum("requests").alias("label"))
        .withColumn("age", age_days)
    )
    return (
        horizon_df.join(city_shares, "ciudad_id")
        .join(_national_forecast(materialize(daily_totals)), "day")
        .select(
            "ciudad_id",
            "day",
            col("requests").alias("actual_requests"),
            (col("share") * col("prediction")).alias("forecast_requests"),
        )
    )


def _national_forecast(daily_totals: DataFrame) -> DataFrame:
    """Predict daily totals with a Poisson regression on weekday, month and trend.

    The training period starts on the day of the first request. The trend is held at its last value
    because a short or irregular history would not support extrapolation.
    """
    history_df = daily_totals.filter(col("age") > 0)
    max_age_days = history_df.filter(col("label") > 0).agg(F.max("age")).first()[0]
    if max_age_days is None:
        return daily_totals.select("day", lit(0.0).alias("prediction"))

    feature_exprs = {
        "trend": greatest("age", lit(1)) / 365,
        **{f"weekday_{n}": iso_weekday(col("day")) == n for n in range(1, 8)},
        **{f"month_{n}": month("day") == n for n in range(1, 13)},
    }
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
    features_df = assembler.transform(daily_totals.withColumns(feature_exprs))
    regression = GeneralizedLinearRegression(family="poisson", regParam=1e-3, tol=1e-3)
    model = regression.fit(features_df.filter(col("age").between(1, max_age_days)))
    return model.transform(features_df).select("day", "prediction")
