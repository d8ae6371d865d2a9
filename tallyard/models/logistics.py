"""Logistics models: daily depot demand and carrier transit times."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.times import truncate_to_day, hours_between, timestamp_ntz_lit
from tallyard.models import lifecycle
from tallyard.operators.calendars import fill_missing_periods
from tallyard.operators.joins import lookup_join
from tallyard.plans.shop import get_current_orders, build_parcel_trips
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load

# Categorical features are hashed into this many buckets, so no value is dropped regardless of cardinality.
NUM_HASHED_FEATURES = 2**14
LEVEL_HALF_LIFE_DAYS = 28
# Smooth each weekday factor with a prior of this many average days, which stabilises it for new depots.
PRIOR_DAYS = 1
# Shrink the trend, to zero if it is within this many standard errors, to avoid extrapolating noise.
TREND_SIGNIFICANCE_THRESHOLD = 2


def transit_time_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = lifecycle.CUTOFF,
) -> DataFrame:
    """Return the predicted and actual transit hours of each delivered parcel picked up on or after the cutoff.

    Carrier, destination and weekday are known at pickup and have multiplicative effects, so a ridge
    regression is trained on the log-transformed hours of parcels delivered before the cutoff. Mean
    absolute error is reported against a baseline that always predicts the training median.
    """
    store = Store(spark, out_dir)
    trips_df = build_parcel_trips(load(spark, data_dir, "parcel_scans"), "order_id")
    trips_df = trips_df.where(F.col("ended_at") >= F.col("started_at"))
    destinations_df = get_current_orders(
        load(spark, data_dir, "shop_orders"), "ship_to.country"
    )
    feature_groups = [("carrier",), ("country",), ("weekday",), ("carrier", "weekday")]
    parcels_df = materialize(
        lookup_join(trips_df, destinations_df, "order_id")
        .withColumn("weekday", F.weekday(truncate_to_day("started_at")))
        .select(
            *trips_df.columns,
            hours_between("started_at", "ended_at").alias("actual_hours"),
            F.array(
                *(F.to_json(F.struct(*col_names)) for col_names in feature_groups)
            ).alias("traits"),
        )
    )
    train_df = parcels_df.where(F.col("ended_at") < timestamp_ntz_lit(cutoff))
    model = lifecycle.fit_and_save_model(
        store,
        train_df.withColumn("label", F.log1p("actual_hours")),
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=NUM_HASHED_FEATURES
        ),
        LinearRegression(regParam=0.005, solver="l-bfgs", maxIter=30),
    )
    predicted_hours = F.round(
        F.greatest(F.expm1("prediction"), F.lit(0.0)), lifecycle.DECIMALS
    ).alias("predicted_hours")
    scored_df = model.transform(
        parcels_df.where(F.col("started_at") >= timestamp_ntz_lit(cutoff))
    )
    predictions_df = lifecycle.save_predictions(
        store, scored_df.select("parcel_no", "carrier", "actual_hours", predicted_hours)
    )

    evaluation_df = predictions_df.withColumn(
        "median", train_df.agg(F.percentile_approx("actual_hours", 0.5)).scalar()
    )
    mae, baseline_mae = evaluation_df.agg(
        *(
            F.avg(F.abs(F.col(prediction_col) - F.col("actual_hours")))
            for prediction_col in ("predicted_hours", "median")
        )
    ).first()
    lifecycle.publish(
        store, "transit times", mean_absolute_error=mae, baseline_error=baseline_mae
    )
    return predictions_df


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 6, 17),
    days: int = 14,
) -> DataFrame:
    """Return each depot's forecast and actual issued units for the `days` days starting at the cutoff.

    Each depot's model is a weekday seasonality factor times a recency-weighted linear trend. The
    models are fitted on daily totals, so each depot has one row per day regardless of volume.
    """
    store = Store(spark, out_dir)
    demand_df = (
        load(spark, data_dir, "stock_moves")
        .where((F.col("move_type") == "issue") & (F.col("units") > 0))
        .select(
            "move_id",
            "depot",
            F.datediff(truncate_to_day("moved_at"), F.lit(cutoff)).alias("day"),
            "units",
        )
        .where(F.col("day") < days)
        .distinct()
        .groupBy("depot", "day")
        .agg(F.sum("units").alias("units"))
    )
    daily_series_df = fill_missing_periods(
        demand_df, "day", ["depot"], last=F.lit(days - 1)
    )
    forecasts_df = lifecycle.save_predictions(
        store,
        _with_level(_with_weekday_factor(daily_series_df))
        .where((F.col("day") >= 0) & F.col("level").isNotNull())
        .select(
            "depot",
            F.date_add(F.lit(cutoff), "day").alias("forecast_date"),
            F.col("units").alias("actual_units"),
            F.greatest(F.col("level") * F.col("factor"), F.lit(0.0)).alias(
                "forecast_units"
            ),
        ),
    )
    total_abs_error = F.sum(F.abs(F.col("forecast_units") - F.col("actual_units")))
    wape = forecasts_df.agg(
        F.try_divide(total_abs_error, F.sum("actual_units"))
    ).first()[0]
    lifecycle.publish(store, "demand forecast", error_share=wape)
    return forecasts_df


def _with_weekday_factor(daily_series_df: DataFrame) -> DataFrame:
    """Add the seasonality `factor`: the smoothed ratio of the weekday's demand to the depot average before `day` 0."""
    depot_window = Window.partitionBy("depot")
    weekday_window = Window.partitionBy("depot", F.pmod("day", F.lit(7)))
    past_units = F.when(F.col("day") < 0, F.col("units"))
    relative_units = F.coalesce(
        F.sum(past_units).over(weekday_window), F.lit(0)
    ) / F.avg(past_units).over(depot_window)
    factor = (relative_units + PRIOR_DAYS) / (
        F.count(past_units).over(weekday_window) + PRIOR_DAYS
    )
    return daily_series_df.withColumn("factor", factor)


def _with_level(daily_series_df: DataFrame) -> DataFrame:
    """Add `level`: a weighted least-squares trend fitted to the deseasonalised units before `day` 0."""
    depot_window = Window.partitionBy("depot")
    day = F.col("day")
    adjusted_units = F.col("units") / F.col("factor")
    weight = F.when(day < 0, F.pow(2.0, day / LEVEL_HALF_LIFE_DAYS) * F.col("factor"))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(depot_window) / F.sum(weight).over(
            depot_window
        )

    x = F.col("x")
    y = F.col("y")
    slope = F.col("slope")
    residual_term = weight * x * (y - slope * x)
    slope_variance = F.try_divide(
        F.sum(residual_term**2).over(depot_window),
        F.sum(weight * x * x).over(depot_window) ** 2,
    )
    shrinkage_factor = F.greatest(
        1 - F.try_divide(TREND_SIGNIFICANCE_THRESHOLD**2 * slope_variance, slope**2),
        F.lit(0.0),
    )
    return (
        daily_series_df.withColumns(
            {
                "x": day - weighted_mean(day),
                "y": adjusted_units - weighted_mean(adjusted_units),
            }
        )
        .withColumn(
            "slope",
            F.coalesce(
                F.try_divide(weighted_mean(x * y), weighted_mean(x * x)), F.lit(0.0)
            ),
        )
        .withColumn(
            "level", weighted_mean(adjusted_units) + shrinkage_factor * slope * x
        )
    )
