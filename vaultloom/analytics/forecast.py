"""Forecast daily demand per category.

Trend and weekly seasonality are fitted on shop-wide totals, where the signal-to-noise ratio is higher. A category's
level is its median ratio to that trend, which is robust to outliers such as bulk orders. Both fits use every day
with any sales, with exponentially decaying weights that favour recent days.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.analytics.state import ShopState
from vaultloom.functions.measures import total
from vaultloom.operators.joins import skew_aware_join, union_all
from vaultloom.sources.scratch import materialize

BASELINE_DAYS = 28
# The weighted median requires integer weights, so recency weights (at most 1) are scaled by this factor.
MEDIAN_WEIGHT = 100_000


def forecast_units(
    state: ShopState,
    start_date: date,
    horizon_days: int,
    trend_half_life: int = 91,
    level_half_life: int = 35,
) -> DataFrame:
    """Return daily forecast, actual and baseline units from `start_date` for each category with earlier sales.

    Only orders before `start_date` are used for fitting. The half-lives, in days, control the recency weighting of the
    shop-wide trend and the category level. The baseline is the unweighted mean of the preceding four weeks.
    """
    daily_df = _daily_units(state, start_date, horizon_days).withColumns(
        {
            "offset": F.datediff("order_date", F.lit(start_date)).cast("double"),
            "weekday": F.weekday("order_date"),
        }
    )
    offset, units = F.col("offset"), F.col("units")
    trend = F.zeroifnull(
        F.exp(F.col("mean_log") + F.col("growth") * (offset - F.col("mean_offset")))
    )
    category_window = Window.partitionBy("category")
    weight = F.ceil(
        MEDIAN_WEIGHT * F.least(_recency_weight(level_half_life), F.lit(1.0))
    )
    level = F.percentile(
        F.when(offset < 0, F.try_divide(units, trend)), 0.5, weight
    ).over(category_window)
    return (
        skew_aware_join(
            daily_df,
            _fit_weekday_trends(daily_df.filter(offset < 0), trend_half_life),
            ["weekday"],
            "left",
        )
        .select(
            "category",
            F.col("order_date").alias("forecast_date"),
            (F.zeroifnull(level) * trend).alias("forecast_units"),
            units.alias("actual_units"),
            F.avg(F.when(offset.between(-BASELINE_DAYS, -1), units))
            .over(category_window)
            .alias("baseline_units"),
        )
        .filter(F.col("forecast_date") >= start_date)
    )


def _recency_weight(half_life: int) -> Column:
    return F.pow(F.lit(2.0), F.col("offset") / half_life)


def _fit_weekday_trends(daily_df: DataFrame, half_life: int) -> DataFrame:
    """Fit a log-linear trend to shop-wide units for each weekday using weighted least squares."""

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(_recency_weight(half_life) * value), F.sum(_recency_weight(half_life))
        )

    daily_totals_df = (
        daily_df.groupBy("weekday", "offset")
        .agg(F.sum("units").alias("units"))
        .filter("units > 0")
    )
    offset = F.col("offset")
    log_units = F.log("units")
    # Add 1 to the variance so a weekday with a single observation gets a slope of zero.
    variance = 1 + weighted_mean(offset * offset) - weighted_mean(offset) ** 2
    slope = (
        weighted_mean(offset * log_units)
        - weighted_mean(offset) * weighted_mean(log_units)
    ) / variance
    return daily_totals_df.groupBy("weekday").agg(
        slope.alias("growth"),
        weighted_mean(log_units).alias("mean_log"),
        weighted_mean(offset).alias("mean_offset"),
    )


def _daily_units(state: ShopState, start_date: date, horizon_days: int) -> DataFrame:
    """Return zero-filled daily units per category for all dates with sales plus the baseline and forecast periods."""
    baseline_start = start_date - timedelta(days=BASELINE_DAYS)
    forecast_end = start_date + timedelta(days=horizon_days - 1)
    daily_sales_df = materialize(
        state.sales("order_date", known_products_only=True)
        .filter((F.col("quantity") > 0) & (F.col("order_date") <= forecast_end))
        .groupBy("category", "order_date")
        .agg(F.sum("quantity").alias("units"))
    )
    sales_dates = daily_sales_df.agg(F.collect_set("order_date")).scalar()
    all_dates = F.array_union(
        sales_dates, F.sequence(F.lit(baseline_start), F.lit(forecast_end))
    )
    categories_df = (
        daily_sales_df.filter(F.col("order_date") < start_date)
        .select("category")
        .distinct()
    )
    date_spine_df = categories_df.withColumn("days", all_dates).select(
        "category", F.explode("days").alias("order_date")
    )
    return (
        union_all([daily_sales_df, date_spine_df.withColumn("wanted", F.lit(True))])
        .groupBy("category", "order_date")
        .agg(total("units").alias("units"), F.bool_or("wanted").alias("wanted"))
        .filter("wanted")
        .drop("wanted")
    )
