"""Daily demand forecasts per product, used for restocking."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.analytics import DEFAULT_REPORTING_DATE
from cartlake.feeds import INVENTORY
from cartlake.functions.counts import fill_default
from cartlake.functions.stock import SALE_TYPE, stock_change
from cartlake.functions.times import utc_date
from cartlake.models import FORECAST_START
from cartlake.operators.cleaning import filter_before_date, filter_timestamped
from cartlake.session import materialize
from cartlake.sources.extract import Extract

# A log2 quantity bucket is confirmed (not an outlier) once the product has sales no more than two
# buckets below it on this many days, regardless of its other sales volume.
_CONFIRMING_DAYS = 3
_CONFIRMING_DOUBLINGS = 2

# With a short history, it is confirmed earlier if those sales reach this count and this share.
_EARLY_SALES = 2
_EARLY_SHARE = 0.05

# A product's weekly pattern gets weight once it deviates from the global pattern by this multiple
# of its noise.
_NOISE_MARGIN = 3


def forecast_sales(
    movements: DataFrame, start: date, days: int = 14, half_life_weeks: int = 4
) -> DataFrame:
    """Return forecast and actual sales for ``days`` days from ``start``, per product sold earlier.

    Most products sell too rarely to show weekly seasonality, so the baseline forecast is the
    product's level times the global seasonality. It shifts towards the product's weekday means to
    the extent that their deviation exceeds noise. All means are exponentially weighted over the
    full history, with a half-life of ``half_life_weeks``. They are computed from plain sums, so
    days without sales need no rows and best sellers need no special handling.
    """
    daily_sales = materialize(_compute_daily_sales(movements, start))
    decay = 0.5 ** (1 / half_life_weeks)
    age, units = F.col("age"), F.col("believed_units")

    def weighted_sum(value: Column) -> Column:
        weighted = F.when(age > 0, value * F.pow(decay, F.floor((age - 1) / 7)))
        # Sum as decimals so the result does not depend on row order.
        return fill_default(F.try_sum(weighted.try_cast("decimal(38, 10)"))).cast(
            "double"
        )

    # Weekday 0 is the first day of the forecast.
    weekday_sums = [
        weighted_sum(F.when(F.pmod(-age, 7) == day, units)) for day in range(7)
    ]
    actuals = [F.sum(F.when(age == -day, F.col("units"))) for day in range(days)]
    products = daily_sales.groupBy("product_id").agg(
        F.max("age").alias("days_on_sale"),
        F.array(*weekday_sums).alias("sums"),
        weighted_sum(units * units).alias("squares"),
        F.array(*actuals).alias("actuals"),
    )
    sold = products.where(F.col("days_on_sale") > 0)
    forecasts = _with_forecast_week(
        sold, _estimate_weekly_seasonality(daily_sales, decay), decay
    )
    return forecasts.select("product_id", "week", F.posexplode("actuals")).select(
        "product_id",
        F.date_add(F.lit(start), "pos").alias("forecast_date"),
        fill_default("col").alias("actual_units"),
        F.round(F.col("week")[F.col("pos") % 7], 4).alias("forecast_units"),
    )


def compute_restock_needs(
    movements: DataFrame, as_of: date, lead_days: int = 14, safety_factor: float = 2.0
) -> DataFrame:
    """Return reorder quantities for products whose stock will not cover ``lead_days`` of demand.

    Safety stock is ``safety_factor`` times the square root of the expected units, which is the
    standard deviation of Poisson demand. Negative stock on hand is treated as zero.
    """
    movements = filter_before_date(movements, as_of)
    expected_demand = (
        forecast_sales(movements, as_of, lead_days)
        .groupBy("product_id")
        .agg(F.round(F.sum("forecast_units"), 2).alias("expected_units"))
    )
    stock = movements.groupBy("product_id").agg(F.sum(stock_change()).alias("on_hand"))
    target_stock = F.round(
        F.col("expected_units") + safety_factor * F.sqrt("expected_units")
    )
    return (
        expected_demand.join(stock, "product_id")
        .withColumn(
            "units_to_order",
            target_stock.cast("long") - F.greatest("on_hand", F.lit(0)),
        )
        .where(F.col("units_to_order") > 0)
    )


def _compute_daily_sales(movements: DataFrame, start: date) -> DataFrame:
    """Sum ``units`` and outlier-capped ``believed_units`` by product and ``age``.

    ``age`` is the number of days before ``start``. One mistyped quantity must not distort a
    product's level, but real bulk sales must be preserved. Sales are therefore bucketed by log2
    quantity, and buckets not confirmed by the product's history are capped at the mean of its
    largest confirmed bucket.
    """
    sales = materialize(
        filter_timestamped(movements.where(F.col("action") == SALE_TYPE))
        .groupBy(
            "product_id",
            F.datediff(F.lit(start), utc_date("timestamp")).alias("age"),
            F.floor(F.log2("quantity")).alias("size"),
        )
        .agg(F.count("*").alias("sales"), F.sum("quantity").alias("units"))
    )
    # Count each day only in its largest bucket, so summing over buckets gives distinct days.
    is_daily_max = F.col("size") == F.max("size").over(
        Window.partitionBy("product_id", "age")
    )
    buckets = (
        sales.where(F.col("age") > 0)
        .withColumn("tops_day", is_daily_max)
        .groupBy("product_id", "size")
        .agg(
            F.sum("sales").alias("n"),
            F.count_if("tops_day").alias("days"),
            (F.sum("units") / F.sum("sales")).alias("mean"),
        )
    )
    window = Window.partitionBy("product_id")
    frame = window.orderBy("size").rangeBetween(
        -_CONFIRMING_DOUBLINGS, Window.unboundedFollowing
    )
    is_recurring = F.sum("days").over(frame) >= _CONFIRMING_DAYS
    min_sales = F.greatest(F.sum("n").over(window) * _EARLY_SHARE, F.lit(_EARLY_SALES))
    is_small = F.col("size") <= _CONFIRMING_DOUBLINGS
    is_confirmed = is_recurring | (F.sum("n").over(frame) >= min_sales) | is_small
    quantity_cap = fill_default(
        F.max(F.when(F.col("is_believed"), F.col("mean"))).over(window), 1
    )
    buckets = buckets.withColumn("is_believed", is_confirmed).withColumn(
        "usual", quantity_cap
    )

    capped_units = F.col("sales") * F.col("usual")
    adjusted_units = F.when(F.col("is_believed"), F.col("units")).otherwise(
        capped_units
    )
    return (
        sales.join(buckets, ["product_id", "size"], "left")
        .groupBy("product_id", "age")
        .agg(
            F.sum("units").alias("units"),
            F.sum(F.round(adjusted_units)).alias("believed_units"),
        )
    )


def _with_forecast_week(
    products: DataFrame, seasonality: list[float], decay: float
) -> DataFrame:
    """Add ``week``: seven daily forecasts, shrinking weekday means towards global seasonality."""
    days_on_sale = F.col("days_on_sale")

    def sum_array(values: Column | str) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    weeks_on_sale = [F.floor((days_on_sale + day) / 7) for day in range(7)]
    weights = F.array(
        *[(1 - F.pow(decay, weeks)) / (1 - decay) for weeks in weeks_on_sale]
    )
    # The first sale is rarely the launch date, so assume at least two half-lives of availability.
    level = sum_array("sums") / F.greatest(
        sum_array("weights"), F.lit(0.75 * 7 / (1 - decay))
    )
    weekday_means = F.zip_with(
        "sums", "weights", lambda units, weight: F.try_divide(units, weight)
    )
    explained_squares = sum_array(
        F.zip_with("sums", "own", lambda units, mean: units * mean)
    )
    variance = (F.col("squares") - explained_squares) / sum_array("weights")
    noise = F.when(days_on_sale > 7, variance * 7 / (sum_array("weights") - 7))
    deviation = sum_array(F.zip_with("own", "shared", lambda a, b: (a - b) ** 2)) / 7
    blend_weight = F.greatest(
        1 - _NOISE_MARGIN * F.try_divide(F.abs(noise), deviation), F.lit(0.0)
    )

    def blend(weekday_mean: Column, baseline: Column) -> Column:
        return baseline + F.col("trust") * fill_default(weekday_mean - baseline)

    return (
        products.withColumn("weights", weights)
        .withColumns({"own": weekday_means, "level": level})
        .withColumn(
            "shared", F.array(*[F.col("level") * factor for factor in seasonality])
        )
        .withColumn("trust", blend_weight)
        .withColumn("week", F.zip_with("own", "shared", blend))
    )


def _estimate_weekly_seasonality(daily_sales: DataFrame, decay: float) -> list[float]:
    """Return seven seasonal factors with mean 1, starting at the forecast's first weekday.

    Each uses the recency-weighted median of that weekday's totals, which is robust to promotions.
    """
    totals = (
        daily_sales.where(F.col("age") > 0)
        .groupBy("age")
        .sum("believed_units")
        .collect()
    )
    factors = np.ones(7)
    for weekday in range(7):
        if weekday_totals := sorted(row for row in totals if -row.age % 7 == weekday):
            ages, units = np.array(weekday_totals).T
            weights = decay ** ((ages - ages.min()) / 7)
            factors[weekday] += np.quantile(
                units, 0.5, weights=weights, method="inverted_cdf"
            )
    return (factors / factors.mean()).tolist()


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the extract's last two weeks from the earlier weeks, alongside actual sales."""
    return forecast_sales(Extract(spark, data_dir).clean(INVENTORY), FORECAST_START)


def restock_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reorder quantities needed to cover the two weeks after the extract ends."""
    movements = Extract(spark, data_dir).stored_clean(INVENTORY, without=["event_id"])
    return compute_restock_needs(movements, DEFAULT_REPORTING_DATE)
