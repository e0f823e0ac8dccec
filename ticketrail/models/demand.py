"""Daily demand forecast for the next week."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.errors import SettingError
from ticketrail.functions.times import instant
from ticketrail.operators.enrich import RESTAURANTS
from ticketrail.sources.tables import ORDERS, open_source
from ticketrail.storage.workspace import materialize

DAYS_PER_WEEK = 7


def daily_demand_forecast(
    spark: SparkSession,
    source: str,
    *,
    first_day: str = "2025-01-06",
    weeks: int = 10,
    prior_orders: int = 2000,
) -> DataFrame:
    """Forecast each category's daily orders for the week after ``weeks`` weeks of history.

    A category's weekly totals are extrapolated with a least-squares trend and allocated to days by its weekday
    seasonality. Trend and seasonality are both shrunk toward the global estimates, as if the category had
    ``prior_orders`` additional average orders, which stabilizes small categories. Only a few sums per
    category are needed, so days without orders do not have to be zero-filled.
    """
    if weeks < 2:
        raise SettingError("A trend takes at least two weeks of history")
    tables = open_source(spark, source)
    start_date = instant(first_day).cast("date")
    orders = tables.read(ORDERS).withColumn(
        "age", F.datediff(F.col("created_at").cast("date"), start_date)
    )
    orders = RESTAURANTS.attach(
        orders.filter(F.col("age").between(0, (weeks + 1) * DAYS_PER_WEEK - 1)), tables
    )
    orders = orders.filter("category IS NOT NULL")
    order_days = orders.selectExpr(
        "category",
        f"age div {DAYS_PER_WEEK} AS week",
        f"age % {DAYS_PER_WEEK} AS weekday",
    )

    is_history = F.col("week") < weeks
    mean_week = (weeks - 1) / 2
    category_stats = materialize(
        order_days.groupBy("category")
        .agg(
            F.count_if(is_history).alias("orders"),
            F.sum(F.when(is_history, F.col("week") - mean_week)).alias("lateness"),
            F.array(
                *(
                    F.count_if(is_history & (F.col("weekday") == day))
                    for day in range(DAYS_PER_WEEK)
                )
            ).alias("pattern"),
            F.array(
                *(
                    F.count_if(~is_history & (F.col("weekday") == day))
                    for day in range(DAYS_PER_WEEK)
                )
            ).alias("actuals"),
        )
        .filter("orders > 0")
    )
    global_stats = category_stats.select(
        F.struct(
            (F.sum("lateness") / F.sum("orders")).alias("lateness"),
            F.array(
                *(
                    F.sum(F.col("pattern")[day]) / F.sum("orders")
                    for day in range(DAYS_PER_WEEK)
                )
            ).alias("pattern"),
        )
    )
    daily_stats = category_stats.withColumn("typical", global_stats.scalar()).select(
        "*", F.posexplode("actuals").alias("weekday", "actual")
    )

    def shrink_to_prior(measure: str) -> Column:
        return F.expr(
            f"({measure} + {prior_orders} * typical.{measure}) / (orders + {prior_orders})"
        )

    week_variance = (weeks**2 - 1) / 12
    weekly_forecast = (
        F.col("orders")
        / weeks
        * (1 + shrink_to_prior("lateness") / week_variance * (weeks - mean_week))
    )
    forecast = F.greatest(weekly_forecast, F.lit(0.0)) * shrink_to_prior(
        "pattern[weekday]"
    )
    day = F.date_add(start_date, F.col("weekday") + weeks * DAYS_PER_WEEK)
    return daily_stats.select(
        "category", day.alias("day"), "actual", forecast.alias("forecast")
    )
