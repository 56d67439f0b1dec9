"""Price elasticity estimation and demand forecasting per product."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.counting import log
from tillhouse.functions.aggregates import sum_if
from tillhouse.functions.dates import utc_day
from tillhouse.plans import facts
from tillhouse.plans.dimensions import PRODUCT
from tillhouse.plans.silver import is_sale
from tillhouse.scratch import materialise

_LOOKBACK_WEEKS = (4, 8, 16)
_QUANTILES = (0.5, 0.75, 0.875)
_SPREAD_WEIGHTS = [step / 8 for step in range(-8, 17)]
_OFFSETS = [0.0, 2.0, 4.0, 8.0]


def estimate_price_elasticity(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Regress ln(quantity) on ln(price) by least squares, per product sold at multiple prices."""
    sales = facts.join_as_of_invoice_day(
        lines.where(is_sale()), PRODUCT, dim_product, "unit_price"
    )
    log_columns = F.log("quantity"), F.log("unit_price")
    return (
        sales.where(F.col("unit_price") > 0)
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("unit_price").alias("price_count"),
            (F.round(F.regr_slope(*log_columns), 8) + 0.0).alias("elasticity"),
            (F.round(F.regr_intercept(*log_columns), 8) + 0.0).alias("intercept"),
        )
        .where(F.col("price_count") > 1)
    )


@dataclass(frozen=True)
class ForecastModel:
    """Parameters of the forecast ``max(level + lean * spread - offset, 0)``.

    The level is the winsorised mean of the product's sales over the last ``weeks``, with weekly
    totals capped at the product's own ``quantile``. The spread is that cap minus the level. This
    is robust to outliers such as mistyped quantities, and preserves steady sales at any volume.
    ``lean`` weights the spread to capture the trend and skew shared by volatile products.
    ``offset`` shifts slow-moving products from their mean towards their median, which minimises
    absolute error.
    """

    weeks: int = 8
    quantile: float = 0.75
    lean: float = 0.0
    offset: float = 0.0


def forecast(lines: DataFrame, cut_off: date, horizon: int = 14) -> DataFrame:
    """Return each product's forecast and actual units for ``horizon`` days from ``cut_off``.

    Parameters are tuned by backtesting on the days just before the cut-off, so no data from the
    cut-off onwards leaks into the forecast.
    """
    day = F.datediff(utc_day("invoice_date"), F.lit(cut_off)).alias("day")
    sale_lines = lines.where(is_sale()).select("stock_code", day, "quantity").dropna()
    daily_sales = sale_lines.groupBy("stock_code", "day").agg(
        F.sum("quantity").alias("quantity")
    )
    sales = materialise(daily_sales.where(F.col("day") < horizon))

    model = _grid_search(
        _compute_sales_levels(sales.withColumn("day", F.col("day") + horizon), horizon)
    )
    log.info("demand model: %s", model)
    matches_model = (F.col("weeks") == model.weeks) & (
        F.col("quantile") == model.quantile
    )
    predicted = _predict(F.lit(model.lean), F.lit(model.offset)).alias("forecast_units")
    levels = _compute_sales_levels(sales, horizon).where(matches_model)
    return levels.select("stock_code", "baseline_units", "actual_units", predicted)


def _predict(spread_weight: Column, offset: Column) -> Column:
    return F.greatest(
        F.col("level") + spread_weight * F.col("spread") - offset, F.lit(0.0)
    )


def _compute_sales_levels(sales: DataFrame, horizon: int) -> DataFrame:
    """Compute baseline and actual units, plus ``level`` and ``spread`` per lookback and quantile.

    Only products sold before day 0 are included.
    """
    day = F.col("day")
    weeks_ago = F.floor((-1 - day) / 7)
    weekly_units = (
        sum_if(weeks_ago == lag, "quantity") for lag in range(_LOOKBACK_WEEKS[-1])
    )
    num_weeks = F.least(
        "weeks", F.greatest(F.floor(-F.col("first_day") / 7), F.lit(1))
    ).cast("int")
    cap = F.col("recent")[F.floor(F.col("quantile") * (num_weeks - 1)).cast("int")]
    winsorised_sum = F.aggregate(
        "recent", F.lit(0.0), lambda acc, x: acc + F.least(x, cap)
    )
    return (
        sales.groupBy("stock_code")
        .agg(
            F.min(day).alias("first_day"),
            sum_if(day.between(-horizon, -1), "quantity").alias("baseline_units"),
            sum_if(day.between(0, horizon - 1), "quantity").alias("actual_units"),
            F.array(*weekly_units).alias("weekly"),
        )
        .where(F.col("first_day") < 0)
        .withColumn("weeks", F.explode(F.lit(list(_LOOKBACK_WEEKS))))
        .withColumn("recent", F.sort_array(F.slice("weekly", 1, num_weeks)))
        .withColumn("quantile", F.explode(F.lit(list(_QUANTILES))))
        .withColumn("level", winsorised_sum / num_weeks * horizon / 7)
        .withColumn("spread", cap * horizon / 7 - F.col("level"))
    )


def _grid_search(levels: DataFrame) -> ForecastModel:
    """Search a fixed parameter grid in one pass. Return the defaults if there is no history."""
    error = F.abs(_predict(F.col("lean"), F.col("offset")) - F.col("actual_units"))
    parameters = ["weeks", "quantile", "lean", "offset"]
    best_params = (
        levels.withColumn("lean", F.explode(F.lit(_SPREAD_WEIGHTS)))
        .withColumn("offset", F.explode(F.lit(_OFFSETS)))
        .groupBy(*parameters)
        # Round to integers so that the sum doesn't depend on row order.
        .agg(F.sum(F.rint(100 * error)).alias("error"))
        .orderBy("error", F.abs("lean"), *parameters)
        .select(*parameters)
        .first()
    )
    return ForecastModel(*best_params) if best_params else ForecastModel()
