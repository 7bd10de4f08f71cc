"""Forecast accuracy metrics as aggregate expressions over ``sales`` and a forecast column.

A pair is a row where both actual and forecast are non-null. Metrics pool all pairs in a group,
so slow-moving items carry less weight than fast-moving ones, and are null for groups with no pairs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FORECAST_COLUMN = "sales_pred"


def residual(forecast: str = FORECAST_COLUMN) -> Column:
    """Return actual minus forecast for each row. Positive values indicate an under-forecast."""
    return F.col("sales") - F.col(forecast)


def n_pairs(forecast: str = FORECAST_COLUMN) -> Column:
    """Count the rows where both actual and forecast are non-null."""
    return F.count(residual(forecast))


def rmse(forecast: str = FORECAST_COLUMN) -> Column:
    """Return the root mean squared error."""
    error = residual(forecast)
    return F.sqrt(F.avg(error * error))


def mae(forecast: str = FORECAST_COLUMN) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(residual(forecast)))


def total_absolute_sales(forecast: str = FORECAST_COLUMN) -> Column:
    """Sum absolute sales over rows with a non-null forecast."""
    return F.sum(F.when(F.col(forecast).isNotNull(), F.abs("sales")))


def wape(forecast: str = FORECAST_COLUMN) -> Column:
    """Return total absolute error over total absolute sales (WAPE), which tolerates zero-sales days."""
    return F.try_divide(
        F.sum(F.abs(residual(forecast))), total_absolute_sales(forecast)
    )


def bias(forecast: str = FORECAST_COLUMN) -> Column:
    """Return the mean residual."""
    return F.avg(residual(forecast))


def residual_stddev(forecast: str = FORECAST_COLUMN) -> Column:
    """Return the sample standard deviation of the residuals, which is unaffected by a constant bias."""
    return F.stddev_samp(residual(forecast))


def error_metrics(forecast: str = FORECAST_COLUMN) -> list[Column]:
    """Return aliased ``n_pairs``, ``rmse``, ``mae`` and ``wape`` expressions for use in ``agg``."""
    return [
        metric(forecast).alias(metric.__name__) for metric in (n_pairs, rmse, mae, wape)
    ]
