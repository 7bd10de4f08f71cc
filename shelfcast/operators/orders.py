"""Order quantities from forecasts and stock counts, and a simulation of weekly replenishment against actual sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.functions.numbers import clip_at_zero
from shelfcast.operators.frames import cross_join_values
from shelfcast.operators.inventory import (
    SERVICE_LEVELS,
    StockPolicy,
    demand_over,
    stock_at,
)
from shelfcast.operators.runs import RUN_KEY, RUN_SERIES_KEY, DAYS_PER_WEEK
from shelfcast.operators.segments import VOLATILE
from shelfcast.operators.series import days_between, join_series, pack_series

AUTO = "auto"
REVIEW = "review"
INCOMPLETE = "incomplete"
REPLAY_WEEKS = 4

# Prevents floating-point error from rounding an order up by an extra unit.
_ORDER_TOLERANCE = 1e-6


def with_stock_position(
    df: DataFrame, stock_counts: DataFrame, sales: DataFrame, default_lead_days: int
) -> DataFrame:
    """Add each series' stock ``position`` and ``lead_days`` as of the row's ``cutoff``.

    The position is on-hand plus on-order stock at the latest count in the preceding week, minus subsequent
    sales. It is null if there is no such count. Missing or non-positive lead times use the default.
    """
    day_before_cutoff = F.date_sub("cutoff", 1)
    stock_count = F.col("count")
    packed_counts = pack_series(
        stock_counts.filter(F.isnotnull("on_hand")),
        ["on_hand", "on_order", "lead_days"],
    )
    latest_count = arrays.last_element(
        days_between(F.date_sub("cutoff", DAYS_PER_WEEK), day_before_cutoff)
    )
    with_count = (
        join_series(df, packed_counts, "left")
        .withColumn("count", latest_count)
        .drop("days")
    )

    sales_since_count = F.zeroifnull(
        arrays.total(
            days_between(F.date_add(stock_count["date"], 1), day_before_cutoff)["sales"]
        )
    )
    return join_series(with_count, pack_series(sales), "left").select(
        *df.columns,
        F.when(stock_count["lead_days"] > 0, stock_count["lead_days"])
        .otherwise(default_lead_days)
        .alias("lead_days"),
        (
            stock_count["on_hand"]
            + F.zeroifnull(stock_count["on_order"])
            - sales_since_count
        ).alias("position"),
    )


def compute_order_quantities(outlooks: DataFrame, policy: StockPolicy) -> DataFrame:
    """Compute whole-unit order quantities covering the lead time plus one week, and assign each a ``route``.

    ``outlooks`` holds rows of ``latest_outlooks`` with a ``segment`` and a stock position.
    """

    def compute_quantity(z_score: float) -> Column:
        shortfall = (
            F.col("demand")
            + z_score * F.col("sigma_error") * F.sqrt("lead_days")
            - F.col("position")
        )
        return F.ceil(clip_at_zero(shortfall - _ORDER_TOLERANCE))

    route = (
        F.when(F.isnull("order_95"), INCOMPLETE)
        .when(F.col("segment") == VOLATILE, REVIEW)
        .otherwise(AUTO)
    )
    return (
        outlooks.withColumn(
            "demand", demand_over(F.col("lead_days").cast("bigint") + DAYS_PER_WEEK)
        )
        .withColumns(
            {
                "order_95": compute_quantity(policy.z_95),
                "order_99": compute_quantity(policy.z_99),
            }
        )
        .select(
            *RUN_SERIES_KEY,
            "lead_days",
            "position",
            "demand",
            "order_95",
            "order_99",
            route.alias("route"),
        )
    )


def filter_fully_paired_series(
    paired: DataFrame, n_days: int = REPLAY_WEEKS * DAYS_PER_WEEK
) -> DataFrame:
    """Keep each run's series with forecast-actual pairs for all of the first ``n_days``, packed as ``days`` and clipped at 0."""
    clipped_day = F.struct(
        "date",
        *(F.greatest(name, F.lit(0)).alias(name) for name in ("sales", "sales_pred")),
    )
    grouped = paired.filter(
        F.datediff("date", "cutoff").between(0, n_days - 1)
    ).groupBy(*RUN_SERIES_KEY)
    return grouped.agg(F.sort_array(F.collect_list(clipped_day)).alias("days")).filter(
        F.size("days") == n_days
    )


def _simulate_series_inventory(safety_stock: Column) -> Column:
    """Simulate inventory over a row's ``days``, accumulating lost sales (``lost``) and closing stock (``held``).

    Each week, receive the previous order and reorder up to two weeks of forecast demand plus safety stock.
    """

    def sum_forecast(start_index: Column, n_days: int) -> Column:
        return F.aggregate(
            F.slice("days.sales_pred", start_index + 1, n_days),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    def build_state(**fields: Column) -> Column:
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def simulate_day(state: Column, day: Column) -> Column:
        day_index = F.datediff(day["date"], "cutoff")
        is_week_start = day_index % DAYS_PER_WEEK == 0
        opening_stock = state["stock"] + F.when(
            is_week_start, state["on_order"]
        ).otherwise(0.0)
        order_quantity = clip_at_zero(
            sum_forecast(day_index, 2 * DAYS_PER_WEEK) + safety_stock - opening_stock
        )
        closing_stock = clip_at_zero(opening_stock - day["sales"])
        return build_state(
            stock=closing_stock,
            on_order=F.when(is_week_start, order_quantity).otherwise(state["on_order"]),
            lost=state["lost"] + clip_at_zero(day["sales"] - opening_stock),
            held=state["held"] + closing_stock,
        )

    zero = F.lit(0.0)
    initial_state = build_state(
        stock=sum_forecast(F.lit(0), DAYS_PER_WEEK) + safety_stock,
        on_order=zero,
        lost=zero,
        held=zero,
    )
    return F.aggregate("days", initial_state, simulate_day)


def simulate_inventory(series: DataFrame) -> DataFrame:
    """Simulate lost sales and stock levels per run, segment and service level.

    ``series`` holds rows of ``filter_fully_paired_series`` with safety stock columns.
    """
    outcomes = cross_join_values(series, service_level=SERVICE_LEVELS).withColumns(
        {
            "outcome": _simulate_series_inventory(stock_at(F.col("service_level"))),
            "units": arrays.total(F.col("days.sales")),
        }
    )
    demand_units = F.sum("units")
    lost_units = F.sum("outcome.lost")
    return outcomes.groupBy(*RUN_KEY, "segment", "service_level").agg(
        F.count("*").alias("n_series"),
        demand_units.alias("demand_units"),
        lost_units.alias("lost_units"),
        (1 - F.try_divide(lost_units, demand_units)).alias("fill_rate"),
        F.sum(F.col("outcome.held") / F.size("days")).alias("mean_stock"),
    )
