"""Revenue reports. Orders are valued at the product's list price in the given state."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.analytics.state import ShopState
from vaultloom.functions.hashing import all_not_null
from vaultloom.functions.instants import timestamp_literal
from vaultloom.functions.measures import month_of, total
from vaultloom.model import Source
from vaultloom.operators.history import position
from vaultloom.operators.joins import skew_aware_join, union_all
from vaultloom.shop import ORDERS, PRODUCTS

TRAILING_DAYS = 28


def rollup(state: ShopState) -> DataFrame:
    """Aggregate orders, customers, units and revenue by category and month, with subtotals and a grand total."""
    sales = state.sales("customer_id", "order_date").withColumn(
        "order_month", month_of("order_date")
    )
    # A cube over empty input has no grand total row, so add an all-null placeholder row to guarantee one.
    padded_sales = union_all(
        [sales, sales.sparkSession.range(1, numPartitions=1).drop("id")]
    )
    sales_cube = padded_sales.cube("category", "order_month").agg(
        (F.grouping("category") == 1).alias("all_categories"),
        (F.grouping("order_month") == 1).alias("all_months"),
        F.count("order_id").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
        total("quantity").alias("units"),
        total("amount").alias("revenue"),
    )
    return sales_cube.filter("n_orders > 0 OR (all_categories AND all_months)").select(
        "all_categories",
        "all_months",
        "category",
        "order_month",
        "n_orders",
        "n_customers",
        "units",
        "revenue",
    )


def restatement(state: ShopState, reported_at: datetime) -> DataFrame:
    """Compare monthly orders and revenue as of `reported_at` with current values, in one pass over the orders."""
    orders = _get_as_of_and_latest(
        state, ORDERS, ["product_id", "order_date", "quantity"], reported_at
    )
    prices = _get_as_of_and_latest(state, PRODUCTS, ["price"], reported_at).selectExpr(
        "product_id", "`then`.price AS price_then", "now.price AS price_now"
    )
    order_versions = (
        orders.selectExpr(
            "order_id",
            "stack(2, false, `then`, true, now) AS (is_now, row)",
            "`then` IS NULL AS is_new",
        )
        .filter("row IS NOT NULL")
        .select("order_id", "is_now", "is_new", "row.*")
    )
    sales = skew_aware_join(
        order_versions, prices, PRODUCTS.key, "left", profile=state.history(ORDERS)
    )
    is_now = F.col("is_now")
    quantity = F.col("quantity")
    return sales.groupBy(month_of("order_date").alias("order_month")).agg(
        F.count_if(~is_now).alias("n_orders_then"),
        F.count_if(is_now).alias("n_orders_now"),
        F.count_if("is_new").alias("n_new"),
        total(F.when(~is_now, quantity * F.col("price_then"))).alias("revenue_then"),
        total(F.when(is_now, quantity * F.col("price_now"))).alias("revenue_now"),
    )


def rolling(state: ShopState, year: int) -> DataFrame:
    """Compute daily, trailing 28-day and year-to-date revenue per category for every day of the year.

    Orders are pre-aggregated by day, so a window partition holds about a year of daily rows whatever the category size.
    """
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    start_date = year_start - timedelta(days=TRAILING_DAYS - 1)
    sales = state.sales("order_date", known_products_only=True).filter(
        F.col("order_date").between(start_date, year_end)
    )
    date_series = F.explode(F.sequence(F.lit(start_date), F.lit(year_end))).alias(
        "order_date"
    )
    date_spine = (
        state.current(PRODUCTS)
        .select("category")
        .distinct()
        .select("category", date_series)
    )
    daily_revenue = (
        union_all([sales, date_spine])
        .groupBy("category", F.col("order_date").alias("report_date"))
        .agg(total("amount").alias("revenue"))
    )
    category_window = Window.partitionBy("category").orderBy("report_date")
    in_year = F.col("report_date") >= year_start
    totals = {
        "revenue_28d": F.sum("revenue").over(
            category_window.rowsBetween(1 - TRAILING_DAYS, 0)
        ),
        "revenue_ytd": F.sum(F.when(in_year, F.col("revenue"))).over(category_window),
    }
    return daily_revenue.withColumns(totals).filter(in_year)


def top_products(state: ShopState, n_places: int) -> DataFrame:
    """Return the top `n_places` products by units sold per category and month, with the category's monthly total."""
    units = (
        state.current(ORDERS)
        .filter(all_not_null(["product_id", "order_date", "quantity"]))
        .groupBy("product_id", month_of("order_date").alias("order_month"))
        .agg(F.sum("quantity").alias("units"))
        .join(state.current(PRODUCTS), "product_id")
    )
    rank_window = Window.partitionBy("category", "order_month").orderBy(
        F.desc("units"), "product_id"
    )
    top_ranked = units.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= n_places
    )
    # Aggregate separately: unlike the top-N ranking, a window sum would need the whole category in one task.
    totals = units.groupBy("category", "order_month").agg(
        F.sum("units").alias("category_units")
    )
    join_condition = F.expr(
        "top.category <=> totals.category AND top.order_month = totals.order_month"
    )
    return (
        top_ranked.alias("top")
        .join(totals.alias("totals"), join_condition)
        .select(
            "top.category",
            "top.order_month",
            "place",
            "product_id",
            "product_name",
            "units",
            "category_units",
        )
    )


def _get_as_of_and_latest(
    state: ShopState, source: Source, columns: list[str], as_of: datetime
) -> DataFrame:
    """Return each key's latest `columns` as the struct `now`, and their values at `as_of`, if any, as `then`."""
    history = state.history(source)
    load_order = F.struct("load_ts", *position(history))

    def get_latest_by(ordering: Column) -> Column:
        return F.max_by(F.struct(*columns), ordering)

    return (
        history.filter(all_not_null(source.key))
        .groupBy(*source.key)
        .agg(
            get_latest_by(
                F.when(F.col("load_ts") <= timestamp_literal(as_of), load_order)
            ).alias("then"),
            get_latest_by(load_order).alias("now"),
        )
    )
