"""Revenue analytics of the store: per day, per order, per product, per department
and per customer.

Money is summed exactly: every subtotal is rounded to cents as a DECIMAL, summed as a
decimal and only the total is turned back into a double.

Plan shape: order lines are first reduced to one row per order (partial aggregation
runs map-side, so an order or product holding a large share of lines costs one row
per task), then joined to the order headers on the same hash partitioning, and only
then grouped by the report key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.products import accepted_products
from sluice.functions.text import month_text
from sluice.operators import ranking, relational
from sluice.sources.tables import read_table

CENTS = "decimal(18,2)"


def line_revenue_per_order(lines: DataFrame) -> DataFrame:
    """``order_id, revenue`` (DECIMAL): summed subtotals of the lines of each order.

    Lines without an order id can never join and are dropped before the shuffle.
    """
    return (
        lines.where(F.col("order_item_order_id").isNotNull())
        .groupBy(F.col("order_item_order_id").alias("order_id"))
        .agg(F.sum(F.col("order_item_subtotal").cast(CENTS)).alias("revenue"))
    )


def daily_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Summed item subtotals per calendar date of ``order_date``.

    Orders without lines and lines of unknown orders drop out (inner join); repeated
    lines count as often as they occur; NULL subtotals are ignored.
    """
    per_order = line_revenue_per_order(lines)
    joined = relational.join_inner(orders.select("order_id", "order_date"), per_order, "order_id")
    return joined.groupBy(F.to_date("order_date").alias("order_date")).agg(
        F.sum("revenue").cast("double").alias("daily_revenue")
    )


def daily_revenue_month(orders: DataFrame, lines: DataFrame, month: str) -> DataFrame:
    """``daily_revenue`` for the orders of one ``yyyy-MM`` month (filter pushed to the scan).

    Only the lines of that month's orders are aggregated."""
    orders = relational.filter_month(orders, "order_date", month)
    wanted = orders.select(F.col("order_id").alias("order_item_order_id"))
    return daily_revenue(orders, lines.join(wanted, "order_item_order_id", "left_semi"))


def orders_over_threshold_first_item(lines: DataFrame, threshold: float = 300) -> DataFrame:
    """Lowest item id of each order whose items total more than ``threshold``;
    the total is used for filtering only.  NULL order ids form one group."""
    return relational.group_having(
        lines,
        ["order_item_order_id"],
        {
            "first_item_id": F.min("order_item_id"),
            "_total": F.sum(F.col("order_item_subtotal").cast(CENTS)),
        },
        F.col("_total") > F.lit(threshold).cast(CENTS),
        ["order_item_order_id", "first_item_id"],
    )


def product_revenue(lines: DataFrame) -> DataFrame:
    """``product_id, revenue`` (DECIMAL) over lines with a non-NULL subtotal."""
    return (
        lines.where(F.col("order_item_subtotal").isNotNull())
        .groupBy(F.col("order_item_product_id").alias("product_id"))
        .agg(F.sum(F.col("order_item_subtotal").cast(CENTS)).alias("revenue"))
    )


def category_top_products_by_revenue(lines: DataFrame, product_lines: DataFrame, n: int = 3) -> DataFrame:
    """Per category, the ``n`` accepted products with the highest item revenue (ties by product id)."""
    products = accepted_products(product_lines).select("product_id", "category_id")
    rev = product_revenue(lines).join(products, "product_id")
    top = ranking.top_n_per_group(
        rev, ["category_id"], [F.col("revenue").desc(), F.col("product_id").asc()], n
    )
    return top.select(
        "category_id",
        "product_id",
        F.col("revenue").cast("double").alias("product_revenue"),
        F.col("position").cast("int").alias("position"),
    )


def department_monthly_revenue(
    orders: DataFrame,
    lines: DataFrame,
    product_lines: DataFrame,
    categories: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Item revenue per department and ``yyyy-MM`` month of the order date.

    Lines are joined to their orders and reduced to (product, month) before meeting
    the product dimension, so a hot product costs one row per task and month.
    """
    month = month_text(F.col("order_date"))
    # Lines meet their orders first (a join on the order id; adaptive execution splits a
    # skewed order), then reduce to (product, month) with map-side partial aggregation.
    # Pre-aggregating per (order, product) would add a shuffle of all lines while
    # hardly reducing them, since an order seldom repeats a product.
    per_product_month = (
        lines.where(F.col("order_item_order_id").isNotNull())
        .join(
            orders.select(F.col("order_id").alias("order_item_order_id"), month.alias("order_month")),
            "order_item_order_id",
        )
        .groupBy(F.col("order_item_product_id").alias("product_id"), "order_month")
        .agg(F.sum(F.col("order_item_subtotal").cast(CENTS)).alias("revenue"))
    )
    products = accepted_products(product_lines).select("product_id", "category_id")
    dims = (
        products.join(categories.select("category_id", F.col("category_department_id").alias("department_id")), "category_id")
        .join(departments.select("department_id", "department_name"), "department_id")
    )
    joined = per_product_month.join(dims, "product_id")
    return joined.groupBy("department_id", "department_name", "order_month").agg(
        F.sum("revenue").cast("double").alias("revenue")
    )


def customer_top_spenders_per_state(
    orders: DataFrame, lines: DataFrame, shoppers: DataFrame, n: int = 3
) -> DataFrame:
    """Per state (as stored), customers whose revenue ranks ``<= n``, ties included."""
    per_order = line_revenue_per_order(lines)
    per_customer = (
        orders.where(F.col("order_customer_id").isNotNull())
        .select("order_id", F.col("order_customer_id").alias("customer_id"))
        .join(per_order, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    joined = per_customer.join(shoppers.select("customer_id", "customer_state"), "customer_id")
    top = ranking.top_n_rank(joined, ["customer_state"], [F.col("revenue").desc()], n, "revenue_rank")
    return top.select(
        "customer_state", "customer_id", F.col("revenue").cast("double").alias("revenue"), "revenue_rank"
    )


def revenue_reconciliation(computed: DataFrame, published: DataFrame) -> DataFrame:
    """Day-by-day comparison of computed and published revenue with a status per day."""
    pub = published.select(
        F.try_to_date(F.substring("order_date", 1, 10), "yyyy-MM-dd").alias("order_date"),
        F.col("revenue").alias("published_revenue"),
        F.lit(True).alias("_p"),
    )
    comp = computed.select(
        "order_date", F.col("daily_revenue").alias("computed_revenue"), F.lit(True).alias("_c")
    )
    j = comp.join(pub, "order_date", "full_outer")
    status = (
        F.when(F.col("_c").isNull(), F.lit("not_computed"))
        .when(F.col("_p").isNull(), F.lit("unpublished"))
        .when(F.col("computed_revenue").cast("float") == F.col("published_revenue"), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return j.select(
        "order_date",
        "computed_revenue",
        F.col("published_revenue").cast("float").alias("published_revenue"),
        status.alias("status"),
    )


# ---- jobs -----------------------------------------------------------------------------


def _orders_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "order_lines")


def daily_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total item revenue per order date: the store's flagship report."""
    return daily_revenue(*_orders_lines(spark, tables_dir))


def daily_revenue_month_job(spark: SparkSession, tables_dir: str, month: str = "2023-07") -> DataFrame:
    """Daily item revenue for the orders of one month (July 2023 by default)."""
    return daily_revenue_month(*_orders_lines(spark, tables_dir), month)


def orders_over_threshold_first_item_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest item id of each order whose items total more than 300."""
    return orders_over_threshold_first_item(read_table(spark, tables_dir, "order_lines"), 300)


def count_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the order item table, as checked around every import."""
    return relational.count_rows(read_table(spark, tables_dir, "order_lines"))


def count_distinct_line_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders having items, plus the rows whose order id is NULL."""
    g = relational.count_groups(read_table(spark, tables_dir, "order_lines"), ["order_item_order_id"])
    return g.select(
        F.col("group_count").cast("bigint").alias("order_count"),
        F.coalesce(F.col("null_group_rows"), F.lit(0)).cast("bigint").alias("null_group_rows"),
    )


def order_item_id_min_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extremes of the item key and of the subtotal in one pass (split bounds)."""
    mm = relational.min_max(read_table(spark, tables_dir, "order_lines"), ["order_item_id", "order_item_subtotal"])
    return mm.select(
        F.col("min_order_item_id").alias("min_id"),
        F.col("max_order_item_id").alias("max_id"),
        F.col("min_order_item_subtotal").alias("min_subtotal"),
        F.col("max_order_item_subtotal").alias("max_subtotal"),
    )


def category_top_products_by_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the three products with the highest item revenue."""
    return category_top_products_by_revenue(
        read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "product_lines"), 3
    )


def department_monthly_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item revenue per department and month."""
    names = ["shop_orders", "order_lines", "product_lines", "product_categories", "departments"]
    return department_monthly_revenue(*[read_table(spark, tables_dir, n) for n in names])


def customer_top_spenders_per_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, the customers with the three highest revenues, ties included."""
    orders, lines = _orders_lines(spark, tables_dir)
    return customer_top_spenders_per_state(orders, lines, read_table(spark, tables_dir, "shoppers"), 3)


def revenue_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh daily revenue against the published figures, classified per day."""
    return revenue_reconciliation(
        daily_revenue_job(spark, tables_dir), read_table(spark, tables_dir, "revenue_published")
    )


# ---- reference SQL (DuckDB) used by the tests ------------------------------------------

DAILY_REVENUE_SQL = """
SELECT CAST(o.order_date AS DATE) AS order_date,
       CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DOUBLE) AS daily_revenue
FROM shop_orders o JOIN order_lines l ON l.order_item_order_id = o.order_id
GROUP BY 1
"""

DAILY_REVENUE_JULY_2023_SQL = """
SELECT CAST(o.order_date AS DATE) AS order_date,
       CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DOUBLE) AS daily_revenue
FROM shop_orders o JOIN order_lines l ON l.order_item_order_id = o.order_id
WHERE strftime(o.order_date, '%Y-%m') = '2023-07'
GROUP BY 1
"""

ORDERS_OVER_300_FIRST_ITEM_SQL = """
SELECT order_item_order_id, MIN(order_item_id) AS first_item_id
FROM order_lines GROUP BY order_item_order_id
HAVING SUM(CAST(order_item_subtotal AS DECIMAL(18,2))) > 300
"""

COUNT_ORDER_LINES_SQL = "SELECT COUNT(*) AS row_count FROM order_lines"

COUNT_DISTINCT_LINE_ORDERS_SQL = """
SELECT COUNT(DISTINCT order_item_order_id) AS order_count,
       COUNT(*) FILTER (WHERE order_item_order_id IS NULL) AS null_group_rows
FROM order_lines
"""

ORDER_ITEM_ID_MIN_MAX_SQL = """
SELECT MIN(order_item_id) AS min_id, MAX(order_item_id) AS max_id,
       MIN(order_item_subtotal) AS min_subtotal, MAX(order_item_subtotal) AS max_subtotal
FROM order_lines
"""

CUSTOMER_TOP_SPENDERS_PER_STATE_SQL = """
WITH rev AS (
  SELECT o.order_customer_id AS customer_id,
         SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS revenue
  FROM shop_orders o JOIN order_lines l ON l.order_item_order_id = o.order_id
  WHERE o.order_customer_id IS NOT NULL
  GROUP BY 1 HAVING SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) IS NOT NULL
), ranked AS (
  SELECT s.customer_state, r.customer_id, r.revenue,
         RANK() OVER (PARTITION BY s.customer_state ORDER BY r.revenue DESC) AS revenue_rank
  FROM rev r JOIN shoppers s ON s.customer_id = r.customer_id
)
SELECT customer_state, customer_id, CAST(revenue AS DOUBLE) AS revenue, CAST(revenue_rank AS INTEGER) AS revenue_rank
FROM ranked WHERE revenue_rank <= 3
"""

REVENUE_RECONCILIATION_SQL = """
WITH c AS (
  SELECT CAST(o.order_date AS DATE) AS order_date,
         CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DOUBLE) AS computed_revenue
  FROM shop_orders o JOIN order_lines l ON l.order_item_order_id = o.order_id GROUP BY 1
), p AS (
  SELECT CAST(substr(order_date, 1, 10) AS DATE) AS order_date, revenue AS published_revenue
  FROM revenue_published
)
SELECT COALESCE(c.order_date, p.order_date) AS order_date, c.computed_revenue,
       CAST(p.published_revenue AS FLOAT) AS published_revenue,
       CASE WHEN c.order_date IS NULL THEN 'not_computed'
            WHEN p.order_date IS NULL THEN 'unpublished'
            WHEN CAST(c.computed_revenue AS FLOAT) = p.published_revenue THEN 'match'
            ELSE 'differs' END AS status
FROM c FULL OUTER JOIN p ON c.order_date = p.order_date
"""
