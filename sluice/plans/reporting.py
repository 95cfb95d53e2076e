"""Reports and reporting tables of the store: orders by status, the wide sales table,
products bought together, the product feed by category and the staff's reporting lines."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.products import accepted_products
from sluice.functions.scalar import str_split_field
from sluice.functions.text import month_text
from sluice.operators import ranking, relational
from sluice.operators import warehouse as W
from sluice.plans.products import ACCEPTED_PRODUCTS_SQL
from sluice.plans.warehouse import new_database
from sluice.session import new_run_dir
from sluice.sources.tables import read_table, read_tables

ORDER_STATUSES = ["CANCELED", "CLOSED", "COMPLETE", "ON_HOLD", "PAYMENT_REVIEW", "PENDING", "PENDING_PAYMENT", "PROCESSING", "SUSPECTED_FRAUD"]
OTHER = "OTHER"


def order_status_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of every month by known status, zeros included; unknown statuses count as OTHER."""
    orders = read_table(spark, tables_dir, "shop_orders")
    status = F.translate(F.trim("order_status"), string.ascii_lowercase, string.ascii_uppercase)
    counts = orders.groupBy(
        month_text(F.col("order_date")).alias("order_month"), F.when(status.isin(ORDER_STATUSES), status).otherwise(OTHER).alias("order_status"),
    ).agg(F.count(F.lit(1)).alias("n"))
    first, last = (F.trunc(edge("order_date"), "month") for edge in (F.min, F.max))
    months = orders.agg(first.alias("first"), last.alias("last")).where("first IS NOT NULL").select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    grid = months.select(month_text(F.col("month")).alias("order_month"), F.explode(F.array(*[F.lit(s) for s in [*ORDER_STATUSES, OTHER]])).alias("order_status"))
    return grid.join(counts, ["order_month", "order_status"], "left").select("order_month", "order_status", F.coalesce("n", F.lit(0)).alias("order_count"))


SALES_COLUMNS = [
    "order_item_id", "order_id", "order_date", "order_status", "customer_id", "customer_state", "product_id", "product_name",
    "category_name", "department_name", "order_item_quantity", "order_item_subtotal",
]


def sales_fact_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items with their order, customer, product, category and department in one wide table.

    The three product tables are joined first, so the items meet them once.  Customers and
    products are held in hash tables while the items stream past them: a best seller or a
    very busy customer has many items in one task, which are then never sorted in memory.
    """
    names = ("order_lines", "shop_orders", "shoppers", "product_lines", "product_categories", "departments")
    tables = dict(zip(names, read_tables(spark, tables_dir, *names)))
    tables["products"] = relational.join_implicit(
        spark, {"p": accepted_products(tables.pop("product_lines")), "c": tables.pop("product_categories"), "d": tables.pop("departments")},
        "p.category_id = c.category_id AND c.category_department_id = d.department_id", "p.product_id, p.product_name, c.category_name, d.department_name")
    for name in ("shoppers", "products"):
        tables[name] = tables[name].hint("shuffle_hash")
    sales = relational.join_implicit(
        spark, tables, "order_item_order_id = order_id AND order_customer_id = customer_id AND order_item_product_id = product_id", ", ".join(SALES_COLUMNS))
    db, _ = new_database(spark)
    W.table_from_query(spark, f"{db}.sales", sales)
    return spark.table(f"{db}.sales")


def product_companions_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """For each product, the ``n`` others most often bought in the same order."""
    lines = read_table(spark, tables_dir, "order_lines")
    baskets = lines.select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id")).dropna().distinct()
    others = baskets.withColumnRenamed("product_id", "companion_id")
    pairs = baskets.join(others, "order_id").where("product_id < companion_id").groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together"))
    # each pair is counted once and then told to both products
    both = pairs.select(F.explode(F.array(F.struct("product_id", "companion_id"), F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id")))).alias("pair"), "orders_together")
    top = ranking.top_n_per_group(both.select("pair.*", "orders_together"), ["product_id"], [F.col("orders_together").desc(), F.col("companion_id").asc()], n)
    return top.withColumn("position", F.col("position").cast("int"))


def product_feed_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw product feed in one folder for each category key; lines without a valid key have a folder of their own."""
    lines = read_table(spark, tables_dir, "product_lines").select("line")
    digits = str_split_field(F.col("line"), ",", 1).rlike(r"^[0-9]+\z")
    keyed = relational.key_by_field(lines, ",", 1, "int", "line").select("line", F.when(digits, F.col("key")).alias("category_key"))
    path = new_run_dir(spark, "product-feed")
    keyed.hint("rebalance", "category_key").write.partitionBy("category_key").parquet(path)
    return spark.read.schema(keyed.schema).parquet(path).select("category_key", "line")


def reporting_lines(managers: DataFrame) -> DataFrame:
    """Head, level and team size for each employee: ``managers`` has ``empno`` and ``up``, NULL for a head.

    Each round doubles the distance that employees look upwards, so chains of any length
    need few rounds.  Where managers form a circle, employees without a head stay
    behind with ``up`` set; ``low`` then names the circle by its smallest number.
    """
    new_run_dir(managers.sparkSession, "staff")  # makes sure that a checkpoint folder is set
    state = managers.select(
        "empno", "up", F.when(F.col("up").isNull(), F.col("empno")).alias("head"), F.when(F.col("up").isNull(), 0).cast("long").alias("steps"),
        F.col("empno").alias("low"), F.lit(1).cast("long").alias("team")).checkpoint()
    distance, employees = 1, state.count()
    while distance <= employees and not state.where("up IS NOT NULL").isEmpty():
        ahead = state.select(F.col("empno").alias("up"), *[F.col(c).alias(f"next_{c}") for c in ("up", "head", "steps", "low")])
        below = state.where("up IS NOT NULL").groupBy(F.col("up").alias("empno")).agg(F.sum("team").alias("below"))
        state = state.join(ahead, "up", "left").join(below, "empno", "left").select(
            "empno", F.col("next_up").alias("up"), F.coalesce("head", "next_head").alias("head"),
            F.coalesce("steps", F.col("next_steps") + distance).alias("steps"), F.least("low", "next_low").alias("low"),
            (F.col("team") + F.coalesce("below", F.lit(0))).alias("team")).checkpoint()
        distance *= 2
    return state


def staff_reporting_tree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's head, level below the head and team size; managers in a circle have no head."""
    staff = read_table(spark, tables_dir, "staff").where("empno IS NOT NULL").groupBy("empno").agg(F.min("mgr").alias("mgr"))
    listed = staff.select(F.col("empno").alias("up"))
    managers = staff.join(listed, staff["mgr"] == listed["up"], "left").select("empno", "up")
    found = reporting_lines(managers)
    headless = found.where("head IS NULL")
    tree = found.where("head IS NOT NULL").select("empno", F.col("head").alias("head_empno"), (F.col("steps") + 1).cast("int").alias("level"), (F.col("team") - 1).alias("team_size"))
    if headless.isEmpty():
        return tree
    # looking up far enough ends on the circle; cut there, each member heads a tree of its own
    circle = headless.select(F.col("up").alias("empno")).distinct().join(headless.select("empno", "low"), "empno")
    cut = managers.join(headless, "empno", "left_semi").join(circle.select("empno", F.lit(True).alias("on_circle")), "empno", "left")
    trees = reporting_lines(cut.select("empno", F.when(F.col("on_circle").isNull(), F.col("up")).alias("up")))
    teams = trees.select("empno", "team").join(circle, "empno", "left")
    whole = teams.where("low IS NOT NULL").groupBy("low").agg(F.sum("team").alias("all"))
    sizes = teams.join(whole, "low", "left").select(
        "empno", F.lit(None).cast("bigint").alias("head_empno"), F.lit(None).cast("int").alias("level"), (F.coalesce("all", "team") - 1).alias("team_size"))
    return tree.union(sizes)


# ---- reference SQL (DuckDB) used by the tests ------------------------------------------

ORDER_STATUS_BY_MONTH_SQL = f"""
WITH s AS (SELECT unnest({[*ORDER_STATUSES, OTHER]}) AS status),
m AS (SELECT unnest(generate_series(date_trunc('month', MIN(order_date)), MAX(order_date), INTERVAL 1 MONTH)) AS month FROM shop_orders),
o AS (SELECT strftime(order_date, '%Y-%m') AS month, coalesce(status, 'OTHER') AS status FROM shop_orders LEFT JOIN s ON upper(trim(order_status)) = status)
SELECT strftime(m.month, '%Y-%m'), s.status, (SELECT COUNT(*) FROM o WHERE o.month = strftime(m.month, '%Y-%m') AND o.status = s.status) FROM m, s
"""

SALES_FACT_TABLE_SQL = f"""
SELECT {', '.join(SALES_COLUMNS)}
FROM order_lines JOIN shop_orders ON order_item_order_id = order_id JOIN shoppers ON order_customer_id = customer_id
JOIN ({ACCEPTED_PRODUCTS_SQL}) ON order_item_product_id = product_id
JOIN product_categories USING (category_id) JOIN departments ON category_department_id = department_id
"""

PRODUCT_COMPANIONS_SQL = """
WITH b AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_lines WHERE o IS NOT NULL)
SELECT a.p, b.p, COUNT(*), CAST(ROW_NUMBER() OVER (PARTITION BY a.p ORDER BY COUNT(*) DESC, b.p) AS INTEGER) AS position
FROM b a JOIN b ON a.o = b.o AND a.p <> b.p GROUP BY a.p, b.p QUALIFY position <= 3
"""

PRODUCT_FEED_BY_CATEGORY_SQL = """
SELECT CASE WHEN regexp_full_match(string_split(line, ',')[2], '[0-9]+') THEN TRY_CAST(string_split(line, ',')[2] AS INTEGER) END, line FROM product_lines
"""

STAFF_REPORTING_TREE_SQL = """
WITH RECURSIVE s AS (SELECT empno, MIN(mgr) AS mgr FROM staff WHERE empno IS NOT NULL GROUP BY 1),
e AS (SELECT s.empno, m.empno AS up FROM s LEFT JOIN s m ON m.empno = s.mgr),
above AS (SELECT empno, up AS boss FROM e WHERE up IS NOT NULL UNION SELECT a.empno, e.up FROM above a JOIN e ON e.empno = a.boss WHERE e.up IS NOT NULL),
heads AS (SELECT empno, empno AS head FROM e WHERE up IS NULL UNION ALL SELECT a.empno, a.boss FROM above a JOIN e ON e.empno = a.boss WHERE e.up IS NULL)
SELECT e.empno, h.head, CASE WHEN h.head IS NOT NULL THEN CAST(1 + (SELECT COUNT(*) FROM above a WHERE a.empno = e.empno) AS INTEGER) END,
       (SELECT COUNT(*) FROM above a WHERE a.boss = e.empno AND a.empno <> e.empno)
FROM e LEFT JOIN heads h ON h.empno = e.empno
"""
