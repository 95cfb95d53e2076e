"""Product catalogue jobs over raw comma-separated product lines.

All of them start from :func:`sluice.functions.products.parse_product_lines`, which
accepts well-formed lines and sets the rest aside.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.functions.products import PRODUCT_COLUMNS, accepted_products, parse_product_lines
from sluice.functions.scalar import str_length, str_replace, str_slice
from sluice.operators import ranking, relational
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

log = logging.getLogger(__name__)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_lines")


def land_products(spark: SparkSession, lines: DataFrame, dest: str) -> dict[str, int]:
    """Write accepted products to ``dest/products`` and rejected lines with their reason
    to ``dest/quarantine``; returns both counts."""
    products, quarantine = parse_product_lines(lines)
    accepted, rejected = Observation("accepted"), Observation("quarantined")
    (products.select(*PRODUCT_COLUMNS).observe(accepted, F.count(F.lit(1)).alias("n"))
     .write.mode("errorifexists").parquet(f"{dest}/products"))
    quarantine.observe(rejected, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(f"{dest}/quarantine")
    counts = {"accepted": int(accepted.get["n"]), "quarantined": int(rejected.get["n"])}
    log.info("product lines: %s", counts)
    return counts


def parse_product_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed products from raw lines; malformed and conflicting lines are quarantined."""
    dest = new_run_dir(spark, "products")
    land_products(spark, _lines(spark, tables_dir), dest)
    return spark.read.parquet(f"{dest}/products")


def product_lines_nonempty_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw lines, and those whose description field (index 3) is present and non-empty."""
    return _lines(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(relational.has_field(F.col("line"), ",", 3)).alias("nonempty_count"))


def products_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's accepted product lines, gathered into one list ordered by product id."""
    products, _ = parse_product_lines(_lines(spark, tables_dir))
    rec = F.struct(F.col("product_id"), F.col("line"))
    grouped = relational.group_collect(products, ["category_id"], rec, "records")
    return grouped.select(
        "category_id", F.col("count").alias("product_count"), F.transform(F.array_sort("records"), lambda r: r["line"]).alias("lines"))


def products_sorted_within_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's priced products as one list, highest price first."""
    priced = accepted_products(_lines(spark, tables_dir)).where(F.col("product_price").isNotNull())
    return ranking.sort_within_group(
        priced, ["category_id"], ["product_id", "product_price"], "product_price", "product_id", "products"
    )


def most_expensive_products_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most expensive products overall."""
    priced = (
        accepted_products(_lines(spark, tables_dir))
        .where(F.col("product_price").isNotNull())
        .select("product_id", "category_id", "product_price")
    )
    top = relational.take_ordered(priced, [F.col("product_price").desc(), F.col("product_id").asc()], k)
    return top.select(F.col("position").cast("int"), "product_id", "category_id", "product_price")


def count_product_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of categories holding accepted products, and the number of products."""
    products = accepted_products(_lines(spark, tables_dir))
    return products.agg(
        F.count_distinct("category_id").alias("category_count"), F.count(F.lit(1)).alias("product_count")
    )


def product_name_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, first ten characters and dashed form of every product name."""
    p = accepted_products(_lines(spark, tables_dir))
    name = F.col("product_name")
    return p.select(
        "product_id",
        "product_name",
        str_length(name).cast("int").alias("name_length"),
        str_slice(name, 0, 10).alias("name_head"),
        str_replace(name, " ", "-").alias("name_dashed"),
    )


def _priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_products(_lines(spark, tables_dir)).where(F.col("product_price").isNotNull())


def top_products_per_category_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The three most expensive described products of each category (ties by product id)."""
    dest = new_run_dir(spark, "top-products")
    land_products(spark, _lines(spark, tables_dir), dest)
    products = spark.read.parquet(f"{dest}/products")
    described = products.where(
        F.col("product_description").isNotNull()
        & (F.col("product_description") != "")
        & F.col("product_price").isNotNull()
    )
    top = ranking.top_n_per_group(
        described, ["category_id"], [F.col("product_price").desc(), F.col("product_id").asc()], n
    )
    return top.select(
        "category_id", F.col("position").cast("int"), "product_id", "product_name", "product_price"
    )


def top_products_rank_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per category, products whose price ranks in the top three, ties included."""
    top = ranking.top_n_rank(_priced(spark, tables_dir), ["category_id"], [F.col("product_price").desc()], n, "price_rank")
    return top.select("category_id", "product_id", "product_price", F.col("price_rank").cast("int"))


def top_products_dense_rank_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per category, every product holding one of the three highest distinct prices."""
    top = ranking.top_n_dense_rank(
        _priced(spark, tables_dir), ["category_id"], [F.col("product_price").desc()], n, "price_dense_rank"
    )
    return top.select("category_id", "product_id", "product_price", F.col("price_dense_rank").cast("int"))


# ---- reference SQL (DuckDB) used by the tests ------------------------------------------

ACCEPTED_PRODUCTS_SQL = r"""
WITH c AS (SELECT regexp_replace(line, '\r$', '') AS line FROM product_lines),
f AS (SELECT DISTINCT line, string_split(line, ',') AS p FROM c),
ok AS (SELECT line, p FROM f
       WHERE len(p) = 6 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[2], '[0-9]+')),
g AS (SELECT CAST(p[1] AS BIGINT) AS pid, MIN(line) AS mn, MAX(line) AS mx FROM ok GROUP BY 1),
acc AS (SELECT mn AS line, string_split(mn, ',') AS p FROM g WHERE mn = mx)
SELECT CAST(p[1] AS BIGINT) AS product_id, CAST(p[2] AS INTEGER) AS category_id, p[3] AS product_name,
       CASE WHEN p[4] = 'null' THEN NULL ELSE p[4] END AS product_description,
       CASE WHEN trim(p[5]) IN ('', 'null') THEN NULL ELSE TRY_CAST(trim(p[5]) AS DOUBLE) END AS product_price,
       p[6] AS product_image, line
FROM acc
"""

PARSE_PRODUCT_LINES_SQL = (
    "SELECT product_id, category_id, product_name, product_description, product_price, product_image FROM ("
    + ACCEPTED_PRODUCTS_SQL
    + ")"
)

PRODUCT_LINES_NONEMPTY_COUNT_SQL = """
SELECT COUNT(*) AS line_count,
       COUNT(*) FILTER (WHERE len(string_split(line, ',')) >= 4 AND string_split(line, ',')[4] <> '') AS nonempty_count
FROM product_lines
"""

COUNT_PRODUCT_CATEGORIES_SQL = (
    "SELECT COUNT(DISTINCT category_id) AS category_count, COUNT(*) AS product_count FROM ("
    + ACCEPTED_PRODUCTS_SQL
    + ")"
)

MOST_EXPENSIVE_PRODUCTS_SQL = (
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_price DESC, product_id) AS INTEGER) AS position, "
    "product_id, category_id, product_price FROM ("
    + ACCEPTED_PRODUCTS_SQL
    + ") WHERE product_price IS NOT NULL ORDER BY product_price DESC, product_id LIMIT 10"
)

PRODUCT_NAME_MEASURES_SQL = (
    "SELECT product_id, product_name, CAST(length(product_name) AS INTEGER) AS name_length, "
    "substr(product_name, 1, 10) AS name_head, replace(product_name, ' ', '-') AS name_dashed FROM ("
    + ACCEPTED_PRODUCTS_SQL
    + ")"
)

TOP_PRODUCTS_PER_CATEGORY_SQL = (
    "SELECT category_id, position, product_id, product_name, product_price FROM ("
    "SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY product_price DESC, product_id) AS INTEGER) AS position "
    "FROM (" + ACCEPTED_PRODUCTS_SQL + ") WHERE product_description IS NOT NULL AND product_description <> '' "
    "AND product_price IS NOT NULL) WHERE position <= 3"
)

TOP_PRODUCTS_RANK_SQL = (
    "SELECT category_id, product_id, product_price, price_rank FROM ("
    "SELECT *, CAST(RANK() OVER (PARTITION BY category_id ORDER BY product_price DESC) AS INTEGER) AS price_rank "
    "FROM (" + ACCEPTED_PRODUCTS_SQL + ") WHERE product_price IS NOT NULL) WHERE price_rank <= 3"
)

TOP_PRODUCTS_DENSE_RANK_SQL = (
    "SELECT category_id, product_id, product_price, price_dense_rank FROM ("
    "SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY category_id ORDER BY product_price DESC) AS INTEGER) AS price_dense_rank "
    "FROM (" + ACCEPTED_PRODUCTS_SQL + ") WHERE product_price IS NOT NULL) WHERE price_dense_rank <= 3"
)

CATEGORY_TOP_PRODUCTS_BY_REVENUE_SQL = (
    "WITH p AS (" + ACCEPTED_PRODUCTS_SQL + "), r AS ("
    "SELECT order_item_product_id AS product_id, SUM(CAST(order_item_subtotal AS DECIMAL(18,2))) AS revenue "
    "FROM order_lines WHERE order_item_subtotal IS NOT NULL GROUP BY 1), j AS ("
    "SELECT p.category_id, r.product_id, r.revenue, ROW_NUMBER() OVER (PARTITION BY p.category_id "
    "ORDER BY r.revenue DESC, r.product_id) AS position FROM r JOIN p ON p.product_id = r.product_id) "
    "SELECT category_id, product_id, CAST(revenue AS DOUBLE) AS product_revenue, CAST(position AS INTEGER) AS position "
    "FROM j WHERE position <= 3"
)

DEPARTMENT_MONTHLY_REVENUE_SQL = (
    "WITH p AS (" + ACCEPTED_PRODUCTS_SQL + ") "
    "SELECT d.department_id, d.department_name, strftime(o.order_date, '%Y-%m') AS order_month, "
    "CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DOUBLE) AS revenue "
    "FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_item_order_id "
    "JOIN p ON p.product_id = l.order_item_product_id "
    "JOIN product_categories c ON c.category_id = p.category_id "
    "JOIN departments d ON d.department_id = c.category_department_id "
    "GROUP BY 1, 2, 3"
)


def product_lines_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product lines the parser set aside, each with its reason (malformed, or one of
    several different lines for one product id)."""
    _, quarantine = parse_product_lines(_lines(spark, tables_dir))
    return quarantine


PRODUCT_LINES_QUARANTINE_SQL = r"""
WITH c AS (SELECT line AS raw, regexp_replace(line, '\r$', '') AS line FROM product_lines),
f AS (SELECT raw, line, string_split(line, ',') AS p FROM c),
k AS (SELECT *, len(p) = 6 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[2], '[0-9]+') AS ok FROM f),
g AS (SELECT CAST(p[1] AS BIGINT) AS pid FROM k WHERE ok GROUP BY 1 HAVING MIN(line) <> MAX(line))
SELECT raw AS line, 'malformed' AS reason FROM k WHERE NOT ok
UNION ALL
SELECT raw, 'conflicting product id' FROM k WHERE ok AND CAST(p[1] AS BIGINT) IN (SELECT pid FROM g)
"""

PRODUCTS_BY_CATEGORY_SQL = (
    "SELECT category_id, COUNT(*) AS product_count, list(line ORDER BY product_id) AS lines FROM ("
    + ACCEPTED_PRODUCTS_SQL
    + ") GROUP BY category_id"
)
