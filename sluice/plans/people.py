"""HR and customer jobs: salary rankings, department means, running sales totals,
hire-date parsing and customer name building."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.scalar import date_minus_days, parse_date, str_concat, str_split_field
from sluice.operators import ranking, relational
from sluice.sources.tables import read_table


def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff")


def _rank_out(df: DataFrame, rank_col: str, out: str = "rank_dept_sal") -> DataFrame:
    return df.select("empno", "deptno", "sal", F.col(rank_col).cast("int").alias(out))


def staff_top_salary_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department, employees whose salary ranks in the top three (ties share a rank)."""
    top = ranking.top_n_rank(_staff(spark, tables_dir), ["deptno"], [F.col("sal").desc()], 3, "r")
    return _rank_out(top, "r")


def staff_top_salary_first_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department, at most three employees by salary descending, then employee number."""
    top = ranking.top_n_per_group(
        _staff(spark, tables_dir), ["deptno"], [F.col("sal").desc(), F.col("empno").asc()], 3, "p"
    )
    return _rank_out(top, "p", "position")


def staff_bottom2_salary_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department, employees with the lowest or second-lowest salary rank."""
    low = ranking.top_n_rank(_staff(spark, tables_dir), ["deptno"], [F.col("sal").asc()], 2, "r")
    return _rank_out(low, "r")


def staff_bottom2_salary_dense_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department, employees holding one of the two lowest distinct salaries."""
    low = ranking.top_n_dense_rank(_staff(spark, tables_dir), ["deptno"], [F.col("sal").asc()], 2, "r")
    return _rank_out(low, "r")


def staff_salary_ranks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee with the gapped and the gapless rank of their salary, lowest first."""
    df = ranking.window_value_ranks(_staff(spark, tables_dir), ["deptno"], "sal", False,
                                    "rank_dept_sal", "dense_rank_dept_sal")
    return df.select(
        "empno", "deptno", "sal",
        F.col("rank_dept_sal").cast("int"), F.col("dense_rank_dept_sal").cast("int"),
    )


def staff_dept_avg_salary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee with the mean salary of their department."""
    df = ranking.window_avg(_staff(spark, tables_dir), ["deptno"], "sal", "avg_dept_sal")
    return df.select("empno", "deptno", "sal", "avg_dept_sal")


def staff_hire_dates(staff: DataFrame) -> DataFrame:
    """Employee number, hire text, parsed hire date and the date 85 days earlier."""
    hired = parse_date(F.col("hire_text"))
    return staff.select(
        "empno", "hire_text", hired.alias("hiredate"), date_minus_days(hired, 85).alias("hiredate_minus_85")
    )


def staff_hire_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hire dates parsed from typed day-month-year text, and the date 85 days earlier."""
    return staff_hire_dates(_staff(spark, tables_dir))


def rep_sales_running_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative sales per representative by date; sales of one date share a total."""
    sales = read_table(spark, tables_dir, "rep_sales")
    out = ranking.window_running_sum(sales, ["employee"], "sale_date", F.col("sale"), "cum_sales")
    return out.select("employee", "sale", "sale_date", "cum_sales")


def published_dates_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date and time parts of published timestamp text, split on a space."""
    pub = read_table(spark, tables_dir, "revenue_published")
    d = str_split_field(F.col("order_date"), " ", 0)
    return pub.select(
        "order_date",
        d.alias("date_text"),
        str_split_field(F.col("order_date"), " ", 1).alias("time_text"),
        F.when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(d, "yyyy-MM-dd")).alias("order_day"),
    )


def shoppers_full_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All customer columns plus ``full_name``: first name, a space, last name."""
    shoppers = read_table(spark, tables_dir, "shoppers")
    return relational.project_expressions(
        shoppers, "c", {"full_name": str_concat(F.col("c.customer_fname"), F.lit(" "), F.col("c.customer_lname"))}
    )


# ---- reference SQL (DuckDB) used by the tests ------------------------------------------

STAFF_TOP_SALARY_RANK_SQL = """
SELECT empno, deptno, sal, rank_dept_sal FROM (
  SELECT empno, deptno, sal, CAST(RANK() OVER (PARTITION BY deptno ORDER BY sal DESC) AS INTEGER) AS rank_dept_sal
  FROM staff) WHERE rank_dept_sal <= 3
"""

STAFF_TOP_SALARY_FIRST_ROWS_SQL = """
SELECT empno, deptno, sal, position FROM (
  SELECT empno, deptno, sal,
         CAST(ROW_NUMBER() OVER (PARTITION BY deptno ORDER BY sal DESC, empno) AS INTEGER) AS position
  FROM staff) WHERE position <= 3
"""

STAFF_BOTTOM2_SALARY_RANK_SQL = """
SELECT empno, deptno, sal, rank_dept_sal FROM (
  SELECT empno, deptno, sal, CAST(RANK() OVER (PARTITION BY deptno ORDER BY sal) AS INTEGER) AS rank_dept_sal
  FROM staff) WHERE rank_dept_sal <= 2
"""

STAFF_BOTTOM2_SALARY_DENSE_RANK_SQL = """
SELECT empno, deptno, sal, rank_dept_sal FROM (
  SELECT empno, deptno, sal, CAST(DENSE_RANK() OVER (PARTITION BY deptno ORDER BY sal) AS INTEGER) AS rank_dept_sal
  FROM staff) WHERE rank_dept_sal <= 2
"""

STAFF_SALARY_RANKS_SQL = """
SELECT empno, deptno, sal,
       CAST(RANK() OVER (PARTITION BY deptno ORDER BY sal) AS INTEGER) AS rank_dept_sal,
       CAST(DENSE_RANK() OVER (PARTITION BY deptno ORDER BY sal) AS INTEGER) AS dense_rank_dept_sal
FROM staff
"""

STAFF_DEPT_AVG_SALARY_SQL = """
SELECT empno, deptno, sal, AVG(sal) OVER (PARTITION BY deptno) AS avg_dept_sal FROM staff
"""

REP_SALES_RUNNING_TOTAL_SQL = """
SELECT employee, sale, sale_date,
       SUM(sale) OVER (PARTITION BY employee ORDER BY sale_date
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_sales
FROM rep_sales
"""

SHOPPERS_FULL_NAME_SQL = """
SELECT c.*, c.customer_fname || ' ' || c.customer_lname AS full_name FROM shoppers c
"""

PUBLISHED_DATES_SPLIT_SQL = """
SELECT order_date, string_split(order_date, ' ')[1] AS date_text,
       string_split(order_date, ' ')[2] AS time_text,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(order_date, ' ')[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN string_split(order_date, ' ')[1] END AS DATE) AS order_day
FROM revenue_published
"""

# hire_text parsed as d-M-yyyy or d-MON-yy (80-99 -> 19yy, 00-79 -> 20yy); NULL otherwise
_HIREDATE_SQL_EXPR = r"""
CASE
  WHEN regexp_full_match(hire_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN
    try(make_date(CAST(split_part(hire_text, '-', 3) AS INTEGER), CAST(split_part(hire_text, '-', 2) AS INTEGER),
                  CAST(split_part(hire_text, '-', 1) AS INTEGER)))
  WHEN regexp_full_match(upper(hire_text), '[0-9]{1,2}-(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)-[0-9]{2}') THEN
    try(make_date(
      CASE WHEN CAST(split_part(hire_text, '-', 3) AS INTEGER) >= 80 THEN 1900 ELSE 2000 END
        + CAST(split_part(hire_text, '-', 3) AS INTEGER),
      CAST((strpos('JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC', upper(split_part(hire_text, '-', 2))) + 2) / 3 AS INTEGER),
      CAST(split_part(hire_text, '-', 1) AS INTEGER)))
END
"""

STAFF_HIRE_DATES_SQL = (
    "SELECT empno, hire_text, hd AS hiredate, CAST(hd - INTERVAL 85 DAY AS DATE) AS hiredate_minus_85 FROM ("
    "SELECT empno, hire_text, " + _HIREDATE_SQL_EXPR + " AS hd FROM staff)"
)

STAFF_TABLE_INSERT_SQL = (
    "SELECT empno, ename, job, mgr, " + _HIREDATE_SQL_EXPR + " AS hiredate, sal, comm, deptno FROM staff"
)
