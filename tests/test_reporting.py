"""Histories, restatements and reporting lines on small rows with circles, gaps and hot keys."""
import random
import re

from conftest import assert_same_rows, duck, plans_of
from sluice.plans.profiles import reference_faults
from sluice.plans.reporting import SALES_FACT_TABLE_SQL, product_companions_job, sales_fact_table_job, staff_reporting_tree_job


def test_reporting_lines_with_circles_and_long_chains(spark, tmp_path):
    rng = random.Random(2)
    boss = {i: i - 1 for i in range(2, 41)}  # one chain
    boss |= {1: None, 50: 51, 51: 52, 52: 50, 53: 52, 54: 53, 60: 60, 61: 999}  # a circle, one's own manager, a manager who left
    boss |= {i: rng.choice([1, 1, 1, 30, 50, 61]) for i in range(100, 160)}
    staff = [*boss.items(), (40, 39)]
    spark.createDataFrame(staff, "empno long, mgr long").write.parquet(str(tmp_path / "staff.parquet"))

    above = {}
    for i in boss:
        above[i], at = [], boss[i]
        while at in boss and at not in above[i]:
            above[i].append(at)
            at = boss[at]
    got = {r.empno: (r.head_empno, r.level, r.team_size) for r in staff_reporting_tree_job(spark, str(tmp_path)).collect()}
    assert len(got) == len(boss)
    for i, chain in above.items():
        top = [i, *chain][-1]
        head = top if boss[top] not in boss else None
        assert got[i] == (head, len(chain) + 1 if head else None, sum(i in c for j, c in above.items() if j != i))


def test_references_that_point_nowhere(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (9,), (9,), (8,)], "k long")
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    assert tuple(reference_faults(child, "k", parent, "id").first()) == (7, 1, 3, 2)
    assert tuple(reference_faults(child.limit(0), "k", parent, "id").first()) == (0, 0, 0, 0)


def test_companions_count_orders_once(spark, tmp_path):
    lines = [(1, 5), (1, 5), (1, 6), (2, 5), (2, 6), (2, 7), (None, 5), (None, 9), (3, 8)]
    spark.createDataFrame(lines, "order_item_order_id long, order_item_product_id long").write.parquet(str(tmp_path / "order_lines.parquet"))
    got = sorted(tuple(r) for r in product_companions_job(spark, str(tmp_path), n=1).select("product_id", "companion_id", "orders_together", "position").collect())
    assert got == [(5, 6, 2, 1), (6, 5, 2, 1), (7, 5, 1, 1)]


def test_items_of_a_best_seller_are_not_sorted_for_the_sales_table(spark, sf0001):
    threshold, tables = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), []
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        plans = plans_of(spark, lambda: tables.append(sales_fact_table_job(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    sorts = re.findall(r"\[(\w+)#\d+L? ASC", plans)
    assert "order_item_order_id" in sorts and not {"order_item_product_id", "order_customer_id"} & set(sorts)
    assert_same_rows(tables[0], duck(sf0001, SALES_FACT_TABLE_SQL))
