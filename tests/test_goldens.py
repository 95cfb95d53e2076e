"""Fixed cases: the classic 14-employee table, split cut points, dates, text and totals."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sluice.functions.scalar import date_minus_days, parse_date, row_total
from sluice.functions.text import DEFAULT_TEXT, plain_double_text, record_text, timestamp_text
from sluice.operators import ranking, relational
from sluice.sources import splits as S

EMP_SCHEMA = "empno int, ename string, job string, mgr int, hiredate date, sal int, comm decimal(7,2), deptno decimal(2,0)"
EMP = [
    (7369, "SMITH", "CLERK", 7902, dt.date(1980, 12, 17), 800, None, 20),
    (7499, "ALLEN", "SALESMAN", 7698, dt.date(1981, 2, 20), 1600, Decimal("300.00"), 30),
    (7521, "WARD", "SALESMAN", 7698, dt.date(1981, 2, 22), 1250, Decimal("500.00"), 30),
    (7566, "JONES", "MANAGER", 7839, dt.date(1981, 4, 2), 2975, None, 20),
    (7654, "MARTIN", "SALESMAN", 7698, dt.date(1981, 9, 28), 1250, Decimal("1400.00"), 30),
    (7698, "BLAKE", "MANAGER", 7839, dt.date(1981, 5, 1), 2850, None, 30),
    (7782, "CLARK", "MANAGER", 7839, dt.date(1981, 6, 9), 2450, None, 10),
    (7788, "SCOTT", "ANALYST", 7566, dt.date(1987, 4, 19), 3000, None, 20),
    (7839, "KING", "PRESIDENT", None, dt.date(1981, 11, 17), 5000, None, 10),
    (7844, "TURNER", "SALESMAN", 7698, dt.date(1981, 9, 8), 1500, Decimal("0.00"), 30),
    (7876, "ADAMS", "CLERK", 7788, dt.date(1987, 5, 23), 1100, None, 20),
    (7900, "JAMES", "CLERK", 7698, dt.date(1981, 12, 3), 950, None, 30),
    (7902, "FORD", "ANALYST", 7566, dt.date(1981, 12, 3), 3000, None, 20),
    (7934, "MILLER", "CLERK", 7782, dt.date(1982, 1, 23), 1300, None, 10),
]


def emp(spark, without=()):
    rows = [r[:-1] + (Decimal(r[-1]),) for r in EMP if r[0] not in without]
    return spark.createDataFrame(rows, EMP_SCHEMA)


def by_dept(rows, col):
    out = {}
    for r in rows:
        out.setdefault(int(r["deptno"]), []).append((r["empno"], r[col]))
    return {k: sorted(v, key=lambda t: (t[1], t[0])) for k, v in out.items()}


def test_top3_salary_rank(spark):
    rows = ranking.top_n_rank(emp(spark), ["deptno"], [F.col("sal").desc()], 3, "r").collect()
    got = by_dept(rows, "r")
    assert got[10] == [(7839, 1), (7782, 2), (7934, 3)]
    assert got[20] == [(7788, 1), (7902, 1), (7566, 3)]
    assert got[30] == [(7698, 1), (7499, 2), (7844, 3)]


def test_first_three_rows_without_two_employees(spark):
    df = emp(spark, without=(7788, 7876))
    rows = ranking.top_n_per_group(df, ["deptno"], [F.col("sal").desc(), F.col("empno")], 3, "p").collect()
    got = {k: [e for e, _ in v] for k, v in by_dept(rows, "p").items()}
    assert got == {10: [7839, 7782, 7934], 20: [7902, 7566, 7369], 30: [7698, 7499, 7844]}


def test_bottom2_rank_and_dense_rank(spark):
    for fn in (ranking.top_n_rank, ranking.top_n_dense_rank):
        rows = fn(emp(spark), ["deptno"], [F.col("sal").asc()], 2, "r").collect()
        got = by_dept(rows, "r")
        assert got[10] == [(7934, 1), (7782, 2)]
        assert got[20] == [(7369, 1), (7876, 2)]
        assert got[30] == [(7900, 1), (7521, 2), (7654, 2)]


def test_department_mean(spark):
    rows = ranking.window_avg(emp(spark), ["deptno"], "sal", "a").select("deptno", "a").distinct().collect()
    got = {int(r["deptno"]): r["a"] for r in rows}
    assert abs(got[10] - 8750 / 3) < 1e-9 and got[20] == 2175 and abs(got[30] - 9400 / 6) < 1e-9


def test_running_total_shares_ties(spark):
    df = spark.createDataFrame(
        [("a", 1.0, dt.date(2020, 1, 1)), ("a", 2.0, dt.date(2020, 1, 1)), ("a", None, dt.date(2020, 1, 2)),
         ("b", None, dt.date(2020, 1, 1))],
        "employee string, sale double, sale_date date",
    )
    out = ranking.window_running_sum(df, ["employee"], "sale_date", F.col("sale"), "cum").collect()
    got = sorted((r["employee"], r["sale_date"], r["cum"]) for r in out)
    assert got == [("a", dt.date(2020, 1, 1), 3.0), ("a", dt.date(2020, 1, 1), 3.0),
                   ("a", dt.date(2020, 1, 2), 3.0), ("b", dt.date(2020, 1, 1), None)]


def test_cut_points():
    assert S.integer_cut_points(1, 172198, 4) == [1, 43051, 86100, 129149, 172198]
    assert S.integer_cut_points(1, 172198, 2) == [1, 86100, 172198]


def test_split_index_matches_ranges(spark):
    lo, hi, n = 3, 40, 6
    df = spark.range(lo, hi + 1).withColumn("i", S.integer_split_index(F.col("id"), lo, hi, n))
    ranges = S.integer_ranges(lo, hi, n)
    for r in df.collect():
        hits = [k.index for k in ranges if k.lower <= r["id"] < k.upper or (k.closed and r["id"] == k.upper)]
        assert hits == [r["i"]]


def test_dates(spark):
    df = spark.createDataFrame(
        [("2-4-1981",), ("02-04-1981",), ("13-JUL-87",), ("13-jul-07",), ("31-2-1981",), ("unknown",), ("",), (None,),
         ("1981-04-02",), ("13-XYZ-87",)],
        "t string",
    )
    rows = df.select("t", parse_date(F.col("t")).alias("d"), date_minus_days(parse_date(F.col("t")), 85).alias("m")).collect()
    got = {r["t"]: (r["d"], r["m"]) for r in rows}
    assert got["2-4-1981"][0] == dt.date(1981, 4, 2)
    assert got["02-04-1981"][0] == dt.date(1981, 4, 2)
    assert got["13-JUL-87"] == (dt.date(1987, 7, 13), dt.date(1987, 4, 19))
    assert got["13-jul-07"][0] == dt.date(2007, 7, 13)
    for bad in ("31-2-1981", "unknown", "", None, "1981-04-02", "13-XYZ-87"):
        assert got[bad] == (None, None)


def test_default_text_of_an_employee(spark):
    df = emp(spark).where("empno = 7839")
    assert df.select(record_text(df, DEFAULT_TEXT)).first()[0] == "7839,KING,PRESIDENT,null,1981-11-17,5000,null,10"
    z = emp(spark).where("empno = 7844")
    assert z.select(F.col("comm").cast("string")).first()[0] == "0.00"


def test_number_and_timestamp_text(spark):
    vals = [150.0, 74.99, 1e7, 12345678.9, 1e-4, 0.001, -123.456, 0.0, 1.5e22, 2.5e-10]
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    got = [r[0] for r in df.select(plain_double_text(F.col("d"))).collect()]
    for v, g in zip(vals, got):
        assert float(g) == v and "E" not in g and "." in g, (v, g)
    assert got[:3] == ["150.0", "74.99", "10000000.0"]
    ts = spark.createDataFrame([(dt.datetime(2022, 1, 1),), (dt.datetime(2022, 1, 1, 18, 34, 23, 408664),)], "t timestamp_ntz")
    assert [r[0] for r in ts.select(timestamp_text(F.col("t"))).collect()] == ["2022-01-01 00:00:00.0", "2022-01-01 18:34:23.408664"]


def test_min_max_and_totals(spark):
    nums = [1, 2, 5, 4, 76, 89, 34, 56, 34543, 5656, 34343, 767567, 23234, 7675, 23432]
    mm = relational.min_max(spark.createDataFrame([(n,) for n in nums], "n long"), ["n"]).first()
    assert (mm[0], mm[1]) == (1, 767567)
    df = spark.createDataFrame(
        [(25, [76, 457, 23, 76, 23234, 987], {}), (5, [], {}), (10, [1, 2, 3], {"veg": 50, "frt": 100})],
        "initial long, numbers array<long>, keywords map<string,long>",
    )
    got = [r[0] for r in df.select(row_total(F.col("initial"), F.col("numbers"), F.col("keywords"))).collect()]
    assert got == [24878, 5, 166]


def test_value_ranks_match_window_ranks(spark):
    df = emp(spark).union(emp(spark).where("empno = 7900"))  # a repeated row ranks twice
    got = ranking.window_value_ranks(df, ["deptno"], "sal", False, "r", "d").select("empno", "r", "d").collect()
    from pyspark.sql import Window

    w = Window.partitionBy("deptno").orderBy("sal")
    exp = df.select("empno", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, exp))
