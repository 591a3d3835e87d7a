"""Order analysis against reference SQL, and running sums with one hot entity."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest
from comparisons import assert_matches_sql
from pyspark.sql import functions as F

from ledgerlake.operators.ranges import running_sums
from ledgerlake.plans import profiles, sales


@pytest.mark.parametrize("job, sql", [
    (sales.running_item_demand_job, sales.RUNNING_ITEM_DEMAND_SQL),
    (sales.customer_revenue_rank_job, sales.CUSTOMER_REVENUE_RANK_SQL),
    (sales.sales_rollup_job, sales.SALES_ROLLUP_SQL),
])
@pytest.mark.parametrize("rows", ["sf0001", "odd"])
def test_matches_sql(spark, request, job, sql, rows):
    folder = request.getfixturevalue(rows)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_running_sums_split_a_hot_entity(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "hot", "hot", "hot", "b"]), i, rng.choice([None, -1, 2, 3])) for i in range(4000)]
    df = spark.createDataFrame(rows, "item string, at int, n int").repartition(6)
    found = running_sums(df, [F.col("at")], {"place": F.lit(1), "total": F.col("n")}, ["item"])
    so_far: dict = {}
    for item, _, n, place, total in sorted(map(tuple, found.collect()), key=lambda r: r[1]):
        seen = so_far.setdefault(item, [0, None])
        seen[0] += 1
        seen[1] = seen[1] if n is None else (seen[1] or 0) + n
        assert [place, total] == seen
    hot = found.where("item = 'hot'")
    assert hot.count() == so_far["hot"][0]
    windows = [line for line in found._jdf.queryExecution().toString().splitlines() if "Window" in line and "place" in line]
    assert windows and all("__range" in line for line in windows)


def test_forecast_ignores_the_month_itself(spark, sf001):
    month = dt.date(2023, 6, 1)
    orders, lines = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("sales_orders", "order_lines"))
    full = {r.stock_item_id: r for r in sales.demand_forecast(orders, lines, month).collect()}
    past = sales.demand_forecast(orders.where(F.col("order_date") < month), lines, month).collect()
    assert {r.stock_item_id: r.forecast for r in past} == {i: r.forecast for i, r in full.items()}
    before = duckdb.sql(
        f"SELECT stock_item_id, coalesce(sum(quantity), 0)::BIGINT FROM '{sf001}/order_lines.parquet' JOIN '{sf001}/sales_orders.parquet' "
        "USING (order_id) WHERE order_date >= DATE '2023-05-01' AND order_date < DATE '2023-06-01' GROUP BY 1"
    ).fetchall()
    before = dict(before)
    error = sum(abs(r.forecast - r.quantity) for r in full.values())
    assert error < sum(abs(before.get(i, 0) - r.quantity) for i, r in full.items())


def test_profiles_come_from_stored_days(spark, sf001, tmp_path):
    orders, lines = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("sales_orders", "order_lines"))
    table = str(tmp_path / "days")
    profiles.add_missing_days(orders.where("order_date < '2023-07-01'"), lines, table)
    stored = {p.name: p.stat().st_mtime_ns for p in (tmp_path / "days").glob("part-*")}
    found = profiles.order_profile_drift(orders, lines, table, [*profiles.PERIODS, (dt.date(1999, 1, 1), dt.date(1999, 2, 1))]).collect()
    assert stored.items() <= {p.name: p.stat().st_mtime_ns for p in (tmp_path / "days").glob("part-*")}.items()
    assert tuple(found[2])[2:] == (0, 0, 0, 0, None, None, None, None)
    for row in found[:2]:
        rows = duckdb.sql(
            f"SELECT customer_id, stock_item_id, quantity, unit_price::DOUBLE FROM '{sf001}/order_lines.parquet' "
            f"JOIN '{sf001}/sales_orders.parquet' USING (order_id) WHERE order_date BETWEEN DATE '{row.period_start}' AND DATE '{row.period_end}'"
        ).fetchall()
        assert row["lines"] == len(rows) and row.null_quantities == sum(r[2] is None for r in rows)
        for column, estimate in ((0, row.customers), (1, row["items"])):
            exact = len({r[column] for r in rows})
            assert abs(estimate - exact) <= max(1, 0.05 * exact)
        for column, share, value in ((2, 0.5, row.quantity_p50), (2, 0.95, row.quantity_p95), (3, 0.5, row.price_p50), (3, 0.95, row.price_p95)):
            values = sorted(float(r[column]) for r in rows if r[column] is not None)
            at = [i for i, v in enumerate(values, 1) if v == value]
            assert at and at[0] - 0.02 * len(values) <= share * len(values) <= at[-1] + 0.02 * len(values)
