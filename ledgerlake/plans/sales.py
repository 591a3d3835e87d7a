"""Order analysis: running demand, customer ranking, revenue by place, and next month's demand.

The order lines are the largest table, and one item or customer may hold a large share of them. Sums
are therefore taken before rows are brought together, and running totals come from
:func:`running_sums`, which spreads one item's lines over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import month_start, text_key
from ledgerlake.operators.ranges import running_sums, store_once
from ledgerlake.plans.duck import after_tax, tkey
from ledgerlake.plans.reports import _ORDER_VERSION_SQL, _PRICED_SQL, SUM_MONEY, order_totals, orders_with_customer_version
from ledgerlake.sources import scan_table


def running_item_demand(sales_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Each order line with its item's quantity so far, in order of order date and line.

    A line without a quantity keeps its place and adds nothing. Lines of unknown orders are left out.
    """
    lines = order_lines.select("order_line_id", "order_id", "stock_item_id", "quantity")
    dated = lines.join(sales_orders.select("order_id", "order_date"), "order_id")
    dated = dated.select("order_line_id", "stock_item_id", "order_date", "quantity")
    sums = {"line_number": F.lit(1), "running_quantity": F.col("quantity")}
    return running_sums(dated, [F.col("order_date"), F.col("order_line_id")], sums, ["stock_item_id"])


RUNNING_ITEM_DEMAND_SQL = """
SELECT l.order_line_id, l.stock_item_id, o.order_date, l.quantity,
       (row_number() OVER w)::BIGINT AS line_number, (sum(l.quantity) OVER w)::BIGINT AS running_quantity
FROM order_lines l JOIN sales_orders o ON o.order_id = l.order_id
WINDOW w AS (PARTITION BY l.stock_item_id ORDER BY o.order_date, l.order_line_id ROWS UNBOUNDED PRECEDING)
"""


def customer_revenue_rank(sales_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every customer with orders, ranked by after-tax revenue, with the share of customers at or below it.

    Customers are first counted per amount. Only the distinct amounts are put in order, so equal
    revenues share their ranks however many customers have them, and no task sees all customers.
    """
    totals = order_totals(order_lines).select("order_id", "after_tax")
    revenue = F.coalesce(F.sum("after_tax"), F.lit(0)).cast(SUM_MONEY).alias("revenue_after_tax")
    customers = store_once(
        sales_orders.select("order_id", "customer_id").join(totals, "order_id", "left").groupBy("customer_id").agg(revenue), "revenue"
    )
    amounts = customers.groupBy("revenue_after_tax").agg(F.count("*").alias("n"))
    down_to = running_sums(amounts, [F.col("revenue_after_tax").desc()], {"customers": F.col("n"), "dense_revenue_rank": F.lit(1)})
    everyone = customers.count()
    above = F.col("customers") - F.col("n")
    ranks = down_to.select(
        "revenue_after_tax", (above + 1).alias("revenue_rank"), "dense_revenue_rank",
        (F.lit(100.0) * (everyone - above) / everyone).alias("percentile"),
    )
    return customers.join(ranks, "revenue_after_tax").select(
        "customer_id", "revenue_after_tax", "revenue_rank", "dense_revenue_rank", "percentile"
    )


CUSTOMER_REVENUE_RANK_SQL = f"""
WITH l AS (SELECT order_id, {after_tax('quantity', 'unit_price', 'tax_rate')} AS a FROM order_lines),
c AS (
  SELECT o.customer_id, coalesce(sum(l.a), 0)::DECIMAL(28,2) AS revenue_after_tax
  FROM sales_orders o LEFT JOIN l ON l.order_id = o.order_id GROUP BY 1
)
SELECT customer_id, revenue_after_tax, (rank() OVER w)::BIGINT AS revenue_rank,
       (dense_rank() OVER w)::BIGINT AS dense_revenue_rank,
       100.0::DOUBLE * (count(*) OVER () - rank() OVER w + 1) / count(*) OVER () AS percentile
FROM c WINDOW w AS (ORDER BY revenue_after_tax DESC)
"""


def sales_rollup(sales_orders: DataFrame, order_lines: DataFrame, customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Revenue per city, with subtotals per province and country and a grand total.

    Places are those of the delivery city that the customer had when the order was placed. Names are
    compared ignoring case and trailing spaces. A missing name is a group of its own; ``level`` tells it
    from a subtotal. Subtotals are added up from the cities, not from the orders.
    """
    places = cities.select(
        F.col("city_id").alias("delivery_city_id"), F.col("country_name").alias("country"),
        F.col("state_province_name").alias("province"), F.col("city_name").alias("city"),
    )
    orders = orders_with_customer_version(sales_orders, customers, ["delivery_city_id"]).join(order_totals(order_lines), "order_id")
    names = ["country", "province", "city"]
    per_city = (
        orders.groupBy("delivery_city_id")
        .agg(F.sum("lines").alias("lines"), F.count("*").alias("orders"), F.sum("after_tax").alias("revenue"))
        .join(places, "delivery_city_id", "left")
    )
    sums = per_city.rollup(*(text_key(n).alias(f"{n}_key") for n in names)).agg(
        F.grouping_id().alias("summed"), *(F.min(n).alias(n) for n in names),
        F.sum("lines").alias("lines"), F.sum("orders").alias("orders"), F.sum("revenue").cast(SUM_MONEY).alias("revenue_after_tax"),
    )
    # grouping_id has one bit per column that is summed over: 0, 1, 3 or 7
    level = F.when(F.col("summed") == 0, "city").when(F.col("summed") == 1, "province").when(F.col("summed") == 3, "country")
    shown = [F.when(F.col("summed") < limit, F.col(n)).alias(n) for n, limit in zip(names, (7, 3, 1), strict=True)]
    return sums.select(level.otherwise("total").alias("level"), *shown, "lines", "orders", "revenue_after_tax")


SALES_ROLLUP_SQL = f"""
WITH ov AS ({_ORDER_VERSION_SQL.format(col='delivery_city_id', alias='city_id')}), l AS ({_PRICED_SQL}),
s AS (
  SELECT ci.country_name AS c, ci.state_province_name AS p, ci.city_name AS t, ov.order_id, l.a
  FROM ov JOIN l ON ov.order_id = l.order_id LEFT JOIN cities ci ON ov.city_id = ci.city_id WHERE ov.rn = 1
), totals AS (
  SELECT 'city' AS level, min(c) AS country, min(p) AS province, min(t) AS city, count(*) AS n, count(DISTINCT order_id) AS o, sum(a) AS r
  FROM s GROUP BY {tkey('c')}, {tkey('p')}, {tkey('t')}
  UNION ALL SELECT 'province', min(c), min(p), NULL, count(*), count(DISTINCT order_id), sum(a) FROM s GROUP BY {tkey('c')}, {tkey('p')}
  UNION ALL SELECT 'country', min(c), NULL, NULL, count(*), count(DISTINCT order_id), sum(a) FROM s GROUP BY {tkey('c')}
  UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), count(DISTINCT order_id), sum(a) FROM s
)
SELECT level, country, province, city, n::BIGINT AS lines, o::BIGINT AS orders, r::DECIMAL(28,2) AS revenue_after_tax FROM totals
"""

#: Months of history behind a forecast; the latest month counts this often, the one before once less, and so on.
FORECAST_MONTHS = 12


def demand_forecast(sales_orders: DataFrame, order_lines: DataFrame, month: dt.date | None = None) -> DataFrame:
    """Expected and actual quantity of every item in ``month`` (default: the latest with orders).

    The forecast is a weighted mean of the item's last twelve months, later ones counting more; months
    without orders count as zero, months before the item's first order not at all. Only orders dated
    before ``month`` are used for it.
    """
    month = month or sales_orders.agg(F.trunc(F.max("order_date"), "month")).first()[0]
    if month is None:
        month = dt.date(1970, 1, 1)
    orders = sales_orders.select("order_id", month_start("order_date").alias("month"))
    monthly = order_lines.select("order_id", "stock_item_id", "quantity").join(orders, "order_id")
    monthly = monthly.groupBy("stock_item_id", "month").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    ago = F.months_between(F.lit(month), "month").cast("int")
    weight = F.greatest(F.lit(FORECAST_MONTHS + 1) - ago, F.lit(0))
    months = F.least(F.max(ago), F.lit(FORECAST_MONTHS))
    weights = months * (2 * FORECAST_MONTHS + 1 - months) / 2
    return (
        monthly.groupBy("stock_item_id")
        .agg(
            F.coalesce(F.sum(F.when(ago == 0, F.col("quantity"))), F.lit(0)).alias("quantity"),
            (F.sum(F.when(ago > 0, F.col("quantity") * weight)) / weights).alias("forecast"),
            F.max(ago).alias("first"),
        )
        .where("first > 0")
        .select("stock_item_id", "quantity", "forecast")
    )


def running_item_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return running_item_demand(scan_table(spark, root, "sales_orders"), scan_table(spark, root, "order_lines"))


def customer_revenue_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_revenue_rank(scan_table(spark, root, "sales_orders"), scan_table(spark, root, "order_lines"))


def sales_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_rollup(*(scan_table(spark, root, n) for n in ("sales_orders", "order_lines", "customers", "cities")))


def demand_forecast_job(spark: SparkSession, root: str, month: dt.date | None = None) -> DataFrame:
    return demand_forecast(scan_table(spark, root, "sales_orders"), scan_table(spark, root, "order_lines"), month)
