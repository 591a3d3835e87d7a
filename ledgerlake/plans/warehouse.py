"""Dimensional order warehouse: extracts, dimension merges and loads, facts, nightly load.

Layout under a warehouse root folder (every table but the facts is versioned, see
``ledgerlake.sources.storage``; a new version is written beside the old and becomes visible
only once committed)::

    stage/<customers|suppliers|products|salespeople|orders>
    preload/<cities|salespeople|customers|products|suppliers>
    dim/<cities|salespeople|customers|products|suppliers|date>
    fact/orders        partitioned by date_key, one partition replaced per load
    rejects/orders     partitioned by order_date
    progress/          one marker per completed order date

A nightly load for order date D stages the masters valid at D 23:59:59.999999, merges the
dimensions with load date D+1, publishes them, adds D to the calendar, then builds and
stores D's facts. Every step is repeatable: re-running D after a stop changes no dimension
(the merges find nothing new) and replaces D's fact partition, so nothing is doubled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import (
    date_key, line_total_after_tax, line_total_before_tax, month_end, month_name, month_start, text_key, weekday_name,
)
from ledgerlake.functions.dates import as_date, end_of_day, ntz
from ledgerlake.operators import quality
from ledgerlake.operators.history import Schedule, scd2_history
from ledgerlake.operators.keys import assign_surrogate_keys
from ledgerlake.operators.relational import upsert_by_key
from ledgerlake.operators.scd import MergeError, scd1_merge, scd2_merge
from ledgerlake.plans.duck import after_tax as after_tax_sql
from ledgerlake.plans.duck import before_tax as before_tax_sql
from ledgerlake.sources import Tables, new_work_dir, storage

# ------------------------------------------------------------------ schemas

DIM_SCHEMAS = {
    "cities": "city_key bigint, city_name string, province_code string, province_name string, "
    "country_name string, country_formal_name string",
    "salespeople": "salesperson_key bigint, full_name string, preferred_name string, logon_name string, "
    "phone string, fax string, email string",
    "customers": "customer_key bigint, customer_name string, category_name string, delivery_city string, "
    "delivery_province_code string, delivery_country string, postal_city string, postal_province_code string, "
    "postal_country string, start_date date, end_date date",
    "products": "product_key bigint, product_name string, colour string, brand string, size string, "
    "start_date date, end_date date",
    "suppliers": "supplier_key bigint, supplier_name string, category_name string, phone string, fax string, "
    "website_url string, start_date date, end_date date",
    "date": "date_key int, date_value date, year smallint, month tinyint, day tinyint, quarter tinyint, "
    "start_of_month date, end_of_month date, month_name string, day_of_week_name string",
}
FACT_SCHEMA = (
    "customer_key bigint, city_key bigint, product_key bigint, salesperson_key bigint, supplier_key bigint, "
    "date_key int, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), total_before_tax decimal(18,2), "
    "total_after_tax decimal(18,2)"
)
FACT_COLUMNS = [c.split()[0] for c in FACT_SCHEMA.split(", ")]
REJECT_SCHEMA = (
    "order_date date, customer_name string, city_name string, item_name string, supplier_name string, logon_name string, "
    "quantity int, reason string"
)
REJECT_COLUMNS = [c.split()[0] for c in REJECT_SCHEMA.split(", ")]
FACT_NAME_COLUMNS = [
    "customer_name", "city_name", "product_name", "logon_name", "supplier_name", "date_key", "quantity", "unit_price",
    "tax_rate", "total_before_tax", "total_after_tax",
]

# Declared column lengths of the customer dimension, checked against the customer stage.
CUSTOMER_COLUMN_LIMITS = {
    "customer_name": 100,
    "category_name": 50,
    "delivery_city": 50,
    "postal_city": 50,
    "delivery_province_code": 5,
    "postal_province_code": 5,
    "delivery_country": 60,
    "postal_country": 60,
}


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


# ------------------------------------------------------------------ extracts


def valid_at(versions: DataFrame, at: Column) -> DataFrame:
    """Versions with ``valid_from <= at < valid_to``."""
    return versions.filter((F.col("valid_from") <= at) & (at < F.col("valid_to")))


def _geography(cities: DataFrame, role: str) -> DataFrame:
    return cities.select(
        F.col("city_id").alias(f"{role}_city_id"),
        F.col("city_name").alias(f"{role}_city"),
        F.col("state_province_code").alias(f"{role}_province_code"),
        F.col("state_province_name").alias(f"{role}_province_name"),
        F.col("country_name").alias(f"{role}_country"),
        F.col("country_formal_name").alias(f"{role}_formal_name"),
    )


CUSTOMER_STAGE_COLUMNS = [
    "customer_name", "category_name",
    "delivery_city", "delivery_province_code", "delivery_province_name", "delivery_country", "delivery_formal_name",
    "postal_city", "postal_province_code", "postal_province_name", "postal_country", "postal_formal_name",
]


def customer_versions(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Every customer version with category and both delivery and postal geography, plus validity."""
    c = customers.select(
        "customer_name", F.col("customer_category_name").alias("category_name"), "delivery_city_id", "postal_city_id",
        "valid_from", "valid_to",
    )
    return (
        c.join(_geography(cities, "delivery"), "delivery_city_id", "left")
        .join(_geography(cities, "postal"), "postal_city_id", "left")
        .select(*CUSTOMER_STAGE_COLUMNS, "valid_from", "valid_to")
    )


def customers_extract(customers: DataFrame, cities: DataFrame, at: Column) -> DataFrame:
    """Customers valid at ``at`` with category and both delivery and postal geography."""
    return customer_versions(valid_at(customers, at), cities).select(*CUSTOMER_STAGE_COLUMNS)


def suppliers_extract(suppliers: DataFrame, at: Column) -> DataFrame:
    return valid_at(suppliers, at).select(
        "supplier_name",
        F.col("supplier_category_name").alias("category_name"),
        F.col("phone_number").alias("phone"),
        F.col("fax_number").alias("fax"),
        "website_url",
    )


def products_extract(stock_items: DataFrame, at: Column) -> DataFrame:
    return valid_at(stock_items, at).select(
        F.col("stock_item_name").alias("product_name"), F.col("color_name").alias("colour"), "brand", "size"
    )


def salespeople_extract(people: DataFrame) -> DataFrame:
    return people.filter(F.col("is_salesperson")).select(
        "full_name",
        "preferred_name",
        "logon_name",
        F.col("phone_number").alias("phone"),
        F.col("fax_number").alias("fax"),
        F.col("email_address").alias("email"),
    )


ORDER_STAGE_COLUMNS = [
    "order_date", "quantity", "unit_price", "tax_rate", "customer_name", "city_name", "province_name",
    "country_name", "item_name", "supplier_name", "logon_name",
]


def orders_extract(src: Tables, order_date: dt.date) -> DataFrame:
    """One day's order lines with customer, delivery geography, item, the item's supplier and
    the salesperson's logon, each looked up as of the day's last instant; an order without
    lines gives one row with NULL line columns, and unmatched lookups give NULLs."""
    orders = src.sales_orders.filter(F.col("order_date") == F.lit(as_date(order_date)))
    return stage_orders(src, orders)


def stage_orders(src: Tables, orders: DataFrame, lines: DataFrame | None = None, tasks: int = 1) -> DataFrame:
    """Staged rows for the given orders (any number of dates): every master is looked up as of
    the last instant of the row's own order date, by an equi-join on its id with a range
    residual on validity. A master has few versions per id, so the join fan-out is bounded.

    What belongs to an order is looked up before its lines are joined. With many lines, ``tasks``
    says over how many tasks they are spread."""

    def spread(df: DataFrame) -> DataFrame:
        return df.repartition(tasks, "order_id") if tasks > 1 else df

    o = orders.select("order_id", "order_date", "customer_id", "salesperson_person_id", order_end_of_day().alias("__t"))
    # Keep only the lines of the staged orders first: the staged orders are the small side, so
    # this semi-join broadcasts them and streams the line table once, instead of shuffling it.
    lines = (lines if lines is not None else src.order_lines).select(
        "order_id", "stock_item_id", "quantity", "unit_price", "tax_rate"
    )
    lines = spread(lines).join(o.select("order_id"), "order_id", "left_semi")

    def as_of(versions: DataFrame, id_col: str, cols: list[Column], left: DataFrame, left_id: str) -> DataFrame:
        v = versions.select(F.col(id_col).alias(f"__{id_col}"), F.col("valid_from").alias("__vf"),
                            F.col("valid_to").alias("__vt"), *cols)
        cond = (left[left_id] == v[f"__{id_col}"]) & (v["__vf"] <= left["__t"]) & (left["__t"] < v["__vt"])
        return left.join(v, cond, "left").drop(f"__{id_col}", "__vf", "__vt")

    staged = as_of(src.customers, "customer_id", [F.col("customer_name"), F.col("delivery_city_id").alias("__city_id")],
                   o, "customer_id")
    geo = src.cities.select(
        F.col("city_id").alias("__city_id"), "city_name", F.col("state_province_name").alias("province_name"), "country_name",
    )
    staged = staged.join(geo, "__city_id", "left")
    logons = src.people.select(F.col("person_id").alias("salesperson_person_id"), "logon_name")
    staged = staged.join(logons, "salesperson_person_id", "left")
    staged = spread(staged).join(lines, "order_id", "left")
    staged = as_of(src.stock_items, "stock_item_id",
                   [F.col("stock_item_name").alias("item_name"), F.col("supplier_id").alias("__item_supplier")],
                   staged, "stock_item_id")
    staged = as_of(src.suppliers, "supplier_id", [F.col("supplier_name")], staged, "__item_supplier")
    return staged.select(*ORDER_STAGE_COLUMNS)


def order_end_of_day() -> Column:
    """Each order date's last instant (23:59:59.999999) as timestamp_ntz."""
    return F.to_timestamp_ntz(F.concat(F.col("order_date").cast("string"), F.lit(" 23:59:59.999999")))


def city_stage(customer_stage: DataFrame) -> DataFrame:
    """The delivery cities of a customer stage, shaped like the city dimension."""
    return customer_stage.select(
        F.col("delivery_city").alias("city_name"),
        F.col("delivery_province_code").alias("province_code"),
        F.col("delivery_province_name").alias("province_name"),
        F.col("delivery_country").alias("country_name"),
        F.col("delivery_formal_name").alias("country_formal_name"),
    )


def dim_customer_stage(customer_stage: DataFrame) -> DataFrame:
    """The customer stage reduced to the columns the customer dimension tracks."""
    return customer_stage.select(*[c for c in _columns(DIM_SCHEMAS["customers"]) if c in CUSTOMER_STAGE_COLUMNS])


def build_dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar rows for every date from ``start`` to ``end`` inclusive."""
    days = (as_date(end) - as_date(start)).days + 1
    d = F.date_add(F.lit(as_date(start)), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("date_value")).select(
        date_key("date_value").alias("date_key"),
        "date_value",
        F.year("date_value").cast("smallint").alias("year"),
        F.month("date_value").cast("tinyint").alias("month"),
        F.dayofmonth("date_value").cast("tinyint").alias("day"),
        F.quarter("date_value").cast("tinyint").alias("quarter"),
        month_start("date_value").alias("start_of_month"),
        month_end("date_value").alias("end_of_month"),
        month_name("date_value").alias("month_name"),
        weekday_name("date_value").alias("day_of_week_name"),
    )


# ------------------------------------------------------------------ dimension specs


@dataclass(frozen=True)
class Dimension:
    name: str
    key_col: str
    kind: str  # "scd1" or "scd2"
    business_key: tuple[str, ...]
    attributes: tuple[str, ...]
    conflict: str = "largest"
    unique_also: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return DIM_SCHEMAS[self.name]

    @property
    def columns(self) -> list[str]:
        return _columns(self.schema)


CITIES = Dimension("cities", "city_key", "scd1", ("city_name", "province_name", "country_name"), ("province_code", "country_formal_name"))
SALESPEOPLE = Dimension(
    "salespeople", "salesperson_key", "scd1", ("full_name",), ("preferred_name", "logon_name", "phone", "fax", "email"),
    conflict="error", unique_also=("logon_name",),
)
CUSTOMERS = Dimension(
    "customers", "customer_key", "scd2", ("customer_name",),
    ("category_name", "delivery_city", "delivery_province_code", "delivery_country", "postal_city",
     "postal_province_code", "postal_country"),
)
PRODUCTS = Dimension("products", "product_key", "scd2", ("product_name",), ("colour", "brand", "size"))
SUPPLIERS = Dimension("suppliers", "supplier_key", "scd2", ("supplier_name",), ("category_name", "phone", "fax", "website_url"))
DIMENSIONS = {d.name: d for d in (CITIES, SALESPEOPLE, CUSTOMERS, PRODUCTS, SUPPLIERS)}


def merge(dim: DataFrame, stage: DataFrame, spec: Dimension, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Merge a stage into a dimension by its spec; returns (new dimension, preload)."""
    if spec.kind == "scd2":
        return scd2_merge(
            dim, stage, key_col=spec.key_col, name_col=spec.business_key[0], tracked=list(spec.attributes), as_of=as_of
        )
    new_dim, preload = scd1_merge(
        dim, stage, key_col=spec.key_col, business_key=list(spec.business_key), overwrite=list(spec.attributes),
        conflict=spec.conflict,
    )
    for col in spec.unique_also:
        dup = new_dim.groupBy(text_key(col).alias("k")).count().filter(F.col("count") > 1)
        if not dup.isEmpty():
            raise MergeError(f"{spec.name}: {col} would not be unique")
    return new_dim, preload


# ------------------------------------------------------------------ the warehouse


class LoadInterrupted(RuntimeError):
    """Raised by a load asked to stop after a given step (used to rehearse recovery)."""


class Warehouse:
    """Stored warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, kind: str, name: str) -> str:
        return f"{self.root}/{kind}/{name}"

    # tables -----------------------------------------------------------------
    def dim(self, name: str) -> DataFrame:
        return storage.read_current(self.spark, self.path("dim", name), _struct(self.spark, DIM_SCHEMAS[name]))

    def facts(self) -> DataFrame:
        return self._stored_orders("fact", FACT_SCHEMA)

    def rejects(self) -> DataFrame:
        return self._stored_orders("rejects", REJECT_SCHEMA)

    def _stored_orders(self, kind: str, schema: str) -> DataFrame:
        path = self.path(kind, "orders")
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*_columns(schema))

    def write_stages(self, extracts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace the named stages, all or none: one empty extract stops the load and leaves each as it was.

        The extracts are written beside the current stages and counted there before any becomes current.
        """
        folders = {name: storage.prepare(df, self.path("stage", name)) for name, df in extracts.items()}
        written = {name: self.spark.read.schema(extracts[name].schema).parquet(folder) for name, folder in folders.items()}
        quality.require_non_empty(quality.row_counts(self.spark, written))
        for folder in folders.values():
            storage.make_current(self.spark, folder)
        return written

    def write_stage(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one stage unless its extract is empty."""
        return self.write_stages({name: df})[name]

    # dimensions -------------------------------------------------------------
    def merge_dimension(self, spec: Dimension, stage: DataFrame, as_of: dt.date) -> DataFrame:
        """Merge a stage into the stored dimension and write the preload; returns the stored preload."""
        _, preload = merge(self.dim(spec.name), stage, spec, as_of)
        return storage.replace(preload.select(*spec.columns), self.path("preload", spec.name))

    def load_dimension(self, spec: Dimension, preload: DataFrame) -> DataFrame:
        """Publish a preload by surrogate key, all or nothing; returns the published dimension.

        Keys (and, for salespeople, logons) must be non-NULL and unique in the result; the check
        runs inside the writing job, so on failure nothing is committed and the previous version
        stays current.
        """
        published = upsert_by_key(self.dim(spec.name), preload.select(*spec.columns), [spec.key_col])
        published = quality.guard_unique(published, [spec.key_col], f"{spec.name}: NULL or repeated {spec.key_col}")
        for col in spec.unique_also:
            published = quality.guard(
                published.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(text_key(col)))),
                (F.col("__n") > 1) | F.col(col).isNull(), f"{spec.name}: NULL or repeated {col}", spec.key_col,
            ).drop("__n")
        return storage.replace(published, self.path("dim", spec.name), _struct(self.spark, spec.schema))

    def merge_and_load(self, spec: Dimension, stage: DataFrame, as_of: dt.date) -> DataFrame:
        return self.load_dimension(spec, self.merge_dimension(spec, stage, as_of))

    def add_calendar(self, start: dt.date, end: dt.date) -> DataFrame:
        rows = build_dim_date(self.spark, start, end)
        published = upsert_by_key(self.dim("date"), rows, ["date_key"])
        return storage.replace(published, self.path("dim", "date"), _struct(self.spark, DIM_SCHEMAS["date"]))

    # facts ------------------------------------------------------------------
    def fact_orphans(self, facts: DataFrame) -> DataFrame:
        """Key values without a dimension row, per fact column, each with the first day that uses it.

        The facts are read once and reduced to their distinct keys before any dimension is looked at.
        """
        dimensions = {
            "customer_key": "customers", "city_key": "cities", "product_key": "products",
            "salesperson_key": "salespeople", "supplier_key": "suppliers", "date_key": "date",
        }
        used = [F.struct(F.lit(c).alias("relation"), F.col(c).cast("long").alias("key")) for c in dimensions]
        keys = facts.select(F.col("date_key").alias("day"), F.inline(F.array(*used))).groupBy("relation", "key").agg(F.min("day").alias("day"))
        known = [self.dim(name).select(F.lit(c).alias("relation"), F.col(c).cast("long").alias("key")) for c, name in dimensions.items()]
        return keys.where("key is not null").join(reduce(DataFrame.union, known), ["relation", "key"], "left_anti")

    def load_orders(self, stage: DataFrame, dates: list[dt.date], delivery: int | None = None) -> None:
        """Resolve staged order rows of the given dates and replace those dates' facts and rejects."""
        dims = {name: self.dim(name) for name in DIMENSIONS}
        judged = storage.replace(judge_orders(stage, dims), self.path("preload", "facts"))
        self.store_facts(*split_judged(judged), dates, delivery)

    def store_facts(self, facts: DataFrame, rejects: DataFrame, dates: list[dt.date], delivery: int | None = None) -> None:
        """Replace the facts and rejects of every loaded date; other dates stay.

        A date that is loaded bit by bit has several deliveries. With a ``delivery`` number only that one's
        rows are replaced, without it the whole date. Every key must match its dimension and the date key a
        calendar row, else nothing is written.
        """
        if not dates:
            return
        quality.require_no_rows(self.fact_orphans(facts), "fact keys without dimension rows")
        self._replace_days(rejects.select(*REJECT_COLUMNS), "order_date", [as_date(d).isoformat() for d in dates], "rejects", delivery)
        self._replace_days(facts.select(*FACT_COLUMNS), "date_key", [as_date(d).strftime("%Y%m%d") for d in dates], "fact", delivery)

    def _replace_days(self, rows: DataFrame, column: str, days: list[str], kind: str, delivery: int | None) -> None:
        """Overwrite the partitions of the rows, then those of the given days that should now be empty."""
        path, number = self.path(kind, "orders"), delivery or 0
        stored = storage.matching(self.spark, f"{path}/{column}=*/delivery={'*' if delivery is None else number}")
        of_days = {f"{column}={day}" for day in days}
        stored = [folder for folder in stored if folder.split("/")[-2] in of_days]
        (
            rows.withColumn("delivery", F.lit(number)).hint("rebalance", column).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy(column, "delivery").parquet(path)
        )
        if stored:
            written = tuple(f"/{column}={r[0]}/delivery={number}" for r in rows.select(column).distinct().collect())
            for folder in stored:
                if not folder.endswith(written):
                    self.spark.createDataFrame([], rows.drop(column).schema).write.mode("overwrite").parquet(folder)

    def facts_with_names(self, date_keys: list[int] | None = None) -> DataFrame:
        """Stored facts joined back to their stored dimension rows, keys replaced by names."""
        f = self.facts()
        if date_keys is not None:
            f = f.filter(F.col("date_key").isin(date_keys))
        return (
            f.join(self.dim("customers").select("customer_key", "customer_name"), "customer_key", "left")
            .join(self.dim("cities").select("city_key", "city_name"), "city_key", "left")
            .join(self.dim("products").select("product_key", "product_name"), "product_key", "left")
            .join(self.dim("salespeople").select("salesperson_key", "logon_name"), "salesperson_key", "left")
            .join(self.dim("suppliers").select("supplier_key", "supplier_name"), "supplier_key", "left")
            .select(*FACT_NAME_COLUMNS)
        )

    # progress ---------------------------------------------------------------
    def mark_done(self, *days: dt.date) -> None:
        """Record completed order dates (one small file per call, listing its dates)."""
        if days:
            text = "\n".join(as_date(d).isoformat() for d in days)
            storage.write_text(self.spark, f"{self.path('progress', 'orders')}/{as_date(max(days)).isoformat()}", text)

    def done_dates(self) -> list[dt.date]:
        folder = self.path("progress", "orders")
        out = set()
        for name in storage.list_names(self.spark, folder):
            if len(name) == 10 and name[4] == "-":
                text = storage.read_text(self.spark, f"{folder}/{name}") or ""
                out.update(dt.date.fromisoformat(x) for x in text.split() if x)
        return sorted(out)


def _struct(spark: SparkSession, schema: str):
    return spark.createDataFrame([], schema).schema


# ------------------------------------------------------------------ fact build


def _versioned_lookup(staged: DataFrame, dim: DataFrame, key_col: str, name_col: str, bk: str) -> DataFrame:
    """Add ``key_col`` of the version of ``bk`` that was current when the row's date was loaded.

    A date D is loaded with load date D+1, so its current version started on or before D+1 and
    had not ended before D+1. Versions of one name never overlap, so at most one matches; the
    dimension side is small per name, and the join is an equi-join with a range residual.
    """
    d = dim.select(text_key(name_col).alias("__dk"), F.col(key_col), F.col("start_date").alias("__s"),
                   F.col("end_date").alias("__e"))
    cond = (
        (staged[bk] == d["__dk"]) & (d["__s"] <= staged["__as_of"])
        & (d["__e"].isNull() | (d["__e"] >= staged["__as_of"]))
    )
    return staged.join(d, cond, "left").drop("__dk", "__s", "__e")


def judge_orders(stage: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Staged order rows (of one or many dates) with their dimension keys and, where a row cannot
    become a fact, the first reason. Each staged row gives exactly one row."""
    s = stage.select(
        *ORDER_STAGE_COLUMNS,
        F.date_add("order_date", 1).alias("__as_of"),
        text_key("customer_name").alias("__cust"),
        text_key("city_name").alias("__city"),
        text_key("province_name").alias("__prov"),
        text_key("country_name").alias("__ctry"),
        text_key("item_name").alias("__item"),
        text_key("logon_name").alias("__logon"),
        text_key("supplier_name").alias("__sup"),
    )
    cities = dims["cities"].select(
        text_key("city_name").alias("__c1"), text_key("province_name").alias("__c2"),
        text_key("country_name").alias("__c3"), "city_key",
    )
    sales = dims["salespeople"].select(text_key("logon_name").alias("__logon"), "salesperson_key")

    joined = _versioned_lookup(s, dims["customers"], "customer_key", "customer_name", "__cust")
    joined = joined.join(
        cities,
        (joined["__city"] == cities["__c1"]) & joined["__prov"].eqNullSafe(cities["__c2"])
        & joined["__ctry"].eqNullSafe(cities["__c3"]),
        "left",
    ).drop("__c1", "__c2", "__c3")
    joined = _versioned_lookup(joined, dims["products"], "product_key", "product_name", "__item")
    joined = joined.join(sales, "__logon", "left")
    joined = _versioned_lookup(joined, dims["suppliers"], "supplier_key", "supplier_name", "__sup")

    reason = (
        F.when(F.col("tax_rate").isNull() & F.col("quantity").isNull() & F.col("unit_price").isNull(), "no_line")
        .when(F.col("quantity").isNull(), "quantity")
        .when(F.col("unit_price").isNull(), "unit_price")
        .when(F.col("tax_rate").isNull(), "tax_rate")
        .when(F.col("customer_key").isNull(), "customer")
        .when(F.col("city_key").isNull(), "city")
        .when(F.col("product_key").isNull(), "product")
        .when(F.col("salesperson_key").isNull(), "salesperson")
        .when(F.col("supplier_key").isNull(), "supplier")
    )
    keys = ["customer_key", "city_key", "product_key", "salesperson_key", "supplier_key"]
    return joined.withColumn("reason", reason).select(*REJECT_COLUMNS, "unit_price", "tax_rate", *keys)


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts with their totals, and rejects with their reasons."""
    facts = judged.filter(F.col("reason").isNull()).select(
        "customer_key", "city_key", "product_key", "salesperson_key", "supplier_key",
        date_key("order_date").alias("date_key"),
        "quantity", "unit_price", "tax_rate",
        line_total_before_tax("quantity", "unit_price").alias("total_before_tax"),
        line_total_after_tax("quantity", "unit_price", "tax_rate").alias("total_after_tax"),
    )
    return facts, judged.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def build_facts(stage: DataFrame, dims: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Facts and rejects of staged order rows; together they equal the stage."""
    return split_judged(judge_orders(stage, dims))


# ------------------------------------------------------------------ the nightly load

LOAD_STEPS = ("extracts", "dimensions", "calendar", "facts")


def run_daily_load(src: Tables, wh: Warehouse, order_date: dt.date, stop_after: str | None = None) -> DataFrame:
    """Run the nightly load for one order date; returns the stored facts of that date with names.

    ``stop_after`` names a step after which the load stops with :class:`LoadInterrupted`, to
    rehearse recovery; re-running the same date then completes without duplicates.
    """
    order_date = as_date(order_date)
    at = end_of_day(order_date)
    as_of = order_date + dt.timedelta(days=1)
    extracts = {
        "customers": customers_extract(src.customers, src.cities, at),
        "suppliers": suppliers_extract(src.suppliers, at),
        "products": products_extract(src.stock_items, at),
        "salespeople": salespeople_extract(src.people),
        "orders": orders_extract(src, order_date),
    }
    stages = wh.write_stages(extracts)
    _stop(stop_after, "extracts")

    wh.merge_and_load(CITIES, city_stage(stages["customers"]), as_of)
    wh.merge_and_load(SALESPEOPLE, stages["salespeople"], as_of)
    wh.merge_and_load(CUSTOMERS, dim_customer_stage(stages["customers"]), as_of)
    wh.merge_and_load(PRODUCTS, stages["products"], as_of)
    wh.merge_and_load(SUPPLIERS, stages["suppliers"], as_of)
    _stop(stop_after, "dimensions")

    wh.add_calendar(order_date, order_date)
    _stop(stop_after, "calendar")

    wh.load_orders(stages["orders"], [order_date])
    wh.mark_done(order_date)
    _stop(stop_after, "facts")
    return wh.facts_with_names([int(order_date.strftime("%Y%m%d"))])


def _stop(stop_after: str | None, step: str) -> None:
    if stop_after == step:
        raise LoadInterrupted(f"stopped after {step}")


# ------------------------------------------------------------------ helpers for the jobs below


def latest_order_date(src: Tables) -> dt.date:
    return src.sales_orders.agg(F.max("order_date")).first()[0]


def earliest_order_date(src: Tables) -> dt.date:
    return src.sales_orders.agg(F.min("order_date")).first()[0]


def dims_for_day(src: Tables, wh: Warehouse, order_date: dt.date) -> dict[str, DataFrame]:
    """Dimensions merged from empty with load date D+1 from masters valid at D's last instant."""
    at = end_of_day(order_date)
    as_of = as_date(order_date) + dt.timedelta(days=1)
    cust_stage = customers_extract(src.customers, src.cities, at)
    wh.merge_and_load(CITIES, city_stage(cust_stage), as_of)
    wh.merge_and_load(SALESPEOPLE, salespeople_extract(src.people), as_of)
    wh.merge_and_load(CUSTOMERS, dim_customer_stage(cust_stage), as_of)
    wh.merge_and_load(PRODUCTS, products_extract(src.stock_items, at), as_of)
    wh.merge_and_load(SUPPLIERS, suppliers_extract(src.suppliers, at), as_of)
    wh.add_calendar(order_date, order_date)
    return {name: wh.dim(name) for name in DIMENSIONS}


def snapshot_loads(
    src: Tables, wh: Warehouse, spec: Dimension, dates: list[dt.date], stage_of: Callable[[Column], DataFrame]
) -> DataFrame:
    """Apply the stage at each load date's midnight, in order, resuming after the last completed load."""
    marker = wh.path("progress", f"{spec.name}_loads")
    done = {n for n in storage.list_names(wh.spark, marker)}
    for d in dates:
        if d.isoformat() in done:
            continue
        wh.merge_and_load(spec, stage_of(ntz(d)), d)
        storage.write_text(wh.spark, f"{marker}/{d.isoformat()}", "done")
    return wh.dim(spec.name)


def stage_builder(src: Tables, spec: Dimension) -> Callable[[Column], DataFrame]:
    if spec is CUSTOMERS:
        return lambda at: dim_customer_stage(customers_extract(src.customers, src.cities, at))
    if spec is CITIES:
        return lambda at: city_stage(customers_extract(src.customers, src.cities, at))
    if spec is PRODUCTS:
        return lambda at: products_extract(src.stock_items, at)
    if spec is SUPPLIERS:
        return lambda at: suppliers_extract(src.suppliers, at)
    return lambda at: salespeople_extract(src.people)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first
    while d <= last:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def audit_history(dim: DataFrame, key_col: str, name_col: str) -> DataFrame:
    """Findings of broken Type 2 history: several open versions, overlaps, reversed dates,
    repeated surrogate keys and NULL keys. A correct dimension gives no rows."""
    d = dim.select(
        text_key(name_col).alias("business_key"), F.col(key_col).alias("surrogate_key"), "start_date", "end_date"
    )
    open_versions = (
        d.filter(F.col("end_date").isNull())
        .groupBy("business_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit("open_versions").alias("problem"), "business_key",
                F.lit(None).cast("bigint").alias("surrogate_key"), F.lit(None).cast("date").alias("start_date"))
    )
    # A version overlaps an earlier one when it starts on or before the latest end seen so far.
    w = Window.partitionBy("business_key").orderBy("start_date", "surrogate_key").rowsBetween(Window.unboundedPreceding, -1)
    far = F.lit(dt.date(9999, 12, 31))
    overlap = (
        d.filter(F.col("business_key").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))
        .withColumn("__prev_end", F.max(F.coalesce("end_date", far)).over(w))
        .filter(F.col("__prev_end").isNotNull() & (F.col("start_date") <= F.col("__prev_end")))
        .select(F.lit("overlap").alias("problem"), "business_key", "surrogate_key", "start_date")
    )
    reversed_ = d.filter(F.col("end_date") < F.col("start_date")).select(
        F.lit("reversed").alias("problem"), "business_key", "surrogate_key", "start_date"
    )
    dup_keys = (
        d.filter(F.col("surrogate_key").isNotNull())
        .groupBy("surrogate_key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        .select(F.lit("duplicate_key").alias("problem"), F.lit(None).cast("string").alias("business_key"),
                "surrogate_key", F.lit(None).cast("date").alias("start_date"))
    )
    null_keys = d.filter(F.col("surrogate_key").isNull() | F.col("business_key").isNull()).select(
        F.lit("null_key").alias("problem"), "business_key", "surrogate_key", "start_date"
    )
    return reduce(DataFrame.unionByName, [open_versions, overlap, reversed_, dup_keys, null_keys])


# ------------------------------------------------------------------ jobs over a table folder

DEFAULT_EXTRACT_AT = "2023-01-01 00:00:00"
D1, D2, D3 = dt.date(2021, 1, 1), dt.date(2022, 1, 1), dt.date(2023, 1, 1)


def _src(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _wh(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, label))


def customers_extract_job(spark: SparkSession, root: str, at: str = DEFAULT_EXTRACT_AT) -> DataFrame:
    src = _src(spark, root)
    return _wh(spark, "customers_extract").write_stage("customers", customers_extract(src.customers, src.cities, ntz(at)))


def suppliers_extract_job(spark: SparkSession, root: str, at: str = DEFAULT_EXTRACT_AT) -> DataFrame:
    return _wh(spark, "suppliers_extract").write_stage("suppliers", suppliers_extract(_src(spark, root).suppliers, ntz(at)))


def products_extract_job(spark: SparkSession, root: str, at: str = DEFAULT_EXTRACT_AT) -> DataFrame:
    return _wh(spark, "products_extract").write_stage("products", products_extract(_src(spark, root).stock_items, ntz(at)))


def salespeople_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, "salespeople_extract").write_stage("salespeople", salespeople_extract(_src(spark, root).people))


def orders_extract_job(spark: SparkSession, root: str, order_date: dt.date | None = None) -> DataFrame:
    src = _src(spark, root)
    order_date = order_date or latest_order_date(src)
    return _wh(spark, "orders_extract").write_stage("orders", orders_extract(src, order_date))


def check_non_empty_job(spark: SparkSession, root: str, order_date: dt.date | None = None) -> DataFrame:
    src = _src(spark, root)
    order_date = order_date or latest_order_date(src)
    at = end_of_day(order_date)
    return quality.row_counts(
        spark,
        {
            "customers": customers_extract(src.customers, src.cities, at),
            "suppliers": suppliers_extract(src.suppliers, at),
            "products": products_extract(src.stock_items, at),
            "salespeople": salespeople_extract(src.people),
            "orders": orders_extract(src, order_date),
        },
    )


def check_primary_key_job(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    checks = [
        (src.cities, "cities", ["city_id"]),
        (src.people, "people", ["person_id"]),
        (src.sales_orders, "sales_orders", ["order_id"]),
        (src.order_lines, "order_lines", ["order_line_id"]),
        (src.customers, "customers", ["customer_id", "valid_from"]),
        (src.suppliers, "suppliers", ["supplier_id", "valid_from"]),
        (src.stock_items, "stock_items", ["stock_item_id", "valid_from"]),
    ]
    return reduce(DataFrame.unionByName, [quality.primary_key_violations(df, n, k) for df, n, k in checks])


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    rels = [
        (src.sales_orders, "sales_orders", "order_id", "customer_id", src.customers, "customer_id"),
        (src.sales_orders, "sales_orders", "order_id", "salesperson_person_id", src.people, "person_id"),
        (src.order_lines, "order_lines", "order_line_id", "order_id", src.sales_orders, "order_id"),
        (src.order_lines, "order_lines", "order_line_id", "stock_item_id", src.stock_items, "stock_item_id"),
        (src.stock_items, "stock_items", "stock_item_id", "supplier_id", src.suppliers, "supplier_id"),
        (src.customers, "customers", "customer_id", "delivery_city_id", src.cities, "city_id"),
        (src.customers, "customers", "customer_id", "postal_city_id", src.cities, "city_id"),
    ]
    return reduce(DataFrame.unionByName, [quality.orphans(*r) for r in rels])


def check_columns_job(spark: SparkSession, root: str, at: str = DEFAULT_EXTRACT_AT) -> DataFrame:
    src = _src(spark, root)
    return quality.column_violations(customers_extract(src.customers, src.cities, ntz(at)), CUSTOMER_COLUMN_LIMITS)


def assign_surrogate_keys_job(spark: SparkSession, root: str, max_key: int = 1000) -> DataFrame:
    names = _src(spark, root).customers.select(text_key("customer_name").alias("business_key")).distinct()
    return assign_surrogate_keys(names, ["business_key"], "surrogate_key", start_after=max_key).select(
        "business_key", "surrogate_key"
    )


UPSERT_COLUMNS = [
    "customer_id", "customer_name", "customer_category_name", "delivery_city_id", "postal_city_id", "valid_from", "valid_to",
]


def upsert_by_key_job(spark: SparkSession, root: str, t1: str = "2021-01-01 00:00:00", t2: str = "2022-01-01 00:00:00") -> DataFrame:
    """Store the customers valid at ``t1``, then publish them with the rows valid at ``t2`` that
    differ (or are new) replacing theirs by customer_id, as a new version of the table."""
    src = _src(spark, root)
    table = f"{new_work_dir(spark, 'upsert_by_key')}/customers"
    target = storage.replace(valid_at(src.customers, ntz(t1)).select(*UPSERT_COLUMNS), table)
    later = valid_at(src.customers, ntz(t2)).select(*UPSERT_COLUMNS)
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in UPSERT_COLUMNS])
    same = reduce(lambda a, b: a & b, [later[c].eqNullSafe(t[f"t_{c}"]) for c in UPSERT_COLUMNS])
    changes = later.join(t, later["customer_id"] == t["t_customer_id"], "left").filter(~same).select(*UPSERT_COLUMNS)
    quality.require_no_rows(quality.primary_key_violations(changes, "changes", ["customer_id"]), "changes hold a key twice")
    return storage.replace(upsert_by_key(target, changes, ["customer_id"]), table)


def cities_scd1_merge_job(spark: SparkSession, root: str, d1: dt.date = D1, d2: dt.date = D3) -> DataFrame:
    src, wh = _src(spark, root), _wh(spark, "cities_merge")
    return snapshot_loads(src, wh, CITIES, [d1, d2], stage_builder(src, CITIES))


def salespeople_scd1_merge_job(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _src(spark, root), _wh(spark, "salespeople_merge")
    return wh.merge_and_load(SALESPEOPLE, salespeople_extract(src.people), D1)


def _scd2_job(spark: SparkSession, root: str, spec: Dimension, dates: list[dt.date]) -> DataFrame:
    src, wh = _src(spark, root), _wh(spark, f"{spec.name}_merge")
    return snapshot_loads(src, wh, spec, dates, stage_builder(src, spec))


def customers_scd2_merge_job(spark: SparkSession, root: str) -> DataFrame:
    return _scd2_job(spark, root, CUSTOMERS, [D1, D2, D3])


def products_scd2_merge_job(spark: SparkSession, root: str) -> DataFrame:
    return _scd2_job(spark, root, PRODUCTS, [D1, D2, D3])


def suppliers_scd2_merge_job(spark: SparkSession, root: str) -> DataFrame:
    return _scd2_job(spark, root, SUPPLIERS, [D1, D2, D3])


def _load_job(spark: SparkSession, root: str, spec: Dimension, d1: dt.date, d2: dt.date) -> DataFrame:
    """Store the dimension after load d1, merge load d2 into a preload, then publish it."""
    src, wh = _src(spark, root), _wh(spark, f"{spec.name}_load")
    build = stage_builder(src, spec)
    wh.merge_and_load(spec, build(ntz(d1)), d1)
    preload = wh.merge_dimension(spec, build(ntz(d2)), d2)
    return wh.load_dimension(spec, preload)


def dim_customers_load_job(spark: SparkSession, root: str) -> DataFrame:
    return _load_job(spark, root, CUSTOMERS, D1, D2)


def dim_products_load_job(spark: SparkSession, root: str) -> DataFrame:
    return _load_job(spark, root, PRODUCTS, D1, D2)


def dim_suppliers_load_job(spark: SparkSession, root: str) -> DataFrame:
    return _load_job(spark, root, SUPPLIERS, D1, D2)


def dim_cities_load_job(spark: SparkSession, root: str) -> DataFrame:
    return _load_job(spark, root, CITIES, D1, D3)


def dim_salespeople_load_job(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _src(spark, root), _wh(spark, "salespeople_load")
    preload = wh.merge_dimension(SALESPEOPLE, salespeople_extract(src.people), D1)
    return wh.load_dimension(SALESPEOPLE, preload)


def _facts_for_day(spark: SparkSession, root: str, order_date: dt.date | None, label: str):
    src, wh = _src(spark, root), _wh(spark, label)
    order_date = order_date or latest_order_date(src)
    dims = dims_for_day(src, wh, order_date)
    stage = wh.write_stage("orders", orders_extract(src, order_date))
    facts, rejects = build_facts(stage, dims)
    return wh, facts, rejects


def fact_orders_build_job(spark: SparkSession, root: str, order_date: dt.date | None = None) -> DataFrame:
    wh, facts, rejects = _facts_for_day(spark, root, order_date, "fact_build")
    storage.replace(rejects, wh.path("rejects", "orders_build"))
    return storage.replace(facts, wh.path("preload", "facts"))


def fact_orders_rejects_job(spark: SparkSession, root: str, order_date: dt.date | None = None) -> DataFrame:
    wh, _, rejects = _facts_for_day(spark, root, order_date, "fact_rejects")
    return storage.replace(rejects, wh.path("rejects", "orders_build"))


def fact_orders_load_job(spark: SparkSession, root: str, d1: dt.date | None = None, d2: dt.date | None = None) -> DataFrame:
    """Load D1's facts, then D2's, then D1's again into one warehouse, whose dimensions were merged
    for both dates in date order; each day's keys are those current when that day was loaded."""
    src, wh = _src(spark, root), _wh(spark, "fact_load")
    d1 = d1 or latest_order_date(src)
    d2 = d2 or earliest_order_date(src)
    for day in sorted({d1, d2}):
        dims_for_day(src, wh, day)
    for day in (d1, d2, d1):
        wh.load_orders(wh.write_stage("orders", orders_extract(src, day)), [day])
    return wh.facts()


def dim_date_load_job(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Load the calendar for the whole span of order dates; days loaded earlier stay."""
    src = _src(spark, root)
    return _wh(spark, "dim_date").add_calendar(start or earliest_order_date(src), end or latest_order_date(src))


def daily_warehouse_load_job(spark: SparkSession, root: str, order_date: dt.date | None = None) -> DataFrame:
    src = _src(spark, root)
    return run_daily_load(src, _wh(spark, "daily_load"), order_date or latest_order_date(src))


def load_crash_recovery_job(spark: SparkSession, root: str, order_date: dt.date | None = None) -> DataFrame:
    """Rehearse a nightly load that stops after the dimension step, then re-run it; returns the
    per-table row counts and duplicate-key counts of the recovered warehouse."""
    src = _src(spark, root)
    order_date = order_date or latest_order_date(src)
    wh = _wh(spark, "crash_recovery")
    try:
        run_daily_load(src, wh, order_date, stop_after="dimensions")
    except LoadInterrupted:
        pass
    run_daily_load(src, wh, order_date)
    return warehouse_health(wh)


def warehouse_health(wh: Warehouse) -> DataFrame:
    """Rows and duplicates per stored table after a load.

    For dimensions these are repeated surrogate keys. Two order lines may rightly be equal, so the
    duplicates of the last staged day's facts are the facts and rejects beyond its staged rows.
    """
    parts = []
    for name, spec in DIMENSIONS.items():
        per_key = wh.dim(name).groupBy(spec.key_col).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.agg(
            F.lit(f"dim_{name}").alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count_if(F.col("n") > 1).alias("duplicate_keys"),
        ))
    staged = storage.read_current(wh.spark, wh.path("stage", "orders")).select("order_date")
    loaded = wh.facts().select(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("order_date"), F.lit(1).alias("fact"))
    loaded = loaded.unionByName(wh.rejects().select("order_date", F.lit(0).alias("fact")))
    days = loaded.withColumn("n", F.lit(1)).unionByName(staged.select("order_date", F.lit(0).alias("fact"), F.lit(-1).alias("n")))
    per_day = days.groupBy("order_date").agg(F.sum("fact").alias("facts"), F.sum("n").alias("surplus"), F.min("n").alias("staged"))
    parts.append(per_day.agg(
        F.lit("fact_orders").alias("table_name"),
        F.coalesce(F.sum("facts"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("staged") < 0, F.greatest("surplus", F.lit(0)))), F.lit(0)).alias("duplicate_keys"),
    ))
    return reduce(DataFrame.unionByName, parts)


def same_day_dimension_corrections_job(
    spark: SparkSession, root: str, first: dt.date = D1, day: dt.date = D2, correction_at: str = "2022-07-01 00:00:00"
) -> DataFrame:
    """Load customers on ``first`` and on ``day``, then apply a later snapshot again on ``day``:
    versions opened that day are corrected in place and keep their keys."""
    src, wh = _src(spark, root), _wh(spark, "same_day")
    build = stage_builder(src, CUSTOMERS)
    wh.merge_and_load(CUSTOMERS, build(ntz(first)), first)
    wh.merge_and_load(CUSTOMERS, build(ntz(day)), day)
    return wh.merge_and_load(CUSTOMERS, build(ntz(correction_at)), day)


REPLAY_FIRST, REPLAY_LAST = dt.date(2020, 1, 1), dt.date(2024, 1, 1)


def source_versions(src: Tables, spec: Dimension) -> DataFrame:
    """Source versions of a Type 2 dimension, shaped like its stage plus validity columns."""
    if spec is CUSTOMERS:
        v = customer_versions(src.customers, src.cities)
        return v.select(*[c for c in spec.columns if c in CUSTOMER_STAGE_COLUMNS], "valid_from", "valid_to")
    if spec is PRODUCTS:
        return products_extract_versions(src.stock_items)
    return suppliers_extract_versions(src.suppliers)


def products_extract_versions(stock_items: DataFrame) -> DataFrame:
    return stock_items.select(
        F.col("stock_item_name").alias("product_name"), F.col("color_name").alias("colour"), "brand", "size",
        "valid_from", "valid_to",
    )


def suppliers_extract_versions(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        "supplier_name", F.col("supplier_category_name").alias("category_name"), F.col("phone_number").alias("phone"),
        F.col("fax_number").alias("fax"), "website_url", "valid_from", "valid_to",
    )


def published_loads(wh: Warehouse, name: str) -> list[dt.date]:
    """Last load dates of the history chunks whose dimension version was committed, in order."""
    marker = wh.path("progress", f"{name}_history")
    days = [n for n in storage.list_names(wh.spark, marker) if len(n) == 10]
    versions = {n: storage.read_text(wh.spark, f"{marker}/{n}") for n in days}
    return sorted(dt.date.fromisoformat(n) for n, v in versions.items() if v and storage.exists(wh.spark, f"{wh.path('dim', name)}/{v}/_SUCCESS"))


def publish_load(wh: Warehouse, spec: Dimension, dim: DataFrame, last: dt.date) -> None:
    """Publish a dimension that holds all loads up to ``last``, recording its version beforehand."""
    table = wh.path("dim", spec.name)
    storage.write_text(wh.spark, f"{wh.path('progress', f'{spec.name}_history')}/{last.isoformat()}", storage.next_version(wh.spark, table))
    storage.replace(dim, table, _struct(wh.spark, spec.schema))


def replay_history(
    wh: Warehouse, spec: Dimension, versions: DataFrame, loads: list[tuple[dt.datetime, dt.date]], chunk: int = 12
) -> DataFrame:
    """Apply a schedule of snapshot loads to a stored Type 2 dimension, ``chunk`` loads per job.

    Each chunk's last load date is recorded with the version about to be published. It counts as done
    once that version is committed, so a replay stopped at any point resumes after its last chunk.
    """
    done = published_loads(wh, spec.name)
    remaining = [ld for ld in sorted(loads) if not done or ld[1] > done[-1]]
    for i in range(0, len(remaining), chunk):
        part = remaining[i:i + chunk]
        state = wh.dim(spec.name) if storage.current_version(wh.spark, wh.path("dim", spec.name)) else None
        dim = scd2_history(
            versions, Schedule(wh.spark, part), key_col=spec.key_col, name_col=spec.business_key[0],
            tracked=list(spec.attributes), state=state,
        )
        publish_load(wh, spec, dim, part[-1][1])
    return wh.dim(spec.name)


def monthly_loads(first: dt.date, last: dt.date) -> list[tuple[dt.datetime, dt.date]]:
    """Loads on the first of every month, each staging the versions valid at its midnight."""
    return [(dt.datetime(d.year, d.month, d.day), d) for d in month_starts(first, last)]


def customers_scd2_replay(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    src = _src(spark, root)
    return replay_history(wh, CUSTOMERS, source_versions(src, CUSTOMERS), monthly_loads(REPLAY_FIRST, REPLAY_LAST))


def customers_scd2_replay_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_scd2_replay(spark, root, _wh(spark, "customers_replay"))


def customer_dimension_as_of(dim: DataFrame, q: dt.date) -> DataFrame:
    """The version of each customer valid on ``q``."""
    day = F.lit(as_date(q))
    return dim.filter((F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") >= day))).select(
        "customer_name", "category_name", "delivery_city", "delivery_country", "postal_city", "postal_country",
        "start_date", "end_date",
    )


def customer_dimension_as_of_job(spark: SparkSession, root: str, q: dt.date = dt.date(2022, 6, 15)) -> DataFrame:
    return customer_dimension_as_of(customers_scd2_replay_job(spark, root), q)


def dimension_history_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_history(customers_scd2_replay_job(spark, root), "customer_key", "customer_name")


# ------------------------------------------------------------------ reference SQL (DuckDB)

_T = "TIMESTAMP '2023-01-01 00:00:00'"
_D = "(SELECT max(order_date) FROM sales_orders)"
_E = f"({_D} + INTERVAL 86399999999 MICROSECOND)"


def _valid(alias: str, at: str) -> str:
    return f"{alias}.valid_from <= {at} AND {at} < {alias}.valid_to"


_CUSTOMERS_STAGE_SQL = """
SELECT c.customer_name, c.customer_category_name AS category_name,
       d.city_name AS delivery_city, d.state_province_code AS delivery_province_code,
       d.state_province_name AS delivery_province_name, d.country_name AS delivery_country,
       d.country_formal_name AS delivery_formal_name,
       p.city_name AS postal_city, p.state_province_code AS postal_province_code,
       p.state_province_name AS postal_province_name, p.country_name AS postal_country,
       p.country_formal_name AS postal_formal_name
FROM customers c LEFT JOIN cities d ON c.delivery_city_id = d.city_id LEFT JOIN cities p ON c.postal_city_id = p.city_id
WHERE {valid}
"""

CUSTOMERS_EXTRACT_SQL = _CUSTOMERS_STAGE_SQL.format(valid=_valid("c", _T))

SUPPLIERS_EXTRACT_SQL = f"""
SELECT supplier_name, supplier_category_name AS category_name, phone_number AS phone, fax_number AS fax, website_url
FROM suppliers s WHERE {_valid('s', _T)}
"""

PRODUCTS_EXTRACT_SQL = f"""
SELECT stock_item_name AS product_name, color_name AS colour, brand, size FROM stock_items s WHERE {_valid('s', _T)}
"""

SALESPEOPLE_EXTRACT_SQL = """
SELECT full_name, preferred_name, logon_name, phone_number AS phone, fax_number AS fax, email_address AS email
FROM people WHERE is_salesperson
"""

_ORDERS_STAGE_SQL = f"""
SELECT o.order_date, l.quantity, l.unit_price, l.tax_rate, c.customer_name, ci.city_name,
       ci.state_province_name AS province_name, ci.country_name, si.stock_item_name AS item_name,
       su.supplier_name, p.logon_name
FROM sales_orders o
LEFT JOIN order_lines l ON l.order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id AND {_valid('c', _E)}
LEFT JOIN cities ci ON ci.city_id = c.delivery_city_id
LEFT JOIN stock_items si ON si.stock_item_id = l.stock_item_id AND {_valid('si', _E)}
LEFT JOIN suppliers su ON su.supplier_id = si.supplier_id AND {_valid('su', _E)}
LEFT JOIN people p ON p.person_id = o.salesperson_person_id
WHERE o.order_date = {_D}
"""

ORDERS_EXTRACT_SQL = _ORDERS_STAGE_SQL

CHECK_NON_EMPTY_SQL = f"""
WITH n AS (
  SELECT 'customers' AS extract_name, count(*) AS row_count FROM ({_CUSTOMERS_STAGE_SQL.format(valid=_valid('c', _E))})
  UNION ALL SELECT 'suppliers', count(*) FROM suppliers s WHERE {_valid('s', _E)}
  UNION ALL SELECT 'products', count(*) FROM stock_items s WHERE {_valid('s', _E)}
  UNION ALL SELECT 'salespeople', count(*) FROM people WHERE is_salesperson
  UNION ALL SELECT 'orders', count(*) FROM ({_ORDERS_STAGE_SQL})
)
SELECT extract_name, row_count::BIGINT AS row_count, row_count > 0 AS passed FROM n
"""


def _pk_sql(table: str, keys: list[str]) -> str:
    text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)
    nulls = " OR ".join(f"{k} IS NULL" for k in keys)
    return (
        f"SELECT '{table}' AS table_name, {text} AS key_value, count(*)::BIGINT AS occurrences FROM {table} "
        f"GROUP BY {', '.join(keys)} HAVING count(*) > 1 OR bool_or({nulls})"
    )


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join([
    _pk_sql("cities", ["city_id"]), _pk_sql("people", ["person_id"]), _pk_sql("sales_orders", ["order_id"]),
    _pk_sql("order_lines", ["order_line_id"]), _pk_sql("customers", ["customer_id", "valid_from"]),
    _pk_sql("suppliers", ["supplier_id", "valid_from"]), _pk_sql("stock_items", ["stock_item_id", "valid_from"]),
])


def _fk_sql(child: str, child_id: str, col: str, parent: str, parent_key: str) -> str:
    return (
        f"SELECT '{child}.{col}' AS relation, CAST(c.{child_id} AS BIGINT) AS child_id, CAST(c.{col} AS BIGINT) AS missing_value "
        f"FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{col})"
    )


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join([
    _fk_sql("sales_orders", "order_id", "customer_id", "customers", "customer_id"),
    _fk_sql("sales_orders", "order_id", "salesperson_person_id", "people", "person_id"),
    _fk_sql("order_lines", "order_line_id", "order_id", "sales_orders", "order_id"),
    _fk_sql("order_lines", "order_line_id", "stock_item_id", "stock_items", "stock_item_id"),
    _fk_sql("stock_items", "stock_item_id", "supplier_id", "suppliers", "supplier_id"),
    _fk_sql("customers", "customer_id", "delivery_city_id", "cities", "city_id"),
    _fk_sql("customers", "customer_id", "postal_city_id", "cities", "city_id"),
])

CHECK_COLUMNS_SQL = f"""
WITH s AS ({CUSTOMERS_EXTRACT_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {n}::INTEGER AS max_length, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    f"count(*) FILTER (WHERE length(rtrim({c})) > {n})::BIGINT AS too_long FROM s"
    for c, n in CUSTOMER_COLUMN_LIMITS.items()
)

_UPSERT_COLS = ", ".join(UPSERT_COLUMNS)
UPSERT_BY_KEY_SQL = f"""
WITH t AS (SELECT {_UPSERT_COLS} FROM customers c WHERE {_valid('c', "TIMESTAMP '2021-01-01 00:00:00'")}),
l AS (SELECT {_UPSERT_COLS} FROM customers c WHERE {_valid('c', "TIMESTAMP '2022-01-01 00:00:00'")}),
ch AS (SELECT * FROM l EXCEPT SELECT * FROM t)
SELECT * FROM t WHERE customer_id NOT IN (SELECT customer_id FROM ch)
UNION ALL SELECT * FROM ch
"""


def _norm_eq(a: str, b: str) -> str:
    return f"lower(rtrim({a})) IS NOT DISTINCT FROM lower(rtrim({b}))"


_TRACKED_SQL = ["category_name", "delivery_city", "delivery_province_code", "delivery_country", "postal_city",
                "postal_province_code", "postal_country"]

CUSTOMER_DIMENSION_AS_OF_SQL = f"""
WITH loads AS (
  SELECT (row_number() OVER (ORDER BY d) - 1)::INTEGER AS idx, d::DATE AS d
  FROM generate_series(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) g(d)
), v AS (
  SELECT rtrim(c.customer_name) AS customer_name, c.customer_category_name AS category_name,
         dc.city_name AS delivery_city, dc.state_province_code AS delivery_province_code, dc.country_name AS delivery_country,
         pc.city_name AS postal_city, pc.state_province_code AS postal_province_code, pc.country_name AS postal_country,
         c.valid_from, c.valid_to
  FROM customers c LEFT JOIN cities dc ON dc.city_id = c.delivery_city_id LEFT JOIN cities pc ON pc.city_id = c.postal_city_id
), staged AS (
  SELECT v.*, l.idx, lower(v.customer_name) AS bk FROM v JOIN loads l ON v.valid_from <= l.d::TIMESTAMP AND l.d::TIMESTAMP < v.valid_to
), marked AS (
  SELECT *, CASE WHEN lag(idx) OVER w = idx - 1
                  AND {' AND '.join(_norm_eq(c, f'lag({c}) OVER w') for c in _TRACKED_SQL)} THEN 0 ELSE 1 END AS new_run
  FROM staged WINDOW w AS (PARTITION BY bk ORDER BY idx)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY bk ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run FROM marked
), versions AS (
  SELECT bk, run, min(idx) AS first_idx, max(idx) AS last_idx,
         arg_min(struct_pack(customer_name, category_name, delivery_city, delivery_country, postal_city, postal_country), idx) AS vals
  FROM runs GROUP BY bk, run
), dated AS (
  SELECT vals.customer_name, vals.category_name, vals.delivery_city, vals.delivery_country, vals.postal_city,
         vals.postal_country, s.d AS start_date, e.d - INTERVAL 1 DAY AS end_date
  FROM versions JOIN loads s ON s.idx = first_idx LEFT JOIN loads e ON e.idx = last_idx + 1
)
SELECT customer_name, category_name, delivery_city, delivery_country, postal_city, postal_country, start_date,
       end_date::DATE AS end_date
FROM dated WHERE start_date <= DATE '2022-06-15' AND (end_date IS NULL OR end_date >= DATE '2022-06-15')
"""


def _tk(x: str) -> str:
    return f"lower(rtrim({x}))"


DAILY_WAREHOUSE_LOAD_SQL = f"""
WITH st AS ({_ORDERS_STAGE_SQL}),
cust AS (SELECT {_tk('customer_name')} AS k, rtrim(customer_name) AS name FROM customers c WHERE {_valid('c', _E)}),
city AS (
  SELECT {_tk('ci.city_name')} AS k1, {_tk('ci.state_province_name')} AS k2, {_tk('ci.country_name')} AS k3,
         min(ci.city_name) AS name
  FROM customers c JOIN cities ci ON ci.city_id = c.delivery_city_id
  WHERE {_valid('c', _E)} AND ci.city_name IS NOT NULL GROUP BY 1, 2, 3
),
prod AS (SELECT {_tk('stock_item_name')} AS k, rtrim(stock_item_name) AS name FROM stock_items s WHERE {_valid('s', _E)}),
sales AS (SELECT {_tk('logon_name')} AS k, logon_name AS name FROM people WHERE is_salesperson),
sup AS (SELECT {_tk('supplier_name')} AS k, rtrim(supplier_name) AS name FROM suppliers s WHERE {_valid('s', _E)})
SELECT cust.name AS customer_name, city.name AS city_name, prod.name AS product_name, sales.name AS logon_name,
       sup.name AS supplier_name,
       (year(st.order_date) * 10000 + month(st.order_date) * 100 + day(st.order_date))::INTEGER AS date_key,
       st.quantity, st.unit_price, st.tax_rate,
       {before_tax_sql('st.quantity', 'st.unit_price')} AS total_before_tax,
       {after_tax_sql('st.quantity', 'st.unit_price', 'st.tax_rate')} AS total_after_tax
FROM st
JOIN cust ON cust.k = {_tk('st.customer_name')}
JOIN city ON city.k1 = {_tk('st.city_name')} AND city.k2 IS NOT DISTINCT FROM {_tk('st.province_name')}
          AND city.k3 IS NOT DISTINCT FROM {_tk('st.country_name')}
JOIN prod ON prod.k = {_tk('st.item_name')}
JOIN sales ON sales.k = {_tk('st.logon_name')}
JOIN sup ON sup.k = {_tk('st.supplier_name')}
WHERE st.quantity IS NOT NULL AND st.unit_price IS NOT NULL AND st.tax_rate IS NOT NULL
"""


_ROW_E = "(o.order_date + INTERVAL 86399999999 MICROSECOND)"

WAREHOUSE_BACKFILL_SQL = f"""
WITH o AS (SELECT * FROM sales_orders WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2023-12-31'),
nights AS (SELECT DISTINCT order_date + INTERVAL 86399999999 MICROSECOND AS e FROM o),
st AS (
  SELECT o.order_date, l.quantity, l.unit_price, l.tax_rate, c.customer_name, ci.city_name,
         ci.state_province_name AS province_name, ci.country_name, si.stock_item_name AS item_name,
         su.supplier_name, p.logon_name
  FROM o
  LEFT JOIN order_lines l ON l.order_id = o.order_id
  LEFT JOIN customers c ON c.customer_id = o.customer_id AND {_valid('c', _ROW_E)}
  LEFT JOIN cities ci ON ci.city_id = c.delivery_city_id
  LEFT JOIN stock_items si ON si.stock_item_id = l.stock_item_id AND {_valid('si', _ROW_E)}
  LEFT JOIN suppliers su ON su.supplier_id = si.supplier_id AND {_valid('su', _ROW_E)}
  LEFT JOIN people p ON p.person_id = o.salesperson_person_id
),
city AS (
  SELECT {_tk('ci.city_name')} AS k1, {_tk('ci.state_province_name')} AS k2, {_tk('ci.country_name')} AS k3,
         min(ci.city_name) AS name
  FROM customers c JOIN cities ci ON ci.city_id = c.delivery_city_id
  WHERE ci.city_name IS NOT NULL AND EXISTS (SELECT 1 FROM nights n WHERE {_valid('c', 'n.e')})
  GROUP BY 1, 2, 3
),
sales AS (SELECT {_tk('logon_name')} AS k, logon_name AS name FROM people WHERE is_salesperson)
SELECT rtrim(st.customer_name) AS customer_name, city.name AS city_name, rtrim(st.item_name) AS product_name,
       sales.name AS logon_name, rtrim(st.supplier_name) AS supplier_name,
       (year(st.order_date) * 10000 + month(st.order_date) * 100 + day(st.order_date))::INTEGER AS date_key,
       st.quantity, st.unit_price, st.tax_rate,
       {before_tax_sql('st.quantity', 'st.unit_price')} AS total_before_tax,
       {after_tax_sql('st.quantity', 'st.unit_price', 'st.tax_rate')} AS total_after_tax
FROM st
JOIN city ON city.k1 = {_tk('st.city_name')} AND city.k2 IS NOT DISTINCT FROM {_tk('st.province_name')}
          AND city.k3 IS NOT DISTINCT FROM {_tk('st.country_name')}
JOIN sales ON sales.k = {_tk('st.logon_name')}
WHERE st.quantity IS NOT NULL AND st.unit_price IS NOT NULL AND st.tax_rate IS NOT NULL
  AND st.customer_name IS NOT NULL AND st.item_name IS NOT NULL AND st.supplier_name IS NOT NULL
"""


FACT_ORDERS_REJECTS_SQL = f"""
WITH st AS ({_ORDERS_STAGE_SQL}),
sales AS (SELECT DISTINCT {_tk('logon_name')} AS k FROM people WHERE is_salesperson),
judged AS (
  SELECT st.*, CASE
      WHEN st.tax_rate IS NULL AND st.quantity IS NULL AND st.unit_price IS NULL THEN 'no_line'
      WHEN st.quantity IS NULL THEN 'quantity'
      WHEN st.unit_price IS NULL THEN 'unit_price'
      WHEN st.tax_rate IS NULL THEN 'tax_rate'
      WHEN st.customer_name IS NULL THEN 'customer'
      WHEN st.city_name IS NULL THEN 'city'
      WHEN st.item_name IS NULL THEN 'product'
      WHEN sales.k IS NULL THEN 'salesperson'
      WHEN st.supplier_name IS NULL THEN 'supplier'
    END AS reason
  FROM st LEFT JOIN sales ON sales.k = {_tk('st.logon_name')}
)
SELECT order_date, customer_name, city_name, item_name, supplier_name, logon_name, quantity, reason
FROM judged WHERE reason IS NOT NULL
"""
