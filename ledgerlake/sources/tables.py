"""Reading the raw source tables.

Each table lives as ``<root>/<name>.parquet``. Feeds are read with a declared schema so a
changed upstream file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, TS, L, I, DBL, B = StringType(), DateType(), TimestampNTZType(), LongType(), IntegerType(), DoubleType(), BooleanType()
MONEY, RATE = DecimalType(18, 2), DecimalType(18, 3)

SCHEMAS: dict[str, StructType] = {
    "daily_cases": _schema(
        ("iso_code", S), ("continent", S), ("location", S), ("date", D), ("population", DBL),
        ("total_cases", DBL), ("new_cases", DBL), ("total_deaths", S), ("new_deaths", S), ("loaded_at", TS),
    ),
    "daily_vaccinations": _schema(
        ("iso_code", S), ("location", S), ("date", D), ("new_vaccinations", S),
        ("total_vaccinations", DBL), ("loaded_at", TS),
    ),
    "cities": _schema(
        ("city_id", L), ("city_name", S), ("state_province_id", L), ("state_province_code", S),
        ("state_province_name", S), ("country_id", L), ("country_name", S), ("country_formal_name", S),
        ("latest_recorded_population", L),
    ),
    "customers": _schema(
        ("customer_id", L), ("customer_name", S), ("customer_category_name", S), ("delivery_city_id", L),
        ("postal_city_id", L), ("phone_number", S), ("website_url", S), ("account_opened_date", D),
        ("valid_from", TS), ("valid_to", TS),
    ),
    "suppliers": _schema(
        ("supplier_id", L), ("supplier_name", S), ("supplier_category_name", S), ("phone_number", S),
        ("fax_number", S), ("website_url", S), ("valid_from", TS), ("valid_to", TS),
    ),
    "stock_items": _schema(
        ("stock_item_id", L), ("stock_item_name", S), ("supplier_id", L), ("color_name", S), ("brand", S),
        ("size", S), ("unit_price", MONEY), ("tax_rate", RATE), ("valid_from", TS), ("valid_to", TS),
    ),
    "people": _schema(
        ("person_id", L), ("full_name", S), ("preferred_name", S), ("logon_name", S), ("is_employee", B),
        ("is_salesperson", B), ("phone_number", S), ("fax_number", S), ("email_address", S),
        ("job_title", S), ("age", I), ("salary", I),
    ),
    "sales_orders": _schema(
        ("order_id", L), ("customer_id", L), ("salesperson_person_id", L), ("order_date", D),
        ("expected_delivery_date", D), ("customer_purchase_order_number", S),
        ("is_undersupply_backordered", B), ("comments", S), ("last_edited_when", TS),
    ),
    "order_lines": _schema(
        ("order_line_id", L), ("order_id", L), ("stock_item_id", L), ("description", S), ("quantity", I),
        ("unit_price", MONEY), ("tax_rate", RATE), ("picked_quantity", I), ("last_edited_when", TS),
    ),
    "patients": _schema(
        ("master_key", S), ("person_id", L), ("org_id", I), ("master_org_id", I), ("status_id", I),
        ("first_name", S), ("last_name", S), ("birth_date", D), ("practice_name", S),
        ("in_patient_index", B), ("updated_at", TS),
    ),
    "patient_phones": _schema(("master_key", S), ("phone", S), ("phone_type", S), ("date_updated", TS)),
    "recommendations": _schema(
        ("protocol_code", S), ("master_key", S), ("recommendation", S), ("recorded_at", TS),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table; tables with a declared schema are read with it."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of one table from ``folder``.

    ``folder`` either holds ``<name>.parquet`` beside other tables, or is a landing folder
    whose files all belong to the table (``<name>.parquet`` is then not required). Each may be
    one file or, as Spark writes tables, a folder of files with names of their own.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(folder, f"{name}*"))


class Tables:
    """Lazy access to the source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return scan_table(self.spark, self.root, name)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Shape rows to a declared table: its column order and names, each column cast explicitly.

    Columns are bound by name, never by position; a declared column missing from ``df`` is an
    error rather than a silent NULL.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
