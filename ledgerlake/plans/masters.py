"""Reports over the master data: items with their suppliers, probable renames, and people with several keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import clean_phone, is_valid_phone, text_key
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.periods import effective_periods, intersect_periods
from ledgerlake.operators.ranges import store_once
from ledgerlake.operators.similarity import similar_pairs
from ledgerlake.sources import scan_table


def item_supplier_history(stock_items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per item and stretch of time in which neither the item nor its supplier changes.

    An item's rows never overlap and cover exactly the time in which it is valid. Supplier columns are
    NULL where the item names no supplier or none that is valid.
    """
    items = effective_periods(stock_items, "stock_item_id")
    suppliers = effective_periods(suppliers.where("supplier_id is not null"), "supplier_id")
    suppliers = suppliers.select("supplier_id", "valid_from", "valid_to", "supplier_name", "supplier_category_name")
    return intersect_periods(items, suppliers, "supplier_id").select(
        "stock_item_id", "valid_from", "valid_to", "stock_item_name", "color_name", "brand", "size",
        "supplier_id", "supplier_name", "supplier_category_name",
    )


ITEM_SUPPLIER_HISTORY_SQL = """
WITH i AS (
  SELECT *, least(valid_to, lead(valid_from) OVER (PARTITION BY stock_item_id ORDER BY valid_from)) AS ends FROM (SELECT DISTINCT * FROM stock_items)
), s AS (
  SELECT *, least(valid_to, lead(valid_from) OVER (PARTITION BY supplier_id ORDER BY valid_from)) AS ends FROM (SELECT DISTINCT * FROM suppliers)
), cuts AS (
  SELECT stock_item_id, valid_from AS item_from, valid_from AS cut FROM i WHERE valid_from < ends
  UNION SELECT i.stock_item_id, i.valid_from, s.valid_from FROM i JOIN s USING (supplier_id)
        WHERE s.valid_from < s.ends AND s.valid_from > i.valid_from AND s.valid_from < i.ends
  UNION SELECT i.stock_item_id, i.valid_from, s.ends FROM i JOIN s USING (supplier_id)
        WHERE s.valid_from < s.ends AND s.ends > i.valid_from AND s.ends < i.ends
), stretches AS (
  SELECT *, lead(cut) OVER (PARTITION BY stock_item_id, item_from ORDER BY cut) AS next_cut FROM cuts
)
SELECT i.stock_item_id, c.cut AS valid_from, coalesce(c.next_cut, i.ends) AS valid_to, i.stock_item_name, i.color_name, i.brand, i.size,
       i.supplier_id, s.supplier_name, s.supplier_category_name
FROM stretches c JOIN i ON i.stock_item_id = c.stock_item_id AND i.valid_from = c.item_from
LEFT JOIN s ON s.supplier_id = i.supplier_id AND s.valid_from <= c.cut AND c.cut < s.ends
"""


def suspected_renames(before: DataFrame, after: DataFrame, least: float = 0.85) -> DataFrame:
    """Names that ended between two customer stages, with the similar names that began.

    Names are business keys, so a renamed customer looks like one that left and a new one. Names are
    compared without trailing spaces and case, and shown so. A name may be in several pairs.
    """
    names = [store_once(d.select(text_key("customer_name").alias("name")).dropna().distinct(), "names") for d in (before, after)]
    ended, began = names[0].join(names[1], "name", "left_anti"), names[1].join(names[0], "name", "left_anti")
    return similar_pairs(ended, began, least).select(F.col("left").alias("old_name"), F.col("right").alias("new_name"), "similarity")


def patient_identity_clusters(patients: DataFrame, phones: DataFrame) -> DataFrame:
    """Master keys that share a valid phone and a birth date, directly or through other keys, as one person.

    Every master key of ``patients`` gives one row with the smallest key of its cluster and the cluster's
    number of keys. Each key is linked to the smallest of those with its phone and birth date, so a phone
    that many patients share gives one link per key and not one per pair. A NULL birth date links nothing.
    """
    reachable = phones.where(is_valid_phone("phone")).select("master_key", clean_phone("phone").alias("phone")).distinct()
    born = patients.select("master_key", "birth_date").dropna().distinct()
    shared = store_once(born.join(reachable, "master_key"), "identities")
    first = shared.groupBy("birth_date", "phone").agg(F.min("master_key").alias("first"))
    links = shared.join(first, ["birth_date", "phone"]).select(F.col("master_key").alias("a"), F.col("first").alias("b"))
    found = connected_components(links).select(F.col("node").alias("master_key"), "component")
    keys = patients.select("master_key").distinct().join(found, "master_key", "left")
    keys = keys.select("master_key", F.coalesce("component", "master_key").alias("cluster"))
    return keys.join(keys.groupBy("cluster").agg(F.count("*").alias("members")), "cluster").select("master_key", "cluster", "members")


def item_supplier_history_job(spark: SparkSession, root: str) -> DataFrame:
    return item_supplier_history(scan_table(spark, root, "stock_items"), scan_table(spark, root, "suppliers"))
