"""Outreach roster and quality-measure scorecard over the clinic patient register.

The roster is built in four steps - cohort, demographics, latest valid phone, formatting -
expressed as one lazy plan of filters, top-1-per-key windows and left joins, and written
once. Members keep NULLs where a step finds nothing for them.

The scorecard classifies each recommendation by the ending of its text and counts classes
per protocol in one aggregation (partial aggregation before the shuffle, so skewed
protocols cost no more than a partial count per input partition).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import clean_phone, format_phone, is_valid_phone, text_key
from ledgerlake.functions.dates import ntz
from ledgerlake.operators.relational import latest_per_key, update_from
from ledgerlake.plans.duck import ends, tkey
from ledgerlake.sources import new_work_dir, scan_table, storage

DEFAULT_ORG_ID = 117
DEFAULT_KEY_PREFIX = "318"
# Phone types that may be used for outreach, compared ignoring case and trailing spaces.
OUTREACH_PHONE_TYPES = ("cell", "home")

ROSTER_COLUMNS = ["mrn", "first_name", "last_name", "birth_date", "client_name", "phone"]


# ------------------------------------------------------------------ steps


def select_cohort(patients: DataFrame, org_id: int = DEFAULT_ORG_ID, key_prefix: str = DEFAULT_KEY_PREFIX) -> DataFrame:
    """Distinct master keys of one organisation starting with ``key_prefix`` (case ignored)."""
    return (
        patients.filter((F.col("org_id") == F.lit(org_id)) & F.startswith(F.lower("master_key"), F.lower(F.lit(key_prefix))))
        .select(F.col("master_key").alias("mrn"))
        .distinct()
    )


def demographics(patients: DataFrame) -> DataFrame:
    """Per master key, the active row in its master organisation: latest update, then smallest person."""
    active = patients.filter((F.col("org_id") == F.col("master_org_id")) & (F.col("status_id") == 1))
    best = latest_per_key(
        active,
        ["master_key"],
        [F.col("updated_at").desc_nulls_last(), F.col("person_id").asc_nulls_last()],
    )
    return best.select(
        F.col("master_key").alias("mrn"),
        "first_name",
        "last_name",
        "birth_date",
        F.col("practice_name").alias("client_name"),
    )


def enrich_demographics(roster: DataFrame, patients: DataFrame) -> DataFrame:
    """Roster members with name, birth date and practice; members without a candidate keep NULLs."""
    members = roster.select("mrn").distinct()
    return members.join(demographics(patients.join(members.withColumnRenamed("mrn", "master_key"), "master_key", "left_semi")), "mrn", "left")


def phone_normalize(phones: DataFrame) -> DataFrame:
    """Every stored phone with its cleaned text and whether it is a usable ten-character number."""
    return phones.select(
        "master_key",
        "phone",
        "phone_type",
        "date_updated",
        clean_phone("phone").alias("cleaned"),
        is_valid_phone("phone").alias("is_valid"),
    )


def valid_outreach_phones(phones: DataFrame, patients: DataFrame) -> DataFrame:
    """Per master key in the patient index, the latest valid cell or home number (cleaned)."""
    indexed = patients.filter(F.col("in_patient_index")).select("master_key")
    candidates = (
        phone_normalize(phones)
        .filter(F.col("is_valid") & text_key("phone_type").isin(*OUTREACH_PHONE_TYPES))
        .join(indexed, "master_key", "left_semi")
    )
    best = latest_per_key(
        candidates, ["master_key"], [F.col("date_updated").desc_nulls_last(), F.col("cleaned").asc_nulls_last()]
    )
    return best.select(F.col("master_key").alias("mrn"), F.col("cleaned").alias("phone"))


def latest_valid_phone(roster: DataFrame, phones: DataFrame, patients: DataFrame) -> DataFrame:
    """Roster members with their latest valid outreach phone (NULL when there is none)."""
    members = roster.select("mrn").distinct()
    keys = members.withColumnRenamed("mrn", "master_key")
    return members.join(
        valid_outreach_phones(phones.join(keys, "master_key", "left_semi"), patients.join(keys, "master_key", "left_semi")),
        "mrn",
        "left",
    )


def format_phones(roster: DataFrame) -> DataFrame:
    """Phones of ten characters as NNN-NNN-NNNN; other values unchanged (idempotent)."""
    return roster.withColumn("phone", format_phone("phone"))


def build_roster(patients: DataFrame, phones: DataFrame, cohort: DataFrame) -> DataFrame:
    """Cohort members with demographics and formatted phone, as one lazy plan."""
    with_demo = enrich_demographics(cohort, patients)
    with_phone = with_demo.join(latest_valid_phone(cohort, phones, patients), "mrn", "left")
    return format_phones(with_phone).select(*ROSTER_COLUMNS)


def roster_build(
    patients: DataFrame,
    phones: DataFrame,
    roster_table: str,
    org_id: int = DEFAULT_ORG_ID,
    key_prefix: str = DEFAULT_KEY_PREFIX,
) -> DataFrame:
    """Build the roster end to end and publish it as the roster table's new version (one write)."""
    roster = build_roster(patients, phones, select_cohort(patients, org_id, key_prefix))
    return storage.replace(roster, roster_table)


def organisation_rosters(patients: DataFrame, phones: DataFrame) -> DataFrame:
    """Each organisation's members with demographics and formatted phone.

    Demographics and phones depend only on the master key, so they are computed once per key
    and joined to every (organisation, key) pair.
    """
    members = patients.select("org_id", F.col("master_key").alias("mrn")).distinct()
    demo = demographics(patients)
    phone = valid_outreach_phones(phones, patients)
    return format_phones(members.join(demo, "mrn", "left").join(phone, "mrn", "left")).select("org_id", *ROSTER_COLUMNS)


def roster_all_organisations(patients: DataFrame, phones: DataFrame, roster_table: str) -> DataFrame:
    """The roster of every organisation at once, published partitioned by org_id.

    Rows are gathered by organisation before the write, which keeps the number of files small; a
    hot organisation is split over several tasks.
    """
    roster = organisation_rosters(patients, phones)
    stored = storage.replace(roster.hint("rebalance", "org_id"), roster_table, partition_by=["org_id"])
    return stored.select("org_id", *ROSTER_COLUMNS)


def refresh_roster(patients: DataFrame, phones: DataFrame, roster_table: str, since: str | dt.datetime) -> DataFrame:
    """Bring the stored roster up to date with the rows that arrived after ``since``; says what changed.

    Only the master keys of those rows are built again: their stored members are updated in a new version
    of the table, and new members are appended to it. A refresh that stops before the append is repaired
    by repeating it, since the missing members count as new again.
    """
    spark, keys = patients.sparkSession, ["org_id", "mrn"]
    arrived = patients.where(F.col("updated_at") > ntz(since)).select("master_key")
    arrived = arrived.union(phones.where(F.col("date_updated") > ntz(since)).select("master_key")).distinct()
    stored = storage.read_current(spark, roster_table).select("org_id", *ROSTER_COLUMNS)
    current = organisation_rosters(*(t.join(arrived, "master_key", "left_semi") for t in (patients, phones)))
    values = [c for c in ROSTER_COLUMNS if c != "mrn"]
    same = reduce(Column.__and__, (F.col(f"now.{c}").eqNullSafe(F.col(f"old.{c}")) for c in values))
    met = (F.col("now.org_id") == F.col("old.org_id")) & (F.col("now.mrn") == F.col("old.mrn"))
    change = F.when(F.col("old.mrn").isNull(), "added").when(same, "kept").otherwise("updated").alias("change")
    changes = storage.replace(current.alias("now").join(stored.alias("old"), met, "left").select("now.*", change), f"{roster_table}_changes")

    assignments = {c: c for c in (*values, "change")}
    updated = update_from(stored.withColumn("change", F.lit("kept")), changes, keys, assignments)
    version = storage.publish(updated.hint("rebalance", "org_id"), roster_table, ["org_id"])
    storage.append_rows(changes.where("change = 'added'"), version, ["org_id"])
    return spark.read.schema(updated.schema).parquet(version).select("org_id", *ROSTER_COLUMNS, "change")


def roster_phone_changes(patients: DataFrame, phones: DataFrame, previous_build: str | dt.datetime) -> DataFrame:
    """Each roster member's phone now and at the previous build, which knew the numbers stored by then."""
    known_then = phones.filter(F.col("date_updated") <= ntz(previous_build))
    previous = valid_outreach_phones(known_then, patients).withColumnRenamed("phone", "previous_phone")
    members = patients.select("org_id", F.col("master_key").alias("mrn")).distinct()
    change = (
        F.when(F.col("phone").eqNullSafe(F.col("previous_phone")), "same")
        .when(F.col("previous_phone").isNull(), "added")
        .when(F.col("phone").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        members.join(previous, "mrn", "left")
        .join(valid_outreach_phones(phones, patients), "mrn", "left")
        .select("org_id", "mrn", format_phone("previous_phone").alias("previous_phone"), format_phone("phone").alias("phone"), change.alias("change"))
    )


# ------------------------------------------------------------------ scorecard

# Recommendation endings (case ignored) and the scorecard column each one counts toward.
MEASURE_CLASSES = [
    ("current", "met"),
    ("invalid", "not_met"),
    ("incl", "denominator"),
    ("excl", "exclusion"),
    ("exception", "exception"),
]
SCORECARD_COLUMNS = ["protocol_code", "met", "not_met", "denominator", "exclusion", "exception", "performance_rate"]


def classify_recommendations(recommendations: DataFrame, keep: tuple[str, ...] = ("protocol_code",)) -> DataFrame:
    """The columns ``keep`` and one 0/1 column per class; rows with no class are dropped."""
    text = F.lower("recommendation")
    flags = [F.endswith(text, F.lit(suffix)).cast("long").alias(name) for suffix, name in MEASURE_CLASSES]
    classified = recommendations.filter(F.col("recommendation").isNotNull()).select(*keep, *flags)
    any_class = F.lit(False)
    for _, name in MEASURE_CLASSES:
        any_class = any_class | (F.col(name) == 1)
    return classified.filter(any_class)


def performance_rate(met: str, denominator: str, exception: str):
    """``met * 100 / (denominator - exception)`` to one decimal, half away from zero; NULL on 0."""
    divisor = F.col(denominator) - F.col(exception)
    exact = F.try_divide(F.col(met).cast("decimal(20,0)") * F.lit(100), divisor.cast("decimal(20,0)"))
    return F.round(exact, 1).cast("decimal(20,1)")


def score(counts: DataFrame) -> DataFrame:
    """Add the performance rate to per-protocol class counts."""
    return counts.select(
        "protocol_code", "met", "not_met", "denominator", "exclusion", "exception",
        performance_rate("met", "denominator", "exception").alias("performance_rate"),
    )


def measure_scorecard(recommendations: DataFrame) -> DataFrame:
    """Per protocol: class counts (repeats included) and the performance rate, ordered by protocol."""
    classified = classify_recommendations(recommendations)
    counts = classified.groupBy("protocol_code").agg(*[F.sum(name).alias(name) for _, name in MEASURE_CLASSES])
    return score(counts).orderBy("protocol_code")


def unmet_measure_outreach(recommendations: DataFrame, patients: DataFrame, phones: DataFrame) -> DataFrame:
    """Registered patients with a measure whose latest result is not met, with their contact details.

    Only results that are met, not met, excluded or excepted decide; of several at the latest time, one
    that is not met is enough.
    """
    results = classify_recommendations(recommendations, ("master_key", "protocol_code", "recorded_at"))
    latest = (
        results.filter(F.greatest("met", "not_met", "exclusion", "exception") == 1)
        .groupBy(F.col("master_key").alias("mrn"), "protocol_code")
        .agg(F.max(F.struct("recorded_at", "not_met")).alias("latest"))
    )
    unmet = latest.filter(F.col("latest.not_met") == 1).select("mrn", "protocol_code", "latest.recorded_at")
    registered = unmet.join(patients.select(F.col("master_key").alias("mrn")), "mrn", "left_semi")
    contacts = registered.join(demographics(patients), "mrn", "left").join(valid_outreach_phones(phones, patients), "mrn", "left")
    return format_phones(contacts).select("mrn", "protocol_code", "recorded_at", *ROSTER_COLUMNS[1:])


def _sql_rate() -> str:
    x = "(met * 1000)"
    d = "(denominator - exception)"
    q = f"(sign({x}) * sign({d}) * ((2 * abs({x}) + abs({d})) // (2 * abs({d}))))"
    return f"CASE WHEN {d} = 0 THEN NULL ELSE (CAST({q} AS DECIMAL(20,0)) * 0.1)::DECIMAL(20,1) END"


MEASURE_SCORECARD_SQL = f"""
WITH c AS (
  SELECT protocol_code,
         {ends('recommendation', 'current')}::BIGINT AS met, {ends('recommendation', 'invalid')}::BIGINT AS not_met,
         {ends('recommendation', 'incl')}::BIGINT AS denominator, {ends('recommendation', 'excl')}::BIGINT AS exclusion,
         {ends('recommendation', 'exception')}::BIGINT AS exception
  FROM recommendations WHERE recommendation IS NOT NULL
), k AS (
  SELECT protocol_code, sum(met)::BIGINT AS met, sum(not_met)::BIGINT AS not_met, sum(denominator)::BIGINT AS denominator,
         sum(exclusion)::BIGINT AS exclusion, sum(exception)::BIGINT AS exception
  FROM c WHERE met + not_met + denominator + exclusion + exception > 0 GROUP BY protocol_code
)
SELECT *, {_sql_rate()} AS performance_rate FROM k ORDER BY protocol_code
"""


# ------------------------------------------------------------------ reference SQL for the roster

_CANDIDATES_SQL = """
  SELECT master_key AS mrn, first_name, last_name, birth_date, practice_name AS client_name,
         row_number() OVER (PARTITION BY master_key ORDER BY updated_at DESC NULLS LAST, person_id ASC NULLS LAST) AS rn
  FROM patients WHERE org_id = master_org_id AND status_id = 1
"""

_COHORT_SQL = f"""
  SELECT DISTINCT master_key AS mrn FROM patients
  WHERE org_id = {DEFAULT_ORG_ID} AND starts_with(lower(master_key), lower('{DEFAULT_KEY_PREFIX}'))
"""

_CLEANED = (
    "regexp_replace(regexp_replace(trim(phone), '[-() /xX*]', '', 'g'), 'calls', '', 'gi')"
)
_VALID = (
    f"coalesce(phone IS NOT NULL AND trim(phone) <> '' AND NOT regexp_matches(phone, '[A-Za-z]') "
    f"AND length({_CLEANED}) = 10, false)"
)

PHONE_NORMALIZE_SQL = f"""
SELECT master_key, phone, phone_type, date_updated, {_CLEANED} AS cleaned, {_VALID} AS is_valid FROM patient_phones
"""

_PHONES_SQL = f"""
  SELECT master_key AS mrn, {_CLEANED} AS phone,
         row_number() OVER (PARTITION BY master_key ORDER BY date_updated DESC NULLS LAST, {_CLEANED} ASC NULLS LAST) AS rn
  FROM patient_phones
  WHERE {_VALID} AND {tkey('phone_type')} IN ('cell', 'home')
    AND master_key IN (SELECT master_key FROM patients WHERE in_patient_index)
"""

_FORMAT = (
    "CASE WHEN length(p.phone) = 10 THEN substr(p.phone, 1, 3) || '-' || substr(p.phone, 4, 3) || '-' || "
    "substr(p.phone, 7, 4) ELSE p.phone END"
)

SELECT_COHORT_SQL = _COHORT_SQL

ENRICH_DEMOGRAPHICS_SQL = f"""
WITH cohort AS ({_COHORT_SQL}), d AS ({_CANDIDATES_SQL})
SELECT cohort.mrn, d.first_name, d.last_name, d.birth_date, d.client_name
FROM cohort LEFT JOIN d ON cohort.mrn = d.mrn AND d.rn = 1
"""

LATEST_VALID_PHONE_SQL = f"""
WITH cohort AS ({_COHORT_SQL}), p AS ({_PHONES_SQL})
SELECT cohort.mrn, p.phone FROM cohort LEFT JOIN p ON cohort.mrn = p.mrn AND p.rn = 1
"""

FORMAT_PHONES_SQL = f"""
WITH cohort AS ({_COHORT_SQL}), p AS ({_PHONES_SQL})
SELECT cohort.mrn, {_FORMAT} AS phone FROM cohort LEFT JOIN p ON cohort.mrn = p.mrn AND p.rn = 1
"""

ROSTER_BUILD_SQL = f"""
WITH cohort AS ({_COHORT_SQL}), d AS ({_CANDIDATES_SQL}), p AS ({_PHONES_SQL})
SELECT cohort.mrn, d.first_name, d.last_name, d.birth_date, d.client_name, {_FORMAT} AS phone
FROM cohort LEFT JOIN d ON cohort.mrn = d.mrn AND d.rn = 1 LEFT JOIN p ON cohort.mrn = p.mrn AND p.rn = 1
"""

ROSTER_ALL_ORGANISATIONS_SQL = f"""
WITH m AS (SELECT DISTINCT org_id, master_key AS mrn FROM patients), d AS ({_CANDIDATES_SQL}), p AS ({_PHONES_SQL})
SELECT m.org_id, m.mrn, d.first_name, d.last_name, d.birth_date, d.client_name, {_FORMAT} AS phone
FROM m LEFT JOIN d ON m.mrn = d.mrn AND d.rn = 1 LEFT JOIN p ON m.mrn = p.mrn AND p.rn = 1
"""


DEFAULT_PREVIOUS_BUILD = dt.datetime(2023, 1, 1)

ROSTER_PHONE_CHANGES_SQL = f"""
WITH m AS (SELECT DISTINCT org_id, master_key AS mrn FROM patients), now AS ({_PHONES_SQL}),
earlier AS (
  WITH patient_phones AS (SELECT * FROM main.patient_phones WHERE date_updated <= TIMESTAMP '{DEFAULT_PREVIOUS_BUILD}')
  {_PHONES_SQL}
), f AS (
  SELECT m.org_id, m.mrn, (SELECT {_FORMAT} FROM earlier p WHERE p.mrn = m.mrn AND p.rn = 1) AS previous_phone,
         (SELECT {_FORMAT} FROM now p WHERE p.mrn = m.mrn AND p.rn = 1) AS phone
  FROM m
)
SELECT *, CASE WHEN phone IS NOT DISTINCT FROM previous_phone THEN 'same' WHEN previous_phone IS NULL THEN 'added'
               WHEN phone IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM f
"""

ROSTER_REFRESH_SQL = f"""
WITH now AS ({ROSTER_ALL_ORGANISATIONS_SQL}), old AS (
  WITH patients AS (SELECT * FROM main.patients WHERE updated_at <= TIMESTAMP '{DEFAULT_PREVIOUS_BUILD}'),
       patient_phones AS (SELECT * FROM main.patient_phones WHERE date_updated <= TIMESTAMP '{DEFAULT_PREVIOUS_BUILD}')
  SELECT * FROM ({ROSTER_ALL_ORGANISATIONS_SQL})
)
SELECT now.*, CASE WHEN old.mrn IS NULL THEN 'added' WHEN now IS NOT DISTINCT FROM old THEN 'kept' ELSE 'updated' END AS change
FROM now LEFT JOIN old ON now.org_id = old.org_id AND now.mrn = old.mrn
"""

UNMET_MEASURE_OUTREACH_SQL = f"""
WITH r AS (
  SELECT master_key AS mrn, protocol_code, recorded_at, {ends('recommendation', 'invalid')} AS unmet,
         max(recorded_at) OVER (PARTITION BY master_key, protocol_code) AS latest
  FROM recommendations
  WHERE {' OR '.join(ends('recommendation', s) for s in ('current', 'invalid', 'excl', 'exception'))}
), u AS (
  SELECT DISTINCT mrn, protocol_code, recorded_at FROM r
  WHERE unmet AND recorded_at = latest AND mrn IN (SELECT master_key FROM patients)
), d AS ({_CANDIDATES_SQL}), p AS ({_PHONES_SQL})
SELECT u.mrn, u.protocol_code, u.recorded_at, d.first_name, d.last_name, d.birth_date, d.client_name, {_FORMAT} AS phone
FROM u LEFT JOIN d ON u.mrn = d.mrn AND d.rn = 1 LEFT JOIN p ON u.mrn = p.mrn AND p.rn = 1
"""


# ------------------------------------------------------------------ jobs over a table folder


def _patients(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "patients")


def _phones(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "patient_phones")


def select_cohort_job(spark: SparkSession, root: str, roster_table: str | None = None) -> DataFrame:
    """Empty the roster table and fill it with the cohort (a new version replaces the old)."""
    roster_table = roster_table or new_work_dir(spark, "roster")
    return storage.replace(select_cohort(_patients(spark, root)), roster_table)


def enrich_demographics_job(spark: SparkSession, root: str) -> DataFrame:
    patients = _patients(spark, root)
    return enrich_demographics(select_cohort(patients), patients)


def phone_normalize_job(spark: SparkSession, root: str) -> DataFrame:
    return phone_normalize(_phones(spark, root))


def latest_valid_phone_job(spark: SparkSession, root: str) -> DataFrame:
    patients = _patients(spark, root)
    return latest_valid_phone(select_cohort(patients), _phones(spark, root), patients)


def format_phones_job(spark: SparkSession, root: str) -> DataFrame:
    patients = _patients(spark, root)
    return format_phones(latest_valid_phone(select_cohort(patients), _phones(spark, root), patients))


def roster_build_job(spark: SparkSession, root: str, roster_table: str | None = None) -> DataFrame:
    roster_table = roster_table or new_work_dir(spark, "roster")
    return roster_build(_patients(spark, root), _phones(spark, root), roster_table)


def roster_all_organisations_job(spark: SparkSession, root: str, roster_table: str | None = None) -> DataFrame:
    roster_table = roster_table or new_work_dir(spark, "roster_all")
    return roster_all_organisations(_patients(spark, root), _phones(spark, root), roster_table)


def roster_phone_changes_job(spark: SparkSession, root: str, previous_build: str | dt.datetime = DEFAULT_PREVIOUS_BUILD) -> DataFrame:
    return roster_phone_changes(_patients(spark, root), _phones(spark, root), previous_build)


def unmet_measure_outreach_job(spark: SparkSession, root: str) -> DataFrame:
    return unmet_measure_outreach(scan_table(spark, root, "recommendations"), _patients(spark, root), _phones(spark, root))


def measure_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return measure_scorecard(scan_table(spark, root, "recommendations"))


def roster_refresh_job(
    spark: SparkSession, root: str, previous_build: str | dt.datetime = DEFAULT_PREVIOUS_BUILD, roster_table: str | None = None
) -> DataFrame:
    """Build the roster as it was at ``previous_build``, then refresh it with everything that came later."""
    patients, phones = _patients(spark, root), _phones(spark, root)
    roster_table = roster_table or f"{new_work_dir(spark, 'roster_refresh')}/roster"
    known = F.col("updated_at") <= ntz(previous_build), F.col("date_updated") <= ntz(previous_build)
    roster_all_organisations(patients.where(known[0]), phones.where(known[1]), roster_table)
    return refresh_roster(patients, phones, roster_table, previous_build)
