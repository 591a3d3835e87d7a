"""Epidemic time-series indicators over the daily case and vaccination feeds.

Two kinds of job live here:

* Raw-feed reports (browse, rates, peak rankings, global totals, running coverage) that read
  the feed exactly as delivered, repeated and revised rows included.
* Clean-table jobs (``cases_ingest``, ``vaccinations_ingest``, ``coverage_clean`` ...) that
  first reduce the feed to one row per location and day, latest revision winning, and
  quarantine rows whose counts are not whole numbers.

Locations are matched ignoring case and trailing spaces (``text_key``); counts delivered as
text are read with ``whole_number`` (blank is 0). Each ``*_job(spark, root)`` reads the
source tables under ``root`` and returns the result; ``*_SQL`` constants state the same
result in DuckDB SQL over views named like the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.functions import contains_ignore_case, is_whole_number_text, percentage, text_key, whole_number
from ledgerlake.operators.relational import latest_per_key, running_total
from ledgerlake.plans.duck import is_whole, pct, tkey, whole
from ledgerlake.sources import conform_schema, new_work_dir, scan_table, storage

CASE_COLUMNS = [
    "iso_code", "continent", "location", "date", "population", "total_cases", "new_cases",
    "total_deaths", "new_deaths", "loaded_at",
]


# ------------------------------------------------------------------ raw-feed reports


def series_browse(cases: DataFrame) -> DataFrame:
    """Every raw case row, all columns unchanged, ordered by location and date."""
    return cases.select(*CASE_COLUMNS).orderBy("location", "date")


SERIES_BROWSE_SQL = "SELECT * FROM daily_cases ORDER BY location, date"


def series_core_columns(cases: DataFrame) -> DataFrame:
    """Core measures of every raw case row, ordered by location and date."""
    return cases.select("location", "date", "total_cases", "new_cases", "total_deaths", "population").orderBy(
        "location", "date"
    )


SERIES_CORE_COLUMNS_SQL = (
    "SELECT location, date, total_cases, new_cases, total_deaths, population FROM daily_cases ORDER BY location, date"
)


def fatality_rate(cases: DataFrame, place: str | None = None) -> DataFrame:
    """Deaths so far as a percentage of cases so far, per raw row; optionally for matching locations."""
    if place is not None:
        cases = cases.filter(contains_ignore_case("location", place))
    return cases.select(
        "location",
        "date",
        "total_cases",
        "total_deaths",
        percentage(whole_number("total_deaths"), "total_cases").alias("death_percentage"),
    ).orderBy("location", "date")


FATALITY_RATE_SQL = f"""
SELECT location, date, total_cases, total_deaths, {pct(whole('total_deaths'), 'total_cases')} AS death_percentage
FROM daily_cases ORDER BY location, date
"""

FATALITY_RATE_FOR_LOCATION_SQL = f"""
SELECT location, date, total_cases, total_deaths, {pct(whole('total_deaths'), 'total_cases')} AS death_percentage
FROM daily_cases WHERE contains(lower(location), lower('ven')) ORDER BY location, date
"""


def infection_rate_for_location(cases: DataFrame, place: str) -> DataFrame:
    """Cases so far as a percentage of population, per raw row of matching locations."""
    return (
        cases.filter(contains_ignore_case("location", place))
        .select(
            "location",
            "date",
            "total_cases",
            "population",
            percentage("total_cases", "population").alias("infection_percentage"),
        )
        .orderBy("location", "date")
    )


INFECTION_RATE_FOR_LOCATION_SQL = f"""
SELECT location, date, total_cases, population, {pct('total_cases', 'population')} AS infection_percentage
FROM daily_cases WHERE contains(lower(location), lower('ven')) ORDER BY location, date
"""


def peak_infection_ranking(cases: DataFrame) -> DataFrame:
    """Per (location, population): highest case count and highest share infected, roll-ups kept."""
    return (
        cases.groupBy(text_key("location").alias("__loc"), "population")
        .agg(F.min("location").alias("location"), F.max("total_cases").alias("highest_infection_count"))
        .select(
            "location",
            "population",
            "highest_infection_count",
            percentage("highest_infection_count", "population").alias("infection_percentage"),
        )
        .orderBy(F.desc_nulls_last("infection_percentage"), "location", F.asc_nulls_last("population"))
    )


PEAK_INFECTION_RANKING_SQL = f"""
SELECT min(location) AS location, population, max(total_cases) AS highest_infection_count,
       {pct('max(total_cases)', 'population')} AS infection_percentage
FROM daily_cases GROUP BY {tkey('location')}, population
ORDER BY infection_percentage DESC NULLS LAST
"""


def peak_mortality_ranking(cases: DataFrame) -> DataFrame:
    """Per country (location, population): highest deaths and highest deaths per population."""
    return (
        cases.filter(F.col("continent").isNotNull())
        .groupBy(text_key("location").alias("__loc"), "population")
        .agg(F.min("location").alias("location"), F.max(whole_number("total_deaths")).alias("death_count"))
        .select(
            "location",
            "population",
            "death_count",
            percentage("death_count", "population").alias("death_percentage"),
        )
        .orderBy(F.desc_nulls_last("death_percentage"), "location", F.asc_nulls_last("population"))
    )


PEAK_MORTALITY_RANKING_SQL = f"""
SELECT min(location) AS location, population, {'max(' + whole('total_deaths') + ')'} AS death_count,
       {pct('max(' + whole('total_deaths') + ')', 'population')} AS death_percentage
FROM daily_cases WHERE continent IS NOT NULL GROUP BY {tkey('location')}, population
ORDER BY death_percentage DESC NULLS LAST
"""


def global_totals(cases: DataFrame) -> DataFrame:
    """One row: new cases and new deaths summed over country rows, and deaths per case in percent."""
    return (
        cases.filter(F.col("continent").isNotNull())
        .agg(
            F.sum("new_cases").alias("new_total_cases"),
            F.sum(whole_number("new_deaths")).alias("new_total_deaths"),
        )
        .select(
            "new_total_cases",
            "new_total_deaths",
            percentage("new_total_deaths", "new_total_cases").alias("death_percentage"),
        )
    )


GLOBAL_TOTALS_SQL = f"""
SELECT sum(new_cases) AS new_total_cases, {'sum(' + whole('new_deaths') + ')'}::BIGINT AS new_total_deaths,
       {pct('sum(' + whole('new_deaths') + ')', 'sum(new_cases)')} AS death_percentage
FROM daily_cases WHERE continent IS NOT NULL
"""


def coverage_pairs(cases: DataFrame, vaccinations: DataFrame, place: str | None = None) -> DataFrame:
    """Case rows paired with vaccination rows of the same location (case and trailing spaces
    ignored) and date; every matching pair is one row. Only country rows with a dose value."""
    c = cases.filter(F.col("continent").isNotNull())
    if place is not None:
        c = c.filter(contains_ignore_case("location", place))
    c = c.select("continent", "location", "date", "population", text_key("location").alias("__loc"))
    v = vaccinations.filter(F.col("new_vaccinations").isNotNull()).select(
        text_key("location").alias("__loc"), "date", "new_vaccinations"
    )
    return c.join(v, ["__loc", "date"], "inner")


def rolling_coverage(cases: DataFrame, vaccinations: DataFrame, place: str | None = None) -> DataFrame:
    """Running doses per location over paired rows (same-date pairs share one total)."""
    pairs = coverage_pairs(cases, vaccinations, place)
    return running_total(pairs, ["__loc"], "date", whole_number("new_vaccinations"), "rolling_people_vaccinated")


def rolling_coverage_for_location(cases: DataFrame, vaccinations: DataFrame, place: str) -> DataFrame:
    """Running doses and percent of population covered for countries whose name contains ``place``."""
    return (
        rolling_coverage(cases, vaccinations, place)
        .select(
            "continent",
            "location",
            "date",
            "population",
            "new_vaccinations",
            "rolling_people_vaccinated",
            percentage("rolling_people_vaccinated", "population").alias("rolling_percentage"),
        )
        .orderBy("location", "date")
    )


ROLLING_COVERAGE_FOR_LOCATION_SQL = f"""
WITH pairs AS (
  SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations, {tkey('c.location')} AS k
  FROM daily_cases c JOIN daily_vaccinations v ON {tkey('c.location')} = {tkey('v.location')} AND c.date = v.date
  WHERE c.continent IS NOT NULL AND v.new_vaccinations IS NOT NULL AND contains(lower(c.location), lower('ven'))
)
SELECT continent, location, date, population, new_vaccinations,
       ({'sum(' + whole('new_vaccinations') + ')'} OVER (PARTITION BY k ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS rolling_people_vaccinated,
       {pct('sum(' + whole('new_vaccinations') + ') OVER (PARTITION BY k ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 'population')} AS rolling_percentage
FROM pairs ORDER BY location, date
"""


def coverage_view_all(cases: DataFrame, vaccinations: DataFrame, view_name: str = "coverage_view_all") -> DataFrame:
    """Running doses for every country, published as a global view; no percent column.

    The view is registered in ``global_temp`` so every session of the application can read
    it by name; it stores no rows of its own.
    """
    result = rolling_coverage(cases, vaccinations).select(
        "continent", "location", "date", "population", "new_vaccinations", "rolling_people_vaccinated"
    )
    return storage.publish_view(result, view_name)


COVERAGE_VIEW_ALL_SQL = f"""
WITH pairs AS (
  SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations, {tkey('c.location')} AS k
  FROM daily_cases c JOIN daily_vaccinations v ON {tkey('c.location')} = {tkey('v.location')} AND c.date = v.date
  WHERE c.continent IS NOT NULL AND v.new_vaccinations IS NOT NULL
)
SELECT continent, location, date, population, new_vaccinations,
       ({'sum(' + whole('new_vaccinations') + ')'} OVER (PARTITION BY k ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS rolling_people_vaccinated
FROM pairs
"""


STAGED_COVERAGE_SCHEMA = (
    "continent string, location string, date timestamp_ntz, population decimal(18,0), "
    "new_vaccinations decimal(18,0), rolling_people_vaccinated decimal(18,0)"
)


def stage_coverage(cases: DataFrame, vaccinations: DataFrame, place: str) -> DataFrame:
    """Rows of the typed coverage staging table: whole-number decimals, date at midnight."""
    coverage = rolling_coverage(cases, vaccinations, place).withColumn("new_vaccinations", whole_number("new_vaccinations"))
    return conform_schema(coverage, StructType.fromDDL(STAGED_COVERAGE_SCHEMA))


def rolling_coverage_staged(cases: DataFrame, vaccinations: DataFrame, place: str, stage_table: str) -> DataFrame:
    """Write the typed staging table, read it back and add the percent from the staged decimals."""
    staged = storage.replace(stage_coverage(cases, vaccinations, place), stage_table)
    return staged.select(
        "*",
        percentage("rolling_people_vaccinated", "population").alias("rolling_percentage"),
    ).orderBy("location", "date")


ROLLING_COVERAGE_STAGED_SQL = f"""
WITH pairs AS (
  SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations, {tkey('c.location')} AS k
  FROM daily_cases c JOIN daily_vaccinations v ON {tkey('c.location')} = {tkey('v.location')} AND c.date = v.date
  WHERE c.continent IS NOT NULL AND v.new_vaccinations IS NOT NULL AND contains(lower(c.location), lower('ven'))
), staged AS (
  SELECT continent, location, date::TIMESTAMP AS date, round(population)::DECIMAL(18,0) AS population,
         {whole('new_vaccinations')}::DECIMAL(18,0) AS new_vaccinations,
         ({'sum(' + whole('new_vaccinations') + ')'} OVER (PARTITION BY k ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(18,0) AS rolling_people_vaccinated
  FROM pairs
)
SELECT *, {pct('rolling_people_vaccinated', 'population')} AS rolling_percentage FROM staged ORDER BY location, date
"""


# ------------------------------------------------------------------ clean tables


def _ingest_split(cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = is_whole_number_text("total_deaths") & is_whole_number_text("new_deaths")
    flagged = cases.withColumn("__good", good)
    bad = flagged.filter(~F.col("__good")).select(
        *CASE_COLUMNS,
        F.when(~is_whole_number_text("total_deaths"), F.lit("total_deaths is not a whole number"))
        .otherwise(F.lit("new_deaths is not a whole number"))
        .alias("reason"),
    )
    return flagged.filter(F.col("__good")).drop("__good"), bad


def clean_cases_order() -> list:
    """Latest loaded_at wins; ties go to larger new_cases, then larger total_cases."""
    return [
        F.col("loaded_at").desc_nulls_last(),
        F.col("new_cases").desc_nulls_last(),
        F.col("total_cases").desc_nulls_last(),
        # Remaining tie-breakers only make the winner among otherwise equal revisions deterministic.
        F.col("total_deaths").desc_nulls_last(),
        F.col("new_deaths").desc_nulls_last(),
        F.col("population").desc_nulls_last(),
        F.col("location").asc_nulls_last(),
        F.col("iso_code").asc_nulls_last(),
        F.col("continent").asc_nulls_last(),
    ]


def by_date_for_write(df: DataFrame) -> DataFrame:
    """Hash rows by date so each date folder gets one file, written by one of many tasks.

    A clean day holds one row per location, so a date never overloads its task. The explicit
    partition count keeps adaptive execution from merging the write into a single task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, "date")


def reduce_cases(good: DataFrame) -> DataFrame:
    """One row per (location ignoring case and trailing spaces, date): the latest revision."""
    typed = good.select(
        "iso_code", "continent", F.rtrim("location").alias("location"), "date", "population", "total_cases",
        "new_cases", whole_number("total_deaths").alias("total_deaths"), whole_number("new_deaths").alias("new_deaths"),
        "loaded_at",
    )
    return latest_per_key(typed, [F.lower("location"), "date"], clean_cases_order())


def clean_cases(cases: DataFrame) -> DataFrame:
    """The reduced case feed without writing it (bad rows left out)."""
    good, _ = _ingest_split(cases)
    return reduce_cases(good)


def cases_ingest(cases: DataFrame, clean_table: str, quarantine_table: str) -> DataFrame:
    """Write the clean case table (partitioned by date) and the quarantine; return the clean rows.

    Each run publishes a complete new version, so re-running over the same input yields the
    same table.
    """
    good, bad = _ingest_split(cases)
    storage.publish(bad, quarantine_table)
    clean = by_date_for_write(reduce_cases(good))
    return storage.replace(clean, clean_table, partition_by=["date"]).select(*CASE_COLUMNS)


CLEAN_CASES_SQL = f"""
WITH good AS (
  SELECT * FROM daily_cases WHERE {is_whole('total_deaths')} AND {is_whole('new_deaths')}
), ranked AS (
  SELECT iso_code, continent, rtrim(location) AS location, date, population, total_cases, new_cases,
         {whole('total_deaths')} AS total_deaths, {whole('new_deaths')} AS new_deaths, loaded_at,
         row_number() OVER (PARTITION BY {tkey('location')}, date ORDER BY loaded_at DESC NULLS LAST,
            new_cases DESC NULLS LAST, total_cases DESC NULLS LAST, {whole('total_deaths')} DESC NULLS LAST,
            {whole('new_deaths')} DESC NULLS LAST, population DESC NULLS LAST, rtrim(location) ASC NULLS LAST,
            iso_code ASC NULLS LAST, continent ASC NULLS LAST) AS rn
  FROM good
)
SELECT iso_code, continent, location, date, population, total_cases, new_cases, total_deaths, new_deaths, loaded_at
FROM ranked WHERE rn = 1
"""

CASES_INGEST_SQL = CLEAN_CASES_SQL


VACCINATION_COLUMNS = ["location_key", "date", "iso_code", "new_vaccinations", "total_vaccinations", "loaded_at"]


def reduce_vaccinations(good: DataFrame) -> DataFrame:
    """One row per (location_key, date): latest arrival, then larger totals."""
    typed = good.select(
        text_key("location").alias("location_key"), "date", "iso_code",
        whole_number("new_vaccinations").alias("new_vaccinations"), "total_vaccinations", "loaded_at",
    )
    order = [
        F.col("loaded_at").desc_nulls_last(),
        F.col("total_vaccinations").desc_nulls_last(),
        F.col("new_vaccinations").desc_nulls_last(),
        F.col("iso_code").asc_nulls_last(),
    ]
    return latest_per_key(typed, ["location_key", "date"], order)


def _vaccinations_split(vaccinations: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok = is_whole_number_text("new_vaccinations")
    bad = vaccinations.filter(~ok).withColumn("reason", F.lit("new_vaccinations is not a whole number"))
    return vaccinations.filter(ok), bad


def clean_vaccinations(vaccinations: DataFrame) -> DataFrame:
    good, _ = _vaccinations_split(vaccinations)
    return reduce_vaccinations(good)


def vaccinations_ingest(vaccinations: DataFrame, clean_table: str, quarantine_table: str) -> DataFrame:
    """Write the clean vaccination table and the quarantine; return the clean rows."""
    good, bad = _vaccinations_split(vaccinations)
    storage.publish(bad, quarantine_table)
    clean = by_date_for_write(reduce_vaccinations(good))
    return storage.replace(clean, clean_table, partition_by=["date"]).select(*VACCINATION_COLUMNS)


CLEAN_VACCINATIONS_SQL = f"""
WITH ranked AS (
  SELECT {tkey('location')} AS location_key, date, iso_code, {whole('new_vaccinations')} AS new_vaccinations,
         total_vaccinations, loaded_at,
         row_number() OVER (PARTITION BY {tkey('location')}, date ORDER BY loaded_at DESC NULLS LAST,
            total_vaccinations DESC NULLS LAST, {whole('new_vaccinations')} DESC NULLS LAST, iso_code ASC NULLS LAST) AS rn
  FROM daily_vaccinations WHERE {is_whole('new_vaccinations')}
)
SELECT location_key, date, iso_code, new_vaccinations, total_vaccinations, loaded_at FROM ranked WHERE rn = 1
"""

VACCINATIONS_INGEST_SQL = CLEAN_VACCINATIONS_SQL


def coverage_from_clean(clean_c: DataFrame, clean_v: DataFrame) -> DataFrame:
    """Running coverage per country from reduced feeds: one row per (location, date)."""
    c = clean_c.filter(F.col("continent").isNotNull()).select(
        "continent", "location", "date", "population", F.lower("location").alias("location_key")
    )
    v = clean_v.filter(F.col("new_vaccinations").isNotNull()).select("location_key", "date", "new_vaccinations")
    joined = c.join(v, ["location_key", "date"], "inner")
    w = Window.partitionBy("location_key").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "continent",
        "location",
        "date",
        "population",
        "new_vaccinations",
        F.sum("new_vaccinations").over(w).alias("rolling_people_vaccinated"),
    ).withColumn("rolling_percentage", percentage("rolling_people_vaccinated", "population"))


def coverage_clean(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    return coverage_from_clean(clean_cases(cases), clean_vaccinations(vaccinations))


COVERAGE_CLEAN_SQL = f"""
WITH c AS ({CLEAN_CASES_SQL}), v AS ({CLEAN_VACCINATIONS_SQL}),
j AS (
  SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations, lower(c.location) AS k
  FROM c JOIN v ON lower(c.location) = v.location_key AND c.date = v.date
  WHERE c.continent IS NOT NULL AND v.new_vaccinations IS NOT NULL
)
SELECT continent, location, date, population, new_vaccinations,
       (sum(new_vaccinations) OVER (PARTITION BY k ORDER BY date))::BIGINT AS rolling_people_vaccinated,
       {pct('sum(new_vaccinations) OVER (PARTITION BY k ORDER BY date)', 'population')} AS rolling_percentage
FROM j
"""


def latest_case_status(cases: DataFrame) -> DataFrame:
    """Each location's most recent reduced day with its totals and both rates."""
    latest = latest_per_key(clean_cases(cases), [F.lower("location")], [F.col("date").desc()])
    return latest.select(
        "continent",
        "location",
        "date",
        "population",
        "total_cases",
        "total_deaths",
        percentage("total_deaths", "total_cases").alias("death_percentage"),
        percentage("total_cases", "population").alias("infection_percentage"),
    )


LATEST_CASE_STATUS_SQL = f"""
WITH c AS ({CLEAN_CASES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY lower(location) ORDER BY date DESC) AS rn FROM c)
SELECT continent, location, date, population, total_cases, total_deaths,
       {pct('total_deaths', 'total_cases')} AS death_percentage, {pct('total_cases', 'population')} AS infection_percentage
FROM r WHERE rn = 1
"""


def duplicate_feed_rows(cases: DataFrame) -> DataFrame:
    """Per (location ignoring case and trailing spaces, date) with several rows: counts and load span."""
    return (
        cases.groupBy(text_key("location").alias("__loc"), "date")
        .agg(
            F.min("location").alias("location"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*CASE_COLUMNS)).alias("distinct_rows"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .filter(F.col("rows") > 1)
        .select("location", "date", "rows", "distinct_rows", "first_loaded", "last_loaded")
    )


DUPLICATE_FEED_ROWS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM daily_cases),
n AS (SELECT {tkey('location')} AS k, date, count(*) AS distinct_rows FROM d GROUP BY ALL)
SELECT min(c.location) AS location, c.date, count(*) AS rows, any_value(n.distinct_rows) AS distinct_rows,
       min(c.loaded_at) AS first_loaded, max(c.loaded_at) AS last_loaded
FROM daily_cases c JOIN n ON {tkey('c.location')} = n.k AND c.date = n.date
GROUP BY {tkey('c.location')}, c.date HAVING count(*) > 1
"""


def approx_coverage_percentiles(cases: DataFrame, vaccinations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles, per continent, of each country's final coverage percent."""
    cov = coverage_clean(cases, vaccinations)
    last = latest_per_key(cov, [F.lower("location")], [F.col("date").desc()]).filter(
        F.col("rolling_percentage").isNotNull()
    )
    q = F.percentile_approx("rolling_percentage", [0.25, 0.5, 0.75], accuracy)
    return (
        last.groupBy("continent")
        .agg(F.count(F.lit(1)).alias("countries"), q.alias("__q"))
        .select(
            "continent",
            "countries",
            F.col("__q")[0].alias("p25"),
            F.col("__q")[1].alias("p50"),
            F.col("__q")[2].alias("p75"),
        )
    )


def coverage_weekly_rollup(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Doses per continent and week (from Monday), doses so far and their share of the population.

    The population counts each location of the continent once, on its latest day that states one.
    """
    clean = clean_cases(cases)
    weeks = (
        coverage_from_clean(clean, clean_vaccinations(vaccinations))
        .groupBy("continent", F.trunc("date", "week").alias("week_start"))
        .agg(F.sum("new_vaccinations").alias("doses"))
    )
    people = (
        clean.filter(F.col("continent").isNotNull() & F.col("population").isNotNull())
        .groupBy("continent", F.lower("location"))
        .agg(F.max_by("population", "date").alias("population"))
        .groupBy("continent")
        .agg(F.sum("population").alias("population"))
    )
    so_far = Window.partitionBy("continent").orderBy("week_start")
    return (
        weeks.withColumn("total_doses", F.sum("doses").over(so_far))
        .join(people, "continent", "left")
        .withColumn("coverage_percentage", percentage("total_doses", "population"))
    )


COVERAGE_WEEKLY_ROLLUP_SQL = f"""
WITH cov AS ({COVERAGE_CLEAN_SQL}), clean AS ({CLEAN_CASES_SQL}),
weeks AS (
  SELECT continent, date_trunc('week', date)::DATE AS week_start, sum(new_vaccinations)::BIGINT AS doses
  FROM cov GROUP BY ALL
), places AS (
  SELECT continent, max_by(population, date) AS population FROM clean
  WHERE continent IS NOT NULL AND population IS NOT NULL GROUP BY continent, lower(location)
), people AS (SELECT continent, sum(population) AS population FROM places GROUP BY continent),
totals AS (
  SELECT *, (sum(doses) OVER (PARTITION BY continent ORDER BY week_start))::BIGINT AS total_doses FROM weeks
)
SELECT t.continent, week_start, doses, total_doses, population,
       {pct('total_doses', 'population')} AS coverage_percentage
FROM totals t LEFT JOIN people p ON t.continent = p.continent
"""


# ------------------------------------------------------------------ jobs over a table folder

DEFAULT_PLACE = "ven"


def _cases(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "daily_cases")


def _vacc(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "daily_vaccinations")


def series_browse_job(spark: SparkSession, root: str) -> DataFrame:
    return series_browse(_cases(spark, root))


def series_core_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return series_core_columns(_cases(spark, root))


def fatality_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return fatality_rate(_cases(spark, root))


def fatality_rate_for_location_job(spark: SparkSession, root: str, place: str = DEFAULT_PLACE) -> DataFrame:
    return fatality_rate(_cases(spark, root), place)


def infection_rate_for_location_job(spark: SparkSession, root: str, place: str = DEFAULT_PLACE) -> DataFrame:
    return infection_rate_for_location(_cases(spark, root), place)


def peak_infection_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_infection_ranking(_cases(spark, root))


def peak_mortality_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_mortality_ranking(_cases(spark, root))


def global_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return global_totals(_cases(spark, root))


def rolling_coverage_for_location_job(spark: SparkSession, root: str, place: str = DEFAULT_PLACE) -> DataFrame:
    return rolling_coverage_for_location(_cases(spark, root), _vacc(spark, root), place)


def rolling_coverage_staged_job(
    spark: SparkSession, root: str, place: str = DEFAULT_PLACE, stage_table: str | None = None
) -> DataFrame:
    stage_table = stage_table or new_work_dir(spark, "staged_coverage")
    return rolling_coverage_staged(_cases(spark, root), _vacc(spark, root), place, stage_table)


def coverage_view_all_job(spark: SparkSession, root: str) -> DataFrame:
    return coverage_view_all(_cases(spark, root), _vacc(spark, root))


def cases_ingest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_work_dir(spark, "cases_ingest")
    return cases_ingest(_cases(spark, root), f"{out}/clean_cases", f"{out}/cases_quarantine")


def vaccinations_ingest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_work_dir(spark, "vaccinations_ingest")
    return vaccinations_ingest(_vacc(spark, root), f"{out}/clean_vaccinations", f"{out}/vaccinations_quarantine")


def seven_day_incidence(cases: DataFrame) -> DataFrame:
    """New cases and deaths of the last seven calendar days per country and day, from the clean feed."""
    clean = clean_cases(cases).filter(F.col("continent").isNotNull())
    day = F.date_diff("date", F.lit("1970-01-01").cast("date"))
    week = Window.partitionBy(F.lower(F.rtrim("location"))).orderBy(day).rangeBetween(-6, 0)
    recent = clean.select(
        "continent", "location", "date", "population",
        F.sum("new_cases").over(week).alias("cases_7d"), F.sum("new_deaths").over(week).cast("bigint").alias("deaths_7d"),
    )
    per_person = F.col("cases_7d") / F.when(F.col("population") != 0, F.col("population"))
    return recent.withColumn("incidence_7d", per_person * 100000)


def seven_day_incidence_job(spark: SparkSession, root: str) -> DataFrame:
    return seven_day_incidence(scan_table(spark, root, "daily_cases"))


def coverage_clean_job(spark: SparkSession, root: str) -> DataFrame:
    return coverage_clean(_cases(spark, root), _vacc(spark, root))


def coverage_weekly_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return coverage_weekly_rollup(_cases(spark, root), _vacc(spark, root))


def latest_case_status_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_case_status(_cases(spark, root))


def duplicate_feed_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_feed_rows(_cases(spark, root))


def approx_coverage_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_coverage_percentiles(_cases(spark, root), _vacc(spark, root))
