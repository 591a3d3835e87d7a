"""Reports over the clean epidemic feeds: coverage for every day, and days with unlikely case counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.plans.duck import tkey
from ledgerlake.plans.timeseries import CLEAN_CASES_SQL, COVERAGE_CLEAN_SQL, clean_cases, coverage_clean
from ledgerlake.sources import scan_table


def every_day(coverage: DataFrame) -> DataFrame:
    """Fill the days between a location's reports, and up to the latest day of any, with its last totals.

    Each report is repeated until the day before the location's next one, so nothing is looked up per
    day. Repeated rows have ``reported`` false and no new doses. Days before the first report stay absent.
    """
    latest = F.broadcast(coverage.agg(F.max("date").alias("latest")))
    following = F.lead("date").over(Window.partitionBy(F.lower(F.rtrim("location"))).orderBy("date"))
    rows = coverage.withColumn("next", following).join(latest)
    days = F.sequence("date", F.coalesce(F.date_sub("next", 1), "latest"))
    filled = rows.withColumns({"first": F.col("date"), "date": F.explode(days)}).withColumn("reported", F.col("date") == F.col("first"))
    doses = F.when(F.col("reported"), F.col("new_vaccinations")).otherwise(0).alias("new_vaccinations")
    return filled.select(*(doses if c == "new_vaccinations" else c for c in coverage.columns), "reported")


COVERAGE_EVERY_DAY_SQL = f"""
WITH r AS ({COVERAGE_CLEAN_SQL}),
days AS (
  SELECT k, unnest(generate_series(first, (SELECT max(date) FROM r), INTERVAL 1 DAY))::DATE AS date
  FROM (SELECT {tkey('location')} AS k, min(date) AS first FROM r GROUP BY 1)
)
SELECT r.continent, r.location, d.date, r.population, CASE WHEN r.date = d.date THEN r.new_vaccinations ELSE 0 END AS new_vaccinations,
       r.rolling_people_vaccinated, r.rolling_percentage, r.date = d.date AS reported
FROM days d ASOF JOIN (SELECT *, {tkey('location')} AS k FROM r) r ON r.k = d.k AND d.date >= r.date
"""

#: Days before a count that it is compared with, and the fewest counts among them.
RECENT_DAYS, FEWEST = 14, 7
#: How many times the recent deviation a count must be away from the recent median.
FAR = 10


def _median(values: Column) -> Column:
    """The middle of an array of numbers, or the mean of the two in the middle."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def case_count_outliers(cases: DataFrame) -> DataFrame:
    """Days whose new cases are far from the median of the location's two weeks before.

    ``cases`` is the clean feed. The distance is measured in median deviations of those days, at least 1.
    Missing days are not replaced by older ones; a day needs seven earlier counts to be judged.
    """
    recent = Window.partitionBy(F.lower(F.rtrim("location"))).orderBy(F.unix_date("date")).rangeBetween(-RECENT_DAYS, -1)
    rows = cases.select("location", "date", "new_cases", F.collect_list("new_cases").over(recent).alias("recent"))
    rows = rows.where(F.col("new_cases").isNotNull() & (F.size("recent") >= FEWEST)).withColumn("recent_median", _median(F.col("recent")))
    distances = F.transform("recent", lambda v: F.abs(v - F.col("recent_median")))
    rows = rows.withColumn("recent_deviation", _median(distances))
    far = F.abs(F.col("new_cases") - F.col("recent_median")) > FAR * F.greatest("recent_deviation", F.lit(1.0))
    return rows.where(far).select("location", "date", "new_cases", "recent_median", "recent_deviation")


CASE_COUNT_OUTLIERS_SQL = f"""
WITH c AS (SELECT {tkey('location')} AS k, location, date, new_cases FROM ({CLEAN_CASES_SQL})),
m AS (
  SELECT a.k, a.location, a.date, a.new_cases, median(b.new_cases) AS recent_median
  FROM c a JOIN c b ON a.k = b.k AND b.date BETWEEN a.date - {RECENT_DAYS} AND a.date - 1
  WHERE a.new_cases IS NOT NULL AND b.new_cases IS NOT NULL GROUP BY ALL HAVING count(*) >= {FEWEST}
), d AS (
  SELECT m.*, median(abs(b.new_cases - m.recent_median)) AS recent_deviation
  FROM m JOIN c b ON m.k = b.k AND b.date BETWEEN m.date - {RECENT_DAYS} AND m.date - 1 WHERE b.new_cases IS NOT NULL GROUP BY ALL
)
SELECT location, date, new_cases, recent_median, recent_deviation FROM d
WHERE abs(new_cases - recent_median) > {FAR} * greatest(recent_deviation, 1)
"""


def coverage_every_day_job(spark: SparkSession, root: str) -> DataFrame:
    return every_day(coverage_clean(scan_table(spark, root, "daily_cases"), scan_table(spark, root, "daily_vaccinations")))


def case_count_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return case_count_outliers(clean_cases(scan_table(spark, root, "daily_cases")))
