"""Workforce summaries over the staff directory.

Titles are grouped ignoring case and trailing spaces and shown as their smallest spelling;
the NULL title is a group of its own whose head count is 0 (only non-NULL titles count).
Means are whole numbers truncated toward zero: ``sum div count`` over non-NULL values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import text_key
from ledgerlake.plans.duck import tkey
from ledgerlake.sources import scan_table


def truncated_mean(c: str) -> Column:
    """Integer mean skipping NULLs, truncated toward zero; NULL when there is no value."""
    n = F.count(c)
    return F.when(n > 0, F.expr(f"sum({c}) div count({c})")).cast("int")


def job_summary(people: DataFrame, job_title: str | None = None) -> DataFrame:
    """Per job title of employees: head count, truncated mean age and mean salary."""
    emp = people.filter(F.col("is_employee"))
    if job_title is not None:
        emp = emp.filter(text_key("job_title") == text_key(F.lit(job_title)))
    return emp.groupBy(text_key("job_title").alias("__title")).agg(
        F.min("job_title").alias("job_title"),
        F.count("job_title").cast("int").alias("employees_per_job"),
        truncated_mean("age").alias("avg_age"),
        truncated_mean("salary").alias("avg_salary"),
    ).drop("__title")


def _sql_mean(c: str) -> str:
    return f"CASE WHEN count({c}) = 0 THEN NULL ELSE (sign(sum({c})) * (abs(sum({c})) // count({c})))::INTEGER END"


JOB_SUMMARY_SQL = f"""
SELECT min(job_title) AS job_title, count(job_title)::INTEGER AS employees_per_job,
       {_sql_mean('age')} AS avg_age, {_sql_mean('salary')} AS avg_salary
FROM people WHERE is_employee GROUP BY {tkey('job_title')}
"""

DEFAULT_JOB_TITLE = "accountant"

JOB_SUMMARY_FOR_SQL = f"""
SELECT min(job_title) AS job_title, count(job_title)::INTEGER AS employees_per_job,
       {_sql_mean('age')} AS avg_age, {_sql_mean('salary')} AS avg_salary
FROM people WHERE is_employee AND {tkey('job_title')} = {tkey("'" + DEFAULT_JOB_TITLE + "'")}
GROUP BY {tkey('job_title')}
"""


def approx_salary_quantiles(people: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartile salaries per title group, with the exact salary count.

    ``percentile_approx`` keeps a bounded sketch per group, so a very large title group costs
    no more memory than a small one; with the default accuracy a returned salary's rank is
    within 0.01 % of n of the exact rank.
    """
    emp = people.filter(F.col("is_employee") & F.col("salary").isNotNull())
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy)
    return (
        emp.groupBy(text_key("job_title").alias("__title"))
        .agg(F.min("job_title").alias("job_title"), F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select(
            "job_title",
            "n",
            F.col("__q")[0].cast("int").alias("p25"),
            F.col("__q")[1].cast("int").alias("p50"),
            F.col("__q")[2].cast("int").alias("p75"),
        )
    )


def job_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return job_summary(scan_table(spark, root, "people"))


def job_summary_for_job(spark: SparkSession, root: str, job_title: str = DEFAULT_JOB_TITLE) -> DataFrame:
    return job_summary(scan_table(spark, root, "people"), job_title)


def approx_salary_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_salary_quantiles(scan_table(spark, root, "people"))
