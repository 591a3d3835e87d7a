"""ledgerlake: batch warehousing and reporting jobs built from Spark DataFrame operators.

The package is organised by layer:

* ``functions`` - column expressions (text keys, whole-number parsing, money, dates, phones).
* ``sources``   - reading the raw tables with declared schemas, and versioned table storage.
* ``operators`` - reusable table operators: surrogate keys, slowly changing dimension merges,
  keyed upserts, top-1 per key, running totals and data-quality checks.
* ``plans``     - the jobs themselves: epidemic time series, the order warehouse, the patient
  roster and quality scorecard, workforce summaries and order-star reports.
* ``streaming`` - Structured Streaming versions of the jobs that must keep a table current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
