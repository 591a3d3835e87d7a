"""The jobs: time series, order warehouse and backfill, roster and scorecard, workforce, reports."""
