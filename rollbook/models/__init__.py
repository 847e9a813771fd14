"""Models fitted on Spark: absence risk, attendance profiles, forecasts and status suggestions."""
