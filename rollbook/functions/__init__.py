"""Column expressions for school dates, report text and statuses, using only Spark built-ins."""
