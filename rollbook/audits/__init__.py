"""Data quality checks for marks, registers and the roster."""
