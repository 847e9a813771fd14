"""Analyses of attendance beyond the standard reports: by student, by cohort and by class."""
