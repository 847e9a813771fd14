"""Reusable DataFrame transformations for the attendance reports."""
