"""Analytical reports on the star schema.

Unless documented otherwise, reports count records, so duplicates and corrections count separately,
and match codes exactly. Every report aggregates the fact table to one row per code before joining,
ranking or sorting.
"""
