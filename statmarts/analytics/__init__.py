"""Additional analytics on the source tables: seasons, careers, salaries, franchises and honours.

Unless noted otherwise, duplicate rows are counted, IDs are matched exactly, and sums ignore nulls.
Window functions run only after aggregating to one row per key and year, so the number of years
bounds the partition size.
"""
