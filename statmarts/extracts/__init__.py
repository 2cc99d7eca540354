"""Single-purpose queries for tracing a mart metric back to its source rows.

Each applies one mart transformation (a filter, join, aggregation or rate) to a whole table.
"""
