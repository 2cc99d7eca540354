"""Small, display-ready datasets derived from the marts: summary tables and dashboard panels.

None of them depends on the order in which a mart's rows are stored.
"""
