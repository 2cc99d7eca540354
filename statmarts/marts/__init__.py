"""The seven built-in marts, defined as functions that transform source tables into a DataFrame.

Source rows are not deduplicated. Sums ignore nulls and return null if all values are null.
"""
