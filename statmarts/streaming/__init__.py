"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows for a season can arrive decades late and must still be counted, so no job sets a watermark.
Final results are independent of the order and batching of the input.

Job state lives in Spark's state store, where each micro-batch looks up only its own keys instead of
rescanning the history. Duplicate rows are collapsed map-side, before any shuffle.
"""
