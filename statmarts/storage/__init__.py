"""Storage layer: the warehouse, batch-loaded tables and CSV exports."""
