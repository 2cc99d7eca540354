"""End-to-end jobs: staging, the warehouse refresh, user-defined marts and the dashboard."""
