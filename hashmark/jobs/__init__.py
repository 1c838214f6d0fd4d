"""Batch jobs that read feeds, run plans and publish tables. All are safe to rerun."""
