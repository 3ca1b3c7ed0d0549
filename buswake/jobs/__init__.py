"""Batch jobs that publish, load or export data. All are safe to rerun."""
