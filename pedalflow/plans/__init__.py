"""Batch jobs that load the trip and daily tables and keep them up to date."""
