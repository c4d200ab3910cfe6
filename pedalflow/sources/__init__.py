"""Readers for extracts, uploads and notifications, and output tables for jobs."""
