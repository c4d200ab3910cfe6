"""Structured Streaming jobs that keep tables up to date as extracts and notifications arrive.

Extracts may arrive months late, so no job uses a watermark. State is instead keyed by day, station, bike or
upload, never by trip. Every job resumes from its checkpoint, and all writes are idempotent when a batch is
replayed.
"""
