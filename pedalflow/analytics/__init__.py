"""Profiles and dashboard tables: demand by time and location, flows between stations, and fleet utilization."""
