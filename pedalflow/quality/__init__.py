"""Data quality reports on dropped rows, duplicates and nulls in loads, and on the inputs that cause them."""
