"""Structured Streaming jobs over arriving bookings and access-log lines.

Sources are Parquet folders read as file streams (one micro-batch per new file, or
per ``max_files`` files). Progress and operator state live in a checkpoint folder, and
every sink is idempotent per batch id, so a restarted query neither loses nor
double-counts rows.
"""
