"""Readers and writers: declared-schema table scans, text logs and the stored KPI table."""
