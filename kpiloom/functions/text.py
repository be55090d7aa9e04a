"""String expressions: padding removal, log-line fields and report links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of access-log lines and usage files.
FIELD_SEP = "##"


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and U+3000 stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def rstrip_spaces(c: Column | str) -> Column:
    """Remove trailing U+0020 spaces only."""
    return F.rtrim(F.col(c) if isinstance(c, str) else c)


def report_id_of(line: Column | str) -> Column:
    """A log line's report id: its text before the first ``##``, or the whole line."""
    return F.substring_index(F.col(line) if isinstance(line, str) else line, FIELD_SEP, 1)


def has_separator(line: Column | str) -> Column:
    return (F.col(line) if isinstance(line, str) else line).contains(FIELD_SEP)


def usage_line(report_id: Column, title: Column, visits: Column) -> Column:
    """``report_id##title##visits`` with a NULL title written as the empty string."""
    return F.concat(report_id, F.lit(FIELD_SEP), F.coalesce(title, F.lit("")),
                    F.lit(FIELD_SEP), visits.cast("string"))


def report_link(report_id: Column, template: str) -> Column:
    """Viewer link of a report from a template holding ``{report_id}``."""
    head, _, tail = template.partition("{report_id}")
    return F.concat(F.lit(head), report_id, F.lit(tail))
