"""Reference SQL, one file per query, stating its result over the input tables.

Each ``<query>.sql`` is DuckDB SQL over the input tables registered as views under
their own names. The test suite runs it next to the Spark job and compares results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


# Queries whose rows carry the run's processing timestamp, which SQL cannot state;
# their SQL states every other column.
RUN_STAMPED = frozenset({"monthly_kpis", "daily_kpis", "streaming_daily_kpis", "combine_channels",
                         "kpi_mart_derive"})


def reference_sql(complete_only: bool = False) -> dict[str, str]:
    """Query name to its reference SQL text (only fully stated results if ``complete_only``)."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))
            if not (complete_only and p.stem in RUN_STAMPED)}
