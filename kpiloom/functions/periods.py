"""Period keys and period arithmetic.

Periods are identified by integer keys: ``yyyyMM`` for months and ``yyyyMMdd`` for
days. The comparison period of a key is the same calendar period a year earlier.
Period bounds are computed on the driver from run parameters (never from data), so
they reach the Parquet scan as literal filters.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENT = "current"
PRIOR = "prior"


def month_key(d: Column) -> Column:
    """``yyyyMM`` of a date column as an int."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def day_key(d: Column) -> Column:
    """``yyyyMMdd`` of a date column as an int."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def is_day_key(key: Column) -> Column:
    """True for day-grain keys: exactly eight decimal digits, sign excluded."""
    return F.length(F.abs(key.cast("bigint")).cast("string")) == 8


def key_of_month(d: date) -> int:
    return d.year * 100 + d.month


def key_of_day(d: date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def month_start(key: int) -> date:
    return date(key // 100, key % 100, 1)


def month_end(key: int) -> date:
    y, m = key // 100, key % 100
    return date(y, m, calendar.monthrange(y, m)[1])


def prior_month(key: int) -> int:
    """Same month a year earlier."""
    return key - 100


def next_month(key: int) -> int:
    y, m = key // 100, key % 100
    return (y + 1) * 100 + 1 if m == 12 else key + 1


def month_spine(first: int, last: int) -> list[int]:
    """Every month key from ``first`` through ``last``, inclusive."""
    out, k = [], first
    while k <= last:
        out.append(k)
        k = next_month(k)
    return out


def year_to_date_months(as_of: date) -> list[int]:
    """January of ``as_of``'s year through ``as_of``'s month."""
    return month_spine(as_of.year * 100 + 1, key_of_month(as_of))


def lookback_month(as_of: date, days: int = 2) -> int:
    """The month holding ``as_of - days``: the month an evening refresh recomputes."""
    return key_of_month(as_of - timedelta(days=days))


def same_day_prior_year(d: date) -> date | None:
    """The same month and day a year earlier; None on 29 February (no such day)."""
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return None


def prior_year_clamped(d: date) -> date:
    """Same month and day a year earlier, 28 February standing in for 29 February."""
    return same_day_prior_year(d) or date(d.year - 1, 2, 28)


@dataclass(frozen=True)
class Span:
    start: date
    end: date


@dataclass(frozen=True)
class Period:
    """A reporting period: its key, its own span and the comparison span (or None)."""

    key: int
    current: Span
    prior: Span | None

    def spans(self):
        yield CURRENT, self.current
        if self.prior is not None:
            yield PRIOR, self.prior


def month_period(key: int) -> Period:
    """Whole calendar month beside the whole same month a year earlier."""
    p = prior_month(key)
    return Period(key, Span(month_start(key), month_end(key)), Span(month_start(p), month_end(p)))


def day_period(d: date) -> Period:
    """One day beside the same calendar day a year earlier (empty on 29 February)."""
    prior = same_day_prior_year(d)
    return Period(key_of_day(d), Span(d, d), Span(prior, prior) if prior else None)


def opening_period(key: int) -> Period:
    """First day of a month beside the first day of the same month a year earlier."""
    s, p = month_start(key), month_start(prior_month(key))
    return Period(key, Span(s, s), Span(p, p))


def span_months(periods: list[Period]) -> list[int]:
    """Every month key touched by any span of the periods."""
    months = set()
    for p in periods:
        for _, s in p.spans():
            months.update(month_spine(key_of_month(s.start), key_of_month(s.end)))
    return sorted(months)


def spans_filter(d: Column, periods: list[Period]) -> Column:
    """Disjunction of every span as literal range predicates, for scan pushdown."""
    spans = sorted({(s.start, s.end) for p in periods for _, s in p.spans()})
    merged: list[list[date]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1] + timedelta(days=1):
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    cond = None
    for start, end in merged:
        c = d.between(F.lit(start), F.lit(end))
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def period_tags(d: Column, periods: list[Period]) -> Column:
    """Array of ``struct(period_key, side)`` for every month or day period holding date ``d``.

    A date belongs to its own month and day and, as the prior side, to those a year later, so
    four computed keys are looked up, however many periods there are.
    """
    month, day = month_key(d), day_key(d)
    keys = [p.key for p in periods]
    compared = [p.key for p in periods if p.prior is not None]
    tags = [F.when(key.isin(wanted), F.struct(key.alias("period_key"), F.lit(side).alias("side")))
            for key, side, wanted in ((month, CURRENT, keys), (month + 100, PRIOR, compared),
                                      (day, CURRENT, keys), (day + 10000, PRIOR, compared))]
    return F.filter(F.array(*tags), lambda t: t.isNotNull())
