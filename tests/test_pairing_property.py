"""Year-over-year pairing by group key equals a brute-force full outer join, on random input."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kpiloom.functions.periods import month_period
from kpiloom.operators.measures import booking_team_measures, tagged_sales
from kpiloom.sources.schemas import PREMIUM_BOOKINGS

KEYS = st.tuples(st.sampled_from([1, 2]), st.sampled_from([10, 11]),
                 st.sampled_from([100, None]), st.sampled_from([200, 201, None]))
BOOKING = st.tuples(st.integers(1, 4), KEYS, st.sampled_from([date(2015, 6, 3), date(2014, 6, 9), date(2015, 7, 1)]),
                    st.integers(-50, 3000))


def brute_force(rows, null_safe):
    """Banded gross per team and side, then a full outer join on the team key."""
    per_agent = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for agent, key, day, amount in rows:
        side = "c" if day.year == 2015 and day.month == 6 else ("p" if day.year == 2014 and day.month == 6 else None)
        if side:
            per_agent[(side, key, agent)][0] += Decimal(amount)
            per_agent[(side, key, agent)][1] += Decimal(amount) / 2
    teams = defaultdict(Decimal)
    for (side, key, _), (gross, standard) in per_agent.items():
        teams[(side, key)] += gross if -10_000_000 <= standard <= 10_000_000 else 0
    cur = {k: v for (s, k), v in teams.items() if s == "c"}
    pri = {k: v for (s, k), v in teams.items() if s == "p"}
    out = []
    for k, v in cur.items():
        paired = k in pri and (null_safe or None not in k)
        out.append((k, v, pri[k] if paired else Decimal(0)))
    for k, v in pri.items():
        if not (k in cur and (null_safe or None not in k)):
            out.append((k, Decimal(0), v))
    return sorted(((k, q(c), q(p)) for k, c, p in out), key=str)


def q(v) -> Decimal:
    return Decimal(v).quantize(Decimal("0.0001"))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(BOOKING, min_size=1, max_size=25), null_safe=st.booleans())
def test_pairing_matches_full_outer_join(spark, rows, null_safe):
    records = [(i, f"P{i:012d}", agent, "YX", *key, day, Decimal(amount), Decimal(amount) / 2, None)
               for i, (agent, key, day, amount) in enumerate(rows)]
    bookings = spark.createDataFrame(records, PREMIUM_BOOKINGS)
    team = booking_team_measures(tagged_sales(bookings, [month_period(201506)], ["YX"]),
                                 null_safe=null_safe, kpis=("gross_premium",))
    got = sorted(((tuple(r[k] for k in ("branch_id", "area_id", "dept_leader_id", "team_leader_id")),
                   q(r.measures[0].current_value), q(r.measures[0].prior_value)) for r in team.collect()), key=str)
    assert got == brute_force(rows, null_safe)
