"""Data-quality jobs over bookings, directory, roster and snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kpiloom.operators import bookings as bk
from kpiloom.operators import naming, quality
from kpiloom.sources.tables import Inputs


def booking_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking ids delivered more than once."""
    return bk.booking_duplicates(Inputs(spark, base_dir).premium_bookings)


def orphan_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings whose agent, branch or area code is unknown."""
    t = Inputs(spark, base_dir)
    return bk.orphan_bookings(t.premium_bookings, t.agent_roster, t.branch_names, t.area_names)


def late_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings recorded after the evening refresh stopped recomputing their month."""
    return bk.late_bookings(Inputs(spark, base_dir).premium_bookings)


def directory_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agent ids with several directory entries, flagging leaders."""
    t = Inputs(spark, base_dir)
    return quality.directory_conflicts(t.agent_directory, t.premium_bookings, t.agent_roster)


def leaderless_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team keys shown without a leader name, with the reason and bookings affected."""
    t = Inputs(spark, base_dir)
    return quality.leaderless_units(t.premium_bookings, t.agent_directory)


def roster_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster rows breaking tenure or reference rules."""
    t = Inputs(spark, base_dir)
    return quality.roster_anomalies(t.agent_roster, t.agent_directory)


def history_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot rows stored more than once."""
    return quality.history_duplicates(Inputs(spark, base_dir).agent_history)


def shared_unit_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct leaders whose units share a display label under one parent."""
    t = Inputs(spark, base_dir)
    return naming.shared_unit_names(t.premium_bookings, t.agent_directory, t.branch_names, t.area_names)


def org_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agents whose bookings carry another organisation than their roster row."""
    t = Inputs(spark, base_dir)
    return quality.org_drift(t.premium_bookings, t.agent_roster)


def agent_assignment_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intervals of unchanged grade and unit per agent from the monthly snapshots."""
    return quality.agent_assignment_intervals(Inputs(spark, base_dir).agent_history)


def grade_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade changes between consecutive monthly snapshots."""
    return quality.grade_changes(Inputs(spark, base_dir).agent_history)


def supervisor_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supervisors against all agents per branch and month."""
    return quality.supervisor_ratio(Inputs(spark, base_dir).agent_history)


def new_agent_activation(spark: SparkSession, base_dir: str, first_hire: date = date(2023, 1, 1),
                         last_hire: date = date(2025, 6, 30)) -> DataFrame:
    """Days from hire to first positive sale for agents hired in the sales span."""
    t = Inputs(spark, base_dir)
    return quality.new_agent_activation(t.agent_roster, t.premium_bookings, first_hire, last_hire)
