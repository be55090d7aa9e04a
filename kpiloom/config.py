"""Domain constants: channels, grades, the KPI catalogue and display labels."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Sales channels that carry KPIs: agency and collection-and-service.
SALES_CHANNELS = ("YX", "SZ")

# Channel label of the combined rows that sum both sales channels.
COMBINED_CHANNEL = "ALL"

# Channel label given to supervisor headcounts, which are not split by channel.
SUPERVISOR_CHANNEL = "YX"

# Agent grades that count as supervisors.
SUPERVISOR_GRADES = ("AS", "SS", "UM", "AD")

# Organisation levels of the stored KPI table, from the base level upwards.
LEVELS = ("team", "dept", "area", "branch")

# Branch label of the grand-total rows.
TOTAL_LABEL = "TOTAL"


@dataclass(frozen=True)
class UnitLabels:
    """How departments and teams are shown: suffixes of a leader's name, and names without a leader."""

    dept_suffix: str = " Dept"
    team_suffix: str = " Team"
    leaderless_dept: str = "Leaderless Dept"
    leaderless_team: str = "Leaderless Team"


ENGLISH_LABELS = UnitLabels()
CHINESE_LABELS = UnitLabels("部", "组", "无头部", "无头组")

# Production band limits; the premium KPIs use the wide band so refunds net in.
BAND_UPPER = Decimal("10000000")
PREMIUM_BAND_LOWER = Decimal("-10000000")


@dataclass(frozen=True)
class ProducerBand:
    """A producer-band KPI: agents whose period standard premium is >= lower."""

    kpi: str
    lower: Decimal


# Producer bands: KPI name and inclusive lower bound on an agent's standard premium.
PRODUCER_BANDS = (
    ProducerBand("active_agents", Decimal("0")),
    ProducerBand("agents_1k", Decimal("1000")),
    ProducerBand("agents_3k", Decimal("3000")),
    ProducerBand("agents_10k", Decimal("10000")),
    ProducerBand("agents_20k", Decimal("20000")),
    ProducerBand("agents_30k", Decimal("30000")),
    ProducerBand("agents_50k", Decimal("50000")),
    ProducerBand("agents_100k", Decimal("100000")),
)

PREMIUM_KPIS = ("gross_premium", "standard_premium")
BAND_KPIS = tuple(b.kpi for b in PRODUCER_BANDS)
# KPIs computed from bookings (monthly and daily runs).
BOOKING_KPIS = PREMIUM_KPIS + BAND_KPIS
HEADCOUNT_KPI = "opening_headcount"
SUPERVISOR_KPI = "supervisors"
# The twelve KPIs of a monthly run, in catalogue order.
MONTHLY_KPIS = BOOKING_KPIS + (HEADCOUNT_KPI, SUPERVISOR_KPI)
# Ten KPIs of a daily run.
DAILY_KPIS = BOOKING_KPIS

# Default link template of the report directory.
REPORT_LINK_TEMPLATE = "frameset?__report=report/{report_id}.rptdesign"


@dataclass(frozen=True)
class ExportLabels:
    """Names under which the stored KPI table is exported; what isn't listed keeps its own."""
    columns: dict[str, str]
    channels: dict[str, str]
    levels: dict[str, str]
    total: str
    kpis: dict[str, str]
    units: UnitLabels


# The labels and column names that existing reports read.
CHINESE_EXPORT = ExportLabels(
    columns={"channel": "category", "level": "series", "branch_name": "branch", "area_name": "aracde",
             "dept_name": "partname", "team_name": "teamname", "kpi": "kpi_name", "period_key": "kpi_mon",
             "current_value": "this_mon", "prior_value": "last_mon", "processed_at": "processing_time"},
    channels={"YX": "营销", "SZ": "收展", "ALL": "个险"},
    levels={"team": "营业组", "dept": "营业部", "area": "支公司", "branch": "中支"},
    total="合计",
    kpis={"gross_premium": "规模保费", "standard_premium": "标准保费", "active_agents": "活动人力", "agents_1k": "千P人力",
          "agents_3k": "3千P人力", "agents_10k": "1万P人力", "agents_20k": "2万P人力", "agents_30k": "3万P人力",
          "agents_50k": "5万P人力", "agents_100k": "10万P人力", "opening_headcount": "月初人力", "supervisors": "主管人力"},
    units=CHINESE_LABELS)
