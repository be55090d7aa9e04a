"""Operators over the stored KPI table: slice replacement, purges and consistency checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiloom.config import (CHINESE_EXPORT, COMBINED_CHANNEL, ENGLISH_LABELS, SALES_CHANNELS, TOTAL_LABEL,
                            ExportLabels)
from kpiloom.functions.periods import is_day_key
from kpiloom.operators.rollup import fill_leaderless, not_total
from kpiloom.sources.schemas import NAME_COLUMNS, SLICE_COLUMNS, STORE_COLUMNS

_SLICE_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("kpi", T.StringType()),
    T.StructField("period_key", T.IntegerType()),
])


def slice_keys(spark: SparkSession, channels, kpis, periods, level: str = "team") -> DataFrame:
    """The requested slices as a small frame; its size is fixed by the run parameters."""
    rows = [(c, level, k, int(p)) for c in channels for k in kpis for p in periods]
    return spark.createDataFrame(rows, _SLICE_SCHEMA)


def replace_slices(store: DataFrame, slices: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Remove every row of the requested slices, then add the new rows.

    Slices come from the request, not from the new rows, so a slice whose new content
    is empty ends empty. Rows outside the slices pass through unchanged, repeats kept.
    """
    kept = store.join(slices, list(SLICE_COLUMNS), "left_anti")
    return kept.select(*STORE_COLUMNS).unionByName(new_rows.select(*STORE_COLUMNS))


def purge_daily_rows(store: DataFrame) -> DataFrame:
    """Drop every day-grain row (eight-digit period key) of any date, channel or level."""
    return store.where(~is_day_key(F.col("period_key")))


def mart_duplicate_rows(store: DataFrame) -> DataFrame:
    """Rows occurring more than once (all columns equal, NULL equal to NULL)."""
    return (store.groupBy(*STORE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def slice_inventory(store: DataFrame) -> DataFrame:
    """Per slice: grain, row count, total rows and the processing-time span."""
    return (store.groupBy(*SLICE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("branch_name") == TOTAL_LABEL).alias("total_rows"),
                 F.min("processed_at").alias("first_processed"),
                 F.max("processed_at").alias("last_processed"))
            .select(*SLICE_COLUMNS,
                    F.when(is_day_key(F.col("period_key")), F.lit("day")).otherwise(F.lit("month")).alias("grain"),
                    "rows", "total_rows", "first_processed", "last_processed"))


def kpi_yoy_change(store: DataFrame) -> DataFrame:
    """Difference and growth rate of every stored row against the prior year."""
    cur, pri = F.col("current_value"), F.col("prior_value")
    change = (cur - pri).cast(T.DecimalType(29, 4))
    growth = F.when(pri != 0, change.cast("double") / pri.cast("double"))
    return store.select("channel", "level", *NAME_COLUMNS, "kpi", "period_key",
                        change.alias("change"), growth.alias("growth"))


# KPIs shown side by side in the wide view.
WIDE_KPIS = ("gross_premium", "standard_premium", "active_agents", "agents_10k",
             "opening_headcount", "supervisors")


def kpi_wide_view(store: DataFrame, kpis=WIDE_KPIS) -> DataFrame:
    """One row per unit and period with current and prior columns per KPI."""
    aggs = []
    wide = T.DecimalType(38, 4)
    for k in kpis:
        hit = F.col("kpi") == k
        aggs.append(F.sum(F.when(hit, F.col("current_value"))).cast(wide).alias(f"{k}_cur"))
        aggs.append(F.sum(F.when(hit, F.col("prior_value"))).cast(wide).alias(f"{k}_prior"))
    return store.groupBy("channel", "level", *NAME_COLUMNS, "period_key").agg(*aggs)


def mart_invariants(store: DataFrame) -> DataFrame:
    """Totals that differ from their detail rows and combined rows that differ from the channels."""
    wide = T.DecimalType(38, 4)
    zero = F.lit(0).cast(wide)

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(wide)

    detail = not_total(F.col("branch_name"))
    total_checks = (store.groupBy("channel", "level", "kpi", "period_key")
                    .agg(F.coalesce(F.sum(F.when(detail, z("current_value"))), zero).alias("exp_cur"),
                         F.sum(F.when(~detail, z("current_value"))).alias("act_cur"),
                         F.coalesce(F.sum(F.when(detail, z("prior_value"))), zero).alias("exp_pri"),
                         F.sum(F.when(~detail, z("prior_value"))).alias("act_pri"))
                    .select(F.lit("total").alias("check"), "channel", "level",
                            *[F.lit(None).cast("string").alias(c) for c in NAME_COLUMNS],
                            "kpi", "period_key", "exp_cur", "act_cur", "exp_pri", "act_pri"))
    single = F.col("channel").isin(*SALES_CHANNELS)
    combined = F.col("channel") == COMBINED_CHANNEL
    channel_checks = (store.where(single | combined)
                      .groupBy("level", *NAME_COLUMNS, "kpi", "period_key")
                      .agg(F.coalesce(F.sum(F.when(single, z("current_value"))), zero).alias("exp_cur"),
                           F.sum(F.when(combined, z("current_value"))).alias("act_cur"),
                           F.coalesce(F.sum(F.when(single, z("prior_value"))), zero).alias("exp_pri"),
                           F.sum(F.when(combined, z("prior_value"))).alias("act_pri"))
                      .select(F.lit("channel").alias("check"), F.lit(None).cast("string").alias("channel"),
                              "level", *NAME_COLUMNS, "kpi", "period_key",
                              "exp_cur", "act_cur", "exp_pri", "act_pri"))
    both = total_checks.unionByName(channel_checks)
    measures = F.explode(F.array(
        F.struct(F.lit("current").alias("measure"), F.col("exp_cur").alias("expected"), F.col("act_cur").alias("actual")),
        F.struct(F.lit("prior").alias("measure"), F.col("exp_pri").alias("expected"), F.col("act_pri").alias("actual")),
    ))
    return (both.withColumn("m", measures)
            .select("check", "m.measure", "channel", "level", *NAME_COLUMNS, "kpi", "period_key",
                    F.col("m.expected").cast(wide).alias("expected"), F.col("m.actual").cast(wide).alias("actual"))
            .where(F.col("actual").isNull() | (F.col("actual") != F.col("expected"))))


def mart_period_history(store: DataFrame, unit: dict[str, str | None] | None = None, kpi: str | None = None) -> DataFrame:
    """Every stored period of each unit and KPI, with the change against the calendar month before.

    ``unit`` (a value for each name column given) and ``kpi`` choose series. Days have no change, nor has a month whose
    predecessor isn't stored.
    """
    series = ["channel", "level", *NAME_COLUMNS, "kpi"]
    rows = fill_leaderless(store)
    for column, value in (unit or {}).items():
        rows = rows.where(F.col(column).eqNullSafe(F.lit(value)))
    if kpi:
        rows = rows.where(F.col("kpi") == kpi)
    values = rows.groupBy(*series, "period_key").agg(F.sum("current_value").alias("value"))
    month = F.when(~is_day_key(F.col("period_key")), F.floor(F.col("period_key") / 100) * 12 + F.col("period_key") % 100)
    ordered = Window.partitionBy(*series, F.col("month").isNull()).orderBy("month")
    follows = F.col("month") - F.lag("month").over(ordered) == 1
    return (values.withColumn("month", month)
            .withColumn("change", F.when(follows, F.col("value") - F.lag("value").over(ordered)).cast("decimal(38,4)"))
            .select(*series, "period_key", F.col("value").cast("decimal(38,4)").alias("value"), "change"))


def _relabelled(column: str, labels: dict[str, str]) -> Column:
    """The column's values with those in ``labels`` replaced."""
    out = F.col(column)
    for value, label in labels.items():
        out = F.when(F.col(column) == value, F.lit(label)).otherwise(out)
    return out


def mart_label_export(store: DataFrame, labels: ExportLabels = CHINESE_EXPORT) -> DataFrame:
    """The stored table under other column names, with its codes, totals and unit names relabelled."""
    team, english = F.col("level") == "team", ENGLISH_LABELS

    def unit(column: str, leaderless: str, suffix: str, new_leaderless: str, new_suffix: str) -> Column:
        name = F.col(column)
        return (F.when((name == leaderless) | (team & name.isNull()), F.lit(new_leaderless))
                .when(name.endswith(suffix), F.concat(F.substring(name, F.lit(1), F.length(name) - len(suffix)), F.lit(new_suffix)))
                .otherwise(name))

    own = labels.units
    columns = {
        "channel": _relabelled("channel", labels.channels), "level": _relabelled("level", labels.levels),
        "branch_name": _relabelled("branch_name", {TOTAL_LABEL: labels.total}), "kpi": _relabelled("kpi", labels.kpis),
        "dept_name": unit("dept_name", english.leaderless_dept, english.dept_suffix, own.leaderless_dept, own.dept_suffix),
        "team_name": unit("team_name", english.leaderless_team, english.team_suffix, own.leaderless_team, own.team_suffix)}
    return store.select(*[columns.get(c, F.col(c)).alias(labels.columns.get(c, c)) for c in STORE_COLUMNS])
