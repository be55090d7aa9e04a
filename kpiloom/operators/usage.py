"""Report usage: access-log parsing, visit counts, the usage file and the report directory.

Log lines look like ``report_id##yyyy-MM-dd HH:mm:ss##user##extra``. Counting is a
hash aggregate with a map-side partial step, so a report taking a large share of all
visits costs one partial row per input split rather than a hot reducer. Keyword
matching joins against the category rules, a fixed reference table whose size is
checked before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.config import REPORT_LINK_TEMPLATE
from kpiloom.functions.text import FIELD_SEP, has_separator, report_id_of, report_link, strip_spaces, usage_line

# Timestamp layout of the second log field.
VISIT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _fields(line: Column) -> Column:
    return F.split(line, FIELD_SEP, 4)


def well_formed(line: Column) -> Column:
    """At least four fields, a valid timestamp second and a non-empty user third."""
    f = _fields(line)
    ts = F.get(f, 1)
    return (F.coalesce(F.size(f) == 4, F.lit(False))
            & F.coalesce(ts.rlike(VISIT_TIME_PATTERN), F.lit(False))
            & ts.try_cast("timestamp_ntz").isNotNull()
            & (F.length(F.get(f, 2)) > 0))


def parse_visits(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(visit records, quarantined raw lines) from raw log lines; repeats kept."""
    ok = well_formed(F.col("line"))
    tagged = log.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    f = _fields(F.col("line"))
    visits = (tagged.where("_ok")
              .select(F.get(f, 0).alias("report_id"),
                      F.get(f, 1).try_cast("timestamp_ntz").alias("visited_at"),
                      F.get(f, 2).alias("user_id"),
                      F.get(f, 3).alias("extra")))
    quarantine = tagged.where(~F.col("_ok")).select("line")
    return visits, quarantine


def visit_records(log: DataFrame) -> DataFrame:
    return parse_visits(log)[0]


def visit_counts(log: DataFrame, pattern: str) -> DataFrame:
    """Lines per report id among lines holding ``pattern`` as a literal substring."""
    return (log.where(F.col("line").contains(pattern))
            .select(report_id_of("line").alias("report_id"))
            .groupBy("report_id").agg(F.count(F.lit(1)).alias("visits")))


def report_usage(log: DataFrame, catalog: DataFrame, pattern: str) -> DataFrame:
    """Visits per catalogued report for matching lines; titles kept as stored."""
    return (catalog.join(visit_counts(log, pattern), "report_id", "inner")
            .select("catalog_pos", "report_id", "title", "visits"))


def usage_lines(usage: DataFrame) -> DataFrame:
    """The usage file content: ``report_id##title##visits`` per row, in catalog order."""
    return (usage.orderBy("catalog_pos")
            .select(usage_line(F.col("report_id"), F.col("title"), F.col("visits")).alias("value")))


def _keyword_matches(rows: DataFrame, text: Column, rules: DataFrame, how: str = "inner") -> DataFrame:
    return rows.join(rules, text.contains(F.col("keyword")), how)


def directory_entries(usage: DataFrame, rules: DataFrame) -> DataFrame:
    """One entry per usage row and rule whose keyword occurs in the row's usage line."""
    line = usage_line(F.col("report_id"), F.col("title"), F.col("visits"))
    return _keyword_matches(usage, line, rules)


def report_directory(usage: DataFrame, rules: DataFrame,
                     link_template: str = REPORT_LINK_TEMPLATE) -> DataFrame:
    """The categorised directory, numbered by category, keyword and catalog order.

    Categories with no entry keep one row with NULL keyword, report and link columns.
    """
    entries = directory_entries(usage, rules)
    categories = rules.select("category_pos", "category").dropDuplicates(["category_pos"])
    empty = (categories.join(entries.select("category_pos").distinct(), "category_pos", "left_anti")
             .select("category_pos", "category",
                     F.lit(None).cast("int").alias("keyword_pos"), F.lit(None).cast("string").alias("keyword"),
                     F.lit(None).cast("int").alias("catalog_pos"), F.lit(None).cast("string").alias("report_id"),
                     F.lit(None).cast("string").alias("title"), F.lit(None).cast("bigint").alias("visits")))
    rows = (entries.select("category_pos", "category", "keyword_pos", "keyword", "catalog_pos",
                           "report_id", "title", "visits")
            .unionByName(empty))
    rows = with_entry_positions(rows)
    label = F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" (visits: "),
                     F.col("visits").cast("string"), F.lit(")"))
    return rows.select("entry_pos", "category_pos", "category", "keyword_pos", "keyword", "catalog_pos",
                       "report_id", "title", "visits",
                       F.when(F.col("report_id").isNotNull(), report_link(F.col("report_id"), link_template)).alias("href"),
                       F.when(F.col("report_id").isNotNull(), label).alias("label"))


def with_entry_positions(rows: DataFrame) -> DataFrame:
    """1-based ``entry_pos`` in (category_pos, keyword_pos, catalog_pos) order.

    Positions are a per-rule offset (from the small table of per-rule entry counts)
    plus the rank within the rule, so no step gathers the whole directory in one task.
    """
    rule = ["category_pos", "keyword_pos"]
    counts = rows.groupBy(*rule).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.orderBy(F.col("category_pos").asc_nulls_first(), F.col("keyword_pos").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("category_pos").alias("_cp"), F.col("keyword_pos").alias("_kp"),
                            F.coalesce(F.sum("_n").over(ordered), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*rule).orderBy(F.col("catalog_pos").asc_nulls_first())
    ranked = rows.withColumn("_rank", F.row_number().over(within))
    cond = [F.col("category_pos").eqNullSafe(F.col("_cp")), F.col("keyword_pos").eqNullSafe(F.col("_kp"))]
    return (ranked.join(offsets, cond, "inner")
            .withColumn("entry_pos", (F.col("_offset") + F.col("_rank")).cast("int"))
            .drop("_cp", "_kp", "_offset", "_rank"))


def uncategorised_reports(usage: DataFrame, rules: DataFrame) -> DataFrame:
    """Usage rows whose usage line holds no category keyword."""
    line = usage_line(F.col("report_id"), F.col("title"), F.col("visits"))
    return _keyword_matches(usage, line, rules, "left_anti").select("catalog_pos", "report_id", "title", "visits")


def category_keyword_candidates(usage: DataFrame, rules: DataFrame) -> DataFrame:
    """Words of the ids of unlisted reports, with the usage rows each would list if it were a keyword.

    Usage has one row per listed report, so words and reports are as few as the catalog's.
    """
    line = usage_line(F.col("report_id"), F.col("title"), F.col("visits"))
    lines = usage.select("report_id", "visits", line.alias("line"))
    unlisted = _keyword_matches(lines, F.col("line"), rules, "left_anti")
    listed = _keyword_matches(lines, F.col("line"), rules, "left_semi")
    words = (unlisted.select(F.explode(F.split("report_id", "_")).alias("keyword")).where("keyword != ''").distinct())
    both = unlisted.withColumn("new", F.lit(True)).unionByName(listed.withColumn("new", F.lit(False)))
    return (_keyword_matches(both, F.col("line"), words).groupBy(F.col("keyword").alias("word"))
            .agg(F.count_if("new").alias("gained"), F.sum(F.when(F.col("new"), F.col("visits"))).alias("gained_visits"),
                 F.count_if(~F.col("new")).alias("also_listed")))


def multi_category_reports(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Catalogued reports whose id or title holds keywords of two or more categories."""
    text = F.concat(F.col("report_id"), F.lit(FIELD_SEP), F.coalesce(F.col("title"), F.lit("")))
    hits = _keyword_matches(catalog, text, rules)
    cats = F.array_sort(F.collect_set(F.struct("category_pos", "category")))
    return (hits.groupBy("catalog_pos", "report_id").agg(cats.alias("_cats"))
            .where(F.size("_cats") >= 2)
            .select("catalog_pos", "report_id", F.transform("_cats", lambda c: c["category"]).alias("categories")))


def logged_report_ids(log: DataFrame) -> DataFrame:
    """Report id of every line holding the field separator."""
    return log.where(has_separator("line")).select(report_id_of("line").alias("report_id"))


def uncatalogued_reports(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Visited report ids missing from the catalog, with their line counts."""
    counts = logged_report_ids(log).groupBy("report_id").agg(F.count(F.lit(1)).alias("visits"))
    return counts.join(catalog.select("report_id"), "report_id", "left_anti")


def unvisited_reports(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogued reports that no log line visits."""
    seen = logged_report_ids(log).distinct()
    return catalog.join(seen, "report_id", "left_anti").select("catalog_pos", "report_id", "title")


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Report ids listed more than once, with their titles in catalog order (NULL kept)."""
    listed = F.array_sort(F.collect_list(F.struct("catalog_pos", "title")))
    return (catalog.groupBy("report_id").agg(F.count(F.lit(1)).alias("listings"), listed.alias("_t"))
            .where(F.col("listings") >= 2)
            .select("report_id", "listings", F.transform("_t", lambda t: t["title"]).alias("titles")))


def daily_report_visits(visits: DataFrame) -> DataFrame:
    """Visits and distinct users per report and visit date."""
    return (visits.groupBy("report_id", F.to_date("visited_at").alias("visit_date"))
            .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("user_id").alias("users")))


def report_distinct_users(visits: DataFrame, start, end) -> DataFrame:
    """Visits and distinct users per report with a visit date in [start, end]."""
    return (visits.where(F.to_date("visited_at").between(F.lit(start), F.lit(end)))
            .groupBy("report_id")
            .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("user_id").alias("users")))


def user_report_activity(visits: DataFrame) -> DataFrame:
    """Per user: visits, distinct reports, first and last visit and active days."""
    days = (visits.groupBy("user_id", "report_id", F.to_date("visited_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("visits"), F.min("visited_at").alias("first_visit"),
                 F.max("visited_at").alias("last_visit")))
    return (days.groupBy("user_id")
            .agg(F.sum("visits").alias("visits"),
                 F.count_distinct("report_id").alias("reports"),
                 F.min("first_visit").alias("first_visit"),
                 F.max("last_visit").alias("last_visit"),
                 F.count_distinct("day").alias("active_days")))


def report_usage_trend(visits: DataFrame, year: int) -> DataFrame:
    """Monthly visits per report in ``year`` beside the same month a year earlier."""
    y = F.year("visited_at")
    mk = (y * 100 + F.month("visited_at")).cast("int")
    return (visits.where(y.isin(year, year - 1))
            .select("report_id", F.when(y == year, mk).otherwise(mk + 100).alias("month_key"),
                    (y == year).alias("is_current"))
            .groupBy("report_id", "month_key")
            .agg(F.count_if("is_current").alias("visits"), F.count_if(~F.col("is_current")).alias("prior_visits")))


def top_reports_per_category(entries: DataFrame, top: int = 5) -> DataFrame:
    """The most visited reports per directory category (a report counted once per category)."""
    per_cat = (entries.where(F.col("report_id").isNotNull())
               .select("category_pos", "category", "catalog_pos", "report_id", "title", "visits")
               .dropDuplicates(["category_pos", "catalog_pos"]))
    w = Window.partitionBy("category_pos").orderBy(F.col("visits").desc(), F.col("catalog_pos").asc())
    return (per_cat.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("category_pos", "category", F.col("rank").cast("int").alias("rank"), "catalog_pos",
                    "report_id", "title", "visits"))


def category_monthly_visits(visits: DataFrame, catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Visits per directory category and visit month.

    A catalogued report belongs to every category one of whose keywords occurs in its
    ``report_id##title`` text; its visits count once per category. Visits are counted
    per report and month first, so the keyword join only sees that small frame.
    """
    per_report = (visits.groupBy("report_id", (F.year("visited_at") * 100 + F.month("visited_at"))
                                 .cast("int").alias("month_key"))
                  .agg(F.count(F.lit(1)).alias("visits")))
    text = F.concat(F.col("report_id"), F.lit(FIELD_SEP), F.coalesce(F.col("title"), F.lit("")))
    member = (_keyword_matches(catalog, text, rules)
              .select("category_pos", "category", "report_id").distinct())
    return (per_report.join(member, "report_id", "inner")
            .groupBy("category_pos", "category", "month_key")
            .agg(F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("reports")))


# Reports of one user that a task pairs up at a time.
USER_PORTION = 100


def related_reports(visits: DataFrame, catalog: DataFrame, top: int = 5) -> DataFrame:
    """For each catalogued report, the ``top`` others that share most of their users with it.

    Reports meet through the users they share. A user of many reports is dealt into portions, each paired with all of
    the user's reports in a task of its own, and pairs are counted within each task before the shuffle. So what is
    shuffled is bounded by pairs of reports that share users, whatever the length of the log.
    """
    known = catalog.select("report_id").distinct()
    used = visits.join(known, "report_id", "left_semi").select("report_id", "user_id").distinct()
    users = used.groupBy("report_id").agg(F.count("*").alias("users"))
    portions = used.withColumn("portions", F.ceil(F.count("*").over(Window.partitionBy("user_id")) / USER_PORTION))
    each = portions.select("user_id", "report_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("portions") - 1)).alias("portion"))
    others = portions.select("user_id", F.col("report_id").alias("related_id"),
                             F.pmod(F.xxhash64("report_id"), "portions").alias("portion"))
    shared = (each.join(others, ["user_id", "portion"]).where("report_id < related_id")
              .groupBy("report_id", "related_id").agg(F.count("*").alias("shared_users")))
    both = shared.unionByName(shared.select(F.col("related_id").alias("report_id"), F.col("report_id").alias("related_id"), "shared_users"))
    either = F.col("users") + F.col("related_users") - F.col("shared_users")
    ranked = Window.partitionBy("report_id").orderBy(F.desc("overlap"), F.desc("shared_users"), "related_id")
    return (both.join(users, "report_id")
            .join(users.select(F.col("report_id").alias("related_id"), F.col("users").alias("related_users")), "related_id")
            .withColumn("overlap", F.col("shared_users") / either).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= top).select("report_id", "rank", "related_id", "shared_users", "overlap"))


def clean_catalog(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one listing per report id, all other listings unchanged).

    The first listing with a title is kept, or the first of all if none has one; its title loses outer spaces.
    """
    title = F.nullif(strip_spaces("title"), F.lit(""))
    order = F.struct(title.isNull().alias("untitled"), "catalog_pos")
    chosen = catalog.groupBy("report_id").agg(F.min(order)["catalog_pos"].alias("catalog_pos"))
    clean = catalog.join(chosen, ["report_id", "catalog_pos"], "left_semi")
    return (clean.select("catalog_pos", "report_id", title.alias("title")),
            catalog.join(chosen, ["report_id", "catalog_pos"], "left_anti").select("catalog_pos", "report_id", "title"))
