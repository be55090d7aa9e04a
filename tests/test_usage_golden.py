"""Hand-worked report-usage cases: pattern matching, titles, keyword fan-out, empty categories."""

from __future__ import annotations

import pytest

from kpiloom.plans import usage
from kpiloom.sources.text import read_usage_file

from .tables import write_inputs

# Made-up access-log lines and catalog for the test.
LOG = [("prem_daily##2015-03-01 10:00:00##u1##s=1",), ("prem_daily##2015-03-02 10:00:00##u2##s=2",),
       ("prem_daily##2014-12-31 10:00:00##u2015##s=3",), ("stf_roll##2015-01-05 10:00:00##u1##s=4",),
       ("misc##2015-02-01 10:00:00##u3##s=5",), ("ghost##2015-02-01 10:00:00##u3##s=6&f=a##b",),
       ("quote_sum##2014-05-01 10:00:00##u1##s=7",), ("",), ("truncated-2015",),
       ("prem_daily##2015-02-30 10:00:00##u1##s=8",), ("prem_daily##2015-03-01 10:00:00####s=9",)]
CATALOG = [(1, "prem_daily", "Daily"), (2, "stf_roll", "Staff list"), (3, "quote_sum", "Summary"),
           (4, "misc", None)]
# One report under two keywords, one category that catches nothing, one report that no keyword catches.
RULES = [(1, "Printed", 1, "daily"), (1, "Printed", 2, "prem"), (1, "Printed", 3, "_sum"), (2, "Screens", 1, "roll"),
         (3, "Archive", 1, "old")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("usage")),
                        {"visit_log": LOG, "report_catalog": CATALOG, "category_rules": RULES})


def test_usage_counts_pattern_anywhere(spark, folder, scratch):
    rows = usage.report_usage(spark, folder, pattern="2015", out_dir=scratch).orderBy("catalog_pos").collect()
    assert [(r.catalog_pos, r.report_id, r.title, r.visits) for r in rows] == [
        (1, "prem_daily", "Daily", 5), (2, "stf_roll", "Staff list", 1), (4, "misc", None, 1)]
    # The usage file is unquoted, in catalog order, with titles intact.
    lines = [r.value for r in spark.read.text(usage.usage_file_path(spark, scratch)).collect()]
    assert lines == ["prem_daily##Daily##5", "stf_roll##Staff list##1", "misc####1"]
    back = read_usage_file(spark, usage.usage_file_path(spark, scratch)).collect()
    assert [(r.report_id, r.title, r.visits) for r in back] == [
        ("prem_daily", "Daily", 5), ("stf_roll", "Staff list", 1), ("misc", "", 1)]


def test_directory_fans_out_and_keeps_empty_categories(spark, folder, scratch):
    rows = usage.report_directory(spark, folder, pattern="2015", out_dir=scratch).orderBy("entry_pos").collect()
    got = [(r.entry_pos, r.category, r.keyword, r.report_id) for r in rows]
    assert got == [(1, "Printed", "daily", "prem_daily"), (2, "Printed", "prem", "prem_daily"),
                   (3, "Screens", "roll", "stf_roll"), (4, "Archive", None, None)]
    assert rows[0].href == "frameset?__report=report/prem_daily.rptdesign"
    assert "Daily" in rows[0].label and "5" in rows[0].label


def test_keyword_candidates(spark, folder):
    # Of the reports used in 2015 only "misc" has no keyword; all of those used in 2014 have one.
    assert [tuple(r) for r in usage.category_keyword_candidates(spark, folder, pattern="2015").collect()] == [("misc", 1, 1, 0)]
    assert usage.category_keyword_candidates(spark, folder, pattern="2014").count() == 0


def test_malformed_lines_are_quarantined(spark, folder, scratch):
    visits = usage.visit_log_parse(spark, folder, out_dir=scratch)
    assert visits.count() == 7
    ghost = visits.where("report_id = 'ghost'").first()
    assert ghost.extra == "s=6&f=a##b" and str(ghost.visited_at) == "2015-02-01 10:00:00"
    quarantined = sorted(r.line for r in usage.quarantined_lines(spark, scratch).collect())
    assert quarantined == ["", "prem_daily##2015-02-30 10:00:00##u1##s=8",
                           "prem_daily##2015-03-01 10:00:00####s=9", "truncated-2015"]
