"""The stored usage table takes each log file once, whenever and however it is delivered."""

from __future__ import annotations

from datetime import datetime

import pytest

from kpiloom.sources.store import CommittedTable
from kpiloom.streaming.usage_store import merge_log_files, quarantined_lines, stored_usage

# Made-up log lines.
FIRST = ["a##2025-01-31 23:59:59##u1##s=1", "a##2025-01-02 08:00:00##u2##s=2", "rotated", "A ##2025-02-01 00:00:00##u1##s=3"]
LATE = ["a##2025-01-05 10:00:00##u1##s=4", "a##2025-02-30 10:00:00##u1##s=5", ""]


def deliver(folder, name, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(f"{line}\n" for line in lines))


def rows(table):
    return sorted(tuple(r) for r in table.collect())


def test_each_file_counts_once(spark, tmp_path):
    logs, store = tmp_path / "logs", str(tmp_path / "store")
    deliver(logs, "one.log", FIRST)
    first = [("A ", 202502, 1, datetime(2025, 2, 1)), ("a", 202501, 2, datetime(2025, 1, 31, 23, 59, 59))]
    assert rows(merge_log_files(spark, str(logs), store)) == first
    # The same file again, now in another folder, changes nothing.
    deliver(logs / "again", "one.log", FIRST)
    assert rows(merge_log_files(spark, str(logs), store)) == first
    deliver(logs, "two.log", LATE)
    merged = [first[0], ("a", 202501, 3, datetime(2025, 1, 31, 23, 59, 59))]
    assert rows(merge_log_files(spark, str(logs), store)) == merged == rows(stored_usage(spark, store))
    assert sorted(r.line for r in quarantined_lines(spark, store).collect()) == ["", LATE[1], "rotated"]


def test_a_stopped_run_adds_nothing_twice(spark, tmp_path, monkeypatch):
    logs, store = tmp_path / "logs", str(tmp_path / "store")
    deliver(logs, "one.log", FIRST)
    deliver(logs, "two.log", LATE)
    commit = CommittedTable._commit

    def stop_after_commit(self, path, parts):
        commit(self, path, parts)
        if self.root.endswith("monthly_usage"):
            raise RuntimeError("stopped")

    with monkeypatch.context() as stopped, pytest.raises(Exception, match="stopped"):
        stopped.setattr(CommittedTable, "_commit", stop_after_commit)
        merge_log_files(spark, str(logs), store, max_files=1)
    assert {r.report_id: r.visits for r in merge_log_files(spark, str(logs), store, max_files=1).collect()} == {"A ": 1, "a": 3}
    assert quarantined_lines(spark, store).count() == 3
