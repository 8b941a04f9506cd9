"""Jobs that write only new or changed rows: applied to the stored tables, these give
the same tables as the rules do."""

import pytest

from builders import data_root, frame, tables
from rollcall.operators.appends import with_changes
from rollcall.plans.rules import registrations
from rollcall.sources.tables import Tables

PAIR = ["event_id", "student_id"]


def written(spark, monkeypatch, module, job, root):
    """Every frame that the job publishes, by name."""
    seen, publish = {}, module.publish

    def noted(spark, name, frames, run_dir=None):
        out = publish(spark, name, frames, run_dir)
        seen.update(out)
        return out

    monkeypatch.setattr(module, "publish", noted)
    job(spark, root)
    return seen


def same_rows(got, want):
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_registrations_write_only_new_rows(spark, monkeypatch, size):
    root = data_root(size)
    t = Tables.from_path(spark, root)
    out = written(spark, monkeypatch, registrations, registrations.event_registrations_job, root)
    new = out["new_event_participants"]
    assert "event_participants" not in out and new.count() == out["decided"].where("accepted").count() > 0
    same_rows(t.event_participants.unionByName(new), registrations.event_registrations(t)[1])


def test_changes_replace_whole_keys(spark):
    def rows(*ids):
        return frame(spark, "event_participants", [
            {"id": i, "event_id": e, "student_id": s, "status": x} for i, e, s, x in ids])

    stored = rows(("1", "e", "s", "a"), ("1", "e", "s", "a"), ("2", "e", None, "a"), ("3", "f", "s", "a"))
    changed = rows(("1", "e", "s", "b"), ("4", "g", "s", "b"))
    got = with_changes(stored, changed, PAIR)
    assert sorted((r.id, r.status) for r in got.collect()) == [("1", "b"), ("2", "a"), ("3", "a"), ("4", "b")]
    same_rows(with_changes(stored, rows(), PAIR), stored)
    assert with_changes(tables(spark).event_participants, rows(), PAIR).isEmpty()
