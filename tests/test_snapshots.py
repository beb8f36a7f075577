"""Tables that are switched together."""

import pytest

from dimflow.sinks import snapshots


def test_tables_switch_together_or_not_at_all(spark, tmp_path):
    folder = str(tmp_path / "set")
    now = lambda: tuple(snapshots.read_current(spark, f"{folder}/{name}").count() for name in "ab")
    snapshots.write_tables({"a": spark.range(1), "b": spark.range(2)}, folder)
    assert now() == (1, 2)
    stopped = spark.range(3).selectExpr("raise_error('stopped') AS id")
    with pytest.raises(Exception, match="stopped"):
        snapshots.write_tables({"a": spark.range(5), "b": stopped}, folder)
    assert now() == (1, 2)
    snapshots.write_tables({"a": spark.range(3), "b": spark.range(4)}, folder)
    assert now() == (3, 4)
    snapshots.write_snapshot(spark.range(6), f"{folder}/a")
    assert now() == (6, 4)


def test_only_one_of_two_loads_from_the_same_state_wins(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "set")
    snapshots.write_tables({"a": spark.range(1)}, folder)
    commit, late = snapshots.commit_tables, []

    def other_first(spark, folder, version, paths):
        if not late:
            late.append(version)
            snapshots.write_tables({"a": spark.range(2)}, folder)
        commit(spark, folder, version, paths)

    monkeypatch.setattr(snapshots, "commit_tables", other_first)
    with pytest.raises(snapshots.ConcurrentLoad):
        snapshots.write_tables({"a": spark.range(3)}, folder)
    assert snapshots.read_current(spark, f"{folder}/a").count() == 2
    snapshots.write_tables({"a": spark.range(3)}, folder)
    assert snapshots.read_current(spark, f"{folder}/a").count() == 3


def test_an_empty_commit_of_a_stopped_writer_is_passed_over(spark, tmp_path):
    folder = str(tmp_path / "set")
    snapshots.write_tables({"a": spark.range(1)}, folder)
    (tmp_path / "set" / "_group_commits" / "0000000002.json").touch()
    assert snapshots.read_current(spark, f"{folder}/a").count() == 1
    snapshots.write_tables({"a": spark.range(2)}, folder)
    assert snapshots.read_current(spark, f"{folder}/a").count() == 2
