"""Tables that are replaced together, with writers that stop midway."""

import pytest

from comparing import data_dir, rows_of
from stockcover.jobs import runs
from stockcover.sources.tables import load
from stockcover.sources.versions import NewVersion, publish, published


def test_a_stopped_writer_leaves_the_last_version_readable(spark):
    assert published(spark, "t_versions", "a", "b") is None
    publish(spark, "t_versions", {"a": spark.range(3), "b": spark.range(4)})
    stopped = NewVersion(spark, "t_versions")
    stopped.write("a", spark.range(9))
    assert [t.count() for t in published(spark, "t_versions", "a", "b")] == [3, 4]

    def fail(batches):
        raise ValueError("lost")

    with pytest.raises(Exception, match="lost"):
        publish(spark, "t_versions", {"a": spark.range(9), "b": spark.range(9).mapInArrow(fail, "id long")})
    a, b = published(spark, "t_versions", "a", "b")
    assert (a.count(), b.count()) == (3, 4)
    publish(spark, "t_versions", {"a": a.union(b), "b": b})
    assert [t.count() for t in published(spark, "t_versions", "a", "b")] == [7, 4]


def test_published_runs_are_complete_pairs(spark):
    folder = data_dir("sf0.001")
    got = runs.publish_planning_run(spark, folder)
    ids = [r.run_id for r in load(spark, folder, "planning_runs").orderBy("run_date", "run_id").collect()]
    history = runs.coverage_history(spark, folder, table="t_published")
    counts = load(spark, folder, "run_ledger").groupBy("run_id", "material").count()
    expected = history.join(counts, ["run_id", "material"])
    for stage, run_id in (("stopped", ids[-2]), ("finished", ids[-1])):
        own = rows_of(got.where(f"stage = '{stage}'").drop("stage"))
        assert own and own == rows_of(expected.where(f"run_id = {run_id}").select(
            "run_id", "material", "count", *got.columns[4:]))
