import pytest

from comparing import assert_same, data_dir, rows_of
from stockcover.jobs import core, runs, sql_text
from stockcover.plans.runs import of_run
from stockcover.sources.tables import load


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["coverage_change_between_runs", "order_changes_between_runs", "exception_message_age"])
def test_run_query_matches_sql(spark, name, scale):
    assert_same(getattr(runs, name)(spark, data_dir(scale)), sql_text(name), data_dir(scale))


def test_swapped_runs_swap_dates(spark):
    ids = [r.run_id for r in load(spark, data_dir("sf0.001"), "planning_runs").orderBy("run_date").collect()]
    there = runs.coverage_change_between_runs(spark, data_dir("sf0.001"), ids[0], ids[-1])
    back = runs.coverage_change_between_runs(spark, data_dir("sf0.001"), ids[-1], ids[0])
    assert rows_of(there) == rows_of(back.selectExpr(
        "material", "scenario", "planned_after", "planned_before", "run_out_after", "run_out_before", "-days_moved"))


def test_history_keeps_each_run_and_loading_again_changes_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    history = rows_of(runs.coverage_history(spark, folder, table="t_history"))
    last = load(spark, folder, "planning_runs").orderBy("run_date").first()
    alone = str(tmp_path / "alone")
    of_run(load(spark, folder, "run_ledger"), last.run_id).write.parquet(f"{alone}/mrp_ledger.parquet")
    own = rows_of(core.material_coverage(spark, alone))
    assert own and {r[2:]: n for r, n in history.items() if r[0] == last.run_id} == own
    assert rows_of(runs.coverage_history(spark, folder, table="t_history")) == history
