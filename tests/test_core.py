import pytest

from comparing import assert_same, data_dir
from stockcover.jobs import core, sql_text


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_projected_balances_match_sql(spark, scale):
    assert_same(core.projected_balances(spark, data_dir(scale)), sql_text("projected_balances"), data_dir(scale))
