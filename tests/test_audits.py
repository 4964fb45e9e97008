import pytest

from comparing import assert_same, data_dir
from stockcover.jobs import audits, sql_text

QUERIES = [
    "exceptions_with_text", "exception_summary", "exception_group_cube", "element_mix", "element_text_variants",
    "material_profile", "material_attribute_conflicts", "master_data_gaps", "location_setup_gaps",
    "unknown_elements", "unexpected_location_types", "ledger_repeated_rows", "order_reference_lookup",
    "quantity_outliers", "excluded_only_materials",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_audit_query_matches_sql(spark, name, scale):
    df = getattr(audits, name)(spark, data_dir(scale))
    assert_same(df, sql_text(name), data_dir(scale))
