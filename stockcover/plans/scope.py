"""Which ledger rows count towards stock, and in which scenarios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcover import rules


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _in_scope_sql(types) -> str:
    return f"material_type IN ({_sql_list(types)})"


def _location_sql(excluded) -> str:
    return f"(location IS NOT NULL AND location NOT IN ({_sql_list(excluded)}))"


def _scenario_sql(k: int) -> str:
    return f"element IN ({_sql_list(rules.scenario_elements(k))})"


def in_scope_type(types: tuple[str, ...] = rules.INCLUDED_TYPES) -> Column:
    """The row's material type is one that is planned and charted."""
    return F.expr(_in_scope_sql(types))


def location_counts(excluded: tuple[str, ...] = rules.EXCLUDED_LOCATIONS) -> Column:
    """The row's storage location counts towards stock.

    A NULL location never counts (SQL ``NOT IN`` semantics); a blank one does.
    """
    return F.expr(_location_sql(excluded))


def in_scenario(k: int) -> Column:
    """The row's element counts in scenario ``k`` (exact, case-sensitive code)."""
    return F.expr(_scenario_sql(k))


def counted(types: tuple[str, ...] = rules.INCLUDED_TYPES) -> Column:
    """A kept row: in-scope type, counting location, and an element of scenario 0."""
    return F.expr(f"coalesce({_in_scope_sql(types)} AND {_location_sql(rules.EXCLUDED_LOCATIONS)} "
                  f"AND {_scenario_sql(0)}, false)")


def with_counted(df: DataFrame) -> DataFrame:
    return df.withColumn("counted", counted())


def scenario_quantity(k: int) -> Column:
    """The quantity a kept row adds to scenario ``k``'s balance, else NULL."""
    return F.expr(f"CASE WHEN counted AND {_scenario_sql(k)} THEN qty END")
