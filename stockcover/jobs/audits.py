"""Data-quality and catalogue reports over the whole, unscoped ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover import rules
from stockcover.functions.schema import conform
from stockcover.functions.text import fold_text
from stockcover.operators.positions import positions
from stockcover.plans.coverage import distinct_list
from stockcover.plans.ledger import sequence
from stockcover.plans.scope import in_scenario, in_scope_type, location_counts
from stockcover.sources.tables import load


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "mrp_ledger")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "exception_texts")


def exceptions_with_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row with an exception message, with the message's text and selection group."""
    rows = sequence(_ledger(spark, tables_dir)).where(F.col("exception_code").isNotNull())
    out = rows.join(_catalog(spark, tables_dir), "exception_code", "left")
    return conform(out, "row_ord bigint, material string, seq int, mrp_date date, element string, "
                        "exception_code string, selection_group int, exception_text string, "
                        "reschedule_date date, qty decimal(20,6)")


def exception_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of exception messages by code, with text and group; catalogue codes without messages show 0."""
    counts = _ledger(spark, tables_dir).where(F.col("exception_code").isNotNull()).groupBy("exception_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("material").alias("materials"))
    out = counts.join(load(spark, tables_dir, "exception_texts"), "exception_code", "full_outer").fillna(
        0, subset=["rows", "materials"])
    return conform(out, "exception_code string, selection_group int, exception_text string, rows bigint, materials bigint")


def exception_group_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exception messages counted over every combination of selection group and material type."""
    rows = _ledger(spark, tables_dir).where(F.col("exception_code").isNotNull()) \
        .join(_catalog(spark, tables_dir).select("exception_code", "selection_group"), "exception_code", "left")
    out = rows.cube("selection_group", "material_type").agg(
        F.grouping_id().alias("grouping_id"), F.count(F.lit(1)).alias("messages"),
        F.count_distinct("material").alias("materials"))
    return conform(out, "grouping_id int, selection_group int, material_type string, messages bigint, materials bigint")


def element_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per material and planning element: rows and total quantity over the whole ledger."""
    out = _ledger(spark, tables_dir).groupBy("material", "element").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("total_qty"),
        F.count(F.when(F.col("qty").isNull(), 1)).alias("null_qty"),
        F.count(F.when(F.col("qty") > 0, 1)).alias("receipts"),
        F.count(F.when(F.col("qty") < 0, 1)).alias("requirements"))
    return conform(out, "material string, element string, rows bigint, total_qty decimal(30,6), null_qty bigint, "
                        "receipts bigint, requirements bigint")


def element_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element codes printed with more than one text, and whether each text is just a spelling of the usual one."""
    pairs = _ledger(spark, tables_dir).groupBy("element", "element_text").agg(F.count(F.lit(1)).alias("rows"))
    per_code = pairs.groupBy("element").agg(
        F.count(F.lit(1)).alias("texts"),
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("element_text").alias("text"))).alias("top"))
    out = pairs.join(per_code.where("texts >= 2"), "element").withColumn(
        "same_folded", F.lower(F.trim("element_text")) == F.lower(F.trim(F.col("top.text"))))
    return conform(out, "element string, element_text string, rows bigint, texts bigint, same_folded boolean")


def material_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per material: all elements, locations, types and units seen anywhere in the ledger."""
    out = _ledger(spark, tables_dir).groupBy("material").agg(
        F.count(F.lit(1)).alias("rows"), distinct_list("element").alias("elements"),
        distinct_list("location").alias("locations"), distinct_list("material_type").alias("material_types"),
        distinct_list("base_unit").alias("base_units"), F.min("row_ord").alias("first_row_ord"),
        F.max("row_ord").alias("last_row_ord"))
    return conform(out, "material string, rows bigint, elements string, locations string, material_types string, "
                        "base_units string, first_row_ord bigint, last_row_ord bigint")


def material_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materials whose rows disagree on material type or base unit."""
    per = _ledger(spark, tables_dir).groupBy("material").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("material_type")).alias("material_type"),
        F.array_sort(F.collect_set("base_unit")).alias("base_unit"))
    out = per.select("material", "rows", F.expr(
        "stack(2, 'material_type', material_type, 'base_unit', base_unit) AS (attribute, vals)")) \
        .where(F.size("vals") > 1).withColumn("values", F.array_join("vals", ","))
    return conform(out, "material string, attribute string, values string, rows bigint")


def master_data_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned materials missing from the master, or whose master type or unit differs from the ledger."""
    ledger = _ledger(spark, tables_dir)
    master = load(spark, tables_dir, "material_master").select(
        "material", F.col("material_type").alias("m_type"), F.col("base_unit").alias("m_unit"), F.lit(True).alias("known"))
    values = ledger.select("material", F.expr("stack(2, 'type_differs', material_type, 'unit_differs', base_unit) "
                                              "AS (issue, ledger_value)")).distinct()
    joined = values.join(master, "material", "left")
    master_value = F.when(F.col("issue") == "type_differs", F.col("m_type")).otherwise(F.col("m_unit"))
    differs = joined.where(F.col("known") & F.col("ledger_value").isNotNull() & (F.col("ledger_value") != master_value)) \
        .select("material", "issue", "ledger_value", master_value.alias("master_value"))
    missing = joined.where(F.col("known").isNull()).select(
        "material", F.lit("no_master").alias("issue"), F.lit(None).cast("string").alias("ledger_value"),
        F.lit(None).cast("string").alias("master_value")).distinct()
    return conform(differs.unionByName(missing), "material string, issue string, ledger_value string, master_value string")


def location_setup_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in storage locations the material master has not set up for that material."""
    loc = F.col("location")
    pairs = _ledger(spark, tables_dir).where(loc.isNotNull() & (loc != "") & ~loc.isin(list(rules.EXCLUDED_LOCATIONS))) \
        .groupBy("material", "location").agg(F.count(F.lit(1)).alias("rows"))
    master = load(spark, tables_dir, "material_master").select("material", "storage_locations")
    out = pairs.join(master, "material").where(~F.array_contains("storage_locations", F.col("location")))
    return conform(out, "material string, location string, rows bigint")


def unknown_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element codes no scenario rule knows; they drop out of every balance."""
    el = F.col("element")
    out = _ledger(spark, tables_dir).where(el.isNull() | ~el.isin(list(rules.known_elements()))).groupBy("element").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("material").alias("materials"), F.sum("qty").alias("qty_sum"))
    return conform(out, "element string, rows bigint, materials bigint, qty_sum decimal(30,6)")


# Storage locations each material type is expected in; DEST and DIFF are allowed for every type.
EXPECTED_LOCATIONS = {
    "ZRAW": ("3002",),
    "ZPAK": ("3002",),
    "FERT": ("1002",),
    "HALB": ("3002", "1002"),
    "ZCPA": ("5000", "5001"),
    "ZMRO": ("5000", "5001"),
}


def expected_location():
    loc, typ = F.col("location"), F.col("material_type")
    ok = loc.isin(list(rules.EXCLUDED_LOCATIONS))
    for t, locs in EXPECTED_LOCATIONS.items():
        ok = ok | ((typ == t) & loc.isin(list(locs)))
    return F.coalesce(ok, F.lit(False))


def unexpected_location_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material types held in storage locations the plant's location rules do not expect."""
    out = _ledger(spark, tables_dir).where(~expected_location()).groupBy("material_type", "location").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("material").alias("materials"))
    return conform(out, "material_type string, location string, rows bigint, materials bigint")


def ledger_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ledger rows identical apart from their report position.

    Most rows have no equal.  Counting hashes of the rows finds those that may have one, and only
    these are grouped by all their columns, so tasks hold hashes instead of whole rows.
    """
    ledger = _ledger(spark, tables_dir)
    content = [c for c in ledger.columns if c != "row_ord"]
    hashed = ledger.withColumn("_hash", F.xxhash64(*content))
    often = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    # The hashes found are few and go into a hash table; the rows pass by it unsorted.
    out = hashed.join(often.hint("shuffle_hash"), "_hash", "left_semi").groupBy(*content).agg(F.count(F.lit(1)).alias("copies"), F.min("row_ord").alias("first_row_ord")) \
        .where("copies >= 2")
    return conform(out, "first_row_ord bigint, material string, element string, mrp_date date, qty decimal(20,6), copies bigint")


def order_reference_lookup(spark: SparkSession, tables_dir: str, term: str = "po 45") -> DataFrame:
    """Ledger rows whose order or document reference contains ``term``, ignoring case and spacing."""
    wanted = fold_text(F.lit(term))
    out = _ledger(spark, tables_dir).where(F.col("description").isNotNull() & F.contains(fold_text(F.col("description")), wanted))
    return conform(out, "row_ord bigint, material string, mrp_date date, element string, description string, qty decimal(20,6)")


def quantity_outliers(spark: SparkSession, tables_dir: str, factor: float = 10.0, min_rows: int = 5) -> DataFrame:
    """Rows whose quantity is far larger than the material's median absolute quantity.

    The exact median is found by numbering each material's absolute quantities
    in ascending order (in chunks, so a high-runner is numbered by many tasks)
    and averaging the one or two middle values.
    """
    rows = _ledger(spark, tables_dir).where(F.col("qty").isNotNull() & (F.col("qty") != 0)) \
        .withColumn("size", F.abs("qty").cast("double"))
    counts = rows.groupBy("material").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows)
    ranked = positions(rows.select("material", "size").join(counts, "material"), "size", name="pos", group=["material"])
    lo, hi = F.floor((F.col("n") + 1) / 2), F.ceil((F.col("n") + 1) / 2)
    typical = ranked.where((F.col("pos") == lo) | (F.col("pos") == hi)).groupBy("material").agg(F.avg("size").alias("typical"))
    out = rows.join(typical, "material").where(F.col("size") > factor * F.col("typical")) \
        .withColumn("ratio", F.col("size") / F.col("typical"))
    return conform(out, "row_ord bigint, material string, mrp_date date, element string, qty decimal(20,6), "
                        "typical double, ratio double")


def excluded_only_materials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope materials that look covered to the horizon only because none of their rows counts."""
    typed = _ledger(spark, tables_dir).where(in_scope_type())
    bad_loc = ~F.coalesce(location_counts(), F.lit(False))
    bad_el = ~F.coalesce(in_scenario(0), F.lit(False))
    per = typed.groupBy("material").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~bad_loc & ~bad_el, 1)).alias("kept"),
        F.max(F.when(bad_el, 1).otherwise(0)).alias("by_element"),
        F.max(F.when(bad_loc, 1).otherwise(0)).alias("by_location"))
    reasons = F.concat_ws(",", F.when(F.col("by_element") == 1, F.lit("element")),
                          F.when(F.col("by_location") == 1, F.lit("location")))
    out = per.where("kept = 0").withColumn("reasons", reasons)
    return conform(out, "material string, rows bigint, reasons string")
