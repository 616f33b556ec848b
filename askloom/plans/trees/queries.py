"""Queries on the street-tree table: top species and follow-up drill-downs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from askloom.functions.names import table_ids
from askloom.functions.numbers import safe_number
from askloom.operators import analytics
from askloom.plans.trees.table import PLACEHOLDER_SPECIES, TREES, tree_bindings
from askloom.sources import results
from askloom.sources.bindings import scan_table
from askloom.sources.tables import read_table
from askloom.sources.workspace import new_staging_path

FEATURED_SPECIES = "Velmora x tessalina :: Greybark: Harbor Fan"
LISTED_SPECIES = ("Unlisted ::", FEATURED_SPECIES)
_SPECIES_NAME_COLUMNS = ("scientific_name", "common_name")


def top_species(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` species by tree count, including placeholders and null."""
    return analytics.top_k_by_count(
        _read_trees(spark, data_dir), "species", k, "tree_count"
    )


def top_named_species(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` non-placeholder species with their scientific and common names."""
    named_df = analytics.exclude_placeholders(
        _read_trees(spark, data_dir), "species", PLACEHOLDER_SPECIES
    )
    top_species_df = analytics.top_k_by_count(named_df, "species", k, "tree_count")
    split_df = analytics.split_label(top_species_df, "species", _SPECIES_NAME_COLUMNS)
    return split_df.select("place", "species", *_SPECIES_NAME_COLUMNS, "tree_count")


def caretakers_of_species(
    spark: SparkSession, data_dir: str, species: str = FEATURED_SPECIES
) -> DataFrame:
    """Count the trees of one species per caretaker."""
    trees_df = analytics.filter_equals(_read_trees(spark, data_dir), "species", species)
    return analytics.count_by(trees_df, ["care_taker"], "tree_count")


def caretakers_of_listed_species(
    spark: SparkSession, data_dir: str, species: Sequence[str] = LISTED_SPECIES
) -> DataFrame:
    """Count trees per caretaker for each of the given species."""
    return _count_by_species_and_caretaker(
        analytics.filter_in(_read_trees(spark, data_dir), "species", species)
    )


def caretaker_shares_of_top_species(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compute each caretaker's share of the trees in each of the top ``k`` species."""
    counts_df = _count_by_species_and_caretaker(_read_trees(spark, data_dir))
    totals_df = counts_df.groupBy("species").agg(F.sum("tree_count").alias("trees"))
    top_counts_df = analytics.drill_down(
        counts_df,
        analytics.top_k(totals_df, "species", "trees", k),
        ["species"],
        most_keys=k,
    )
    return analytics.with_group_share(
        top_counts_df, ["species"], "tree_count", "species_total", k
    )


def main_caretaker_per_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the caretaker with the most trees of each species, along with the species total."""
    counts_df = _count_by_species_and_caretaker(_read_trees(spark, data_dir))
    shares_df = analytics.with_group_share(
        counts_df, ["species"], "tree_count", "species_total"
    )
    top_caretakers_df = analytics.top_per_group(
        shares_df, ["species"], "care_taker", "tree_count"
    )
    return top_caretakers_df.select(
        "species", "care_taker", "tree_count", "species_total"
    )


def dbh_by_caretaker(
    spark: SparkSession, data_dir: str, species: str = FEATURED_SPECIES
) -> DataFrame:
    """Compute the mean trunk diameter per caretaker for one species."""
    trees_df = analytics.filter_equals(_read_trees(spark, data_dir), "species", species)
    return analytics.numeric_profile_by(trees_df, ["care_taker"], "dbh").selectExpr(
        "care_taker",
        "row_count AS total_trees",
        "mean AS avg_dbh",
        "valid_count AS valid_dbh_count",
    )


def dbh_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded mean trunk diameter per species."""
    profile_df = analytics.numeric_profile_by(
        _read_trees(spark, data_dir), ["species"], "dbh", digits=None
    )
    return profile_df.selectExpr(
        "species",
        "mean AS average_dbh",
        "row_count AS total_trees",
        "valid_count AS trees_with_valid_dbh",
    )


def dbh_by_species_and_caretaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean trunk diameter of every pair of species and caretaker."""
    group_keys = ["species", "care_taker"]
    profile_df = analytics.numeric_profile_by(
        _read_trees(spark, data_dir), group_keys, "dbh"
    )
    return profile_df.selectExpr(
        *group_keys, "mean AS avg_dbh", "row_count AS tree_count"
    )


def dbh_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall mean trunk diameter, with counts of valid, null and invalid values."""
    return analytics.numeric_profile(_read_trees(spark, data_dir), "dbh").selectExpr(
        "mean AS overall_avg_dbh",
        "row_count AS total_trees",
        "valid_count AS valid_dbh_count",
        "null_count AS null_dbh_count",
        "row_count - valid_count - null_count AS bad_dbh_count",
    )


def unusable_dbh_by_caretaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trees per caretaker that are excluded from means due to a null or invalid diameter."""
    is_unusable = safe_number("dbh").isNull()
    trees_df = _read_trees(spark, data_dir)
    counts_df = analytics.conditional_count(
        trees_df, ["care_taker"], is_unusable, "unusable_dbh_count"
    )
    return counts_df.withColumnRenamed("row_count", "total_trees")


def three_turn_drill_down(
    spark: SparkSession, data_dir: str, top: int = 1
) -> DataFrame:
    """Drill down to the top named species, its top caretaker and those trees' mean diameter."""
    drill_down_df = analytics.drill_down_chain(
        _read_trees(spark, data_dir),
        ["species", "care_taker"],
        "dbh",
        top,
        PLACEHOLDER_SPECIES,
    )
    return drill_down_df.selectExpr(
        "species",
        "species_rows AS species_trees",
        "care_taker",
        "row_count AS tree_count",
        "valid_count AS valid_dbh_count",
        "mean AS avg_dbh",
    )


def clean_tree_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed tree records with names split, placeholders flagged and diameters parsed."""
    return analytics.project_columns(
        analytics.split_label(
            _read_trees(spark, data_dir), "species", _SPECIES_NAME_COLUMNS
        ),
        {
            "tree_id": "tree_id",
            "scientific_name": "scientific_name",
            "common_name": "common_name",
            "is_named": analytics.is_named("species", PLACEHOLDER_SPECIES),
            "caretaker": "care_taker",
            "dbh_value": safe_number("dbh"),
        },
    )


def scan_named_table(
    spark: SparkSession, data_dir: str, name: str = TREES
) -> DataFrame:
    """Look up a table by its fully qualified name and return its columns, types and row counts."""
    table_df = scan_table(spark, name, tree_bindings(data_dir))
    return analytics.describe_columns(table_df).select(*table_ids(lit(name)), "*")


def snapshot_private_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = ("species",),
    row_limit: int = 100,
    order_by: Sequence[str] = ("tree_id",),
) -> DataFrame:
    """Create or replace a small snapshot of the tree table, so access can be granted separately."""
    destination = output_dir or new_staging_path(spark, "private_trees")
    return results.snapshot_table(
        _read_trees(spark, data_dir), columns, row_limit, destination, order_by
    )


def materialize_result(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the counts by species and caretaker as a named result, and return its record."""
    return results.materialize_result(
        _count_by_species_and_caretaker(_read_trees(spark, data_dir)),
        "trees_by_species_and_caretaker",
        output_dir or new_staging_path(spark, "results"),
        totals=[expr("coalesce(sum(tree_count), 0) AS tree_total")],
    )


def _read_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trees")


def _count_by_species_and_caretaker(trees_df: DataFrame) -> DataFrame:
    return analytics.count_by(trees_df, ["species", "care_taker"], "tree_count")
