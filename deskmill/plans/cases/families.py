"""Parent-child case hierarchies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import is_true, recode
from deskmill.operators.graphs import find_roots
from deskmill.operators.joins import lookup
from deskmill.plans.cases.records import (
    COMMERCIAL_CASE,
    GROUPING_CASE,
    INTERNAL_CASE,
    MAIL_CASE,
    latest_cases,
)
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize

CHILD_COUNTS = {
    "grouping_children": GROUPING_CASE,
    "commercial2_children": MAIL_CASE,
    "internal_children": INTERNAL_CASE,
    "commercial_children": COMMERCIAL_CASE,
}


def pivot_child_types(cases: DataFrame) -> DataFrame:
    """Count child cases by type, keyed by the parent's ``case_id``.

    ``children_type`` is set only when all counted children have the same type.
    """
    children_by_parent = cases.where(F.col("parent_case_id") != 0).groupBy(
        F.col("parent_case_id").alias("case_id")
    )
    counts = children_by_parent.agg(
        *(
            F.count_if(F.col("case_type") == case_type).alias(name)
            for name, case_type in CHILD_COUNTS.items()
        )
    )
    total_count = sum(map(F.col, CHILD_COUNTS))
    common_type = recode(
        (F.col(name) == total_count, case_type)
        for name, case_type in CHILD_COUNTS.items()
    )
    return counts.withColumns(
        {
            "children_type": F.when(total_count > 0, common_type),
            "has_children": F.lit(True),
        }
    )


def inherit_from_parent(cases: DataFrame) -> DataFrame:
    """Propagate each parent's origin to its direct children and flag which cases count in reports.

    Children normally count instead of their parent. If they are all internal requests made on the
    parent's behalf, they are ``excluded`` and the parent is ``counted``. Parents get a suffix in ``reported_type``.
    """
    child_counts = pivot_child_types(cases)
    is_delegating = F.col("case_type").isin(GROUPING_CASE, MAIL_CASE) & (
        F.col("children_type") == INTERNAL_CASE
    )
    parents = cases.join(child_counts, "case_id").select(
        "case_id",
        F.col("origin").alias("parent_origin"),
        is_delegating.alias("parent_delegates"),
    )
    cases_with_counts = cases.join(child_counts, "case_id", "left").fillna(
        0, list(CHILD_COUNTS)
    )
    is_internal = F.col("case_type") == INTERNAL_CASE
    is_excluded = is_true(is_internal & F.col("parent_delegates"))
    replaces_children = is_true(
        (F.col("children_type") == INTERNAL_CASE) & ~is_internal
    )
    parent_suffix = F.when(F.col("has_children"), " padre").otherwise("")
    return lookup(cases_with_counts, parents, {"case_id": "parent_case_id"}).select(
        "case_id",
        F.coalesce(F.concat("case_type", parent_suffix), F.lit("-")).alias(
            "reported_type"
        ),
        *CHILD_COUNTS,
        "children_type",
        F.coalesce("parent_origin", "origin").alias("origin"),
        is_excluded.alias("excluded"),
        (~is_excluded & (F.isnull("has_children") | replaces_children)).alias(
            "counted"
        ),
    )


def case_parent_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's child counts by type, inherited origin and reporting flags."""
    cases = latest_cases(Landing(spark, data_dir).read("case_extracts"))
    hierarchy = materialize(
        cases.select("case_id", "parent_case_id", "case_type", "origin")
    )
    return inherit_from_parent(hierarchy).drop("reported_type")


def case_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's root, depth and family size for hierarchies of any depth, and flag cycles."""
    cases = latest_cases(Landing(spark, data_dir).read("case_extracts"))
    case_roots = find_roots(
        cases.withColumn("parent", F.nullifzero("parent_case_id")), "case_id", "parent"
    )
    family_sizes = case_roots.groupBy("root").agg(F.count("*").alias("family_size"))
    return lookup(case_roots, family_sizes, ["root"]).select(
        "case_id",
        F.col("root").alias("root_case_id"),
        F.col("depth").cast("int"),
        "family_size",
        F.isnull("root").alias("in_cycle"),
    )
