"""Look up the SLA target that applies to each case."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import is_true, recode
from deskmill.functions.text import match_key
from deskmill.operators.joins import MatchLevel, lookup_hierarchy
from deskmill.plans.cases.records import latest_cases
from deskmill.sources.landing import Landing

RULE_KEYS = ("business_line", "reason", "topic", "subtopic")
WORKING_TIME = "Laboral"
CALENDAR_TIME = "Calendario"
IN_HOURS = "Horas"
CURRENT_RULE = "Vigente"
WORKING_DAY_HOURS = 9
DEFAULT_HOURS = 24


def clean_rules(sla_rules: DataFrame) -> DataFrame:
    """Normalize the rules' join keys, replacing nulls with empty strings, and convert each target to ``hours``."""
    mode, sla = F.col("sla_mode"), F.col("sla")
    working_hours = F.when(F.col("sla_unit") == IN_HOURS, sla).otherwise(
        sla * WORKING_DAY_HOURS
    )
    return sla_rules.withColumns(
        {
            **{key: F.coalesce(match_key(key), F.lit("")) for key in RULE_KEYS},
            "hours": F.when(mode == CALENDAR_TIME, sla * 24).when(
                mode == WORKING_TIME, working_hours
            ),
            "is_current": is_true(F.col("rule_state") == CURRENT_RULE),
        }
    )


def _keys(*names: str) -> dict[str, str]:
    """Map each rule key to the case column that holds its normalized join key."""
    return {name: f"_{name}" for name in names}


def with_targets(cases: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``sla_hours``, ``sla_mode`` and the best match's level and line number, given rules from ``clean_rules``.

    Rules match in priority order: the case's business line, any business line, then reason only.
    Values that a more specific rule does not set fall back to the next level, then to the default.
    """
    is_any_line = F.col("business_line") == ""
    levels = {
        "_exact": MatchLevel(_keys(*RULE_KEYS), [~is_any_line]),
        "_any_line": MatchLevel(_keys("reason", "topic", "subtopic"), [is_any_line]),
        "_by_reason": MatchLevel(
            _keys("reason"), [F.col("topic") == "", F.col("subtopic") == ""]
        ),
    }
    join_keys = {column: match_key(name) for name, column in _keys(*RULE_KEYS).items()}
    keyed_cases = cases.withColumns(join_keys)
    joined = lookup_hierarchy(
        keyed_cases,
        rules,
        levels,
        [F.desc("is_current"), "line_no"],
        "line_no",
        "sla_mode",
        "hours",
    )
    matched_rules = [F.col(name) for name in levels]
    hours_branches = (
        (rule["sla_mode"].isin(WORKING_TIME, CALENDAR_TIME), rule["hours"])
        for rule in matched_rules
    )
    sla_columns = {
        "rule_level": recode(
            (rule.isNotNull(), level) for level, rule in enumerate(matched_rules, 1)
        ),
        "rule_line_no": F.coalesce(*matched_rules)["line_no"],
        "sla_mode": F.coalesce(
            *(rule["sla_mode"] for rule in matched_rules), F.lit(CALENDAR_TIME)
        ),
        "sla_hours": recode(hours_branches, DEFAULT_HOURS).cast("decimal(10,2)"),
    }
    return joined.withColumns(sla_columns).drop(*levels, *join_keys)


def sla_rule_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's SLA target and the rule it matched."""
    landing = Landing(spark, data_dir)
    cases_with_targets = with_targets(
        latest_cases(landing.read("case_extracts")),
        clean_rules(landing.read("sla_rules")),
    )
    return cases_with_targets.select(
        "case_id", "rule_level", "rule_line_no", "sla_mode", "sla_hours"
    )
