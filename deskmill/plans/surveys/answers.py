"""Survey answer codes and the scales that convert ratings to scores."""

from pyspark.sql import Column, DataFrame

from deskmill.functions.columns import ColumnLike, as_column, map_values, recode
from deskmill.functions.identifiers import repair_numeric_id
from deskmill.operators.ranking import keep_last_ingested

WEB = "WEB"

# Each score maps to an inclusive (min, max) answer range. Out-of-range answers get a null score.
FIVE_POINT_SCALE = {-1: (1, 2), 0: (3, 3), 1: (4, 5)}
RECOMMENDATION_SCALE = {-1: (0, 6), 0: (7, 8), 1: (9, 10)}
SOLVED_SCALE = {1: (1, 1), 0: (2, 2)}
SCORE_LABELS = {-1: "DETRACTOR", 0: "NEUTRO", 1: "PROMOTOR"}


def get_latest_answers(survey_answers: DataFrame) -> DataFrame:
    """Return the most recently ingested answer for each survey."""
    return keep_last_ingested(survey_answers, "survey_id")


def answer_seat() -> Column:
    """Return the ID of the agent seat that handled the surveyed contact."""
    return repair_numeric_id("agent_id")


def _score_on_scale(answer: ColumnLike, scale: dict[int, tuple[int, int]]) -> Column:
    return recode(
        (as_column(answer).between(*bounds), score) for score, bounds in scale.items()
    )


def five_point_score(answer: ColumnLike) -> Column:
    """Map a 1-5 rating to a score of -1, 0 or 1."""
    return _score_on_scale(answer, FIVE_POINT_SCALE)


def recommendation_score(answer: ColumnLike = "nps") -> Column:
    """Map a 0-10 NPS rating to -1 (detractor), 0 (passive) or 1 (promoter)."""
    return _score_on_scale(answer, RECOMMENDATION_SCALE)


def score_surveys(answers: DataFrame) -> DataFrame:
    """Add a score (-1, 0 or 1) and label for each of the three ratings, plus the ``solved`` flag."""
    scores = {
        "global": five_point_score("r_global"),
        "agent": five_point_score("r_agent"),
        "nps": recommendation_score(),
    }
    return answers.withColumns(
        {
            **{f"{name}_score": score for name, score in scores.items()},
            **{
                f"{name}_label": map_values(score, SCORE_LABELS)
                for name, score in scores.items()
            },
            "solved": _score_on_scale("r_solved", SOLVED_SCALE),
        }
    )
