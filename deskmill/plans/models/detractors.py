"""Text classifier that identifies detractors from survey comments, including answers with no score."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.text import is_blank, normalize_nulls
from deskmill.functions.times import within
from deskmill.plans import closing
from deskmill.plans.models.scoring import compute_auc_metrics, score, train
from deskmill.plans.surveys.answers import get_latest_answers, recommendation_score
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Warehouse

MODEL_NAME = "detractor_text_model"
RISKS_TABLE = "detractor_risks"


def get_commented_answers(survey_answers_df: DataFrame) -> DataFrame:
    """Return answers with a timestamp and ``comment``. ``detractor`` is null for missing or out-of-range scores."""
    answers_df = get_latest_answers(survey_answers_df).where(
        filled("answered_at") & ~is_blank(normalize_nulls("verbatim"))
    )
    is_detractor = (recommendation_score() < 0).alias("detractor")
    return answers_df.select(
        "survey_id", "answered_at", F.upper("verbatim").alias("comment"), is_detractor
    )


def _build_text_pipeline() -> Pipeline:
    """Build a Naive Bayes pipeline over binary bag-of-words features. Fitting takes a single counting pass."""
    tokenizer = RegexTokenizer(
        inputCol="comment", outputCol="words", pattern=r"[^\p{L}\p{M}\p{N}]+"
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=1 << 15, binary=True
    )
    return Pipeline(
        stages=[tokenizer, hashing_tf, NaiveBayes(weightCol="weight", smoothing=0.5)]
    )


def score_detractors(landing: Landing, warehouse: Warehouse, *, since: date) -> Report:
    """Train and save a model on labelled comments before ``since``, then score answers from that date onward.

    The scores overwrite the risk table.
    """
    answers_df = materialize(get_commented_answers(landing.read("survey_answers")))
    history_df = answers_df.where(
        within("answered_at", before=since) & filled("detractor")
    )
    train(
        warehouse,
        MODEL_NAME,
        _build_text_pipeline(),
        history_df.select("comment", F.col("detractor").alias("label")),
    )
    scored_df = score(
        warehouse,
        MODEL_NAME,
        answers_df.where(within("answered_at", since)),
        "survey_id",
        "detractor",
    )
    return log_report(
        MODEL_NAME,
        **compute_auc_metrics(
            warehouse.table(RISKS_TABLE).replace(scored_df).read(), "detractor"
        )
    )


def detractor_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detractor risk score of each commented answer in the closing month."""
    warehouse = Warehouse.scratch(spark)
    score_detractors(Landing(spark, data_dir), warehouse, since=closing.CLOSING_FROM)
    return warehouse.table(RISKS_TABLE).read()
