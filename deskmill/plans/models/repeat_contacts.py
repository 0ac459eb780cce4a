"""Predict which answered contacts will lead to a repeat contact within a day, to prioritize callbacks."""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, is_true, recode
from deskmill.functions.times import DAY, HOUR, WEEK, seconds_between, within
from deskmill.operators.filters import with_non_null_columns
from deskmill.operators.windows import with_neighbour_times
from deskmill.plans import closing
from deskmill.plans.models.scoring import compute_auc_metrics, score, train
from deskmill.plans.traffic.feeds import caller_number, is_answered
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Warehouse

MODEL_NAME = "repeat_contact_model"
RISKS_TABLE = "repeat_contact_risks"

# Many callers share this number, so its contacts do not count as repeats.
SWITCHBOARD_NUMBER = "600000417"
RECENCY_BANDS = {"hour": HOUR, "day": DAY, "week": WEEK}
FEATURES = ["outcome", "media", "recency"]


def label_contacts(traffic_df: DataFrame) -> DataFrame:
    """Return answered contacts with the features known when they end and a ``repeated`` (within a day) label."""
    answered_df = with_non_null_columns(
        traffic_df.where(is_answered() & filled("start_at")), number=caller_number()
    )
    contacts_df = with_neighbour_times(
        answered_df.where(F.col("number") != SWITCHBOARD_NUMBER),
        ["number"],
        "start_at",
        "line_no",
    )
    seconds_since_previous = seconds_between("previous_at", "start_at")
    return contacts_df.select(
        "line_no",
        "start_at",
        F.col("business_result").alias("outcome"),
        "media",
        recode(
            (seconds_since_previous <= limit, band)
            for band, limit in RECENCY_BANDS.items()
        ).alias("recency"),
        is_true(seconds_between("start_at", "next_at") <= DAY).alias("repeated"),
    ).fillna("(none)", FEATURES)


def score_repeat_contacts(
    landing: Landing, warehouse: Warehouse, *, since: date
) -> Report:
    """Train and save a model on earlier contacts, then overwrite the risk table with scores from ``since`` onward.

    The day before ``since`` is excluded from training to avoid leakage, as its labels depend on the scoring period.
    """
    contacts_df = materialize(label_contacts(landing.read("traffic")))
    history_df = contacts_df.where(within("start_at", before=since - timedelta(days=1)))
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=1 << 12
    )
    classifier = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30)
    train_df = history_df.select(*FEATURES, F.col("repeated").alias("label"))
    train(warehouse, MODEL_NAME, Pipeline(stages=[hasher, classifier]), train_df)
    scored_df = score(
        warehouse,
        MODEL_NAME,
        contacts_df.where(within("start_at", since)),
        "line_no",
        "repeated",
    )
    return log_report(
        MODEL_NAME,
        **compute_auc_metrics(
            warehouse.table(RISKS_TABLE).replace(scored_df).read(), "repeated"
        )
    )


def repeat_contact_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat risk score and actual label of each answered contact in the closing month."""
    warehouse = Warehouse.scratch(spark)
    score_repeat_contacts(
        Landing(spark, data_dir), warehouse, since=closing.CLOSING_FROM
    )
    return warehouse.table(RISKS_TABLE).read()
