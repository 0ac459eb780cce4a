"""Training, persistence, scoring and evaluation helpers shared by the two risk models."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.tables.warehouse import Warehouse

# Risk scores are rounded so that they are deterministic regardless of task completion order.
RISK_DECIMALS = 6
AUC_BINS = 1_000


def train(
    warehouse: Warehouse, model_name: str, pipeline: Pipeline, train_df: DataFrame
) -> None:
    """Fit a pipeline on string features and a boolean ``label``, and publish the model as ``model_name``.

    Identical examples are aggregated into one row with a ``weight``. One blank example per class is added
    as a prior, so that training succeeds even on empty or single-class data.
    """
    feature_cols = [column for column in train_df.columns if column != "label"]
    weighted_df = train_df.groupBy(*feature_cols, F.col("label").cast("double")).agg(
        F.count("*").alias("weight")
    )
    blank_features = (F.lit("").alias(column) for column in feature_cols)
    prior_df = warehouse.spark.range(2, numPartitions=1).select(
        *blank_features, F.col("id").cast("double"), F.lit(1)
    )
    model = pipeline.fit(weighted_df.union(prior_df))
    warehouse.publish_files(model_name, model.save)


def score(
    warehouse: Warehouse, model_name: str, df: DataFrame, *columns: str
) -> DataFrame:
    """Score ``df`` with the latest published version of ``model_name``, returning ``columns`` and ``risk``."""
    scored_df = PipelineModel.load(warehouse.files(model_name)).transform(df)
    return scored_df.select(
        *columns,
        F.round(vector_to_array("probability")[1], RISK_DECIMALS).alias("risk"),
    )


def compute_auc_metrics(
    scored_df: DataFrame, label_col: str
) -> dict[str, float | int | None]:
    """Return the labelled row count and ROC AUC from binned risk scores. AUC is None unless both classes occur."""
    bins = scored_df.where(filled(label_col)).groupBy(F.floor(F.col("risk") * AUC_BINS))
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(
        bins.agg(F.count_if(label_col), F.count_if(~F.col(label_col))).collect()
    ):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    total_pairs = positives * negatives
    return {
        "labelled": positives + negatives,
        "auc": concordant_pairs / total_pairs if total_pairs else None,
    }
