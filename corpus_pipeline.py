"""Corpus pipeline from raw documents to token ids: language filtering, deduplication, decontamination and encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All but the last preserve the input columns, regardless of their names. Every stage accepts an
empty table. Rows with a null id are never treated as duplicates, and identical rows are kept or dropped together.
Null or empty text is dropped by the first stage and passes through all others. No stage truncates long text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.llm import bpe
from deskmill.llm.contamination import find_contamination
from deskmill.llm.languages import fit_language_model, held_out, identify_languages
from deskmill.llm.lines import remove_similar_lines
from deskmill.llm.minhash import drop_near_duplicates
from deskmill.llm.queries import read_table
from deskmill.llm.vocabularies import BPE_RANKS_FILE, vocabulary_path
from deskmill.llm.words import NON_WHITESPACE_PATTERN
from deskmill.tables.scratch import new_scratch_path, short_lived_scratch


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters or an ambiguous language, using a model trained on their labels."""
    model = fit_language_model(docs.where(~held_out()))
    return _unpack_metadata(
        identify_languages(_pack_metadata(docs), model).where(~F.col("rejected")), docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents that lose all their words, and update ``n_chars``."""
    is_changed = F.col("n_removed") > 0
    deduped_df = remove_similar_lines(_pack_metadata(docs)).withColumn(
        "text", F.col("kept_text")
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_metadata(
        deduped_df.where(~is_changed | F.col("text").rlike(NON_WHITESPACE_PATTERN)),
        docs,
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains a benchmark passage, since the surrounding text may leak the answer."""
    contamination_df = find_contamination(
        _pack_metadata(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(contamination_df.where(F.col("n_hit") == 0), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if the ids decode to the original text."""
    ranks_path = vocabulary_path(BPE_RANKS_FILE)
    decoded_df = bpe.decode(bpe.encode(_pack_metadata(docs), ranks_path), ranks_path)
    round_trip = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    token_cols = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": round_trip,
    }
    return _unpack_metadata(
        decoded_df.withColumns(token_cols), docs.drop(*token_cols), *token_cols
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_path = new_scratch_path(spark)
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operator output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unpack_metadata(
    packed_df: DataFrame, template_df: DataFrame, *extra_cols: str
) -> DataFrame:
    columns = (
        name if name == "text" else F.col("others")[name].alias(name)
        for name in template_df.columns
    )
    return packed_df.select(*columns, *extra_cols)
