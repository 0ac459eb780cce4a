"""Licence text detection by diagonal voting, using only built-in Spark functions.

Each word n-gram that a document shares with a template votes for a *diagonal*: its position in the document minus its
position in the template. An exact match puts all its votes on one diagonal, and each inserted or deleted word shifts
the remaining votes to an adjacent one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmill.llm.frames import join_results, store, text_hash
from deskmill.llm.license_templates import TEMPLATES, Template
from deskmill.llm.words import (
    ALPHANUMERIC_PATTERN,
    TokenizedTexts,
    lower_ascii,
    extract_words,
)
from deskmill.tables.constants import create_single_row_df

# Broadcast the templates up to this total word count; above it, use a shuffle join.
MAX_BROADCAST_WORDS = 200_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 4,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the verified spans sorted by position.

    A span has ``start`` and ``stop`` (zero-based word offsets, end exclusive), ``label``, ``template`` (its index) and
    ``coverage``: the words that span and template share in order, as a fraction of the longer of the two. Words are
    alphanumeric runs, with A-Z lower-cased. Each exact match is a separate span, and only these have coverage 1.
    Partial matches whose diagonals are within ``max_drift`` words of each other are scored together.

    A null or empty text has no words and no spans. Rows with a null or duplicate ``doc_id`` are each scored on their
    own text. Long texts are scanned in full by the task that reads them.
    """
    template_lengths = TokenizedTexts(
        [template.text.encode() for template in templates],
        ALPHANUMERIC_PATTERN,
        lower=True,
    ).counts
    if not templates or template_lengths.min() < gram_words:
        raise ValueError(f"a scan needs templates, each of {gram_words} words or more")
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, gram_words)
    if template_lengths.sum() <= MAX_BROADCAST_WORDS:
        template_ngrams = F.broadcast(template_ngrams)

    words = extract_words(lower_ascii("text"), ALPHANUMERIC_PATTERN)
    tokenized = docs.select(
        "doc_id", text_hash().alias("text_hash"), words.alias("words")
    )
    with_counts = tokenized.withColumn("n_words", F.size("words").cast("long"))
    ngrams = with_counts.select(
        "doc_id",
        "text_hash",
        "n_words",
        _explode_ngrams(gram_words).alias("position", "gram"),
    )
    # Keep each text's first row even if it is unmatched, so the same scan also provides the word count.
    is_vote = F.isnotnull("template")
    is_first = F.zeroifnull("position") == 0
    joined = ngrams.withColumn("gram_hash", F.xxhash64("gram")).join(
        template_ngrams, "gram_hash", "left"
    )
    scanned = store(joined.where(is_vote | is_first))
    spans = _verify_bands(
        _merge_adjacent_diagonals(
            _aggregate_diagonal_votes(scanned.where(is_vote)), gram_words, max_drift
        ),
        gram_words,
    )

    span = F.struct("start", "stop", "label", "template", "coverage")
    doc_spans = spans.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(span)).alias("licenses")
    )
    word_counts = scanned.where(is_first).select("doc_id", "text_hash", "n_words")
    grouped = word_counts.unionByName(doc_spans, allowMissingColumns=True).groupBy(
        "doc_id", "text_hash"
    )
    licenses = F.coalesce(F.first("licenses", ignorenulls=True), F.array()).alias(
        "licenses"
    )
    return join_results(docs, grouped.agg(F.max("n_words").alias("n_words"), licenses))


_MATCH_COLUMNS = ("doc_id", "text_hash", "template", "label", "length", "min_coverage")


def _explode_ngrams(gram_words: int) -> Column:
    """Explode ``words`` into one row per n-gram with its position, or a single null row if there are no n-grams."""
    count = F.greatest(F.size("words") - gram_words + 1, F.lit(0))
    shifted = (
        F.slice("words", offset + 1, count).alias(f"word_{offset}")
        for offset in range(gram_words)
    )
    return F.posexplode_outer(F.arrays_zip(*shifted))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    template_structs = (
        F.struct(
            F.lit(index).alias("template"),
            F.lit(template.label).alias("label"),
            F.lit(float(template.min_coverage)).alias("min_coverage"),
            F.lit(template.text).alias("text"),
        )
        for index, template in enumerate(templates)
    )
    tokenized = create_single_row_df(
        spark, F.inline(F.array(*template_structs))
    ).withColumn("words", extract_words(lower_ascii("text"), ALPHANUMERIC_PATTERN))
    ngrams = _explode_ngrams(gram_words).alias("template_position", "template_gram")
    template_ngrams = tokenized.select(
        "template", "label", "min_coverage", F.size("words").alias("length"), ngrams
    )
    return template_ngrams.withColumn("gram_hash", F.xxhash64("template_gram"))


def _aggregate_diagonal_votes(votes: DataFrame) -> DataFrame:
    """Collect each diagonal's votes, at most one per template position, comparing words to exclude hash collisions."""
    diagonal = (F.col("position") - F.col("template_position")).alias("diagonal")
    vote = F.when(
        F.col("gram") == F.col("template_gram"),
        F.struct("position", "template_position"),
    )
    return (
        votes.groupBy(*_MATCH_COLUMNS, diagonal)
        .agg(F.collect_set(vote).alias("votes"))
        .where(F.size("votes") > 0)
    )


def _merge_adjacent_diagonals(
    diagonals: DataFrame, gram_words: int, max_drift: int
) -> DataFrame:
    """Merge nearby partially matched diagonals into bands, and keep bands with enough votes for ``min_coverage``."""
    is_exact_match = F.size("votes") == F.col("length") - gram_words + 1
    window = Window.partitionBy(*_MATCH_COLUMNS, "whole").orderBy("diagonal")
    continues_band = ~F.col("whole") & (
        F.col("diagonal") - F.lag("diagonal").over(window) <= max_drift
    )
    return (
        diagonals.withColumn("whole", is_exact_match)
        .withColumn("opens", F.when(continues_band, 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(window))
        .groupBy(*_MATCH_COLUMNS, "whole", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
        .where(F.size("votes") * gram_words >= F.col("min_coverage") * F.col("length"))
    )


def _verify_bands(bands: DataFrame, gram_words: int) -> DataFrame:
    """Return each band's best chain of votes, if it meets ``min_coverage``.

    A chain's positions increase in both the document and the template. Votes are processed in document order, keeping
    the best chain that ends at each template position.
    """

    def make_chain(covered: Column, start: Column, last: Column) -> Column:
        return F.struct(
            covered.alias("covered"), start.alias("start"), last.alias("last")
        )

    def update_chains(chains: Column, vote: Column) -> Column:
        def extend_chain(chain: Column, template_position: Column) -> Column:
            step = F.least(
                vote.template_position - template_position,
                vote.position - chain.last,
                F.lit(gram_words),
            )
            return F.when(
                (chain.covered > 0) & (step > 0),
                make_chain(chain.covered + step, chain.start, vote.position),
            )

        new_chain = make_chain(F.lit(gram_words), vote.position, vote.position)
        best = F.greatest(new_chain, F.array_max(F.transform(chains, extend_chain)))
        return F.transform(
            chains,
            lambda chain, i: F.when(
                i == vote.template_position, F.greatest(chain, best)
            ).otherwise(chain),
        )

    initial_chains = F.array_repeat(
        make_chain(F.lit(0), F.lit(0), F.lit(0)), F.col("length")
    )
    chains = bands.select(
        *_MATCH_COLUMNS,
        F.inline(
            F.array(F.array_max(F.aggregate("votes", initial_chains, update_chains)))
        ),
    )
    return chains.withColumns(
        {
            "start": F.col("start").cast("long"),
            "stop": (F.col("last") + gram_words).cast("long"),
            "coverage": F.col("covered")
            / F.greatest("length", F.col("last") + gram_words - F.col("start")),
        }
    ).where(F.col("coverage") >= F.col("min_coverage"))
