"""Language identification using error-correcting output codes.

Every language has a codeword. One logistic classifier over hashed byte n-grams predicts each bit, and loss-weighted
decoding picks the codeword nearest to the predictions, so a few bit errors do not change the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.frames import get_batch_texts, with_batch_columns

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_NGRAM_LENGTH = 4

_MAX_EXHAUSTIVE_LANGUAGES = 6
_TRAINING_STEPS = 200
_SAMPLING_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    """``codewords`` (+1/-1) and ``trust`` (decoding weights) have a row per language; ``weights`` has a column per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    feature_bits: int

    def margins(self, texts: list[bytes]) -> np.ndarray:
        return np.array(
            [
                extract_ngram_features(text, self.feature_bits) @ self.weights
                for text in texts
            ],
            np.float64,
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability from the per-bit losses, weighted by bit accuracy on that language."""
        rows = zip(self.codewords, self.trust, strict=True)
        distances = np.stack(
            [
                np.logaddexp(0, -margins * codeword) @ bit_weights
                for codeword, bit_weights in rows
            ],
            axis=1,
        )
        scores = np.exp(
            self.codewords.shape[1] * (distances.min(axis=1, keepdims=True) - distances)
        )
        return scores / scores.sum(axis=1, keepdims=True)


def held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to measure accuracy. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_language_model(
    labelled_docs: DataFrame, sample_size: int = 4000, feature_bits: int = 12
) -> LanguageModel:
    """Train on full texts and their ``lang`` labels, ignoring rows with a null label or no letters.

    Uses a balanced, stratified sample of at most ``sample_size`` rows, selected by a hash of id and text. Executors
    extract ``2 ** feature_bits`` features per row, so the texts are never collected to the driver.
    """
    valid_docs = labelled_docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER)
    )
    lang_counts = dict(
        valid_docs.groupBy("lang").count().limit(sample_size + 1).collect()
    )
    if len(lang_counts) > sample_size:
        raise ValueError(f"a sample of {sample_size} rows cannot hold every language")
    rows = (
        _sample_features(valid_docs, lang_counts, sample_size, feature_bits)
        if lang_counts
        else []
    )
    languages, classes = np.unique([row.lang for row in rows], return_inverse=True)
    features = np.frombuffer(
        b"".join(row.features for row in rows), np.float16
    ).reshape(-1, 1 << feature_bits)
    features = features.astype(np.float32)

    codewords = make_codewords(len(languages))
    weights = _fit_bit_classifiers(
        features,
        codewords[classes],
        1 / (np.bincount(classes)[classes] * len(languages)),
    )
    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, classes, features @ weights * codewords[classes] > 0)
    bit_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        tuple(languages.tolist()), codewords, weights, bit_weights, feature_bits
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Classify each text independently, adding ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``rejected``.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``. A text that is null or has no
    letters is labelled ``und`` with score 0. Both cases are rejected. A model with no languages labels every text
    ``und``, but rejects only those without letters. Ties are broken by language name, and long texts are not
    truncated.
    """

    def predict_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        has_letters = (
            pc.match_substring_regex(batch["text"], LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predictions = np.full(len(batch), UNDETERMINED, object)
        scores = np.zeros(len(batch))
        ambiguous = np.zeros(len(batch), bool)
        if model.languages and has_letters.any():
            probabilities = model.decode(
                model.margins(get_batch_texts(batch.filter(has_letters)))
            )
            second_best, best = np.sort(np.pad(probabilities, [(0, 0), (1, 0)]))[
                :, -2:
            ].T
            predictions[has_letters] = np.array(model.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letters], ambiguous[has_letters] = (
                best,
                best - second_best < min_score_gap,
            )
        return [predictions, scores, ambiguous, ambiguous | ~has_letters]

    return with_batch_columns(
        docs,
        predict_batch,
        "lang_pred string, score double, ambiguous boolean, rejected boolean",
    )


def make_codewords(n_languages: int) -> np.ndarray:
    """Build codewords that differ in at least half their bits: an exhaustive code for few languages, else Hadamard."""
    rows = np.arange(n_languages)[:, None]
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, (1 << n_languages) // 2) >> rows
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (n_languages - 1).bit_length()) & rows
        )
    return np.where(bits & 1, 1, -1).astype(np.float32)


def extract_ngram_features(text: bytes, feature_bits: int) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed byte n-grams, a vector with unit L2 norm."""
    data = np.frombuffer(b" %b " % text.lower(), np.uint8).astype(np.uint32)
    counts = np.zeros(1 << feature_bits, np.int64)
    ngrams = data
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        counts += np.bincount(
            ngrams * np.uint32(0x9E3779B1) >> 32 - feature_bits, minlength=len(counts)
        )
        ngrams = ngrams[:-1] << 8 | data[length:]
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


def _sample_features(
    docs: DataFrame, lang_counts: dict[str, int], sample_size: int, feature_bits: int
) -> list:
    def extract_features(batch: pa.RecordBatch) -> list[list[bytes]]:
        return [
            [
                extract_ngram_features(text, feature_bits).astype(np.float16).tobytes()
                for text in get_batch_texts(batch)
            ]
        ]

    lang_count = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    sample_rank = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
        * lang_count
    )
    sampled = docs.withColumn("turn", sample_rank).where(
        F.col("turn") < sample_size // len(lang_counts)
    )
    features = with_batch_columns(sampled, extract_features, "features binary").select(
        "turn", "lang", "features"
    )
    return features.orderBy("turn", "lang").limit(sample_size).collect()


def _fit_bit_classifiers(
    features: np.ndarray, bits: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression for all bits at once, using accelerated gradient descent.

    Unit-norm rows and sample weights that sum to 1 bound the curvature by 1/4, which allows a step size of 4.
    """
    scaled_targets = 4 * bits * sample_weights[:, None].astype(np.float32)
    weights = lookahead = np.zeros((features.shape[1], bits.shape[1]), np.float32)
    for step in range(_TRAINING_STEPS):
        error_probs = 0.5 - 0.5 * np.tanh(features @ lookahead * bits / 2)
        weights, previous_weights = (
            lookahead + ((scaled_targets * error_probs).T @ features).T,
            weights,
        )
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights
