import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskmill.llm.languages import (
    LanguageModel,
    fit_language_model,
    held_out,
    identify_languages,
    make_codewords,
)
from deskmill.llm.queries import language_id
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows


def labelled(spark, alphabets, per_language=20):
    rng = random.Random(6)
    texts = [
        ("".join(rng.choices(letters + " ", k=200)), letters)
        for letters in alphabets * per_language
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    rows += [(None, None, "none"), (1, "12", "none"), (2, "a", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 16, 40])
def test_codewords_have_large_hamming_distance_and_correct_bit_errors(languages):
    codewords = make_codewords(languages)
    min_distance = min(
        (left != right).sum() for left, right in combinations(codewords, 2)
    )
    assert (
        2 * min_distance > codewords.shape[1]
        and (codewords.min(axis=0) < codewords.max(axis=0)).all()
    )
    corrupted = codewords * np.where(
        np.arange(codewords.shape[1]) < (min_distance - 1) // 2, -1, 1
    )
    model = LanguageModel(
        (), codewords, np.zeros(0), np.full(codewords.shape, 1 / codewords.shape[1]), 1
    )
    assert model.decode(corrupted).argmax(axis=1).tolist() == list(range(languages))


def test_predictions_match_reference_loss_weighted_decoding():
    rng = np.random.default_rng(16)
    codewords = make_codewords(4)
    weights = 3 * rng.normal(size=(64, 7)).astype(np.float32)
    decoding_weights = rng.dirichlet([0.3] * 7, 4)
    texts = [
        "".join(rng.choice(list("aBcé 字"), rng.integers(1, 60))) + "x"
        for _ in range(100)
    ]

    def compute_losses(text: str, loss_weights: np.ndarray) -> list[float]:
        data = f" {text} ".encode().lower()
        ngrams = [
            data[i : i + length]
            for length in range(1, 5)
            for i in range(len(data) - length + 1)
        ]
        bucket_counts = Counter(
            int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 26 for ngram in ngrams
        )
        margins = sum(
            math.sqrt(count / len(ngrams)) * weights[bucket]
            for bucket, count in bucket_counts.items()
        )
        return [
            sum(np.log1p(np.exp(-margins * codeword)) * weight)
            for codeword, weight in zip(codewords, loss_weights, strict=True)
        ]

    model = LanguageModel(tuple("wxyz"), codewords, weights, decoding_weights, 6)
    for row in identify_languages(documents(enumerate(texts)), model).collect():
        losses = compute_losses(row.text, decoding_weights)
        confidence = 1 / sum(math.exp(7 * (min(losses) - loss)) for loss in losses)
        assert (row.lang_pred, row.score) == (
            "wxyz"[np.argmin(losses)],
            pytest.approx(confidence, rel=1e-3),
        )
    assert any(
        np.argmin(compute_losses(text, decoding_weights))
        != np.argmin(compute_losses(text, np.ones((4, 7))))
        for text in texts
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    masked_df = docs.withColumn(
        "lang", F.when(held_out(), "xx").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        language_id(spark, str(tmp_path))
        .join(docs, "doc_id")
        .where("held_out")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97
    assert np.mean([row.ambiguous for row in rows]) <= 0.01
    assert all(row.lang_pred != "xx" and 0 <= row.score <= 1 for row in rows)


def test_classifies_many_languages_with_bounded_training_sample(spark):
    alphabets = ["abc", "cde", "efg", "ghi", "ijk", "αβγ", "где", "漢字語", "klm"]
    docs = labelled(spark, alphabets, per_language=40)
    predictions_df = identify_languages(
        docs.where(F.col("lang").isin(alphabets)),
        fit_language_model(docs, sample_size=90),
    )
    assert predictions_df.where(
        (F.col("lang") != F.col("lang_pred")) | F.col("rejected")
    ).isEmpty()


def test_text_without_letters_is_undetermined_and_ties_are_ambiguous():
    zero_weight_model = LanguageModel(
        ("a", "b"), make_codewords(2), np.zeros((16, 1), np.float32), np.ones((2, 1)), 4
    )
    for row in identify_languages(
        documents([*EDGE_CASE_ROWS, (1, "12 + 3 = 😀")]), zero_weight_model
    ).collect():
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row[2:] == (
            ("a", 0.5, True, True) if has_letters else ("und", 0.0, False, True)
        )


@pytest.mark.parametrize(
    ("alphabets", "verdict"), [([], ("und", 0.0)), (["abc"], ("abc", 1.0))]
)
def test_model_with_at_most_one_language_accepts_text_with_letters(
    spark, alphabets, verdict
):
    model = fit_language_model(labelled(spark, alphabets))
    assert sort_rows(identify_languages(documents([(1, "xyz")]), model)) == [
        (1, "xyz", *verdict, False, False)
    ]
