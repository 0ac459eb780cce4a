import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from deskmill.llm.token_counts import UnigramCounter, count_tokens
from deskmill.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows


def build_unigram_model(scores: dict[str, float], byte_fallback: bool) -> bytes:
    model = ModelProto()
    model.trainer_spec.byte_fallback = byte_fallback
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type="BYTE")
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return model.SerializeToString()


def test_score_ties_prefer_longest_last_piece_over_fewer_tokens():
    scores = {"▁": -1, "a": -1, "b": -1, "c": -9, "d": -1, "cd": -1, "abc": -2}
    assert UnigramCounter(build_unigram_model(scores, False)).count("abcd") == len(
        ["▁", "a", "b", "cd"]
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_sentencepiece_with_tied_scores(byte_fallback):
    rng = random.Random(3)
    for trial in range(200):
        letters = "abé▁" if trial % 2 else "abé"
        pieces = (
            rng.choice("abé▁") + "".join(rng.choices(letters, k=rng.randrange(4)))
            for _ in range(14)
        )
        model = build_unigram_model(
            {piece: -rng.randint(1, 4) for piece in pieces}, byte_fallback
        )
        counter = UnigramCounter(model)
        tokenizer = SentencePieceProcessor(model_proto=model)
        for text in (
            "".join(rng.choices("aabbé 😀", k=rng.randrange(100))) for _ in range(20)
        ):
            assert counter.count(text) == len(tokenizer.encode(text))


def test_counts_match_unigram_tokenizer_on_long_texts_with_fractional_scores():
    rng = random.Random(15)
    for _ in range(10):
        pieces = (
            rng.choice("abc▁") + "".join(rng.choices("abc", k=rng.randrange(5)))
            for _ in range(120)
        )
        scores = {
            piece: float(np.float32(-rng.uniform(2, 14)))
            for piece in (*"abc▁", *pieces)
        }
        counter = UnigramCounter(build_unigram_model(scores, False))
        tokenizer = Tokenizer(Unigram([("<unk>", 0.0), *scores.items()], 0))
        text = "".join(rng.choices("aabbcc ", k=200_000))
        assert counter.count(text) == len(
            tokenizer.encode(f" {text}".replace(" ", "▁"))
        )


def test_document_token_counts_match_unigram_tokenizer(spark, sample_dir):
    path = vocabulary_path(SENTENCEPIECE_MODEL_FILE)
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(model.get_piece_size())
    ]
    tokenizer = Tokenizer(Unigram(pieces, model.unk_id(), byte_fallback=True))
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
        + EDGE_CASE_ROWS
    )
    expected = [
        (doc_id, len(tokenizer.encode(model.normalize(text or ""))))
        for doc_id, text in rows
    ]
    assert sort_rows(
        count_tokens(documents(rows), f"file://{path}").drop("text")
    ) == sort_rows(expected)
