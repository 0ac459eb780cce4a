"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text. The Viterbi pass over those matches tracks only the
best score and its token count, so it needs no backpointers or token ids.
"""

import re
from collections.abc import Callable
from functools import cached_property, lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from deskmill.llm.frames import get_batch_texts, with_batch_columns
from deskmill.llm.vocabularies import read_vocabulary_file

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
WORD_CACHE_SIZE = 1 << 18
MAX_CACHED_WORD_LENGTH = 64

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each text's best-scoring segmentation under a SentencePiece vocabulary.

    Applies the model file's normalizer, then follows the Unigram model of the ``tokenizers`` library. Ties go to the
    segmentation with the longest final piece. An out-of-vocabulary character scores ten below the lowest-scoring
    piece. With byte fallback it counts as one token per UTF-8 byte; otherwise consecutive unknown characters count as
    one token. BOS and EOS tokens are not counted. Scores accumulate in double precision. SentencePiece accumulates in
    single precision, so it may break near ties in long texts differently. A BPE model's native count differs from both.

    Null or empty text has zero tokens. Each row is counted independently, without truncation.
    """
    counter = UnigramCounter(read_vocabulary_file(docs.sparkSession, model_path))

    def count_batch_tokens(batch: pa.RecordBatch) -> list[list[int]]:
        return [
            [
                counter.count(text.decode(errors="replace"))
                for text in get_batch_texts(batch)
            ]
        ]

    return with_batch_columns(docs, count_batch_tokens, "n_tokens long")


class UnigramCounter:
    """Counts tokens using the pieces and scores of a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        self._scores = scores
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = any(map(processor.is_byte, ids))
        # If no token crosses a word boundary, words can be counted independently and their counts cached.
        self._by_word = (SPACE in scores or self._byte_fallback) and all(
            map(_WORD.fullmatch, scores)
        )

    def count(self, text: str) -> int:
        normalized = self._processor.normalize(text)
        words = _WORD.findall(normalized) if self._by_word else [normalized]
        cached = self._cached_viterbi
        uncached = self._viterbi
        return sum(
            [
                cached(word) if len(word) <= MAX_CACHED_WORD_LENGTH else uncached(word)
                for word in words
            ]
        )

    @cached_property
    def _cached_viterbi(self) -> Callable[[str], int]:
        return lru_cache(WORD_CACHE_SIZE)(self._viterbi)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    def _viterbi(self, text: str) -> int:
        """Return the token count of the best-scoring segmentation.

        Matches arrive by end position, longest first, so updating only on a strictly higher score resolves ties to
        the longest final piece.
        """
        best_scores = [0.0] + [float("-inf")] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_positions = [
            i for i in range(len(text) - 1, -1, -1) if text[i] not in self._scores
        ]
        unknown_run_end = -1

        def consume_unknowns_before(position: int) -> None:
            nonlocal unknown_run_end
            while unknown_positions and unknown_positions[-1] < position:
                i = unknown_positions.pop()
                if best_scores[i] + self._unknown_score > best_scores[i + 1]:
                    n_tokens = (
                        len(text[i].encode())
                        if self._byte_fallback
                        else int(unknown_run_end != i)
                    )
                    best_scores[i + 1], counts[i + 1] = (
                        best_scores[i] + self._unknown_score,
                        counts[i] + n_tokens,
                    )
                    unknown_run_end = i + 1

        for last_idx, (length, score) in self._automaton.iter(text):
            if unknown_positions:
                consume_unknowns_before(last_idx)
            end = last_idx + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], counts[end] = score, counts[end - length] + 1
        consume_unknowns_before(len(text))
        return counts[-1]
