"""Locate and load tokenizer files."""

import base64
import os

from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"{directory or os.environ[TOKENIZER_DIR_ENV_VAR]}/{filename}"


def read_vocabulary_file(spark: SparkSession, path: str) -> bytes:
    """Read a file from the driver's local filesystem, or through Spark if the path has a URI scheme."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Load BPE ranks from a file with one base64 token and rank per line. All 256 single-byte tokens are required."""
    lines = (
        line.split()
        for line in read_vocabulary_file(spark, path).splitlines()
        if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: it lacks some single bytes"
        )
    return ranks
