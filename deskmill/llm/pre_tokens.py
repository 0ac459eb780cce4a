"""Pre-tokenization using tiktoken's Unicode letter and number classes, regardless of the ``regex`` version.

Each Unicode version adds letters and numbers, and the two packages follow different versions. Relying on the package
installed on an executor would make token ids for texts with these characters irreproducible, and different from the
ids a model expects.
"""

import sys
from functools import cache, cached_property

import numpy as np
import regex
from tiktoken import Encoding

OTHER, LETTER, NUMBER = range(3)

_CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+"}
# One placeholder per class. Each has that class in every Unicode version and is not used literally in any pattern.
_PLACEHOLDER_CODE_POINTS = np.array([ord("§"), ord("ª"), ord("²")], "<u4")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _all_unicode_chars() -> str:
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )


def _build_class_table(chars_by_class: dict[int, str]) -> np.ndarray:
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for class_id, characters in chars_by_class.items():
        classes[_code_points(characters)] = class_id
    return classes


@cache
def tiktoken_classes() -> np.ndarray:
    """Return tiktoken's character class for every code point.

    An encoding drops text that its pattern does not match, so encoding every character yields the members of a class.
    """
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    chars_by_class = {}
    for class_id, pattern in _CLASS_PATTERNS.items():
        encoding = Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        chars_by_class[class_id] = bytes(
            encoding.encode_ordinary(" ".join(_all_unicode_chars()))
        ).decode()
    return _build_class_table(chars_by_class)


class Splitter:
    """Splits text into the matches of a pattern, using the given character classes instead of those in ``regex``."""

    def __init__(self, pattern: str, classes: np.ndarray):
        self._pattern = regex.compile(pattern)
        self._classes = classes

    @cached_property
    def _disputed(self) -> np.ndarray:
        regex_chars_by_class = {
            class_id: "".join(regex.findall(pattern, _all_unicode_chars()))
            for class_id, pattern in _CLASS_PATTERNS.items()
        }
        return _build_class_table(regex_chars_by_class) != self._classes

    def split(self, text: str) -> list[str]:
        if (
            text.isascii()
            or not (
                is_mismatched := self._disputed[code_points := _code_points(text)]
            ).any()
        ):
            return self._pattern.findall(text)
        substituted_text = (
            np.where(
                is_mismatched,
                _PLACEHOLDER_CODE_POINTS[self._classes[code_points]],
                code_points,
            )
            .tobytes()
            .decode("utf-32-le")
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(substituted_text)
        ]
