"""Case- and accent-insensitive text classification using ordered rules."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import all_of, recode
from deskmill.functions.text import contains_any, fold


@dataclass(frozen=True)
class TextRule:
    """A rule that assigns ``label`` to rows whose ``column`` contains any of ``phrases``.

    Phrases must be lowercase and unaccented. ``match`` selects substring, whole-word or
    semicolon-delimited item matching. ``where`` adds equality conditions on other columns.
    """

    label: str
    column: str
    phrases: tuple[str, ...]
    match: Literal["anywhere", "word", "item"] = "anywhere"
    where: Mapping[str, str] = field(default_factory=dict)

    def condition(self, normalized_text: Column) -> Column:
        """Return whether a row matches the rule, given the column's normalized text."""
        pattern = "|".join(map(re.escape, self.phrases))
        if self.match == "word":
            is_match = normalized_text.rlike(
                rf"(?:\A|[^\p{{L}}\p{{N}}_])(?:{pattern})(?![\p{{L}}\p{{N}}_])"
            )
        elif self.match == "item":
            is_match = normalized_text.rlike(rf"(?:\A|;) *(?:{pattern}) *(?:;|\z)")
        else:
            is_match = contains_any(normalized_text, self.phrases)
        return (
            all_of(F.col(name) == value for name, value in self.where.items())
            & is_match
        )


def classify_text(
    df: DataFrame, rules: Sequence[TextRule], output_col: str
) -> DataFrame:
    """Add the label of the first matching rule, or null. Each text column is normalized only once."""
    normalized_cols = {rule.column: f"_folded_{rule.column}" for rule in rules}
    label = recode(
        [
            (rule.condition(F.col(normalized_cols[rule.column])), rule.label)
            for rule in rules
        ]
    )
    normalized_df = df.withColumns(
        {alias: fold(name) for name, alias in normalized_cols.items()}
    )
    return normalized_df.withColumn(output_col, label).drop(*normalized_cols.values())
