"""Column contracts for parsing raw text into typed columns and validating rows before loading."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from deskmill.functions.columns import matching_labels
from deskmill.functions.encoding import fit_code_page, has_non_cp1252_chars
from deskmill.functions.identifiers import repair_numeric_id
from deskmill.functions.parsing import parse_decimal, standardize_timestamp
from deskmill.functions.text import normalize_nulls

Conversion = Callable[[Column], Column]

SMALLINT_RANGE = (-32768, 32767)


def unchanged(value: Column) -> Column:
    return value


def make_integer_parser(rounding: Literal["half_even", "half_up", "cut"]) -> Conversion:
    """Return a parser from decimal strings to ``bigint``. The rounding mode varies by source system."""
    round_fn = {"half_even": F.bround, "half_up": F.round, "cut": unchanged}[rounding]
    return lambda text: round_fn(parse_decimal(text)).cast("bigint")


@dataclass(frozen=True)
class ColumnSpec:
    """Rules for cleaning, parsing and validating one column. ``source`` defaults to ``target``.

    Violations are named ``<source>:<rule>``, where the rule is null, type, range, allowed,
    code_page or width. ``on_error``, ``on_overflow`` and ``code_page`` can coerce an invalid value
    instead of reporting an error.
    """

    target: str
    source: str | None = None
    clean: Conversion = unchanged
    parse: Conversion = unchanged
    required: bool = False
    on_error: Literal["reject", "null"] = "reject"
    bounds: tuple[int, int] | None = None
    allowed: Sequence[str] | None = None
    code_page: Literal["ignore", "replace", "reject"] = "ignore"
    width: int | None = None
    on_overflow: Literal["reject", "cut", "null"] = "reject"

    def errors(self, text: Column, value: Column) -> dict[str, Column]:
        """Map each validation rule's name to a condition that is true when the rule is violated."""
        rules = {}
        if self.required:
            rules["null"] = text.isNull()
        if self.parse is not unchanged and self.on_error == "reject":
            rules["type"] = text.isNotNull() & value.isNull()
        if self.bounds:
            rules["range"] = ~value.between(*self.bounds)
        if self.allowed:
            rules["allowed"] = ~value.isin(*self.allowed)
        if self.code_page == "reject":
            rules["code_page"] = has_non_cp1252_chars(value)
        if self.width and self.on_overflow == "reject":
            rules["width"] = F.length(value) > self.width
        return {
            f"{self.source or self.target}:{rule}": violated
            for rule, violated in rules.items()
        }

    def fitted(self, value: Column) -> Column:
        """Apply the configured code page replacement and overflow handling to a parsed value."""
        if self.code_page == "replace":
            value = fit_code_page(value)
        if self.width and self.on_overflow == "cut":
            return F.substring(value, 1, self.width)
        if self.width and self.on_overflow == "null":
            return F.when(F.length(value) <= self.width, value)
        return value


def column_spec_from_field(field: StructField, name: str) -> ColumnSpec:
    """Build a ``ColumnSpec`` from a SQL column definition such as ``varchar(8) NOT NULL``.

    Values are trimmed and null markers become null. Dates and timestamps may use any common format,
    and integers may have the ``.0`` suffix that spreadsheets add.
    """
    dtype = field.dataType

    def parse(text: Column) -> Column:
        if isinstance(dtype, DateType | TimestampNTZType | TimestampType):
            return standardize_timestamp(text).cast(dtype)
        return (
            repair_numeric_id(text) if isinstance(dtype, IntegralType) else text
        ).try_cast(dtype)

    return ColumnSpec(
        name,
        clean=lambda text: normalize_nulls(F.trim(text)),
        parse=unchanged if isinstance(dtype, StringType | VarcharType) else parse,
        required=not field.nullable,
        width=dtype.length if isinstance(dtype, VarcharType) else None,
    )


def build_source_schema(contract: Sequence[ColumnSpec]) -> StructType:
    """Return an all-string schema for the contract's source columns."""
    names = dict.fromkeys(spec.source or spec.target for spec in contract)
    return StructType([StructField(name, StringType()) for name in names])


def _prepare_conversions(
    df: DataFrame, contract: Sequence[ColumnSpec]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the DataFrame with cleaned and parsed columns added, and each rule's violation condition."""
    cleaned_cols = {
        f"_text_{spec.target}": spec.clean(F.col(spec.source or spec.target))
        for spec in contract
    }
    parsed_cols = {
        f"_value_{spec.target}": spec.parse(F.col(f"_text_{spec.target}"))
        for spec in contract
    }
    rules = {}
    for spec, cleaned_col, parsed_col in zip(
        contract, cleaned_cols, parsed_cols, strict=True
    ):
        rules.update(spec.errors(F.col(cleaned_col), F.col(parsed_col)))
    return df.withColumns(cleaned_cols).withColumns(parsed_cols), rules


def convert_columns(
    df: DataFrame, contract: Sequence[ColumnSpec], keep: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Return the ``keep`` columns, the converted columns and ``errors``, an ordered array of violations.

    Invalid rows also retain their source values as JSON in ``raw``, so they can be fixed and resubmitted.
    """
    converted_df, rules = _prepare_conversions(df, contract)
    source_struct = F.struct(
        *dict.fromkeys(spec.source or spec.target for spec in contract)
    )
    return converted_df.withColumn("errors", matching_labels(rules)).select(
        *keep,
        *(
            spec.fitted(F.col(f"_value_{spec.target}")).alias(spec.target)
            for spec in contract
        ),
        "errors",
        F.when(F.size("errors") > 0, F.to_json(source_struct)).alias("raw"),
    )


def flag_violations(
    df: DataFrame, contract: Sequence[ColumnSpec], row_id: str = "line_no"
) -> DataFrame:
    """Return the row ID and one boolean column per contract rule, true where the rule is violated."""
    converted_df, rules = _prepare_conversions(df, contract)
    return converted_df.select(
        row_id,
        *(violated.alias(name.replace(":", "_")) for name, violated in rules.items()),
    )


def split_rejects(converted_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``convert_columns`` output into valid and rejected rows, so a bad row does not fail the batch."""
    is_valid = F.size("errors") == 0
    return converted_df.where(is_valid).drop("errors", "raw"), converted_df.where(
        ~is_valid
    )
