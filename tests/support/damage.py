"""Generate copies of the feeds with far more dirty data than usual. All corruption is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from deskmill.sources.schemas import FEED_SCHEMAS

# Ingestion metadata columns that identify a row's source and position. The feeds always populate these.
PROTECTED_COLUMNS = {
    "line_no",
    "extract_no",
    "extracted_at",
    "loaded_at",
    "loaded_on",
    "snapshot_date",
    "workspace_id",
    "dataset_id",
    "feed",
    "kind",
    "channel",
    "file_name",
    "sheet",
    "row_no",
}
EDGE_CASE_STRINGS = (
    "",
    " ",
    "  ",
    ".0",
    "-",
    "0",
    "NULL",
    "nan",
    "None",
    "NA",
    "K",
    "true",
    "-1",
    "2.5",
    "-3.5",
    "32767.5",
    "1e3",
    "99999999999999999999",
    "202613",
    "31/2/2026",
    "1/2/2026",
    "2026-02-30",
    "2026-02-28 00:00:00",
    "24:00",
    "7:05",
    "46100.999999",
    "00000",
    "30-12-1899 8:00",
    "1-2-2026 12:05 a. m.",
    "1-2-2026 13:05 pm",
    "05-mar-26",
    "05-XYZ-26",
    "2026-03-31T23:59:59.9999999-03:00",
    "2026-02-30T10:00:00Z",
    'a;b,"c"\\',
    "one\ntwo",
    "one\r\ntwo\r",
    "\ttab",
    "ñ😀€",
    "[[7] [P012] [",
    "{:}",
    ":{1:",
    "<><3a><2b>",
    "FOLIO NC [1][2] a_b,folio_x",
    "**",
    "56912345678",
)
EDGE_CASE_TIMES = (
    (0, 0, 0),
    (8, 29, 59),
    (8, 30, 0),
    (9, 0, 0),
    (10, 30, 59),
    (17, 59, 59),
    (18, 0, 0),
    (23, 59, 59),
)


class DataCorruptor:
    """Randomly corrupts values at a given rate, seeded for reproducibility."""

    def __init__(self, seed: int, rate: float):
        self.dice = random.Random(seed)
        self.rate = rate

    def text(self, value: str) -> str:
        longer_variants = (
            f" {value}",
            f"{value} ",
            f"{value}.0",
            f"{value}\n",
            value * 9,
        )
        variants = (*longer_variants, value.upper(), value.lower(), value[:-1])
        return self.dice.choice(self.dice.choice((variants, EDGE_CASE_STRINGS)))

    def time(self, value: datetime) -> datetime:
        hour, minute, second = self.dice.choice(EDGE_CASE_TIMES)
        shifted = value + timedelta(
            days=self.dice.choice((0, 0, 0, 1, -1, 40, -40, -2500, 3300))
        )
        microsecond = self.dice.choice((0, 0, 500_000, 999_999))
        return shifted.replace(
            hour=hour, minute=minute, second=second, microsecond=microsecond
        )

    def value(self, value: Any, candidates: list[Any]) -> Any:
        """Return the value, or randomly replace it with null, a variant, another row's value or a hot key."""
        if isinstance(value, dict):
            value = {
                name: self.value(field_value, [field_value])
                for name, field_value in value.items()
            }
        elif isinstance(value, list):
            value = [self.value(element, value) for element in value]
        if self.dice.random() >= self.rate:
            return value
        if isinstance(value, str):
            variant = self.text(value)
        elif isinstance(value, datetime):
            variant = self.time(value)
        elif isinstance(value, list):
            variant = value[: self.dice.randrange(len(value) + 1)]
        elif isinstance(value, int) and not isinstance(value, bool):
            variant = self.dice.choice((0, -1, value + 1, 2**31 - 1))
        else:
            variant = value
        return self.dice.choice(
            (
                None,
                variant,
                variant,
                variant,
                self.dice.choice(candidates),
                candidates[len(candidates) // 2],
            )
        )


def write_corrupted_copy(
    source_dir: Path, target_dir: Path, seed: int = 1, rate: float = 0.12
) -> None:
    corruptor = DataCorruptor(seed, rate)
    for feed in FEED_SCHEMAS:
        table = pq.read_table(source_dir / f"{feed}.parquet")
        columns = {name: table[name].to_pylist() for name in table.column_names}
        for name, values in columns.items():
            if name not in PROTECTED_COLUMNS and (feed, name) != (
                "sheet_rows",
                "modified_at",
            ):
                columns[name] = [corruptor.value(value, values) for value in values]
        pq.write_table(
            pa.table(columns, schema=table.schema), target_dir / f"{feed}.parquet"
        )
