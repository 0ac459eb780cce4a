"""Shared constants and helpers for interpreting case extracts and the case log."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnLike, as_column, is_true, recode
from deskmill.functions.text import trim_to_null
from deskmill.functions.times import literal
from deskmill.operators.ranking import keep_last_ingested
from deskmill.running import log
from deskmill.tables.scratch import materialize

# The three feeds of the case log.
HISTORY = "historial"
COMMENTS = "comentario"
MAILS = "correo"
STATUS_FIELD = "Estado"

# Terminal statuses grouped by reporting status; any other status is reported as in progress.
TERMINAL_STATUS_GROUPS = {
    "Finalizado": ("Cerrado", "Resuelto", "Finalizado"),
    "Cancelado": ("Cancelado", "Canceled"),
    "Rechazado": ("Rechazado",),
}
TERMINAL_STATUSES = [
    status for statuses in TERMINAL_STATUS_GROUPS.values() for status in statuses
]
IN_PROGRESS = "En proceso"
# For these statuses, a missing end time falls back to the last modification time.
STATUSES_ENDED_AT_MODIFICATION = ("Cancelado", "Cerrado", "Resuelto")

GROUPING_CASE = "Caso Agrupador"
MAIL_CASE = "Caso Comercial II"
INTERNAL_CASE = "Caso Interno"
COMMERCIAL_CASE = "Caso Comercial"


def latest_cases(extracts: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each case."""
    return keep_last_ingested(extracts, "case_id")


def filter_log_feed(case_log: DataFrame, feed: str) -> DataFrame:
    """Filter the case log to one of its three feeds."""
    return case_log.where(F.col("feed") == feed)


def extract_status_changes(case_log: DataFrame) -> DataFrame:
    """Return ``case_id``, ``logged_at`` and the new ``status`` for each status change, dropping rows with nulls."""
    changes = filter_log_feed(case_log, HISTORY).where(
        F.trim("field_name") == STATUS_FIELD
    )
    return changes.select(
        "case_id", "logged_at", trim_to_null("new_value").alias("status")
    ).dropna()


def is_terminal_status(status: ColumnLike = "status") -> Column:
    """Check whether a status is terminal. Null and unknown statuses evaluate to false."""
    return is_true(as_column(status).isin(TERMINAL_STATUSES))


def general_status() -> Column:
    """Map a case's status to one of the four reporting statuses."""
    return recode(
        (
            (F.col("status").isin(*statuses), group)
            for group, statuses in TERMINAL_STATUS_GROUPS.items()
        ),
        IN_PROGRESS,
    )


def resolved_or_closed_at() -> Column:
    """Return ``resolved_at``, falling back to ``closed_at``."""
    return F.coalesce("resolved_at", "closed_at")


def effective_close(as_of: datetime) -> Column:
    """Return the end time used to measure a case's duration, or ``as_of`` if it is still open."""
    fallback_end = F.when(
        F.col("status").isin(*STATUSES_ENDED_AT_MODIFICATION), F.col("modified_at")
    )
    return F.coalesce(resolved_or_closed_at(), fallback_end.otherwise(literal(as_of)))


def filter_to_calendar_range(cases: DataFrame, in_range: Column, job: str) -> DataFrame:
    """The cases whose dates the working calendar covers; the log says how many are left out."""
    materialized = materialize(cases)
    excluded_count = materialized.where(~in_range).count()
    level = logging.WARNING if excluded_count else logging.INFO
    log.log(
        level,
        "%s: %d cases are left out for dates outside the working calendar",
        job,
        excluded_count,
    )
    return materialized.where(in_range)
