"""Exceptions that abort a job before it publishes incorrect data."""


class SchemaMismatch(ValueError):
    """A feed or table does not match its declared schema."""


class QualityError(ValueError):
    """Rows violate a data quality rule enforced by a load."""


class UnreadableInputError(QualityError):
    """A landing file or one of its values is unreadable, and skipping it would lose data."""


class StepFailed(RuntimeError):
    """A named job step failed; the job can be resumed from ``step``."""

    def __init__(self, step: str):
        super().__init__(f"step {step!r} failed; the steps before it are published")
        self.step = step


class JobsFailed(RuntimeError):
    """Some jobs in a chain ultimately failed with ``errors``; the others completed and returned ``results``."""

    def __init__(self, errors: dict[str, Exception], results: dict[str, object]):
        super().__init__(
            f"jobs {list(errors)} failed; jobs {list(results)} are published"
        )
        self.errors = errors
        self.results = results
