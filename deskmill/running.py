"""Shared job utilities: running named steps, submitting concurrent actions and logging run reports."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from deskmill.errors import JobsFailed, StepFailed

log = logging.getLogger("deskmill")

Report = dict[str, Any]

MAX_CONCURRENT_ACTIONS = 8


def log_report(job_name: str, **figures: Any) -> Report:
    """Log a job's metrics and return them as a report."""
    log.info("%s: %s", job_name, figures)
    return figures


def run_steps(
    steps: Mapping[str, Callable[[], Any]],
    start_at: str | None = None,
    only: str | None = None,
) -> Report:
    """Run steps in order, stopping at the first failure. Use ``start_at`` to resume or ``only`` to run one step."""
    results = {}
    for name in _select_steps(list(steps), start_at, only):
        try:
            results[name] = steps[name]()
        except Exception as error:
            raise StepFailed(name) from error
    return results


def run_chain(
    jobs: Mapping[str, Callable[[], Any]], only: str | None = None, attempts: int = 1
) -> Report:
    """Run all jobs in order, or the one named by ``only``, trying each up to ``attempts`` times.

    Every attempt is logged. If a job exhausts its attempts, the remaining jobs run before ``JobsFailed`` is raised.
    """
    results, errors = {}, {}
    for name in _select_steps(list(jobs), None, only):
        for attempt in range(1, max(attempts, 1) + 1):
            try:
                results[name] = jobs[name]()
            except Exception as error:
                errors[name] = error
                log.error(
                    "job %s failed in attempt %d of %d: %s",
                    name,
                    attempt,
                    attempts,
                    error,
                )
            else:
                errors.pop(name, None)
                log.info("job %s succeeded in attempt %d", name, attempt)
                break
    if errors:
        raise JobsFailed(errors, results) from next(iter(errors.values()))
    return results


def only_warning(name: str, step: Callable[[], Report]) -> Report:
    """Run a step with no downstream dependents. On failure, log a warning and return the error in the report."""
    try:
        return step()
    except Exception as error:
        log.warning("%s failed, and the run goes on without it: %s", name, error)
        return {"failed": str(error)}


def _select_steps(
    step_names: list[str], start_at: str | None, only: str | None
) -> list[str]:
    requested_step = only or start_at
    if requested_step is None:
        return step_names
    if requested_step not in step_names:
        raise ValueError(f"unknown step {requested_step!r}; the steps are {step_names}")
    return [only] if only else step_names[step_names.index(requested_step) :]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
