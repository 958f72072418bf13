"""Run log that records the timing, status and row counts of each job run."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aeromart.operators.derive import with_audit_columns
from aeromart.operators.ordering import deduplicate_latest
from aeromart.sources import schemas
from aeromart.sources.readers import create_local_dataframe
from aeromart.sources.warehouse import TableSpec, Warehouse

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Append-only: a run adds one entry when it starts and another when it ends.
RUN_LOG_TABLE = TableSpec("run_log", schemas.RUN_LOG)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def format_error(error: BaseException) -> str:
    """Format an exception's type and message for the run log."""
    return f"{type(error).__name__}: {error}"


@dataclass(frozen=True)
class LoadCounts:
    """The number of rows read, written and rejected by a load."""

    rows_in: int | None = None
    rows_out: int | None = None
    rows_rejected: int | None = None


@dataclass
class Run:
    """One execution of a job. The job sets ``counts`` before it ends."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=utc_now)
    counts: LoadCounts = LoadCounts()

    def stamp(self, df: DataFrame, source: str) -> DataFrame:
        """Add audit columns recording ``source`` and this run's ID and start time."""
        return with_audit_columns(df, source, self.run_id, self.started_at)


class RunLog:
    """Reads and appends to a warehouse's run log table."""

    def __init__(self, warehouse: Warehouse):
        self._entries = warehouse.table(RUN_LOG_TABLE)

    def read(self) -> DataFrame:
        """Return the latest entry for each run. A run that was killed stays RUNNING."""
        return deduplicate_latest(self._entries.read(), ["run_id"], ["ended_at"])

    def has_succeeded(self, job_name: str) -> bool:
        """Return whether the job has at least one successful run."""
        is_success = (col("job_name") == job_name) & (col("run_status") == SUCCESS)
        return not self._entries.read().filter(is_success).isEmpty()

    def record(self, entries: DataFrame) -> None:
        """Append log entries for any number of runs."""
        self._entries.append(entries)

    @contextmanager
    def run(
        self, job_name: str, system_name: str, run: Run | None = None
    ) -> Iterator[Run]:
        """Log a run as RUNNING on entry, then as SUCCESS or FAILED (with the error) on exit."""
        run = run or Run()

        def log_status(status: str, error_message: str | None = None) -> None:
            entry = {
                "run_id": run.run_id,
                "job_name": job_name,
                "system_name": system_name,
                "started_at": run.started_at,
                "ended_at": (
                    None if status == RUNNING else max(utc_now(), run.started_at)
                ),
                "run_status": status,
                "error_message": error_message,
                **asdict(run.counts),
            }
            self.record(
                create_local_dataframe(
                    self._entries.spark, [entry], RUN_LOG_TABLE.columns
                )
            )

        log_status(RUNNING)
        try:
            yield run
        except Exception as error:
            log_status(FAILED, format_error(error))
            raise
        log_status(SUCCESS)
