"""Run and step audit rows written by the loading job.

Run events are appended (``start`` then ``end``), never updated, so the log
needs no in-place update; ``runs.run_rows`` collapses them to one row per
run. Step rows are collected during the run (one small dict per step) and
appended together when the run ends or fails.
"""

from __future__ import annotations

import datetime as _dt
import logging
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloader.sources.tables import TableStore

log = logging.getLogger(__name__)

MARKS_TABLE = "pipeline_watermarks"
RUNS_TABLE = "pipeline_runs"
STEPS_TABLE = "pipeline_run_steps"

MARKS_SCHEMA = "source_name string, last_watermark string, updated_at timestamp_ntz"
RUN_EVENTS_SCHEMA = ("run_id string, event string, at timestamp_ntz, status string, "
                     "error_message string")
STEPS_SCHEMA = ("run_id string, step_name string, row_count_in bigint, row_count_out bigint, "
                "quarantined_count bigint, started_at timestamp_ntz, completed_at timestamp_ntz, "
                "status string, error_message string")
METADATA_TABLES = {MARKS_TABLE: MARKS_SCHEMA, RUNS_TABLE: RUN_EVENTS_SCHEMA,
                   STEPS_TABLE: STEPS_SCHEMA}


def now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def setup_metadata(store: TableStore) -> dict[str, bool]:
    """Create the watermark, run and step tables with fixed types if absent."""
    return {t: store.create_if_absent(t, s) for t, s in METADATA_TABLES.items()}


def counted(df: DataFrame, name: str, **extra) -> tuple[DataFrame, Observation]:
    """Attach an observation counting rows (and ``extra`` metrics) as they are written."""
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")] + [v.alias(k) for k, v in extra.items()]
    return df.observe(obs, *metrics), obs


class RunAudit:
    def __init__(self, store: TableStore, run_id: str):
        self.store = store
        self.run_id = run_id
        self.steps: list[dict] = []

    def _event(self, event: str, status: str, error: str | None = None) -> None:
        row = [(self.run_id, event, now(), status, error)]
        self.store.append(RUNS_TABLE, self.store.spark.createDataFrame(row, RUN_EVENTS_SCHEMA))

    def start(self) -> None:
        self._event("start", "RUNNING")

    def end(self, error: BaseException | None = None) -> None:
        self.flush_steps()
        if error is None:
            self._event("end", "SUCCESS")
        else:
            self._event("end", "FAILED", f"{type(error).__name__}: {error}")

    def flush_steps(self) -> None:
        if self.steps:
            df = self.store.spark.createDataFrame(
                [tuple(s[k] for k in ("run_id", "step_name", "row_count_in", "row_count_out",
                                      "quarantined_count", "started_at", "completed_at",
                                      "status", "error_message")) for s in self.steps],
                STEPS_SCHEMA)
            self.store.append(STEPS_TABLE, df)
            self.steps = []

    @contextmanager
    def step(self, name: str):
        """Time a step; the body fills ``counts`` (row_count_in/out, quarantined_count)."""
        counts = {"row_count_in": 0, "row_count_out": 0, "quarantined_count": 0}
        started = now()
        try:
            yield counts
        except BaseException as e:
            self.steps.append({"run_id": self.run_id, "step_name": name, **counts,
                               "started_at": started, "completed_at": now(),
                               "status": "FAILED", "error_message": f"{type(e).__name__}: {e}"})
            raise
        self.steps.append({"run_id": self.run_id, "step_name": name, **counts,
                           "started_at": started, "completed_at": now(), "status": "SUCCESS",
                           "error_message": None})
        log.info("step %s done: %s", name, counts)
