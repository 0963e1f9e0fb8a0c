"""Job input and output locations, stage execution, and completion tracking."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loginlens.runtime import (
    run_concurrently,
    new_scratch_path,
    staged,
    temporary_staging,
)
from loginlens.sources.documents import read_document, write_document
from loginlens.sources.schemas import SESSION_SCHEMA
from loginlens.sources.sinks import DatePartitionedTable, write_table
from loginlens.sources.tables import TableReader, with_labels

_log = logging.getLogger(__name__)

LABELLED_LOG = ("access_logs", "session_labels")


@dataclass(frozen=True)
class Stage:
    """A pipeline job with persisted outputs, and its upstream dependencies (``needs``).

    The job returns one of its outputs. The run record stores the row count of that output, or of
    ``main_table`` if set. ``inputs`` names the input tables that the job reads. ``settings`` holds
    its keyword arguments; if omitted, the settings from the last run are reused.
    """

    name: str
    job: Callable[..., DataFrame]
    needs: tuple[Stage, ...] = ()
    main_table: Callable[[Project], DataFrame] | None = None
    inputs: tuple[str, ...] = ()
    settings: Mapping[str, Any] | None = None

    def using(self, **settings: Any) -> Stage:
        """Return a copy of the stage that is complete only if it ran with these settings."""
        return replace(self, settings=settings)


@dataclass(frozen=True)
class Project:
    """The input tables and output directory that pipeline stages run against.

    A stage is rerun if its input files have changed, unless ``keeps_stale`` is set, in which case
    only a warning is logged. With ``from_stored_sessions``, jobs read the deduplicated session
    table from the output directory instead of the raw log. ``attempt`` is saved in the run record
    of every stage that this instance completes.
    """

    tables: TableReader
    output_dir: str
    keeps_stale: bool = False
    from_stored_sessions: bool = False
    attempt: int = 1
    _versions: dict[str, str] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> Project:
        """Without ``output_dir``, outputs go to a new folder under ``spark.checkpoint.dir``."""
        return cls(
            TableReader(spark, data_dir),
            output_dir or new_scratch_path(spark, "project"),
        )

    @classmethod
    def serving(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> Project:
        """Like :meth:`open`, but allow stale outputs to reuse saved models as the log grows."""
        return replace(cls.open(spark, data_dir, output_dir), keeps_stale=True)

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to run jobs."""
        return self.tables.spark

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.output_dir}/{name}"

    def dated(self, name: str, schema: StructType) -> DatePartitionedTable:
        """Return a handle to a date-partitioned output table."""
        return DatePartitionedTable(self.spark, self.path(name), schema)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read an output table written by an earlier job."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an output table and return a DataFrame of the written data."""
        return write_table(df, self.path(name))

    def write_all(
        self, subdir: str, report_builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently; return the written tables by name."""

        def write_report(name: str) -> DataFrame:
            return self.write(f"{subdir}/{name}", report_builders[name]())

        stored_reports = run_concurrently(
            self.spark, *(partial(write_report, name) for name in report_builders)
        )
        return dict(zip(report_builders, stored_reports))

    def labelled(self, *columns: str) -> DataFrame:
        """Return the deduplicated, labelled sessions, materialized for repeated reads."""
        if not self.from_stored_sessions:
            return self.tables.stored_labelled(*columns)
        sessions = self.dated("sessions", SESSION_SCHEMA).read()
        projected_sessions = sessions.select(*dict.fromkeys(("session_id", *columns)))
        return staged(
            with_labels(projected_sessions, self.tables.read("session_labels"))
        )

    def run(self, stage: Stage) -> DataFrame:
        """Run a stage, first running any incomplete upstream stages.

        The run record is invalidated before the job starts and written only after it succeeds, so
        partial output is never treated as complete.
        """
        self.ensure(*stage.needs)
        _log.info("Starting %s in %s", stage.name, self.output_dir)
        settings = self.settings(stage)
        input_versions = self._input_versions(stage)
        write_document(self.spark, self._record_path(stage), {"settings": settings})
        with temporary_staging(self.spark):
            result = stage.job(self, **settings)
        main_table = stage.main_table(self) if stage.main_table else result
        run_record = {
            "run_id": uuid.uuid4().hex,
            "built_on": self._run_ids(stage.needs),
            "inputs": input_versions,
            "settings": settings,
            "rows_written": main_table.count(),
            "attempt": self.attempt,
        }
        write_document(self.spark, self._record_path(stage), run_record)
        _log.info("Finished %s with %d rows", stage.name, run_record["rows_written"])
        return result

    def ensure(self, *stages: Stage) -> None:
        """Run any incomplete stages concurrently. The given stages must be independent."""
        pending_stages = [stage for stage in stages if self.record(stage) is None]
        for stage in pending_stages:
            self.ensure(*stage.needs)
        run_concurrently(
            self.spark, *(partial(self.run, stage) for stage in pending_stages)
        )

    def record(self, stage: Stage) -> dict[str, Any] | None:
        """Return the stage's run record, or ``None`` if the stage is incomplete or out of date."""
        run_record = read_document(self.spark, self._record_path(stage)) or {}
        if run_record.get("built_on") != self._run_ids(stage.needs):
            return None
        if stage.settings not in (None, run_record.get("settings")):
            return None
        if run_record.get("inputs") != self._input_versions(stage):
            _log.warning(
                "%s was built from other input: %s",
                stage.name,
                run_record.get("inputs"),
            )
            return run_record if self.keeps_stale else None
        return run_record

    def settings(self, stage: Stage) -> dict[str, Any]:
        """Return the stage's explicit settings, falling back to those of its last run."""
        if stage.settings is not None:
            return dict(stage.settings)
        return (read_document(self.spark, self._record_path(stage)) or {}).get(
            "settings", {}
        )

    def _input_versions(self, stage: Stage) -> list[str]:
        """Return the input table versions, cached so they are consistent across a run's stages."""
        for name in stage.inputs:
            if name not in self._versions:
                self._versions.setdefault(name, self.tables.version(name))
        return [self._versions[name] for name in stage.inputs]

    def _run_ids(self, stages: tuple[Stage, ...]) -> list[str | None]:
        return [(self.record(stage) or {}).get("run_id") for stage in stages]

    def _record_path(self, stage: Stage) -> str:
        return self.path(f"stages/{stage.name}.json")
