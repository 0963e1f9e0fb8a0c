"""Fault-tolerant tables that an incremental job updates in numbered steps.

Step ``n`` reads the output of step ``n - 1`` and writes to separate directories. Writes take
effect only once the step is committed, so an interrupted step can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loginlens.sources.documents import exists, read_document, write_document
from loginlens.sources.lookups import build_pushdown_filter
from loginlens.sources.schemas import LONG, record
from loginlens.sources.sinks import create_empty_df, write_table

NOT_STARTED = -1


@dataclass(frozen=True)
class ProgressCheckpoint:
    """A checkpoint of a job's last committed step and its metadata.

    Commits alternate between two files, so an interrupted write leaves the previous one intact.
    """

    spark: SparkSession
    path: str

    def latest(self) -> dict[str, Any]:
        """Return the latest commit's metadata, with its step number under ``step``."""
        documents = [
            read_document(self.spark, f"{self.path}/{slot}.json") for slot in (0, 1)
        ]
        commits = [{"step": NOT_STARTED}, *filter(None, documents)]
        return max(commits, key=lambda document: document["step"])

    @property
    def step(self) -> int:
        """The number of the last committed step."""
        return self.latest()["step"]

    def commit(self, step: int, **metadata: Any) -> None:
        """Mark all writes of ``step`` as complete."""
        write_document(
            self.spark, f"{self.path}/{step % 2}.json", {"step": step, **metadata}
        )

    def restart(self) -> None:
        """Reset the checkpoint so that the job restarts from step 0."""
        latest_step = self.step
        for step in (latest_step - 1, latest_step):
            write_document(
                self.spark, f"{self.path}/{step % 2}.json", {"step": NOT_STARTED}
            )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by step."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, step: int, df: DataFrame) -> DataFrame:
        """Write the partition for ``step`` and read it back."""
        return write_table(df.select(*self.schema.names), f"{self.path}/step={step}")

    def read(self, step: int) -> DataFrame:
        """Read the rows of all steps up to and including ``step``."""
        if step == NOT_STARTED or not exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(record(self.schema, step=LONG)).parquet(self.path)
        return df.where(F.col("step") <= step).drop("step")


@dataclass(frozen=True)
class OverwriteTable:
    """Short-lived state, such as recent login failures, that every step overwrites."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, step: int, df: DataFrame) -> DataFrame:
        """Write the snapshot for ``step`` and read it back."""
        return write_table(df.select(*self.schema.names), f"{self.path}/{step % 2}")

    def read(self, step: int) -> DataFrame:
        """Read the snapshot for ``step``, which must be the last committed step."""
        if step == NOT_STARTED:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{step % 2}")


@dataclass(frozen=True)
class UpsertTable:
    """Long-lived state with one row per ``key``, where each step changes few rows.

    Step 0 is an immutable base snapshot. Each later step writes a delta, compacted with earlier
    deltas on a binary counter schedule: every second step merges one preceding step, every fourth
    merges three, and so on. After n steps there are about log2(n) directories, and each row has
    been rewritten at most log2(n) times. Files are sorted by key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]

    def write(self, step: int, updates_df: DataFrame) -> DataFrame:
        """Upsert rows by key and read the upserted rows back."""
        df = updates_df.select(*self.schema.names, F.lit(step).cast(LONG).alias("step"))
        span = step & -step
        if span > 1:
            df = self._latest(
                self._folders(_split_into_powers_of_two(span - 1)).unionByName(df)
            )
        stored_df = write_table(
            df.sortWithinPartitions(*self.key), f"{self.path}/{span}"
        )
        return stored_df.where(F.col("step") == step).drop("step")

    def read(
        self,
        step: int,
        keys_df: DataFrame | None = None,
        key_filter: Column | None = None,
    ) -> DataFrame:
        """Read the table as of ``step``; ``keys_df`` and ``key_filter`` filter on key columns."""
        if step == NOT_STARTED:
            return create_empty_df(self.spark, self.schema)
        df = self._folders([0, *_split_into_powers_of_two(step)])
        if key_filter is not None:
            df = df.where(key_filter)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        return (self._latest(df) if step else df).select(*self.schema.names)

    def look_up(self, step: int, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching the materialized ``keys_df``, using predicate pushdown."""
        return self.read(
            step, keys_df.select(*self.key), build_pushdown_filter(keys_df, self.key[0])
        )

    def _folders(self, spans: list[int]) -> DataFrame:
        reader = self.spark.read.schema(record(self.schema, step=LONG))
        return reader.parquet(*(f"{self.path}/{span}" for span in spans))

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self.schema.names, "step"), "step")
        return (
            versions_df.groupBy(*self.key).agg(latest_row.alias("row")).select("row.*")
        )


def _split_into_powers_of_two(total: int) -> list[int]:
    """Return the distinct powers of two that sum to ``total``."""
    return [2**bit for bit in range(total.bit_length()) if total >> bit & 1]
