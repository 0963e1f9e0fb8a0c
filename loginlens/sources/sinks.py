"""Output tables: plain Parquet, CSV exports and date-partitioned Parquet."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from loginlens.functions.clock import to_calendar_date
from loginlens.functions.csv_text import CSV_DIALECT
from loginlens.runtime import staged, estimate_sort_tasks, temporary_staging
from loginlens.sources.documents import exists, read_document, write_document
from loginlens.sources.lookups import build_pushdown_filter
from loginlens.sources.schemas import record

DATE_COLUMN = "session_date"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return spark.range(0).limit(0).to(schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Overwrite a CSV export and read it back.

    Every file has a header, and reading the files in name order yields rows sorted by
    ``order_by``. The input is staged first, because a global sort reads it twice.
    """
    with temporary_staging(df.sparkSession):
        export_df = staged(df).orderBy(*order_by).select(*columns)
        export_df.write.mode("overwrite").options(**CSV_DIALECT).csv(path)
    return read_csv(df.sparkSession, path, export_df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a :func:`write_csv` export, failing fast on a header mismatch or malformed record."""
    # With the default null marker, Spark would read a quoted empty string as null as well.
    strict_options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "nullValue": "\0",
    }
    return spark.read.schema(schema).options(**CSV_DIALECT, **strict_options).csv(path)


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table with one row per ``session_id``, partitioned by the date of ``ts``."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether a full write of the table has completed."""
        return exists(self.spark, self._journal)

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the table, pruning to the partitions in ``dates`` if given."""
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        df = self._read_dated(self.path)
        if dates is not None:
            df = df.where(F.col(DATE_COLUMN).isin(list(dates)))
        return df.drop(DATE_COLUMN)

    def look_up(self, sessions: DataFrame) -> DataFrame:
        """Return the stored rows whose IDs appear in ``sessions``.

        A correction may move a session to another date, so all partitions are scanned, but only
        for the ID column, by which files are sorted. Full rows are read from matching partitions.
        """
        pushdown_filter = build_pushdown_filter(sessions, "session_id")
        candidates = self._read_dated(self.path).where(pushdown_filter)
        matches = staged(
            candidates.join(sessions, "session_id", "left_semi").select(
                "session_id", DATE_COLUMN
            )
        )
        pruned_df = self.read(
            collect_distinct_dates(matches, F.col(DATE_COLUMN))
        ).where(pushdown_filter)
        return pruned_df.join(matches, "session_id", "left_semi").select(
            *self.schema.names
        )

    def replace(self, df: DataFrame, is_by_date: bool = False) -> DataFrame:
        """Overwrite the whole table with ``df`` and read it back.

        Set ``is_by_date`` to skip a shuffle when the input is already partitioned by date, such as
        the output of :func:`deduplicate_by_date`.
        """
        self._create(df, is_by_date)
        return self.read()

    def upsert(self, df: DataFrame, merge: MergeFunction | None = None) -> None:
        """Insert new sessions and update existing ones.

        ``merge(existing_df, incoming_df)`` combines the incoming sessions with their stored
        versions; by default incoming rows take precedence. Unchanged partitions are not rewritten.
        """
        df = df.select(*self.schema.names)
        if not self.exists():
            initial_df = (
                merge(create_empty_df(self.spark, self.schema), df) if merge else df
            )
            self._create(initial_df)
            return
        self.recover()
        with temporary_staging(self.spark):
            incoming_df = staged(df)
            existing_df = staged(self.look_up(incoming_df))
            merged_df = (
                merge(existing_df, incoming_df).select(*self.schema.names)
                if merge
                else incoming_df
            )
            changed_df = staged(merged_df.subtract(existing_df))
            # The stale IDs are usually few enough to broadcast, unlike the full set of changed IDs.
            changed_keys = changed_df.select("session_id", "ts")
            stale_keys = staged(
                existing_df.join(changed_keys, "session_id", "left_semi").select(
                    changed_keys.columns
                )
            )
            if dates := collect_distinct_dates(
                changed_keys.unionByName(stale_keys), to_calendar_date()
            ):
                unchanged_df = self.read(dates).join(
                    stale_keys, "session_id", "left_anti"
                )
                self.replace_dates(dates, unchanged_df.unionByName(changed_df))

    def replace_dates(self, dates: Sequence[date], df: DataFrame) -> None:
        """Overwrite the partitions for ``dates`` with ``df``.

        Partition overwrites are not atomic, so the new data is first written to a staging
        directory next to the table. If a run is interrupted, the next one completes the overwrite.
        """
        self.recover()
        self._write_dated(df, self._pending, "static")
        partition_dirs = [f"{DATE_COLUMN}={day}" for day in dates]
        empty_partitions = [
            name
            for name in partition_dirs
            if not exists(self.spark, f"{self._pending}/{name}")
        ]
        write_document(self.spark, self._journal, {"emptied": empty_partitions})
        self.recover()

    def recover(self) -> None:
        """Apply any pending partition overwrites. This operation is idempotent."""
        journal = read_document(self.spark, self._journal)
        if not journal:
            return
        self._write_dated(
            self._read_dated(self._pending), self.path, "dynamic", is_by_date=True
        )
        for partition_dir in journal["emptied"]:
            write_table(
                create_empty_df(self.spark, self.schema), f"{self.path}/{partition_dir}"
            )
        write_document(self.spark, self._journal, {})

    @property
    def _pending(self) -> str:
        return f"{self.path}.pending"

    @property
    def _journal(self) -> str:
        return f"{self.path}/_pending.json"

    def _create(self, df: DataFrame, is_by_date: bool = False) -> None:
        """Write the table and mark it complete with the journal; ``_SUCCESS`` can be disabled."""
        self._write_dated(df, self.path, "static", is_by_date)
        write_document(self.spark, self._journal, {})

    def _read_dated(self, path: str) -> DataFrame:
        schema = record(self.schema, **{DATE_COLUMN: DateType()})
        return self.spark.read.schema(schema).parquet(path)

    def _write_dated(
        self, df: DataFrame, path: str, overwrite_mode: str, is_by_date: bool = False
    ) -> None:
        """Write ``df`` partitioned by date, with each file sorted by session ID.

        Rebalancing produces few files per date while spreading a skewed date over many tasks. It
        is skipped when ``is_by_date`` indicates that the input is already partitioned by date.
        """
        dated_df = df.select(*self.schema.names, to_calendar_date().alias(DATE_COLUMN))
        (
            (dated_df if is_by_date else dated_df.hint("rebalance", DATE_COLUMN))
            .sortWithinPartitions(DATE_COLUMN, "session_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy(DATE_COLUMN)
            .parquet(path)
        )


def deduplicate_by_date(sessions: DataFrame) -> DataFrame:
    """Deduplicate a materialized table and range-partition it by date in a single shuffle."""
    num_partitions = estimate_sort_tasks(sessions.sparkSession, sessions.count())
    dated_df = sessions.withColumn(DATE_COLUMN, to_calendar_date())
    partitioned_df = dated_df.repartitionByRange(
        *filter(None, [num_partitions]), DATE_COLUMN, "session_id"
    )
    return partitioned_df.distinct().drop(DATE_COLUMN)


def collect_distinct_dates(df: DataFrame, date_col: Column) -> list[date]:
    """Collect the distinct values of ``date_col`` in ascending order."""
    return sorted(
        row.day for row in df.select(date_col.alias("day")).distinct().collect()
    )
