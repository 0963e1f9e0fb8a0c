"""Read the input tables in a data directory using their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.csv_text import CSV_DIALECT, header_name, parse_value
from loginlens.functions.geo import nan_to_null
from loginlens.functions.labels import is_anomalous
from loginlens.runtime import staged, estimate_sort_tasks
from loginlens.sources.documents import exists, resolve_hadoop_path
from loginlens.sources.schemas import (
    ARRIVAL_ORDER,
    INPUT_TABLE_SCHEMAS,
    SESSION_SCHEMA,
    require_columns,
)

# Up to this many ID hashes still fit in a small broadcast.
_MAX_REPEATED_IDS = 2_000_000
# Counting this many hashes takes as much task memory as sorting one session.
_HASHES_PER_ROW = 4


@dataclass(frozen=True)
class TableReader:
    """Read each table in a directory from ``NAME.parquet``, falling back to ``NAME.csv``."""

    spark: SparkSession
    folder: str

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its actual columns, for schema validation."""
        if self._is_parquet(name):
            return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        # With enforceSchema disabled, the read fails if a file's header differs from the others.
        reader = self.spark.read.options(**CSV_DIALECT, enforceSchema=False)
        raw_df = reader.csv(f"{self.folder}/{name}.csv")
        return raw_df.withColumnRenamed(header_name("ts"), "ts")

    def check(self, *names: str) -> None:
        """Raise ``SchemaError`` if any of the tables is missing a declared column."""
        for name in names:
            require_columns(
                self.as_stored(name).schema, INPUT_TABLE_SCHEMAS[name], name
            )

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema; unparseable CSV values become null."""
        self.check(name)
        schema = INPUT_TABLE_SCHEMAS[name]
        if self._is_parquet(name):
            df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
        else:
            parsed_columns = {
                f.name: parse_value(F.col(f.name), f.dataType) for f in schema
            }
            df = self.as_stored(name).withColumns(parsed_columns)
        return df.select(*schema.names)

    def version(self, name: str) -> str:
        """Return a table's URI and a hash of its file paths, sizes and mtimes. Reads no rows."""
        path = f"{self.folder}/{name}.{'parquet' if self._is_parquet(name) else 'csv'}"
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        (digest,) = files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
        return f"{file_system.makeQualified(hadoop_path)}#{digest}"

    def sessions(self, *columns: str) -> DataFrame:
        """Return deduplicated sessions with ``session_id`` and ``columns`` (all by default)."""
        return self._log(columns or SESSION_SCHEMA.names).distinct()

    def stored_sessions(self, *columns: str) -> DataFrame:
        """Return the same rows as :meth:`sessions`, optimized for repeated reads."""
        unique_df, duplicate_candidates = self._single_and_repeated(
            columns or SESSION_SCHEMA.names
        )
        return unique_df.union(staged(duplicate_candidates.distinct()))

    def labelled(self, *columns: str) -> DataFrame:
        """Return deduplicated labelled sessions with ``session_id``, ``columns`` and ``label``."""
        return with_labels(self._by_id(columns), self.read("session_labels"))

    def stored_labelled(self, *columns: str) -> DataFrame:
        """Return the same rows as :meth:`labelled`, staged for repeated reads."""
        unique_df, duplicate_candidates = self._single_and_repeated(columns)
        sessions = unique_df.union(duplicate_candidates.dropDuplicates(["session_id"]))
        return staged(with_labels(sessions, self.read("session_labels")))

    def attacks(self, *columns: str) -> DataFrame:
        """Return the anomalous subset of :meth:`labelled`."""
        labels = staged(self.read("session_labels").where(is_anomalous()).distinct())
        # If these labels can be broadcast, Spark runs the semi-join before deduplicating.
        sessions = self._by_id(columns).join(labels, "session_id", "left_semi")
        return sessions.join(labels, "session_id")

    def _log(self, columns: Sequence[str]) -> DataFrame:
        return self.read("access_logs").select(*dict.fromkeys(("session_id", *columns)))

    def _single_and_repeated(
        self, columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the log into rows known to be unique and duplicate candidates.

        Only the ID hashes are shuffled. All rows are treated as candidates if too many hashes
        repeat, or if the log is CSV, which would be parsed again on every scan.
        """
        access_logs = self._log(columns)
        id_hash = F.xxhash64("session_id")
        if self._is_parquet("access_logs"):
            num_partitions = estimate_sort_tasks(
                self.spark, access_logs.count() / _HASHES_PER_ROW
            )
            # Nearly all hashes are distinct, so map-side aggregation would only waste memory.
            hashes = access_logs.select(id_hash.alias("id_hash"))
            hashes = hashes.repartition(*filter(None, [num_partitions]), "id_hash")
            duplicate_hashes = staged(
                hashes.groupBy("id_hash").count().where("count > 1").drop("count")
            )
            if duplicate_hashes.count() <= _MAX_REPEATED_IDS:
                join_args = F.broadcast(duplicate_hashes), id_hash == F.col("id_hash")
                return access_logs.join(*join_args, "left_anti"), access_logs.join(
                    *join_args, "left_semi"
                )
        return access_logs.limit(0), access_logs

    def _by_id(self, columns: tuple[str, ...]) -> DataFrame:
        """Deduplicate by ID rather than by full row, leaving sessions partitioned by join key."""
        return self._log(columns).dropDuplicates(["session_id"])

    def _is_parquet(self, name: str) -> bool:
        base_path = f"{self.folder}/{name}"
        return exists(self.spark, f"{base_path}.parquet") or not exists(
            self.spark, f"{base_path}.csv"
        )


def with_labels(sessions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join already deduplicated sessions to their labels, dropping unlabelled sessions.

    A sort-merge join is hinted because both sides grow with the log, yet compress so well that
    Spark would otherwise broadcast millions of rows.
    """
    return sessions.join(
        labels.dropDuplicates(["session_id"]).hint("merge"), "session_id"
    )


def nullify_nan_coordinates(sessions: DataFrame) -> DataFrame:
    """Replace NaN coordinates with nulls."""
    return sessions.withColumns(
        {name: nan_to_null(F.col(name)) for name in ("lat", "lon")}
    )


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery of each session, with its delivery count in ``deliveries``."""
    payload = F.struct(*(name for name in feed.columns if name != "session_id"))
    return (
        feed.groupBy("session_id")
        .agg(
            F.max_by(payload, F.struct(*ARRIVAL_ORDER)).alias("last"),
            F.count("*").alias("deliveries"),
        )
        .select("session_id", "last.*", "deliveries")
    )
