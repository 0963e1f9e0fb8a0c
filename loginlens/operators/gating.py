"""A login-hour baseline updated only by successful logins within a z-score threshold.

Each decision depends on all previous ones, so it cannot be expressed as a window function and each
entity's sessions must be processed sequentially. That would be slow for high-volume entities, but
login hours have minute resolution, so sessions in the same minute contribute the same value. For
those entities, each run of such sessions is processed in one step and the per-row results are
derived afterwards in parallel. Each task vectorizes the scan across all entities in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.functions.clock import login_hour
from loginlens.operators.decay import LearningConfig
from loginlens.operators.entity_state import SLICE_KEY
from loginlens.operators.population import build_baseline_lookup
from loginlens.operators.profiles import MIN_EFFECTIVE_STD, hour_zscore
from loginlens.operators.sequences import (
    SLICE_COLUMN,
    Sequences,
    before,
    union_by_name,
    cumulative_frame,
)
from loginlens.runtime import ship_module_with_tasks
from loginlens.sources.schemas import LONG, DOUBLE, SESSION_ORDER, record

ship_module_with_tasks(__name__)

MAX_SAFE_ZSCORE = 3.0

_RUN_KEY = [*SLICE_KEY, "run_no"]

# The state before a run, and the number of its leading successful logins that update the baseline.
_GATE_RESULT_SCHEMA = record(
    opening_obs=LONG, opening_mean=DOUBLE, opening_var=DOUBLE, accepted=LONG
)


def compute_gated_baselines(
    sessions: DataFrame,
    population: DataFrame,
    max_zscore: float = MAX_SAFE_ZSCORE,
    learning: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Score each session's login hour, updating the baseline only if the session passes the gate.

    Returns ``n_obs`` and ``hour_zscore`` as of just before the session, and an ``applied`` flag
    for successful logins within ``max_zscore`` standard deviations of the baseline.
    """
    sequences = Sequences(sessions, "entity_id", SESSION_ORDER)
    sliced_sessions = sequences.sliced().join(
        build_baseline_lookup(population), "entity_type"
    )
    sliced_sessions = sliced_sessions.withColumn("hour", login_hour()).select(
        *SLICE_KEY, *SESSION_ORDER, "auth_success", "hour", "hour_baseline"
    )
    single_session_runs = sliced_sessions.where(~sequences.is_cut).withColumns(
        {"logins": F.col("auth_success").cast("long"), "login_no": F.lit(0)}
    )
    gate = _ZScoreGate(max_zscore, learning.keep, learning.cold_start)
    gated_dfs = [_with_gate_results(single_session_runs, SESSION_ORDER, gate)]
    if sequences.has_cuts:
        gated_dfs.append(
            _apply_gate_by_run(sliced_sessions.where(sequences.is_cut), gate)
        )

    n_updates = F.least("login_no", "accepted")
    decay_factor = learning.faded(n_updates)
    delta = F.col("hour") - F.col("opening_mean")
    state_columns = {
        "n_obs": F.col("opening_obs") + n_updates,
        "hour_mean": F.col("opening_mean") + (1 - decay_factor) * delta,
        "hour_var": decay_factor
        * (F.col("opening_var") + (1 - decay_factor) * delta * delta),
    }
    is_applied = F.col("auth_success") & (F.col("login_no") < F.col("accepted"))
    return (
        union_by_name(gated_dfs)
        .withColumns(state_columns)
        .withColumns({"hour_zscore": hour_zscore(learning), "applied": is_applied})
        .select("session_id", "entity_id", "n_obs", "hour_zscore", "applied")
    )


def _apply_gate_by_run(sessions: DataFrame, gate: _ZScoreGate) -> DataFrame:
    """Add each run's gate result and ``login_no``, the count of prior successful logins in it."""
    window = Window.partitionBy(*SLICE_KEY).orderBy(*SESSION_ORDER)
    run_value = F.struct("hour", "hour_baseline")
    sessions = sessions.withColumn(
        "starts_run", run_value != F.lag(run_value).over(window)
    ).withColumns(
        {
            "run_no": F.count_if("starts_run").over(cumulative_frame(window)),
            "earlier_logins": F.count_if("auth_success").over(before(window)),
        }
    )
    runs = sessions.groupBy(*_RUN_KEY, "hour", "hour_baseline").agg(
        F.count_if("auth_success").alias("logins"),
        F.min("earlier_logins").alias("first_login"),
    )
    gate_results = _with_gate_results(runs, (SLICE_COLUMN, "run_no"), gate).drop(
        "hour", "hour_baseline"
    )
    login_no = F.col("earlier_logins") - F.col("first_login")
    return sessions.join(gate_results, _RUN_KEY).withColumn("login_no", login_no)


def _with_gate_results(
    runs: DataFrame, order: tuple[str, ...], gate: _ZScoreGate
) -> DataFrame:
    sorted_runs = runs.repartition("entity_id").sortWithinPartitions(
        "entity_id", *order
    )
    return sorted_runs.mapInArrow(
        gate.walk, record(runs.schema, _GATE_RESULT_SCHEMA).toNullable()
    )


@dataclass(frozen=True)
class _ZScoreGate:
    """Vectorized z-score gate over arrays with one column per entity.

    State arrays have rows for ``n_obs``, mean and variance. Run arrays have rows for the login
    hour, the successful login count, and the entity type's mean and standard deviation.
    """

    max_zscore: float
    keep: float
    cold_start: int

    def walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append gate results to sorted runs, processing one run per entity in each step."""
        last_entity = last_state = None
        for batch in batches:
            runs = np.array(
                [batch["hour"], batch["logins"], *batch["hour_baseline"].flatten()]
            )
            run_counts = np.bincount(batch["entity_id"].dictionary_encode().indices)
            # Sort by run count descending so that entities with runs remaining form a prefix.
            order = np.argsort(-run_counts)
            offsets = (np.cumsum(run_counts) - run_counts)[order]
            active_counts = len(run_counts) - np.cumsum(np.bincount(run_counts))[:-1]
            states = np.array(
                [np.zeros(len(offsets)), runs[2, offsets], runs[3, offsets] ** 2]
            )
            if batch["entity_id"][0].as_py() == last_entity:
                states[:, offsets.argmin()] = last_state

            results = np.empty((4, len(batch)))
            for step, n_active in enumerate(active_counts.tolist()):
                row_indices = offsets[:n_active] + step
                results[:3, row_indices] = states[:, :n_active]
                results[3, row_indices] = self._accept(
                    states[:, :n_active], runs[:, row_indices]
                )
            last_entity = batch["entity_id"][-1].as_py()
            last_state = states[:, offsets.argmax()]
            n_obs, mean, var, accepted = results
            result_columns = [
                n_obs.astype(np.int64),
                mean,
                var,
                accepted.astype(np.int64),
            ]
            yield pa.record_batch(
                batch.columns + result_columns,
                batch.schema.names + _GATE_RESULT_SCHEMA.names,
            )

    def _accept(self, states: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Update ``states`` in place while logins pass the gate; return accepted counts per run.

        Once an entity reaches full confidence, accepting an hour cannot raise that hour's
        z-score, so a single check covers all remaining logins in the run.
        """
        (n_obs, mean, var), (hour, logins, type_mean, type_std) = states, runs
        remaining = logins.copy()
        while True:
            confidence = np.minimum(n_obs / self.cold_start, 1.0)
            blended_mean = confidence * mean + (1 - confidence) * type_mean
            blended_std = confidence * np.sqrt(var) + (1 - confidence) * type_std
            zscore = np.abs(hour - blended_mean) / np.maximum(
                blended_std, MIN_EFFECTIVE_STD["hour"]
            )
            n_updates = (zscore <= self.max_zscore) * np.where(
                confidence == 1, remaining, remaining > 0
            )
            decay_factor = self.keep**n_updates
            delta = hour - mean
            mean += (1 - decay_factor) * delta
            var[:] = decay_factor * (var + (1 - decay_factor) * delta * delta)
            n_obs += n_updates
            remaining -= n_updates
            if not n_updates @ remaining:
                return logins - remaining
