"""Point-in-time entity state before each session, and final state after the last one.

Each slice of a history starts with opening rows that carry forward the state from earlier slices
or from a saved state. Running window aggregates then compute the state at each session. The same
code therefore handles full loads, incremental loads and micro-batches, and all its windows share
one shuffle of the sessions.

An opening row has a null ``session_id``. It holds either the entity's ``opening`` state or initial
resource totals: ``opening_weight``, ``opening_steps_from`` and ``opening_same_steps``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginlens.operators.decay import ExponentialDecay, LearningConfig
from loginlens.operators.entity_state import (
    LAST_SESSION_SCHEMA,
    SLICE_KEY,
    TRANSITION_KEY,
    EntityState,
    SliceSummaries,
)
from loginlens.operators.population import (
    MEASURES,
    build_baseline_lookup,
    cold_start,
    get_measure_column,
)
from loginlens.operators.sequences import (
    RunningAggregate,
    Sequences,
    before,
    union_by_name,
)
from loginlens.sources.schemas import SESSION_ORDER, STRING, record

# Session columns read by History.
HISTORY_COLUMNS = (
    "session_id",
    "entity_id",
    "entity_type",
    "session_duration",
    *LAST_SESSION_SCHEMA.names,
)


def with_previous(sessions: DataFrame, *columns: str) -> DataFrame:
    """Add a ``previous`` struct of ``columns`` from the entity's prior session, or null if none."""
    sequences = Sequences(sessions, "entity_id", SESSION_ORDER)
    return sequences.with_running(
        previous=RunningAggregate("nearest", F.struct(*columns))
    )


class History:
    """Each entity's distinct ``sessions``, sorted by ``order`` and resuming from a ``saved`` state.

    Moving averages are initialized from the ``population`` baseline of the entity's first type.
    Sessions for which ``learns`` is false still receive state columns but do not update the state.
    Type, location, resource and device columns can be omitted when not needed.
    """

    def __init__(
        self,
        sessions: DataFrame,
        population: DataFrame | None = None,
        saved: EntityState | None = None,
        learns: Column | None = None,
        learning: LearningConfig = LearningConfig(),
        order: Sequence[str] = SESSION_ORDER,
    ):
        self.sessions = sessions
        self.learning = learning
        self._order = order
        self._sequences = Sequences(sessions, "entity_id", order)
        self._baselines = (
            None if population is None else build_baseline_lookup(population)
        )
        self._saved = saved
        self._learns = F.lit(True) if learns is None else learns

    def before_each(
        self,
        measures: Sequence[str] = (),
        sessions: DataFrame | None = None,
        lag_features: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return each session with its entity's state as of just before that session.

        Adds ``n_obs``, ``resource_weight``, ``previous_resource``, ``steps_from``, ``same_steps``
        and, for each of the ``measures``, ``<name>_mean``, ``<name>_var`` and the
        ``<name>_baseline`` of the session's own entity type. Spark prunes any unused columns.

        Pass ``sessions`` to supply the same sessions with additional columns. ``lag_features``
        defines columns derived from the ``previous`` session. Computing them here avoids carrying
        that struct through the sorts.
        """
        sessions = self.sessions if sessions is None else sessions
        lag_features = dict(lag_features or {})
        entries = self._entries(sessions)
        if measures:
            entries = entries.join(self._baselines, "entity_type", "left")
        history_df = self._sequences.spread(
            union_by_name([entries, *self._opening_rows(measures)])
        )
        history_df = _with_counters(history_df, self._order, measures).withColumns(
            lag_features
        )
        for name in measures:
            history_df = ExponentialDecay(
                self.learning, f"{name}_step", SLICE_KEY, self._order
            ).with_moments(
                history_df, name, F.col(f"{name}_value"), F.col(f"{name}_start")
            )
        return (
            _with_resource_totals(history_df, self._order, self.learning)
            .where(F.col("session_id").isNotNull())
            .select(
                *sessions.columns,
                *lag_features,
                "n_obs",
                "resource_weight",
                "previous_resource",
                "steps_from",
                "same_steps",
                *(
                    f"{name}_{suffix}"
                    for name in measures
                    for suffix in ("mean", "var", "baseline")
                ),
            )
        )

    def final_state(self) -> EntityState:
        """Return the state of every saved or new entity after its last session."""
        return self._summaries(self.sessions, MEASURES, self._saved).final_state()

    def final_state_with_habits(
        self, habit_columns: Sequence[str]
    ) -> tuple[EntityState, DataFrame]:
        """Return :meth:`final_state` and :meth:`SliceSummaries.habit_gains` from a shared sort."""
        summaries = self._summaries(self.sessions, MEASURES, self._saved, habit_columns)
        return summaries.final_state(), summaries.habit_gains()

    def _summaries(
        self,
        sessions: DataFrame,
        measures: Sequence[str],
        saved: EntityState | None,
        habit_columns: Sequence[str] = (),
    ) -> SliceSummaries:
        entries = self._sequences.spread(self._entries(sessions))
        return SliceSummaries(
            entries,
            self._order,
            self.learning,
            measures,
            self._baselines,
            saved,
            habit_columns,
        )

    def _entries(self, sessions: DataFrame) -> DataFrame:
        missing_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in record(LAST_SESSION_SCHEMA, entity_type=STRING)
            if field.name not in sessions.columns
        }
        return self._sequences.sliced(sessions).withColumns(
            {"learns": self._learns, **missing_columns}
        )

    def _opening_rows(self, measures: Sequence[str]) -> list[DataFrame]:
        """Build the opening rows for all slices. Their null timestamps sort before any session."""
        saved = self._saved
        is_split = self._sequences.is_cut
        opening_dfs = saved.where(~is_split).opening_rows(measures) if saved else []
        if self._sequences.has_cuts:
            prior_state = saved.where(is_split) if saved else None
            opening_dfs += self._summaries(
                self.sessions.where(is_split), measures, prior_state
            ).opening_rows()
        return opening_dfs


def _ledger_contribution(
    history_df: DataFrame, session_value: Column | float, opening_column: str
) -> Column:
    """Return ``session_value`` where ``learns`` is true, else ``opening_column`` if it exists."""
    contribution = F.when(F.col("learns"), session_value)
    has_opening_rows = opening_column.partition(".")[0] in history_df.columns
    return (
        contribution.otherwise(F.col(opening_column))
        if has_opening_rows
        else contribution
    )


def _with_counters(
    history_df: DataFrame, order: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Run the first pass over each slice: count updates and forward-fill the opening state."""
    preceding_window = before(Window.partitionBy(*SLICE_KEY).orderBy(*order))
    last_session = _ledger_contribution(
        history_df, F.struct(*LAST_SESSION_SCHEMA.names), "opening.last_session"
    )
    columns = {
        "step": F.count_if("learns").over(preceding_window),
        "n_obs": F.coalesce(
            F.sum(_ledger_contribution(history_df, 1, "opening.n_obs")).over(
                preceding_window
            ),
            F.lit(0),
        ),
        "previous": F.last(last_session, ignorenulls=True).over(preceding_window),
    }
    for name in measures:
        value = F.when(F.col("learns"), get_measure_column(name))
        default_moments = cold_start(name)
        initial_moments = F.first(
            _ledger_contribution(history_df, default_moments, f"opening.{name}"),
            ignorenulls=True,
        ).over(preceding_window)
        columns[f"{name}_value"] = value
        columns[f"{name}_step"] = F.count(value).over(preceding_window)
        columns[f"{name}_start"] = F.coalesce(initial_moments, default_moments)
    previous_resource = F.when(
        F.col("session_id").isNotNull(), F.col("previous.resource_accessed")
    )
    if "previous_resource" in history_df.columns:
        previous_resource = previous_resource.otherwise(F.col("previous_resource"))
    return history_df.withColumns(columns).withColumn(
        "previous_resource", previous_resource
    )


def _with_resource_totals(
    history_df: DataFrame, order: Sequence[str], learning: LearningConfig
) -> DataFrame:
    """Add each session's decayed resource weight and prior resource transition counts."""

    def count_prior_transitions(opening_column: str, *partition_keys: str) -> Column:
        transitions = F.when(
            F.col("previous_resource").isNotNull(),
            _ledger_contribution(history_df, 1, opening_column),
        )
        preceding_window = before(
            Window.partitionBy(*SLICE_KEY, *partition_keys).orderBy(*order)
        )
        return F.coalesce(F.sum(transitions).over(preceding_window), F.lit(0))

    # A session's own step decays its gain once, so divide by the retention factor to compensate.
    gain = _ledger_contribution(
        history_df, learning.decay / learning.keep, "opening_weight"
    )
    return (
        ExponentialDecay(learning, "step", [*SLICE_KEY, "resource_accessed"], order)
        .with_sum(history_df, "resource_weight", gain)
        .withColumns(
            {
                "same_steps": count_prior_transitions(
                    "opening_same_steps", *TRANSITION_KEY
                ),
                "steps_from": count_prior_transitions(
                    "opening_steps_from", "previous_resource"
                ),
            }
        )
    )
