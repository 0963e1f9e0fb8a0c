"""Tests that per-attack and per-entity tables are joined on the executors, without a broadcast."""

from loginlens.models import oversampling
from loginlens.models.neighbours import NEIGHBOURS, nearest_neighbours
from loginlens.operators.entity_state import EntityState
from loginlens.operators.history import History
from loginlens.operators.population import compute_type_baselines
from loginlens.operators.profiles import PROFILE_INPUTS, build_profile_table
from loginlens.runtime import MAX_BROADCAST_ROWS, staged
from loginlens.sources.tables import TableReader

ROWS_OVER_BROADCAST_LIMIT = MAX_BROADCAST_ROWS + 1


def make_staged_points(spark, num_attacks, num_normal=0):
    return staged(
        spark.range(num_attacks + num_normal).selectExpr(
            "string(id) AS session_id",
            f"int(id < {num_attacks}) AS is_anomaly",
            "array(sin(id), cos(id * 7)) AS point",
        )
    )


def test_nearest_neighbours_does_not_broadcast_large_input(spark, capsys):
    neighbours = nearest_neighbours(
        make_staged_points(spark, ROWS_OVER_BROADCAST_LIMIT)
    )
    assert len(neighbours.collect()) == ROWS_OVER_BROADCAST_LIMIT * NEIGHBOURS
    neighbours.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_oversampling_does_not_broadcast_large_input(spark, monkeypatch, capsys):
    def explain_and_stage(df):
        df.explain()
        return staged(df)

    monkeypatch.setattr(oversampling, "staged", explain_and_stage)
    synthetic = oversampling.synthetic_anomalies(
        make_staged_points(
            spark, ROWS_OVER_BROADCAST_LIMIT, 2 * ROWS_OVER_BROADCAST_LIMIT
        )
    )
    assert sorted(int(row.source_id) for row in synthetic.collect()) == list(
        range(ROWS_OVER_BROADCAST_LIMIT)
    )
    synthetic.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_oversampling_few_attacks_does_not_shuffle_by_source(spark, capsys):
    synthetic = oversampling.synthetic_anomalies(make_staged_points(spark, 2, 1002))
    assert len(synthetic.collect()) == 1000
    synthetic.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_profile_table_is_built_without_broadcast(spark, awkward, capsys):
    sessions = TableReader(spark, awkward).stored_labelled(*PROFILE_INPUTS)
    state = History(sessions, compute_type_baselines(sessions)).final_state()
    profiles = build_profile_table(
        EntityState(staged(state.entities), staged(state.transitions))
    )
    assert len(profiles.collect()) == sessions.select("entity_id").distinct().count()
    profiles.explain()
    assert "Broadcast" not in capsys.readouterr().out
