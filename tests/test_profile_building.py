"""Tests that building profiles shuffles the full access log only once."""

import pytest

from loginlens.operators.decay import LearningConfig
from loginlens.operators.profiles import PROFILE_INPUTS, compute_recency_weights
from loginlens.operators.sequences import Sequences
from loginlens.runtime import staged
from loginlens.sources import tables
from loginlens.sources.tables import TableReader
from loginlens.state import StateStore
from tests.support.compare import assert_same_rows


def test_baselines_and_recency_weights_share_one_sort(
    spark, awkward, tmp_path, either_way, monkeypatch
):
    sessions_df = staged(TableReader(spark, awkward).sessions(*PROFILE_INPUTS))
    state = StateStore(spark, str(tmp_path))
    sort_calls = []
    original_spread = Sequences.spread

    def spy_on_spread(sequences, df):
        sort_calls.append(sequences.keys)
        return original_spread(sequences, df)

    monkeypatch.setattr(Sequences, "spread", spy_on_spread)
    state.start_profiles(sessions_df, LearningConfig())
    assert sort_calls == [["entity_id"]]
    assert_same_rows(state.habits.read(0), compute_recency_weights(sessions_df))


def test_non_duplicate_sessions_are_read_without_shuffle(spark, awkward, capsys):
    TableReader(spark, awkward).stored_sessions(*PROFILE_INPUTS).explain("formatted")
    plan = capsys.readouterr().out
    assert "access_logs" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("max_repeated", [0, 10_000])
def test_stored_sessions_are_deduplicated(spark, awkward, monkeypatch, max_repeated):
    monkeypatch.setattr(tables, "_MAX_REPEATED_IDS", max_repeated)
    reader = TableReader(spark, awkward)
    assert reader.sessions().count() < reader.read("access_logs").count()
    assert_same_rows(reader.stored_sessions(), reader.sessions())
