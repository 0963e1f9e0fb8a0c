"""End-to-end tests sharing one pipeline run on the sample tables with production model settings."""

import csv
import math
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from loginlens.models.inputs import with_raw_values
from loginlens.operators.features import FEATURE_INPUTS, build_features
from loginlens.plans import detection
from loginlens.plans.project import Project
from tests.support.compare import run_sql
from tests.support.rows import (
    session,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("project"))


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (detection.isolation_forest_scores, "anomaly_score"),
        (detection.boosted_risk_scores, "risk_score"),
    ],
)
def test_standalone_detector_scores_every_session(spark, small_sample, job, column):
    scores_pdf = job(spark, small_sample).toPandas()
    sql = "SELECT DISTINCT session_id FROM access_logs JOIN session_labels USING (session_id)"
    assert (
        len(scores_pdf)
        == scores_pdf.session_id.nunique()
        == len(run_sql(small_sample, sql))
    )
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    normal_scores, attack_scores = (
        test_pdf[test_pdf.is_anomaly == flag][column].to_numpy() for flag in (0, 1)
    )
    assert np.mean(attack_scores[:, None] > normal_scores) >= 0.85
