"""Salts and block IDs must be deterministic when Spark recomputes part of a shuffle."""

from __future__ import annotations

import pytest

from capweave.plans.catalog import get_all_jobs
from capweave.session import session_settings
from capweave.sources.tables import read_source, store_table
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    drop_half_of_shuffle_outputs,
)


@pytest.fixture(scope="module")
def source_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("several_files"))
    for name in ("msf", "repo_trades"):
        store_table(
            read_source(spark, awkward_dir, name).repartition(4), output_dir, name
        )
    return output_dir


@pytest.mark.parametrize(
    "job",
    [
        "weighted_mean_on_rows",
        "running_collateral_volume",
        "grouped_weighted_quantiles",
    ],
)
def test_partial_shuffle_recomputation_returns_same_rows(spark, source_dir, job):
    with session_settings(spark, LARGE_SCALE_CONF):
        result = get_all_jobs()[job](spark, source_dir)
        expected = result.collect()
        assert drop_half_of_shuffle_outputs(spark) > 0
        assert_rows_equal(result, expected)
