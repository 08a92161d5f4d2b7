"""Test retention and cleanup of scratch tables on shared storage."""

from __future__ import annotations

import pytest

from fundflow.scratch import materialize, materialized, release
from tests.support import collect_sorted


def test_materialized_function_retains_only_input_and_result(spark, shared_storage):
    @materialized
    def double_even_ids(df):
        return materialize(df.filter("id % 2 = 0")).selectExpr("2 * id AS doubled")

    input_df = materialize(spark.range(4))
    result_df = double_even_ids(input_df)
    assert collect_sorted(result_df) == [(0,), (4,)] and input_df.count() == 4
    release(input_df, result_df)
    assert not list(shared_storage.iterdir())


def test_materialized_function_cleans_up_on_failure(spark, shared_storage):
    @materialized
    def materialize_and_fail():
        materialize(spark.range(1))
        raise ValueError("stopped midway")

    with pytest.raises(ValueError, match="stopped midway"):
        materialize_and_fail()
    assert not list(shared_storage.iterdir())
