"""Tests that staging tasks stream their rows, so memory usage does not grow with partition size."""

import pytest

from gridfall.definitions import build_definition_sql
from gridfall.session import session_settings
from gridfall.warehouse import jobs
from gridfall.warehouse.catalog import Warehouse
from tests.compare import assert_matches_sql, physical_plan

WAREHOUSE_LOAD_JOBS = ["create_warehouse", "reset_warehouse", "route_games"]


@pytest.mark.parametrize("name", WAREHOUSE_LOAD_JOBS)
def test_rows_are_staged_without_being_sorted(spark, odd_dir, monkeypatch, name):
    original_stage = Warehouse.stage
    join_plans = {}
    write_plans = {}

    def stage_and_capture_plans(warehouse, table, df):
        original_stage(warehouse, table, df)
        df = df.select(*warehouse.table(table).columns)
        df.collect()
        join_plans[table] = physical_plan(df)
        explain_sql = (
            f"EXPLAIN INSERT INTO {warehouse.sql_name(table)} SELECT * FROM {{rows}}"
        )
        write_plans[table] = (
            spark.sql(explain_sql, rows=df).first()[0].partition("Join")[0]
        )

    monkeypatch.setattr(Warehouse, "stage", stage_and_capture_plans)
    untuned_large_feed_conf = {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxConcurrentOutputFileWriters": "0",
    }
    with session_settings(spark, untuned_large_feed_conf):
        result_df = getattr(jobs, name)(spark, odd_dir)
        assert untuned_large_feed_conf.items() <= spark.conf.getAll.items()
    assert "ShuffledHashJoin" in join_plans["stage.game_data"]
    assert all("WriteFiles" in plan for plan in write_plans.values())
    assert not any(
        "Sort " in plan for plan in (*join_plans.values(), *write_plans.values())
    )
    assert assert_matches_sql(result_df, build_definition_sql(name), odd_dir)
