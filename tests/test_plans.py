"""Shape of the physical plans: where Python runs, how windows are partitioned, what is pushed down."""

import os

import pytest

from turnstile.operators.membership import members
from turnstile.plans import fact, reports, rosters
from turnstile.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_fact_runs_without_python_and_prunes_columns(spark, sf):
    df = fact.build_team_season_fact(spark, sf)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PythonUDF" not in text and "MapInArrow" not in text and "BatchEvalPython" not in text
    # the roster feed was read once, for the written member table
    assert "roster_entries" not in text


def test_member_table_prunes_columns_and_pushes_filters(spark, sf):
    df = members(read_table(spark, sf, "roster_entries"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<team:string,season:string,player_id:bigint>" in text
    assert "IsNotNull(player_id)" in text


def test_no_window_without_partition_over_member_rows(spark, sf):
    for df in (fact.build_team_season_fact(spark, sf), fact.player_experience(spark, sf),
               fact.roster_churn_by_team_season(spark, sf), reports.tenure_histogram(spark, sf)):
        plan = _plan(df)
        for line in plan.splitlines():
            if "Window [" in line:
                # every window over member data names a partition key
                assert "], [" in line and not line.rstrip().endswith("[]"), line


def test_page_parse_reads_only_key_columns_and_html(spark, sf):
    df = rosters.build_rosters(spark, sf)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "MapInArrow" in text
    schemas = [line.strip() for line in text.splitlines() if "ReadSchema" in line]
    assert schemas == ["ReadSchema: struct<page_id:bigint,team:string,season:string,attempt:int,"
                       "fetched_at:timestamp,html:string>"]


JOB_NAMES = {
    "directory": ["build_team_dimension", "assemble_directory_job", "resolve_team_websites", "conference_palette",
                  "team_picker_labels"],
    "rosters": ["build_roster_url_manifest", "build_rosters", "extract_page_tables", "report_failed_captures",
                "roster_header_inventory", "capture_coverage_by_team", "assign_name_player_ids",
                "retention_from_captures"],
    "fact": ["build_team_season_fact", "merge_stat_corrections", "build_player_tenures", "player_experience",
             "team_member_lists", "roster_churn_by_team_season", "previous_season_links", "shared_name_players",
             "validate_roster_feed", "stats_roster_reconciliation", "player_career_summary"],
    "reports": ["roster_size_by_season", "roster_size_by_conference", "roster_size_by_team", "retention_by_season",
                "retention_by_conference_season", "retention_by_team_season", "retention_by_era",
                "retention_season_team_grid", "retention_matrix_wide", "top_retention_teams_by_conference",
                "retention_change_by_team", "tenure_histogram", "tenure_mean", "tenure_median",
                "approx_tenure_quantiles", "approx_players_by_conference_season", "outcome_scatter_points",
                "experience_vs_win", "minutes_returning_vs_win", "points_returning_vs_win",
                "conference_season_report", "era_comparison_by_conference", "season_domain",
                "tenure_survival_by_era", "team_report_cards", "retention_matrix_cells"],
    "dashboard": ["build_dashboard_points", "reports_for_chosen_seasons"],
    "raw_rosters": ["stack_raw_roster_tables", "roster_position_mix"],
    "curves": ["retention_trend_curves", "roster_size_trend_curve"],
    "model": ["win_model_stratified_split"],
    "movement": ["transfer_flows", "roster_class_mix", "transfer_share_by_era"],
}


def test_no_pairs_joins_or_row_python_in_any_job(spark, data_root):
    import importlib
    tables_dir = os.path.join(data_root, "sf0.001")
    for module, names in JOB_NAMES.items():
        mod = importlib.import_module(f"turnstile.plans.{module}")
        for name in names:
            plan = _plan(getattr(mod, name)(spark, tables_dir))
            for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
                assert banned not in plan, (name, banned)
