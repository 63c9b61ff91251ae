"""Tests for the command-line interface."""

import pytest

from tests.support import assert_matches_sql
from tillhouse.cli import discover_jobs, build_parser, main
from tillhouse.reports.sql import REGION_SALES
from tillhouse.warehouse.jobs import upsert_dim_customer


def test_every_job_has_a_command_with_help(capsys):
    commands = [job.__name__.replace("_", "-") for job in discover_jobs()]
    assert {"extract", "transform", "load", "full", "ask", "csv-load-orders"} <= set(
        commands
    )
    parser = build_parser()
    for args in [[], *([command] for command in commands)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--warehouse-dir" in capsys.readouterr().out


def test_loads_warehouse_and_exports_report(spark, awkward, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "report")
    assert (
        main(["full", "--source-dir", awkward, "--warehouse-dir", warehouse_dir], spark)
        == 0
    )
    assert "SUCCESS" in capsys.readouterr().out
    assert (
        main(
            ["region-sales", "--location", warehouse_dir, "--output", output_dir], spark
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output_dir), REGION_SALES, awkward)


def test_quarantined_changes_hide_names_from_store_manager(
    spark, awkward, tmp_path, capsys
):
    upsert_dim_customer(spark, awkward, str(tmp_path))
    args = [
        "warehouse-table",
        "--warehouse-dir",
        str(tmp_path),
        "--name",
        "quarantine_changes",
    ]
    for role in ("Executive", "Store Manager"):
        assert main([*args, "--mask-for", role], spark) == 0
        assert ('"customer_name":' in capsys.readouterr().out) == (role == "Executive")


def test_results_can_be_masked_for_a_role(spark, awkward_warehouse, capsys):
    args = [
        "warehouse-table",
        "--warehouse-dir",
        awkward_warehouse,
        "--name",
        "dim_customer",
    ]
    assert main([*args, "--mask-for", "Store Manager"], spark) == 0
    stdout = capsys.readouterr().out
    assert "P***" in stdout and "Pell" not in stdout


@pytest.mark.parametrize(
    ("command", "option", "printed"),
    [
        ("warehouse-health", "--warehouse-dir", "order_header"),
        ("record-counts", "--location", "quarantine_lines"),
        ("unused-folders", "--store-dir", "path"),
        ("compact-warehouse", "--warehouse-dir", ""),
    ],
)
def test_maintenance_commands(
    spark, awkward_warehouse, capsys, command, option, printed
):
    assert main([command, option, awkward_warehouse], spark) == 0
    assert printed in capsys.readouterr().out


def test_failed_load_is_logged_and_exits_with_code_1(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    missing_dir = str(tmp_path / "nowhere")
    assert (
        main(
            ["full", "--source-dir", missing_dir, "--warehouse-dir", warehouse_dir],
            spark,
        )
        == 1
    )
    assert main(["etl-run-history", "--location", warehouse_dir], spark) == 0
    assert "FAILED" in capsys.readouterr().out
