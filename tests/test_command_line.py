"""Tests that the CLI runs named queries and forwards their parameters."""

from __future__ import annotations

import json

import pytest

from askloom.__main__ import main
from askloom.plans import discover_queries
from askloom.session import tune_shuffle_partitions
from askloom.sources.snapshots import read_snapshot
from tests.comparing import collect_sorted


def test_lists_all_queries_without_arguments(capsys):
    main([])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == sorted(discover_queries())


def test_prints_result_and_writes_snapshot(spark, odd_dir, out, capsys):
    main(["top_species", "--data", odd_dir, "--output", out, "--set", "k=1"])
    assert "Unlisted ::" in capsys.readouterr().out
    assert collect_sorted(read_snapshot(spark, f"{out}/top_species")) == [
        (1, "Unlisted ::", 8)
    ]


def test_accepts_custom_table_bindings(spark, odd_dir, tmp_path, out):
    spark.sql("SELECT 7 AS a").write.parquet(str(tmp_path / "other"))
    bindings = json.dumps({"x.y.z": str(tmp_path / "other")})
    options = ["--data", odd_dir, "--output", out, "--set", f"bindings={bindings}"]
    main(["run_verified_queries", *options])
    assert collect_sorted(
        read_snapshot(spark, f"{out}/cells"), "column_name", "number_value"
    ) == [("a", 7)]


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    config_key = "spark.sql.shuffle.partitions"
    session = spark.newSession()
    tune_shuffle_partitions(session, 2**40)
    assert session.conf.get(config_key) == "8"
    session.conf.unset(config_key)
    tune_shuffle_partitions(session, 2**40)
    assert session.conf.get(config_key) == "8192"


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_query"],
        ["top_species"],
        ["top_species", "--data", "d", "--form", "parsed"],
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "usage:" in capsys.readouterr().err
