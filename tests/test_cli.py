import json
import re
from pathlib import Path

import pytest

from marginlens import cli
from marginlens.plans import get_query_catalogue
from tests.helpers import select_sorted, collect_rows


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_query_descriptions(capsys):
    cli.main(["list"])
    assert "Which channels earn back their spend in margin." in capsys.readouterr().out


def test_every_query_is_documented():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"\*\*`(\w+)`\*\*", markdown) == list(get_query_catalogue())


def test_query_accepts_typed_parameters(data_dirs, capsys):
    date_args = ["--set", "start=2025-07-07", "--set", "end=2025-07-07"]
    cli.main(["query", "executive_kpis", "--input", data_dirs["worked"], *date_args])
    assert "|total|all|120.00|" in capsys.readouterr().out.replace(" ", "")


def test_out_of_range_parameter_exits_with_error_message(data_dirs):
    arguments = (
        f"query regression_frame --input {data_dirs['worked']} --set train_fraction=80"
    )
    with pytest.raises(SystemExit, match="between 0 and 1"):
        cli.main(arguments.split())


def test_query_loads_plan_from_json_and_writes_result(spark, data_dirs, tmp_path):
    (tmp_path / "plan.json").write_text(
        json.dumps({"email": {"share_pct": 100, "haircut": 0.5}})
    )
    arguments = f"--input {data_dirs['worked']} --output {tmp_path} --set plan={tmp_path}/plan.json"
    cli.main(["query", "monthly_budget_plan", *arguments.split()])
    output_rows = collect_rows(spark.read.parquet(f"{tmp_path}/monthly_budget_plan"))
    assert select_sorted(output_rows, "channel", "proposed_spend", "proj_revenue") == [
        ("email", 320, 640)
    ]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("query order_lookup --set id=1", "takes order_id"),
        ("query executive_kpis --set start=soon", "cannot read start=soon"),
        ("query weekly_kpis", "does not exist.*web_sessions.parquet"),
        ("etl", "no export file for: sessions"),
    ],
)
def test_invalid_input_exits_with_error_message(tmp_path, arguments, message):
    with pytest.raises(SystemExit, match=message):
        cli.main(
            [*arguments.split(), "--input", str(tmp_path), "--output", str(tmp_path)]
        )
