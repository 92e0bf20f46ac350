"""Test the CLI end to end, checking console output and written files."""

import re
from pathlib import Path

import pytest

from aulario.cli import available_queries, main
from tests.made_up import (
    make_adoption_fields,
    make_adoption_csv,
    append_table_files,
    write_delivery,
    write_files,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(capsys, *arguments):
    main([str(argument) for argument in arguments])
    return capsys.readouterr().out


def test_build_then_query(capsys, tmp_path):
    input_dir = write_delivery(tmp_path / "in")
    warehouse_dir = tmp_path / "out"
    assert "ALTNORD.csv" in run(
        capsys, "build", 202425, input_dir, warehouse_dir, "--enrolment"
    )
    query = "SELECT sum(opt_out) AS pupils FROM enrolment_summary"
    run(
        capsys,
        "sql",
        warehouse_dir,
        query,
        "--save",
        tmp_path / "csv",
        "--format",
        "csv",
    )
    assert [file.read_text() for file in tmp_path.glob("csv/*.csv")] == ["pupils\n87\n"]
    assert "registry_coverage" in run(
        capsys, "publish", warehouse_dir, tmp_path / "published"
    )
    live_dir = run(
        capsys, "publish", warehouse_dir, tmp_path / "live", "--live"
    ).strip()
    assert "VIEW registry_coverage" in Path(live_dir, "spark.sql").read_text(
        encoding="utf-8"
    )
    upkeep_output = run(
        capsys, "upkeep", warehouse_dir, append_table_files(tmp_path / "data")
    ).replace(" ", "")
    assert "|202425|4|2|0|2|" in upkeep_output
    with pytest.raises(SystemExit, match="already exists"):
        run(capsys, "build", 202425, input_dir, warehouse_dir)


def test_load_then_compact(capsys, tmp_path, new_run):
    valid_csv = make_adoption_csv(make_adoption_fields())
    write_files(
        tmp_path / "in",
        {"a.csv": valid_csv, "b.csv.gz": valid_csv, "too narrow.csv": "x,y\n"},
    )
    output = run(
        capsys,
        "load",
        "adoptions",
        tmp_path / "in",
        tmp_path / "out",
        "--edition",
        202425,
    )
    assert "too narrow.csv" in output and "bad_width" in output
    new_run()
    assert "adoptions/batch=" in run(capsys, "compact", tmp_path / "out", "adoptions")
    assert "adoptions/batch=" in run(capsys, "unused", tmp_path / "out")
    run(capsys, "compact", tmp_path / "out", "adoptions", "--by", "subject")
    assert list(
        tmp_path.glob("out/data/adoptions/*/edition=202425/ordinary=true/*.parquet")
    )
    write_files(tmp_path / "in", {"c.csv": valid_csv})
    run(
        capsys,
        "load",
        "adoptions",
        tmp_path / "in",
        tmp_path / "out",
        "--edition",
        202425,
    )
    assert "c.csv" in run(
        capsys, "sql", tmp_path / "out", "SELECT file_name FROM adoptions"
    )
    assert "b.csv.gz" in run(
        capsys, "sql", tmp_path / "out", "SELECT file_name FROM adoptions"
    )


def test_import_then_run_job_by_name(spark, capsys, tmp_path):
    assert "listed_adoptions: The main report" in run(capsys, "queries")
    run(capsys, "import", 202425, write_delivery(tmp_path / "in"), tmp_path / "data")
    run(
        capsys,
        "run",
        "listed_adoptions",
        tmp_path / "data",
        "--save",
        tmp_path / "report",
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 2


def test_documented_jobs_match_available_queries():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", guide, re.MULTILINE)) == sorted(
        available_queries()
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["build", 202425, "missing", "unused"], "no input folder"),
        (["sql", "missing", "SELECT 1"], "no tables"),
        (["compact", "missing", "adoptions"], "no table"),
        (["publish", "missing", "unused"], "no built edition"),
        (["load", "registry", "missing", "unused"], "--kind"),
        (["run", "find_jumps", "missing", "--output", "unused"], "stores no tables"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(capsys, *arguments)
