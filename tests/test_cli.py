"""Test the command-line interface."""

from pathlib import Path

import pytest

from tests.made_up import DRINK, SNACK, TINY_EXPORT
from tillroll.catalog import all_jobs
from tillroll.cli import main


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("\n".join(TINY_EXPORT), "utf-8")
    return str(path)


def test_report_accepts_location_and_category_options(spark, export, tmp_path):
    options = [
        "--locations",
        "オフィス街1=Head",
        "--categories",
        "弁当",
        "--on-malformed",
        "fail",
    ]
    main(["report", "daily-sales-by-location", export, str(tmp_path / "out"), *options])
    (part_file,) = tmp_path.glob("out/label=Head/part-*")
    assert part_file.read_text("utf-8") == "2003/01/08 (水)\t\tオフィス街1\t1000\n"


def test_compare_ignores_row_order_and_file_layout(spark, export, tmp_path, capsys):
    old_dir = tmp_path / "old"
    new_dir = tmp_path / "new"
    main(["report", "units-by-item", export, str(new_dir)])
    old_dir.mkdir()
    (old_dir / "part-0").write_text("item-h\t3\n")
    (old_dir / "part-1").write_text("item-a\t2\n")
    main(["compare", str(old_dir), str(new_dir)])
    (old_dir / "part-1").write_text("item-a\t777\n")
    with pytest.raises(SystemExit, match="2 lines differ"):
        main(["compare", str(old_dir), str(new_dir)])
    assert "777" in capsys.readouterr().out


def test_job_reads_archived_files(spark, export, tmp_path):
    tables_dir, output_path, result_path = (
        str(tmp_path / name) for name in ("tables", "loaded", "result")
    )
    main(["archive", export, tables_dir])
    main(
        [
            "run",
            "strict_file_load",
            tables_dir,
            "--output-path",
            output_path,
            "--result-path",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).first()[1:] == (12, 0, None, True, 12)
    assert spark.read.parquet(output_path).count() == 12


def test_job_accepts_parameters_as_options(spark, awkward_dir, tmp_path):
    options = ["--set-name", "nutrition", "--result-path", str(tmp_path)]
    main(["run", "extract_set_lines_by_label", awkward_dir, *options])
    lines = spark.read.parquet(str(tmp_path)).collect()
    assert {line.category_name for line in lines} == {DRINK, SNACK}


@pytest.mark.parametrize("option", ["--output-path", "--result-path"])
def test_job_rejects_output_path_overlapping_input(spark, tmp_path, option):
    input_path = str(tmp_path / "receipt_lines.parquet")
    with pytest.raises(ValueError, match="overlap"):
        main(["run", "deduplicate_receipt_lines", str(tmp_path), option, input_path])


def test_cli_and_readme_list_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [
        name for name in descriptions if f"`{name}`: {descriptions[name]}" not in readme
    ] == []


@pytest.mark.parametrize(
    "command", [[], ["report"], ["run"], ["run", "abc_product_classes"]]
)
def test_help_is_available_at_every_command_level(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: tillroll" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["run", "no_such_job", "tables"],
        ["run", "audit_barcodes", "tables", "--output-path", "out"],
        ["report", "total-sales", "in", "out", "--category", "tea"],
        ["report", "all", "in", "out", "--locations", "unlabelled"],
    ],
)
def test_exits_on_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
