import pytest

from tests.llm.helpers import read_table_rows
from tillroll.llm.cli import main


@pytest.mark.parametrize(
    "job, column", [("judge_quality", "kept"), ("shard_documents", "text")]
)
def test_job_writes_output_and_refuses_to_overwrite(
    spark, data_dir, tmp_path, job, column
):
    input_dir = data_dir("sf0.001")
    output_dir = str(tmp_path / "result")
    main([job, input_dir, output_dir])
    with pytest.raises(SystemExit, match="exists already"):
        main([job, input_dir, output_dir])
    output_df = spark.read.parquet(output_dir)
    assert column in output_df.columns
    assert output_df.count() == len(read_table_rows(input_dir, "documents"))


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "scan_licences Name the licences" in " ".join(
        capsys.readouterr().out.split()
    )
