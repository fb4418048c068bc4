from __future__ import annotations

from orderloom.llm import queries
from orderloom.llm.cli import main, run_as_script


def test_job_writes_output_and_refuses_to_overwrite(spark, tiny, tmp_path, capsys):
    output_path = str(tmp_path / "counts")
    argv = ["document_token_counts", "--input", tiny, "--output", output_path]
    assert main(argv) == 0
    assert main(argv) == 1
    assert "exists already" in capsys.readouterr().err
    documents_df = queries.read_table(spark, tiny, "documents")
    assert spark.read.parquet(output_path).count() == documents_df.count()


def test_reports_missing_input_table(spark, tmp_path, capsys):
    argv = ["--input", str(tmp_path), "--output", str(tmp_path / "groups")]
    assert run_as_script(queries.simhash_groups, argv) == 1
    assert "documents.parquet" in capsys.readouterr().err
    assert not (tmp_path / "groups").exists()
