"""Tests for the CLI, including an end-to-end run in which commands read earlier outputs."""

import pytest

from riskloom import cli
from riskloom.sources.csv_files import write_csv
from riskloom.sources.schemas import SOURCE_TABLES
from riskloom.sources.tables import read_table, read_tables


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_help_shows_job_docstring(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__[:30] in capsys.readouterr().out


def test_end_to_end_from_csv_to_scores(spark, tiny_dir, tmp_path):
    def run_cli(command):
        cli.main(command.replace("@", f"{tmp_path}/").split())

    tables = read_tables(spark, tiny_dir, [*SOURCE_TABLES, "new_applications"])
    for name, df in tables.items():
        write_csv(df, f"{tmp_path}/csv/{name}.csv")

    run_cli(
        "ingest --source-dir @csv --application-dir @app --history-dir @history"
        " --sample-dir @sample"
    )
    run_cli(
        "explore --table pos_cash_balance --applications @app/applications_train"
        " --history-dir @history --output-dir @out"
    )
    run_cli("report --name history_coverage --data-dir @sample --output-dir @out")
    run_cli(
        f"merge-bureau --lines {tiny_dir}/bureau_csv_lines.parquet --history-dir @history"
    )
    run_cli(
        "train-model --train @app/applications_train --history-dir @history --model-dir @model"
    )
    run_cli(
        "score --model-dir @model --applications @csv/new_applications.csv"
        " --history-dir @history --output-dir @out"
    )

    coverage_df = read_table(spark, f"{tmp_path}/out", "history_coverage")
    assert coverage_df.filter(
        "parent_table <> 'previous_application' AND orphan_rows > 0"
    ).isEmpty()
    assert (
        read_table(spark, f"{tmp_path}/out", "pos_cash_balance_correlations").count()
        == 253
    )
    assert (
        read_table(spark, f"{tmp_path}/history", "bureau").count()
        > tables["bureau"].count()
    )
    scores_df = read_table(spark, f"{tmp_path}/out", "scores").dropna()
    assert scores_df.count() == tables["new_applications"].count()
