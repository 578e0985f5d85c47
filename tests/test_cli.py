import pytest

from greffe.cli import main
from greffe.plans.catalog import discover_jobs
from greffe.sources.table import Table
from tests.support import sample_dir


def test_list_prints_all_jobs(capsys):
    main(["list"])
    listed_jobs = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if not line.startswith(" ")
    }
    assert listed_jobs == set(discover_jobs())


def run(job_name, out_dir, *assignments):
    options = [f"--set={assignment}" for assignment in assignments]
    main(
        [
            "run",
            job_name,
            "--input",
            sample_dir("sf0.001"),
            "--output",
            str(out_dir),
            *options,
        ]
    )


def test_run_writes_result_to_table_named_after_job(spark, tmp_path):
    run("enterprise_key_batch", tmp_path, "size=7")
    assert Table(spark, tmp_path / "enterprise_key_batch").read().count() == 7


def test_run_chains_jobs_and_parses_repeated_parameters_as_list(spark, tmp_path):
    run("gold_financials", tmp_path)
    run(
        "financial_history_matrix",
        tmp_path,
        f"gold_dir={tmp_path}",
        "years=2023",
        "years=2024",
    )
    assert Table(spark, tmp_path / "financial_history_matrix").read().columns[-3:] == [
        "label",
        "y2023",
        "y2024",
    ]


@pytest.mark.parametrize("assignment", ["colour=7", "size=seven"])
def test_run_rejects_invalid_parameter(tmp_path, assignment):
    with pytest.raises(SystemExit):
        run("enterprise_key_batch", tmp_path, assignment)
