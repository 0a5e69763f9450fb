"""Test the CLI, the query plans of JVM-only operators, and job side effects."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from vouchermart.llm import __main__ as command_line
from vouchermart.llm import corpus, queries
from vouchermart.storage import read_table, scratch


def test_cli_writes_table_named_after_job(
    spark, data_dir, target_dir, monkeypatch, capsys
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    source = str(data_dir / "sf0.001")
    command_line.main(["quality_verdicts", "--source", source, "--target", target_dir])
    row_count = queries.read_source(spark, source).count()
    assert capsys.readouterr().out == f"quality_verdicts: {row_count} rows\n"
    assert read_table(spark, f"{target_dir}/quality_verdicts").count() == row_count


@pytest.mark.parametrize("job", [queries.license_labels, queries.quality_verdicts])
def test_rule_based_job_plans_have_no_python_operators(
    spark, data_dir, monkeypatch, job
):
    step_dfs = []
    original_write = scratch._write_to_new_folder

    def record_write(df, session):
        step_dfs.append(df)
        return original_write(df, session)

    monkeypatch.setattr(scratch, "_write_to_new_folder", record_write)
    step_dfs.append(job(spark, str(data_dir / "sf0.001")))
    plans = " ".join(
        df._jdf.queryExecution().executedPlan().toString() for df in step_dfs
    )
    assert len(step_dfs) > 1
    assert not any(
        node in plans for node in ("Python", "Arrow", "ExistingRDD", "NestedLoop")
    )


def test_filter_duplicate_keys_retains_only_duplicates_and_restores_settings(spark):
    scratch_dir = Path(scratch.scratch_folder(spark, "any")).parent
    original_settings = spark.conf.getAll
    existing_paths = set(scratch_dir.glob("*"))
    duplicates_df = corpus.filter_duplicate_keys(
        spark.range(10).select((col("id") % 9).alias("key")), "key"
    )
    assert duplicates_df.collect() == [(0,), (0,)]
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1
    assert spark.conf.getAll == original_settings
