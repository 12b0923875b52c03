import pytest

from lipomix.llm.staging import run_staged_steps, run_resumable_steps, stage
from lipomix.sources import files
from lipomix.sources.scratch import get_checkpoint_root
from tests.support import collect_by_key, inject_failure, expect_injected_failure


def test_failed_run_resumes_after_last_completed_step(spark, tmp_path):
    def run_steps(first_step, second_step):
        return run_resumable_steps(
            spark.range(10),
            [("odd", first_step), ("doubled", second_step)],
            str(tmp_path),
        )

    checkpoints_before = files.list_names(spark, get_checkpoint_root(spark))
    with expect_injected_failure():
        run_steps(
            lambda df: stage(df.filter("id % 2 = 1")),
            lambda df: inject_failure(df, "id = 9"),
        )
    resumed_df = run_steps(
        lambda _: pytest.fail("Ran again"), lambda df: df.selectExpr("2 * id AS id")
    )
    assert sorted(collect_by_key(resumed_df, "id")) == [2, 6, 10, 14, 18]
    assert files.list_names(spark, get_checkpoint_root(spark)) == checkpoints_before


def test_staged_steps_retain_only_final_checkpoint(spark):
    checkpoints_before = set(files.list_names(spark, get_checkpoint_root(spark)))
    result_df = run_staged_steps(
        spark.range(2), [lambda df: stage(df).selectExpr("id + 1 AS id")] * 3
    )
    assert sorted(collect_by_key(result_df, "id")) == [3, 4]
    assert (
        len(
            set(files.list_names(spark, get_checkpoint_root(spark)))
            - checkpoints_before
        )
        == 1
    )
