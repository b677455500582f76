import pytest

from vitrine.__main__ import JOBS, main
from vitrine.session import work_dir


def test_cli_runs_a_job_and_never_overwrites(spark, small_dir):
    out = work_dir(spark, "cli_out")
    assert main(["latest_catalog", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == JOBS["latest_catalog"](spark, small_dir).count()
    with pytest.raises(Exception):
        main(["latest_catalog", small_dir, out])
