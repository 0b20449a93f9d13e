import os

import pytest

from table_sets import data_root
from zonelog.__main__ import find_job, main


def test_find_job():
    assert find_job("dns_name_depth_report").__name__ == "dns_name_depth_report"
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("load_table")


def test_run_job_writes_output(spark, scratch_dir):
    sf = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch_dir, "depth")
    main(["dns_name_depth_report", sf, "--out", out, "--show", "0"])
    assert os.path.isdir(os.path.join(out, "levels"))
    plain = os.path.join(scratch_dir, "levels")
    main(["distinct_names_per_level", sf, "--out", plain, "--show", "0"])
    assert spark.read.parquet(plain).count() == spark.read.text(os.path.join(out, "levels")).count()
