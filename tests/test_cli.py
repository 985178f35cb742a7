"""The command-line runner lists jobs and writes a job's result."""

import pytest

from compare import scale_dir
from setlist.__main__ import main


def test_writes_a_result_and_refuses_to_overwrite(spark, data_root, scratch):
    out = f"{scratch}/kpis"
    main(["catalog_kpis", scale_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 1
    with pytest.raises(Exception):
        main(["catalog_kpis", scale_dir("sf0.001"), "--out", out])
