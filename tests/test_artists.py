"""Credits, career phases and rank certainty against brute force, over made-up catalogs; analyses of a saved catalog."""

import itertools
import math
import random
import re
import unicodedata

import numpy as np
import pytest

from compare import scale_dir
from setlist.__main__ import main
from setlist.jobs import analyses, catalog, inputs


def test_saved_catalog_replaces_the_responses(spark, data_root, scratch):
    tables, saved = scale_dir("sf0.001"), f"{scratch}/saved"
    main(["save_catalog", tables, "-p", f"path={saved}"])
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(inputs.clean_catalog(spark, saved)) == rows(inputs.clean_catalog(spark, tables))
    assert rows(catalog.filter_variants(spark, saved)) == rows(catalog.filter_variants(spark, tables))
    pages = analyses.refresh_dashboard_pages(spark, saved)  # the folder holds no responses
    figures = lambda df: {(r.page, tuple(r.row_key), r.metric): r.value for r in df.collect()}
    assert figures(pages) == pytest.approx(figures(analyses.refresh_dashboard_pages(spark, tables)))
    assert all(saved in file for file in pages.inputFiles())
    later = inputs.clean_catalog(spark, saved, as_of_year=2030)
    assert rows(later) == rows(inputs.clean_catalog(spark, tables, as_of_year=2030))


def test_job_parameters_from_the_command_line(spark, data_root, scratch):
    main(["top_tracks_per_artist", scale_dir("sf0.001"), "-p", "n=2", "-p", 'artists=["Midnight Compilation House"]', "--out", f"{scratch}/top"])
    assert {r.artist for r in spark.read.parquet(f"{scratch}/top").collect()} == {"Midnight Compilation House"}
    assert spark.read.parquet(f"{scratch}/top").count() == 2
    with pytest.raises(SystemExit):
        main(["top_tracks_per_artist", scale_dir("sf0.001"), "-p", "size=2"])
