"""CSV sink and source keep every value exactly."""

import glob
import os

import pytest

from setlist import schemas
from setlist.jobs import catalog
from setlist.sources import csv


def test_round_trip_keeps_values(spark, scratch):
    # Made-up catalog rows covering quoting, white space, Hangul, nulls and the "NA" title.
    rows = [
        ("Ａ, artist", "album", 'say "hi"', "2020", 2020, 5, None, None, 1, 1, 5, 0.8333333333333334),
        (" lead", None, "NA", "2021-01-02", 2021, None, 1000, True, None, 2, 4, 0.0),
        ("트와", "single", "", "2019-07", 2019, 99, 61000, False, 1, None, 6, 14.142857142857142),
        ("tail ", "album", "line\nbreak", "2024-05-05", 2024, 1, 2, False, 1, 3, 1, 0.5),
    ]
    df = spark.createDataFrame(rows, schemas.TRACKS)
    out = f"{scratch}/csv"
    csv.write_csv(df.coalesce(2), out)
    back = csv.scan_csv(spark, out, schemas.TRACKS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    parts = sorted(glob.glob(f"{out}/part-*.csv"))
    data = open(parts[0], "rb").read()
    assert data.startswith("\ufeffartist,album_type,".encode())


def test_empty_catalog_has_a_header(spark, scratch):
    out = f"{scratch}/empty"
    csv.write_csv(spark.createDataFrame([], schemas.TRACKS), out)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{out}/part-*.csv"))
    assert text == "\ufeff" + ",".join(schemas.TRACKS.names) + "\n"
    assert csv.scan_csv(spark, out, schemas.TRACKS).count() == 0


def test_second_export_follows_the_first_and_spares_other_folders(spark, data_root, scratch):
    for _ in range(2):
        rows = catalog.export_clean_catalog_csv(spark, f"{data_root}/sf0.001", f"{scratch}/export").count()
    assert rows and sorted(os.listdir(f"{scratch}/export")) == ["v=0", "v=1"]
    os.mkdir(f"{scratch}/other")
    with pytest.raises(FileExistsError):
        catalog.export_clean_catalog_csv(spark, f"{data_root}/sf0.001", f"{scratch}/other")


def test_fields_are_quoted_as_needed(spark, scratch):
    # Made-up values: edge spaces, a comma, a quote, an empty string and nulls.
    df = spark.createDataFrame([(" a", "b ", "c,d", 'e"f', "", None, True, None, 1.5)],
                               "p string, q string, r string, s string, t string, u string, v boolean, w bigint, x double")
    out = f"{scratch}/quoted"
    csv.write_csv(df, out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/part-*")))
    assert text == '﻿p,q,r,s,t,u,v,w,x\n" a","b ","c,d","e""f","",,true,,1.5\n'
