import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import classifier as clf
from tessera.sources.csv import read_csv, write_csv
from tessera.sources.tables import read_table
from tests.compare import normalized


def test_posts_round_trip_loses_nothing(spark, root, scratch):
    posts = read_table(spark, f"{root}/odd", "posts")
    out = f"{scratch}/posts_csv"
    write_csv(posts, out)
    back = read_csv(spark, out, posts.schema)
    assert back.schema == posts.schema
    assert normalized(back.collect()) == normalized(posts.collect())


def test_awkward_text_round_trip(spark, scratch):
    # Made-up captions covering the hard cases of the format.
    texts = ["", " ", None, 'say "hi", then\nleave', "\\", 'ends with quote"', "tab\there",
             "zero​width", "中文 \U0001F600", "x" * 30000, "line\r\nbreak", "NaN", "null"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, s string")
    out = f"{scratch}/awkward"
    write_csv(df, out)
    assert sorted(read_csv(spark, out, df.schema).collect()) == sorted(df.collect())


def test_holdout_doubles_nan_and_null_survive(spark, root, scratch):
    split = clf.train_valid_split(read_table(spark, f"{root}/odd", "cell_samples"))
    out = f"{scratch}/holdout"
    rows = clf.export_holdout(split, out)
    assert any(f.endswith(".csv") for f in os.listdir(out))
    back = read_csv(spark, out, rows.schema)
    assert normalized(back.collect()) == normalized(rows.collect())
    assert back.filter(F.isnan("mean_radius")).count() == rows.filter(F.isnan("mean_radius")).count()


def test_reading_a_folder_without_csv_fails(spark, scratch):
    empty = f"{scratch}/nothing"
    os.makedirs(empty)
    with pytest.raises(FileNotFoundError):
        read_csv(spark, empty, "a long")


def test_scan_csv_infers_or_declares(spark, scratch):
    df = spark.createDataFrame([(1, 2.5, "a"), (2, None, "b,c")], "id long, x double, s string")
    out = f"{scratch}/scan"
    write_csv(df, out)
    from tessera.sources.csv import scan_csv
    inferred = scan_csv(spark, out)
    assert dict(inferred.dtypes) == {"id": "int", "x": "double", "s": "string"}
    declared = scan_csv(spark, out, "id long, x double, s string")
    assert sorted(declared.collect()) == sorted(df.collect())


def test_seeded_channel_dimension(spark, root):
    from tessera.plans.channels import channel_dimension
    given = read_table(spark, f"{root}/sf0.001", "acq_channels")
    assert sorted(channel_dimension(spark).collect()) == sorted(given.collect())


def test_labelled_samples_in_files_with_different_headers(spark, scratch):
    from tessera.plans.exports import SAMPLE_COLUMNS, load_samples_export
    from tessera.plans.tables_io import current_table
    folder = f"{scratch}/an export"
    os.makedirs(folder)
    # Made-up records: the second file has its columns in reverse order and one unreadable number.
    record = ["1", *["0.5"] * 12, "1"]
    with open(f"{folder}/a.csv", "w") as file:
        file.write(",".join(c.replace("_", " ") for c in SAMPLE_COLUMNS) + "\n" + ",".join(record) + "\n")
    with open(f"{folder}/b.csv", "w") as file:
        file.write('"' + '","'.join(SAMPLE_COLUMNS[::-1]) + '"\r\n0,NA,' + ",".join(["1e-1"] * 11) + ",2.0\r\n"
                   "0,x," + ",".join(["1"] * 11) + ",3\r\n")
    loaded = load_samples_export(spark, folder, f"{scratch}/out")
    assert sorted(map(tuple, loaded.collect())) == [(1, *[0.5] * 12, 1), (2, *[0.1] * 11, None, 0)]
    assert [r.bad_columns for r in current_table(spark, f"{scratch}/out/sample_quarantine").collect()] == [["worst_area"]]
    with open(f"{folder}/c.csv", "w"):
        pass
    with pytest.raises(ValueError, match="c.csv"):
        load_samples_export(spark, folder, f"{scratch}/out")
