"""CSV and Parquet sources and sinks round-trip quotes, padding and NULLs."""

from __future__ import annotations

import os

from canopy.operators import explore
from canopy.sources.tables import publish_version, read_latest_version, read_parquet, write_parquet


def test_parquet_sink_replaces(spark, scratch):
    path = os.path.join(scratch, "t")
    write_parquet(spark.range(5), path)
    write_parquet(spark.range(3), path)
    assert read_parquet(spark, path).count() == 3


def test_facets_and_healthy_filter(spark):
    df = spark.createDataFrame(
        [("A", "Good", 3), ("A", "Poor", 1), ("B", "Good", 3), ("C", "Fair", 2)],
        "species_desc string, condition string, health_index int",
    )
    assert explore.apply_facets(df, {"species_desc": [], "condition": []}).count() == 4
    assert explore.apply_facets(df, {"species_desc": ["A", "A"], "condition": []}).count() == 2
    assert explore.apply_facets(df, {"species_desc": ["A"], "condition": ["Good"]}).count() == 1
    assert explore.apply_facets(df, {"species_desc": [None], "condition": []}).count() == 0
    assert explore.healthy_filter(df).count() == 3


def test_command_line_clean_and_analyse(spark, small, scratch, capsys):
    from canopy.__main__ import main

    processed = os.path.join(scratch, "processed")
    assert main(["clean", "--surveys", os.path.join(small, "tree_surveys.parquet"), "--out", processed]) == 0
    assert main(["analyse", "--processed", processed, "--reports", os.path.join(scratch, "reports")]) == 0
    out = capsys.readouterr().out
    assert "Shannon diversity index:" in out
    assert os.path.isdir(os.path.join(scratch, "reports", "species_distribution"))


def test_command_line_cleans_csv_files_with_different_headers(spark, scratch):
    from canopy.__main__ import main

    # Made-up exports: another column order, upper case, and one record with a field too few.
    files = {
        "a.csv": "Tree ID,Species Desc,Common Name,Height\n1,Acer,Maple,7 metres\n2,Tilia,Lime\n",
        "b.csv": "COMMON NAME,TREE ID,SPECIES DESC\r\nOak,3,Quercus\r\n",
    }
    os.makedirs(os.path.join(scratch, "in"))
    for name, text in files.items():
        with open(os.path.join(scratch, "in", name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    out, bad = os.path.join(scratch, "out"), os.path.join(scratch, "bad")
    assert main(["clean-csv", "--files", os.path.join(scratch, "in"), "--out", out, "--quarantine", bad]) == 0
    got = {(r.tree_id, r.species_desc, r.common_name, r.height) for r in spark.read.parquet(out).collect()}
    assert got == {(1, "Acer", "Maple", 7.0), (3, "Quercus", "Oak", None)}
    assert [(r.file_name, r.line_no) for r in spark.read.parquet(bad).collect()] == [("a.csv", 3)]


def test_publishing_a_version_again_keeps_the_files_being_read(spark, scratch):
    path = os.path.join(scratch, "report")
    publish_version(spark.range(3), path, 7)
    reader = read_latest_version(spark, path)
    publish_version(spark.range(4), path, 7)
    assert reader.count() == 3 and read_latest_version(spark, path).count() == 4
