"""Jobs that read files from disk, and suggestions from association rules."""

import math
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.itemsets import association_rules, frequent_itemsets, suggest_items
from quarry.plans.ratings import import_movies
from quarry.sources.documents import read_documents
from quarry.sources.sinks import stored, write_csv, write_text


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        f.write(text)


def test_documents_are_read_whole_with_empty_ones(spark, scratch):
    _write(scratch, "1.txt", "a b\na\n")
    _write(scratch, "2.txt", "")
    docs = read_documents(spark, scratch)
    assert sorted((os.path.basename(r.path), r.text) for r in docs.collect()) == [("1.txt", "a b\na\n"), ("2.txt", "")]


def test_a_folder_of_documents_is_read_by_every_core(spark, scratch):
    texts = {f"{i}.txt": f"text {i}" for i in range(20)} | {"no text ü 100%.txt": "", "text ü 100%.txt": "ü"}
    for name, text in texts.items():
        _write(scratch, name, text)
    docs = read_documents(spark, scratch)
    assert {os.path.basename(r.path): r.text for r in docs.collect()} == texts
    assert docs.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_suggestions_match_applying_every_rule(spark):
    baskets = {1: {1, 2, 3}, 2: {1, 2, 3}, 3: {1, 2}, 4: {1, 3}, 5: {2}, 6: {9}}
    members = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], "basket long, item long")
    rules = association_rules(frequent_itemsets(members, 2), 0.5)
    expected = {}
    for r in rules.collect():
        for b, items in baskets.items():
            if set(r.antecedent) <= items and r.consequent not in items:
                expected.setdefault((b, r.consequent), []).append(r.confidence)
    found = {(r.basket, r.item): (r.confidence, r.rules) for r in suggest_items(members, rules).collect()}
    assert expected and found == {k: (max(v), len(v)) for k, v in expected.items()}


def test_movies_are_read_from_csv_and_broken_records_quarantined(spark, scratch):
    # Made up: quotes, commas, line breaks and backslashes that belong to the titles, and records that are broken.
    _write(f"{scratch}/in", "a.csv", '1,"Say ""Hi"", (2001)","Drama|War"\n2," two\r\nlines\\ ",""\n3,"","A||B"\n4,"Drama"\n')
    _write(f"{scratch}/in", "b.csv", '5,"x","y","z"\nsix,"x","y"\n,"x","y"\n7,a "stray" quote,"y"\n')
    rows = {r.movie_id: (r.title, r.genres) for r in import_movies(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert rows == {1: ('Say "Hi", (2001)', ["Drama", "War"]), 2: (" two\r\nlines\\ ", []), 3: ("", ["A", "", "B"]), 7: ('a "stray" quote', ["y"])}
    bad = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert sorted(r.file_name for r in bad) == ["a.csv", "b.csv", "b.csv", "b.csv"] and all(r.reason for r in bad)


def test_written_text_and_csv_files(spark, scratch):
    df = spark.createDataFrame([(1, "a\nb"), (2, "c,d")], "id long, t string")
    write_text(df, "t", f"{scratch}/text")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/text").collect()) == ["a b", "c,d"]
    write_csv(df.where("id = 2"), f"{scratch}/csv")
    assert [tuple(r) for r in spark.read.csv(f"{scratch}/csv", header=True).collect()] == [("2", "c,d")]


def test_a_stopped_write_can_be_repeated(spark, scratch):
    df = spark.range(5)
    with pytest.raises(Exception, match="stop here"):
        stored(df.withColumn("x", F.when(F.col("id") == 3, F.raise_error(F.lit("stop here")))), "x", f"{scratch}/table")
    assert stored(df, "x", f"{scratch}/table").count() == 5
    with pytest.raises(FileExistsError):
        stored(df, "x", f"{scratch}/table")
