"""Jobs that build tables leave them complete at the given place."""

import math

from pyspark.ml.recommendation import ALSModel

from quarry.plans import census, grade_streams, ratings
from quarry.sources.tables import table_version


def test_census_people_and_quarantine_are_written(spark, odd_dir, scratch):
    people = census.census_load(spark, odd_dir, f"{scratch}/census")
    parts = census.load(spark, odd_dir)
    assert people.count() == parts.valid.count()
    quarantine = spark.read.parquet(f"{scratch}/census/quarantine")
    assert quarantine.exceptAll(parts.quarantine).isEmpty() and quarantine.count() == parts.quarantine.count()


def test_merging_the_same_log_again_changes_nothing(spark, odd_dir, scratch):
    first = ratings.latest_ratings(spark, odd_dir, output=f"{scratch}/first")
    again = ratings.latest_ratings(spark, odd_dir, table=f"{scratch}/first", output=f"{scratch}/again")
    assert first.count() == again.count() and first.exceptAll(again).isEmpty()


def test_split_is_written_by_side(spark, small_dir, scratch):
    split = ratings.ratings_split(spark, small_dir, f"{scratch}/split")
    train = spark.read.parquet(f"{scratch}/split/side=train")
    assert 0 < train.count() == split.where("side = 'train'").count() < split.count()


def test_a_stream_goes_on_in_its_folder(spark, small_dir, scratch):
    first = grade_streams.streaming_bloom_filter(spark, small_dir, f"{scratch}/kept").count()
    assert first > 0 and grade_streams.streaming_bloom_filter(spark, small_dir, f"{scratch}/kept").count() == first


def test_parameter_search_saves_the_best_model(spark, small_dir, scratch):
    rows = ratings.als_parameter_search(spark, small_dir, ranks=(2, 4), regs=(0.01, 0.1), output=f"{scratch}/model").collect()
    chosen = [r for r in rows if r.chosen]
    assert len(rows) == 4 and len(chosen) == 1
    assert chosen[0].validation_mse == min(r.validation_mse for r in rows)
    assert [r.test_mse is None for r in rows] == [not r.chosen for r in rows]
    assert ALSModel.load(f"{scratch}/model").rank == chosen[0].factors


def test_replaced_data_have_another_version(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/numbers.parquet")
    before = table_version(spark, scratch, "numbers")
    assert before == table_version(spark, scratch, "numbers")
    spark.range(5, 10).write.mode("overwrite").parquet(f"{scratch}/numbers.parquet")
    assert before != table_version(spark, scratch, "numbers")
