import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fareloom.operators import sampling
from fareloom.queries import sql_parts
from fareloom.queries.cleaning import train_test_split
from fareloom.queries.features import tuning_sample
from tests.compare import sql_rows


def ids(df) -> set:
    return {row[0] for row in df.collect()}


def assert_uniform(
    rows: list[dict],
    id_column: str,
    sampled_ids: set,
    fraction: float,
    tolerance_factor: float,
):
    groups = defaultdict(list)
    for row in rows:
        route = (row["source_code"], row["destination_code"])
        for group_key in enumerate(
            (row["airline"], route, row["departure_month"], row[id_column] // 500)
        ):
            groups[group_key].append(row[id_column] in sampled_ids)
    for is_sampled in groups.values():
        if len(is_sampled) >= 100:
            assert abs(
                sum(is_sampled) / len(is_sampled) - fraction
            ) <= tolerance_factor / math.sqrt(len(is_sampled))


@pytest.mark.parametrize("step_bits", [sampling.STEP_BITS, 2])
def test_random_order_cutoffs_match_full_sort(spark, monkeypatch, step_bits):
    monkeypatch.setattr(sampling, "STEP_BITS", step_bits)
    df = spark.range(-30_000, 90_000, 2)
    sorted_ids = [row.id for row in df.orderBy(F.expr("xxhash64(5L, id)")).collect()]
    counts = [0, 1, 17, 18, 30_001, 59_999, 60_000]
    for count, condition in zip(
        counts, sampling.RandomOrder(df, "id", 5).first(counts)
    ):
        assert ids(df.where(condition)) == set(sorted_ids[:count])


@pytest.mark.parametrize(
    ("size", "share", "test_rows"),
    [(5, 0.2, 1), (15, 0.2, 3), (16, 0.2, 4), (24, 0.25, 6), (100, 0.07, 7)],
)
def test_split_rounds_test_size_up(spark, size, share, test_rows):
    assert (
        sampling.with_test_flag(spark.range(size), "id", share).where("is_test").count()
        == test_rows
    )


@pytest.mark.parametrize(
    ("size", "share", "drawn"),
    [(0, 0.25, 0), (2, 0.25, 0), (6, 0.25, 2), (10, 0.25, 2), (9, 1.0, 9)],
)
def test_sample_size_rounds_half_to_even(spark, size, share, drawn):
    assert sampling.sample(spark.range(size), "id", share).count() == drawn


def test_split_depends_on_seed_not_partitioning_or_row_order(spark):
    def get_test_ids(df, seed):
        return ids(sampling.with_test_flag(df, "id", seed=seed).where("is_test"))

    df = spark.range(500, numPartitions=1)
    assert (
        get_test_ids(df, 42)
        == get_test_ids(df.orderBy(F.desc("id")).repartition(7), 42)
        != get_test_ids(df, 43)
    )


def test_folds_split_sample_evenly(spark):
    df = spark.range(1000)
    folds_df = df.withColumn("fold", sampling.sample_folds(df, "id", 0.25, 3)).dropna()
    assert dict(folds_df.groupBy("fold").count().collect()) == {0: 84, 1: 83, 2: 83}
    assert ids(folds_df) == ids(sampling.sample(df, "id", 0.25))


@pytest.mark.parametrize(
    ("attempt", "complaint"),
    [
        (lambda df: sampling.with_test_flag(df, "id", 0), "test share"),
        (lambda df: sampling.with_test_flag(df, "id", 1), "test share"),
        (lambda df: sampling.with_test_flag(df, "id"), "at least 5 rows"),
        (lambda df: sampling.sample(df, "id", 0), "sample share"),
        (lambda df: sampling.sample(df, "id", 1.1), "sample share"),
        (lambda df: sampling.with_consecutive_folds(df, "id", 1), "at least 2 folds"),
        (lambda df: sampling.sample_folds(df, "id", 0.5, 3), "cannot fill 3 folds"),
    ],
)
def test_invalid_arguments_raise_value_error(spark, attempt, complaint):
    with pytest.raises(ValueError, match=complaint):
        attempt(spark.range(4))


def test_clean_ticket_split_has_exact_size_and_is_uniform(spark, medium_dir):
    tickets = sql_rows(f"from {sql_parts.CLEAN_TICKETS}", medium_dir)
    split_df = train_test_split(spark, medium_dir)
    test_ids = ids(split_df.where("is_test"))
    assert sorted(row.row_id for row in split_df.collect()) == sorted(
        ticket["row_id"] for ticket in tickets
    )
    assert len(test_ids) == math.ceil(len(tickets) / 5)
    assert_uniform(tickets, "row_id", test_ids, 0.2, 2)


def test_tuning_sample_has_exact_size_is_uniform_and_preserves_labels(
    spark, medium_dir
):
    train_rows = sql_rows(f"from {sql_parts.TRAIN_ROWS}", medium_dir)
    sampled_labels = dict(tuning_sample(spark, medium_dir).collect())
    assert len(sampled_labels) == round(len(train_rows) / 4)
    assert sampled_labels.items() <= {
        (row["fare_id"], row["total_fare_bdt"]) for row in train_rows
    }
    assert_uniform(train_rows, "fare_id", set(sampled_labels), 0.25, 2.2)
