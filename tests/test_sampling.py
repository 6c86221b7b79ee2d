"""Tests that dataset splits match their target proportions and are independent of partitioning."""

from tallyloom.plans.media import queries
from tallyloom.plans.media.datasets import SPLIT_PERCENTAGES, split_datasets
from tallyloom.sources.tables import read_table
from tests.comparison import collect_rows


def test_media_splits_are_deterministic_and_uncorrelated_with_ids(spark, medium_dir):
    split_df = queries.stratified_split(spark, medium_dir)
    repartitioned_df = read_table(spark, medium_dir, "media_files").repartition(
        5, "file_path"
    )
    assert sorted(collect_rows(split_df)) == sorted(
        collect_rows(split_datasets(repartitioned_df))
    )
    for dataset, files in split_df.toPandas().groupby("dataset"):
        assert sorted(files.shuffle_position) == list(range(1, len(files) + 1))
        for assignments in (files.shuffle_position, files.split == "train"):
            assert abs(files.file_id.rank().corr(assignments)) < 0.2
        for _, stratum in files.groupby("label"):
            for split_name, percent in SPLIT_PERCENTAGES[dataset].items():
                assert (
                    abs(
                        (stratum.split == split_name).sum()
                        - len(stratum) * percent / 100
                    )
                    < 1
                )
