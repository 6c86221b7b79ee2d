"""Tests that shards balance bytes, tokens and rows, co-locate groups and have contiguous slots."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyloom.llm import sharding
from tests.comparison import collect_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, table

DOC_SIZE_SCHEMA = "doc_id bigint, group string, size bigint, n_tokens bigint"


def assert_contiguous_slots(assigned_pdf):
    for _, shard_pdf in assigned_pdf.groupby("shard"):
        assert sorted(shard_pdf.slot) == list(range(len(shard_pdf)))


def test_places_loads_by_dot_product_with_remaining_capacity():
    capacity = np.array([[4.0, 9.0, 1.0], [4.0, 1.0, 9.0], [0.5, 99.0, 99.0]])
    loads = np.array([[1.0, 0.0, 5.0], [1.0, 5.0, 0.0]])
    assert sharding.place_by_dot_product(loads, capacity).tolist() == [1, 0]
    assert sharding.place_by_dot_product(
        np.array([[5.0, 1.0, 1.0]]), capacity
    ).tolist() == [0]


def test_balances_uncorrelated_loads_across_partitions(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (
            n,
            str(n % 9000),
            int(rng.lognormvariate(6, 1.2)),
            int(rng.lognormvariate(4, 1)),
        )
        for n in range(12_000)
    ]
    assigned_pdf = sharding.assign_shards(
        table(spark, rows, DOC_SIZE_SCHEMA), 4
    ).toPandas()
    assert (
        len(assigned_pdf) == len(rows)
        and assigned_pdf.groupby("group").shard.nunique().max() == 1
    )
    assert_contiguous_slots(assigned_pdf)
    loads_pdf = (
        assigned_pdf.assign(rows=1).groupby("shard")[["size", "n_tokens", "rows"]].sum()
    )
    assert ((loads_pdf.max() / loads_pdf.min()).to_numpy() < [1.002, 1.03, 1.03]).all()
    reordered_df = sharding.assign_shards(
        table(spark, rows[::-1], DOC_SIZE_SCHEMA).repartition(3), 4
    )
    assert sorted(collect_rows(reordered_df)) == sorted(
        assigned_pdf.itertuples(index=False, name=None)
    )


def test_splits_only_oversized_groups(spark):
    rows = [(0, None, 100, 10)] * 1000 + [
        (n, str(n // 4), 100, None) for n in range(1, 2000)
    ]
    assigned_pdf = sharding.assign_shards(
        table(spark, rows, DOC_SIZE_SCHEMA), 8
    ).toPandas()
    shard_sizes = assigned_pdf.groupby("shard")["size"].sum()
    assert shard_sizes.max() / shard_sizes.min() < 1.02 and len(shard_sizes) == 8
    assert assigned_pdf.groupby("group").shard.nunique().max() == 1
    assert_contiguous_slots(assigned_pdf)


def test_writes_edge_case_documents_in_slot_order(odd_documents, tmp_path):
    assigned_df = sharding.assign_shards(sharding.measure_documents(odd_documents), 2)
    sharding.write_shards(assigned_df, f"{tmp_path}/shards", rows_per_file=2)
    actual = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("part-*"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        actual += [
            (row["doc_id"], row["text"], row["size"], row["bytes"]) for row in rows
        ]
    expected = [
        (n, text, len((text or "").encode()) + 1, "own")
        for n, text in EDGE_CASE_DOCUMENTS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one"):
        sharding.assign_shards(table(spark, [], DOC_SIZE_SCHEMA), 0)
