"""Tests for the film warehouse: table contents, surrogate keys and incremental loads."""

import pytest

from tallyloom.plans.films import migration, queries, sql, warehouse
from tallyloom.plans.films.warehouse import DIM_MOVIE, DIM_USER, FACT_RATINGS
from tallyloom.sources.spark_catalog import CatalogStore
from tallyloom.sources.tables import read_table
from tests.comparison import assert_matches_sql, collect_rows

KEY_COLUMNS = {DIM_MOVIE: "movie_key", DIM_USER: "user_key", FACT_RATINGS: "rating_key"}


@pytest.fixture
def movies(spark, odd_dir):
    return read_table(spark, odd_dir, "movies").repartition(3, "movie_id")


@pytest.fixture
def ratings(spark, odd_dir):
    return read_table(spark, odd_dir, "movie_ratings").repartition(5)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_fact_table_contains_dated_ratings_for_known_movies(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fact_df = queries.ratings_warehouse_build(spark, data_dir)
    assert_matches_sql(
        fact_df.drop(*KEY_COLUMNS.values()), data_dir, sql.DATED_RATINGS_SQL
    )


def test_surrogate_keys_are_contiguous_and_match_dimension_rows(
    movies, ratings, store, as_if_large
):
    fact_df = warehouse.build_warehouse(movies, ratings, store)
    row_counts = {
        DIM_MOVIE: movies.count(),
        DIM_USER: ratings.count(),
        FACT_RATINGS: fact_df.count(),
    }
    for table, key_col in KEY_COLUMNS.items():
        assert sorted(row[key_col] for row in store.read(table).collect()) == list(
            range(1, row_counts[table] + 1)
        )
    for dim_df in (store.read(DIM_MOVIE).drop("load_no"), store.read(DIM_USER)):
        assert fact_df.select(dim_df.columns).subtract(dim_df).isEmpty()
    assert fact_df.select("user_key").distinct().count() == row_counts[FACT_RATINGS]


def test_failed_build_preserves_all_existing_tables(
    movies, ratings, store, monkeypatch
):
    def raise_os_error(_):
        raise OSError("made-up failure")

    for table in KEY_COLUMNS:
        store.replace(table, movies)
    monkeypatch.setattr(warehouse, "with_rating_dates", raise_os_error)
    with pytest.raises(OSError, match="made-up failure"):
        warehouse.build_warehouse(movies, ratings, store)
    assert [store.read(table).columns for table in KEY_COLUMNS] == [movies.columns] * 3


def test_migration_backfills_rating_dates_and_rerun_is_noop(
    spark, movies, ratings, odd_dir
):
    catalog = CatalogStore.scratch(spark, "films")
    catalog.replace(
        "old",
        ratings.join(movies, "movie_id").select(*ratings.columns, "title", "genres"),
    )
    stages_df = migration.add_rating_dates(catalog, "old")
    row_count = assert_matches_sql(catalog.read("old"), odd_dir, sql.DATED_RATINGS_SQL)
    added_stage_df = stages_df.filter("stage = 'added'").select(
        "rating_date", "row_count"
    )
    assert collect_rows(added_stage_df) == [(None, row_count)]
    files_before = catalog.read("old").inputFiles()
    migration.add_rating_dates(catalog, "old")
    assert sorted(catalog.read("old").inputFiles()) == sorted(files_before)


def test_build_rejects_duplicate_movie_ids(movies, ratings, store):
    with pytest.raises(ValueError, match="movie_id 2"):
        warehouse.build_warehouse(
            movies.union(movies.filter("movie_id = 2")), ratings, store
        )


def test_incremental_loads_preserve_existing_surrogate_keys(movies, store, as_if_large):
    assert warehouse.append_new_movies(movies.filter("movie_id > 4"), store, 1) == (
        2,
        0,
    )
    initial_rows = set(collect_rows(store.read(DIM_MOVIE)))
    assert warehouse.append_new_movies(movies, store, 2) == (4, 2)
    assert warehouse.append_new_movies(movies, store, 2) == (0, 6)
    dim_df = store.read(DIM_MOVIE)
    assert initial_rows < set(collect_rows(dim_df))
    assert sorted(collect_rows(dim_df.select("movie_key", "load_no"))) == list(
        enumerate([1, 1, 2, 2, 2, 2], 1)
    )


def test_csv_export_columns_are_mapped_by_position(spark, tmp_path):
    (tmp_path / "m.csv").write_bytes(
        b'movieId,title,genres\r\n1,"Twin, The (1999)",Drama|War\r\n'
    )
    (tmp_path / "r.csv").write_bytes(
        b"userId,movieId,rating,timestamp\n7,1,,964982703\n"
    )
    movies_df, ratings_df = warehouse.read_exports(
        spark, f"{tmp_path}/m.csv", f"{tmp_path}/r.csv"
    )
    assert collect_rows(movies_df) == [(1, "Twin, The (1999)", "Drama|War")]
    assert collect_rows(ratings_df) == [(7, 1, None, "964982703")]
