"""End-to-end CLI tests, from input files to stored results."""

import json
import logging
import shutil

import pytest

from tallyloom.cli import main
from tallyloom.plans.population.filters import UnfilteredDeleteError
from tallyloom.plans.population.yearbooks import reload_records
from tallyloom.plans.shop.rules import TABLES
from tallyloom.sources.delimited import WAREHOUSE_TEXT_FORMAT
from tallyloom.sources.tables import get_table_schema, read_table
from tallyloom.streaming import records, sales
from tallyloom.streaming.sinks import StreamTarget


@pytest.fixture(autouse=True)
def restore_log_level():
    yield
    logging.getLogger("tallyloom").setLevel(logging.NOTSET)


def test_query_writes_output_and_unknown_name_lists_available_queries(
    spark, tiny_dir, tmp_path
):
    main(["query", "price_segments", tiny_dir, "--output-dir", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 4
    with pytest.raises(SystemExit, match="top_rated_movies"):
        main(["query", "typo", tiny_dir])


def test_shop_commands(spark, odd_dir, tmp_path, store, capsys):
    main(["shop-analytics", odd_dir, f"{tmp_path}/reports#nightly", "2025-03-01"])
    assert "top_products" in capsys.readouterr().out
    assert (
        str(spark.table("nightly.user_order_summary").first().snapshot_date)
        == "2025-03-01"
    )

    main(["import-tables", odd_dir, "movies,shop_orders", f"{tmp_path}/text"])
    assert sorted(table_dir.name for table_dir in (tmp_path / "text").iterdir()) == [
        "movies",
        "shop_orders",
    ]

    for table in TABLES:
        shutil.copy(f"{odd_dir}/{table}.parquet", tmp_path)
        WAREHOUSE_TEXT_FORMAT.write(
            read_table(spark, odd_dir, table), f"{tmp_path}/hive/{table}"
        )
        store.create(table, get_table_schema(table))
    main(["import-database", str(tmp_path), f"{tmp_path}/copies", "copies"])
    assert spark.table("copies.shop_orders").count() == 12
    main(["export-shop", f"{tmp_path}/hive", store.root])
    assert store.read("shop_orders").count() == 10
    main(["check-shop", store.root, store.root])
    assert store.read("violations").isEmpty()


def test_ingestion_commands(odd_dir, tmp_path, store):
    product = {
        "id": 1,
        "title": "t",
        "description": "d",
        "category": "c",
        "price": 2,
        "reviews": [{}],
    }
    files = {
        "0.json": json.dumps({"products": [product], "total": 1}),
        "movies.csv": "movieId,title,genres\n1,Twin,Drama\n",
        "ratings.csv": "userId,movieId,rating,timestamp\n7,1,4.5,964982703\n",
        "yearbooks/a.csv": "Title\nCode,,Year,Series,Value,Notes,Source\n1,Isles,2018,s,5,,o\n",
        **{
            f"{name}.json": '{"_id": "1"}\n'
            for name in ("departments", "employees", "projects")
        },
    }
    (tmp_path / "yearbooks").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    main(["fetch-catalog", f"{tmp_path}/{{skip}}.json", store.root])
    main(
        [
            "film-warehouse",
            f"{tmp_path}/movies.csv",
            f"{tmp_path}/ratings.csv",
            store.root,
        ]
    )
    main(["repair-yearbooks", f"{tmp_path}/yearbooks", store.root])
    main(["load-population", f"{tmp_path}/yearbooks", store.root])
    main(["load-company", str(tmp_path), store.root])
    for table in ("reviews", "fact_ratings", "population", "employees"):
        assert store.read(table).count() == 1
    main(["edit-population", odd_dir, store.root])
    assert store.read("population").filter("id = 3").first().value == "2"
    main(
        [
            "load-population",
            store.folder("repaired_csv").current(),
            store.root,
            "--repaired",
        ]
    )
    assert [(row.id, row.value) for row in store.read("population").collect()] == [
        (1, "5")
    ]


def test_population_search_and_delete_commands(spark, odd_dir, store, capsys):
    reload_records(read_table(spark, odd_dir, "population_lines"), store)
    main(["search-population", store.root, "--year", "2018", "--limit", "3"])
    assert capsys.readouterr().out.count("|2018|") == 3
    with pytest.raises(UnfilteredDeleteError):
        main(["delete-population", store.root])
    main(["delete-population", store.root, "--delete-all"])
    assert store.read("population").isEmpty()


def test_streaming_commands_process_orders_and_edits(spark, odd_dir, tmp_path, store):
    for table in ("shop_orders", "population_edits"):
        (tmp_path / table).mkdir()
        shutil.copy(f"{odd_dir}/{table}.parquet", tmp_path / table)
    main(["watch-orders", f"{tmp_path}/shop_orders", f"{tmp_path}/sales"])
    assert (
        not sales.daily_sales(StreamTarget(spark, f"{tmp_path}/sales")).read().isEmpty()
    )
    reload_records(read_table(spark, odd_dir, "population_lines"), store)
    main(
        [
            "watch-edits",
            f"{tmp_path}/population_edits",
            store.root,
            f"{tmp_path}/records",
        ]
    )
    current_df = records.read_current_records(
        StreamTarget(spark, f"{tmp_path}/records")
    )
    assert not current_df.dropna(subset="last_edit_id").isEmpty()


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("train-digits", "split_scores"),
        ("train-speech", "class_balance"),
        ("compare-pet-models", "leaderboard"),
    ],
)
def test_training_commands_write_report_tables(empty_dir, store, command, table):
    main([command, empty_dir, store.root])
    assert table in store.tables()


def test_forecast_ratings_writes_submission_from_listing_files(spark, tmp_path, store):
    header = (
        "ID,Price,In-app Purchases,Description,Developer,Age Rating,Languages,Size,Primary Genre,"
        "Original Release Date,Current Version Release Date,User Rating Count"
    )
    row = "0,,a maze game,Zed,4+,EN,100,Games,1/1/2020,2/1/2020,5"
    train_rows = "".join(f"{app_id},{row},4.5\n" for app_id in range(5))
    (tmp_path / "train.csv").write_text(f"{header},Average User Rating\n{train_rows}")
    (tmp_path / "test.csv").write_text(f"{header}\n99,{row}\n")
    paths = [f"{tmp_path}/train.csv", f"{tmp_path}/test.csv"]
    main(["forecast-ratings", *paths, store.root, "--tree-limit", "2"])
    lines = spark.read.text(store.folder("submission").current()).collect()
    assert {line.value for line in lines} == {"ID,Average User Rating", "99,4.5"}


def test_trained_mask_model_scores_uploads_and_camera_frames(
    spark, tiny_dir, tmp_path, store
):
    main(["train-masks", tiny_dir, store.root])
    model_dir = store.folder("mask_model")
    main(["score-uploads", tiny_dir, model_dir.current(), store.root])
    assert store.read("upload_results").filter("status = 'ok'").count() > 0

    (tmp_path / "frames").mkdir()
    shutil.copy(f"{tiny_dir}/camera_frames.parquet", tmp_path / "frames")
    main(["watch-cameras", f"{tmp_path}/frames", model_dir.path, f"{tmp_path}/job"])
    results_df = StreamTarget(spark, f"{tmp_path}/job").log("results").read()
    assert {row.model_version for row in results_df.collect()} == {1}
