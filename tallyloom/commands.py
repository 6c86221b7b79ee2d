"""CLI commands. Each one resolves its source and target locations and runs a single job."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date
from importlib import import_module
from pkgutil import iter_modules, resolve_name

from pyspark.sql import DataFrame, SparkSession

from tallyloom import plans
from tallyloom.media.faces import FaceFinder, network_detector, warm_regions
from tallyloom.media.model_store import load_latest_layered_model
from tallyloom.media.models import LayeredImageModel, load_onnx
from tallyloom.ml.boosting import Boosting
from tallyloom.ml.classifiers import MAX_ITERATIONS
from tallyloom.operators.constraints import find_violations
from tallyloom.plans.catalog import ingest
from tallyloom.plans.company import documents
from tallyloom.plans.films import migration, warehouse
from tallyloom.plans.games import forecast, listings
from tallyloom.plans.media import (
    datasets,
    digits,
    masks,
    pet_comparison,
    speech,
    uploads,
)
from tallyloom.plans.media.pet_models import score_with_saved
from tallyloom.plans.media.pets import PetPictures
from tallyloom.plans.media.transfer import train_mask_transfer_model
from tallyloom.plans.population import edits, filters, yearbooks
from tallyloom.plans.shop import analytics, rules, transfers
from tallyloom.sources.delimited import read_numbered_lines
from tallyloom.sources.jdbc import JdbcStore
from tallyloom.sources.paged_json import make_page_fetcher
from tallyloom.sources.spark_catalog import CatalogStore
from tallyloom.sources.stores import FolderStore, Source, Store
from tallyloom.sources.tables import ParquetSource, read_with_schema
from tallyloom.sources.versions import VersionedFolder
from tallyloom.streaming import cameras, frames, records, sales
from tallyloom.streaming.sinks import StreamTarget
from tallyloom.streaming.sources import read_stream


def query(spark: SparkSession, name: str, data_dir: str, output_dir: str = "") -> None:
    """Run a named query on a folder of input tables; show its first rows or write it as Parquet."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"no query is named {name}; choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show()


def shop_analytics(
    spark: SparkSession, source: str, target: str, run_date: str
) -> None:
    """Rebuild the shop summary tables, append to the metric log and show the leaderboard."""
    parsed_date = date.fromisoformat(run_date)
    analytics.run_analytics(
        _resolve_source(spark, source), _resolve_target(spark, target), parsed_date
    ).leaders.show(30)


def check_shop(spark: SparkSession, source: str, target: str) -> None:
    """Write all constraint violations in the shop tables and show their counts."""
    shop_source = _resolve_source(spark, source)
    violations = find_violations(
        {name: read_with_schema(shop_source, name) for name in rules.TABLE_CONSTRAINTS},
        rules.TABLE_CONSTRAINTS,
    )
    stored_violations = _resolve_target(spark, target).replace("violations", violations)
    stored_violations.groupBy("table_name", "column_name", "rule").count().show()


def import_tables(
    spark: SparkSession, source: str, tables: str, target_dir: str
) -> None:
    """Copy a comma-separated list of tables to folders of delimited text."""
    transfers.import_tables(
        _resolve_source(spark, source), tables.split(","), target_dir
    )


def import_database(
    spark: SparkSession, source: str, warehouse_dir: str, namespace: str
) -> None:
    """Copy every table to delimited text and register the copies as external tables."""
    transfers.import_database(
        _resolve_source(spark, source), CatalogStore(spark, namespace, warehouse_dir)
    )


def export_shop(spark: SparkSession, warehouse_dir: str, target: str) -> None:
    """Load the shop's warehouse text files into existing tables, quarantining rejected rows."""
    outcomes = transfers.export_tables(
        warehouse_dir, _resolve_target(spark, target), rules.TABLE_CONSTRAINTS
    )
    outcomes.groupBy("table_name", "outcome").count().show()


def fetch_catalog(
    spark: SparkSession, address: str, target_dir: str, page_size: int = 30
) -> None:
    """Ingest a camelCase product API into flat tables, given a URL with {skip} and {limit}."""
    fetch_page = make_page_fetcher(address)
    export_dir = f"{target_dir}/export"
    products = ingest.fetch_catalog(
        spark, fetch_page, export_dir, page_size, ingest.camel_case_name
    )
    ingest.normalize_catalog(products.drop("page_skip"), FolderStore(spark, target_dir))


def film_warehouse(
    spark: SparkSession, movies_csv: str, ratings_csv: str, target_dir: str
) -> None:
    """Build the film warehouse from its two CSV exports."""
    exports = warehouse.read_exports(spark, movies_csv, ratings_csv)
    warehouse.build_warehouse(*exports, FolderStore(spark, target_dir))


def add_rating_dates(
    spark: SparkSession, warehouse_dir: str, namespace: str, table: str
) -> None:
    """Add and backfill rating day, month and year columns in a populated catalog table."""
    migration.add_rating_dates(
        CatalogStore(spark, namespace, warehouse_dir), table
    ).show()


def repair_yearbooks(spark: SparkSession, yearbook_dir: str, target_dir: str) -> None:
    """Rewrite yearbook files as well-formed CSV."""
    yearbooks.repair_files(
        read_numbered_lines(spark, yearbook_dir), FolderStore(spark, target_dir)
    )


def load_population(
    spark: SparkSession, yearbook_dir: str, target: str, repaired: bool = False
) -> None:
    """Overwrite the population records from the yearbook files or their repaired CSV."""
    if repaired:
        yearbooks.reload_from_repaired_csv(yearbook_dir, _resolve_target(spark, target))
    else:
        yearbooks.reload_records(
            read_numbered_lines(spark, yearbook_dir), _resolve_target(spark, target)
        )


def edit_population(spark: SparkSession, source: str, target: str) -> None:
    """Merge the source's change request log into the stored population records."""
    requests = read_with_schema(_resolve_source(spark, source), "population_edits")
    edits.apply_edits(requests, _resolve_target(spark, target))


def search_population(
    spark: SparkSession,
    source: str,
    region: str = "",
    series: str = "",
    year: str = "",
    offset: int = 0,
    limit: int = 100,
) -> None:
    """Show one page of the stored population records that match the filters."""
    stored_records = _resolve_source(spark, source).read(yearbooks.RECORDS_TABLE)
    page = filters.search_records(
        stored_records, filters.RecordFilter(region, series, year), offset, limit
    )
    page.orderBy("position").show(limit)


def delete_population(
    spark: SparkSession,
    target: str,
    region: str = "",
    series: str = "",
    year: str = "",
    delete_all: bool = False,
) -> None:
    """Delete the stored population records that match; without a filter, only with --delete-all."""
    record_filter = filters.RecordFilter(region, series, year)
    filters.delete_matching(_resolve_target(spark, target), record_filter, delete_all)


def load_company(spark: SparkSession, export_dir: str, target: str) -> None:
    """Load the company's three exported JSON collections into typed tables."""
    documents.load_documents(
        documents.read_export(spark, export_dir), _resolve_target(spark, target)
    )


def forecast_ratings(
    spark: SparkSession,
    train_csv: str,
    test_csv: str,
    target_dir: str,
    tree_limit: int = Boosting.tree_limit,
) -> None:
    """Fit a game rating model on the training file and write a submission for the test file."""
    games = listings.read_listing_files(spark, {"train": train_csv, "test": test_csv})
    forecast.forecast_ratings(
        games, FolderStore(spark, target_dir), Boosting(tree_limit)
    )


def import_pictures(
    spark: SparkSession, pictures_dir: str, dataset: str, classes: str, target: str
) -> None:
    """Import JPEG or PNG files from <dataset>/<class> as media, for comma-separated classes."""
    datasets.import_pictures(
        pictures_dir, dataset, classes.split(","), _resolve_target(spark, target)
    )


def train_digits(
    spark: SparkSession,
    source: str,
    target_dir: str,
    max_iterations: int = MAX_ITERATIONS,
) -> None:
    """Train the digit classifier and write its predictions and evaluation results."""
    target = FolderStore(spark, target_dir)
    digits.classify_digits(
        _read_media_files(spark, source), target, max_iterations=max_iterations
    )


def train_speech(
    spark: SparkSession,
    source: str,
    target_dir: str,
    max_iterations: int = MAX_ITERATIONS,
) -> None:
    """Train and save the speech sentiment model, and write predictions and evaluation results."""
    speech.classify_sentiment(
        _read_media_files(spark, source), FolderStore(spark, target_dir), max_iterations
    )


def train_masks(
    spark: SparkSession,
    source: str,
    target_dir: str,
    trunk_onnx: str = "",
    pretrained: str = "",
    max_iterations: int = MAX_ITERATIONS,
) -> None:
    """Train and publish mask_model from scratch, an ONNX backbone or a model in the source."""
    media = _read_media_files(spark, source)
    target = FolderStore(spark, target_dir)
    if pretrained:
        model_tables = (
            read_with_schema(_resolve_source(spark, source), name)
            for name in ("saved_models", "model_layers")
        )
        train_mask_transfer_model(
            media,
            load_latest_layered_model(*model_tables, pretrained),
            target,
            max_iterations,
        )
    elif trunk_onnx:
        base_model = LayeredImageModel(load_onnx(spark, trunk_onnx), layers=())
        train_mask_transfer_model(media, base_model, target, max_iterations)
    else:
        masks.train_mask_model(media, target, max_iterations)


def compare_pet_models(spark: SparkSession, source: str, target_dir: str) -> None:
    """Train and save five cat-or-dog classifiers, write their leaderboard and score the uploads."""
    images = PetPictures.extract(_read_media_files(spark, source))
    pet_comparison.compare_models(images, FolderStore(spark, target_dir))


def score_pets(
    spark: SparkSession, source: str, models_dir: str, target_dir: str, model: str = ""
) -> None:
    """Score pet images and uploads with the named model, or the best one saved by a comparison."""
    model_store = VersionedFolder(spark, models_dir)
    target = FolderStore(spark, target_dir)
    score_with_saved(
        _read_media_files(spark, source), model_store, target, model or None
    )


def score_uploads(
    spark: SparkSession, source: str, model_dir: str, target_dir: str
) -> None:
    """Score uploaded images with the model.onnx or model.json in a folder."""
    uploads.score_uploads(
        _read_media_files(spark, source), model_dir, FolderStore(spark, target_dir)
    )


def watch_cameras(
    spark: SparkSession,
    frames_dir: str,
    models_dir: str,
    target_dir: str,
    detector_onnx: str = "",
    decoder: str = "tallyloom.media.decoding:decode_rgb",
    interval: str = "",
    horizon: str = "",
    state_partitions: int = 0,
) -> None:
    """Route, score, archive and count incoming frames. With no interval, stop once caught up."""
    stream = read_stream(spark, frames_dir, "camera_frames")
    detector = (
        network_detector(load_onnx(spark, detector_onnx))
        if detector_onnx
        else warm_regions
    )
    face_finder = FaceFinder(detector, decode=resolve_name(decoder))
    model_loader = frames.LatestModelLoader(VersionedFolder(spark, models_dir))
    target = StreamTarget(spark, target_dir, interval or None, state_partitions or None)
    cameras.start_camera_job(
        stream, face_finder, model_loader, target, horizon or None
    ).awaitTermination()


def watch_orders(
    spark: SparkSession,
    orders_dir: str,
    target_dir: str,
    interval: str = "",
    state_partitions: int = 0,
) -> None:
    """Update daily sales from the order stream. With no interval, stop once caught up."""
    orders = read_stream(spark, orders_dir, rules.ORDERS_TABLE)
    target = StreamTarget(spark, target_dir, interval or None, state_partitions or None)
    sales.start_daily_sales(orders, target).awaitTermination()


def watch_edits(
    spark: SparkSession,
    requests_dir: str,
    source: str,
    target_dir: str,
    interval: str = "",
    horizon: str = "",
    state_partitions: int = 0,
) -> None:
    """Apply a stream of change requests to a copy of the source's population records."""
    requests = read_stream(spark, requests_dir, "population_edits")
    initial_records = _resolve_source(spark, source).read(yearbooks.RECORDS_TABLE)
    target = StreamTarget(spark, target_dir, interval or None, state_partitions or None)
    records.start_record_edits(
        requests, initial_records, target, horizon or None
    ).awaitTermination()


COMMANDS = (
    query,
    shop_analytics,
    check_shop,
    import_tables,
    import_database,
    export_shop,
    fetch_catalog,
    film_warehouse,
    add_rating_dates,
    repair_yearbooks,
    load_population,
    edit_population,
    search_population,
    delete_population,
    load_company,
    forecast_ratings,
    import_pictures,
    train_digits,
    train_speech,
    train_masks,
    compare_pet_models,
    score_pets,
    score_uploads,
    watch_cameras,
    watch_orders,
    watch_edits,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each ``plans`` subpackage's ``queries`` module, by name."""
    packages = (
        package.name for package in iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    modules = [import_module(f"{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_media_files(spark: SparkSession, location: str) -> DataFrame:
    return read_with_schema(
        _resolve_source(spark, location), datasets.MEDIA_FILES_TABLE
    )


def _resolve_source(spark: SparkSession, location: str) -> Source:
    store = _resolve_target(spark, location)
    parquet_source = ParquetSource(spark, location)
    return (
        parquet_source
        if isinstance(store, FolderStore) and parquet_source.tables()
        else store
    )


def _resolve_target(spark: SparkSession, location: str) -> Store:
    base_location, separator, namespace = location.rpartition("#")
    if location.startswith("jdbc:"):
        if not separator:
            raise SystemExit(
                "name the schema of a database after its URL: JDBC_URL#SCHEMA"
            )
        return JdbcStore(spark, base_location, namespace)
    return (
        CatalogStore(spark, namespace, base_location)
        if separator
        else FolderStore(spark, location)
    )
