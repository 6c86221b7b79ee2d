"""Feature engineering for cleaned game listings. Medians and TF-IDF are fitted on training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    length,
    lit,
    log1p,
    replace,
)

from tallyloom.functions.dates import parse_day_first
from tallyloom.functions.numbers import finite, indicator, to_number
from tallyloom.functions.text import number_list_stats, token_count
from tallyloom.ml.features import Tfidf, impute_medians
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import number_rows
from tallyloom.operators.partitioning import (
    MIN_REPARTITION_TEXT_BYTES,
    repartition_for_decoding,
)
from tallyloom.workspace import materialize

VOCABULARY_SIZE = 300
# Words too common in descriptions to be informative.
STOP_WORDS = tuple(
    "an and are as be for from in is it of on or that the this to with you your".split()
)

LABEL_ENCODED_COLUMNS = {"primary_genre": "genre_code", "developer": "developer_code"}
_MISSING_LABEL = "nan"


def build_label_encodings(listings: DataFrame) -> DataFrame:
    """Label-encode genres and developers across train and test, each from 0 in code point order."""
    labels = listings.fillna(_MISSING_LABEL, list(LABEL_ENCODED_COLUMNS)).unpivot(
        "source_file", list(LABEL_ENCODED_COLUMNS), "column_name", "label_value"
    )
    counts = labels.groupBy("column_name", "label_value").agg(
        count_if(_is_training()).alias("train_count"),
        count_if(~_is_training()).alias("test_count"),
    )
    encodings = number_rows(
        counts, "code", ["label_value"], by=["column_name"], start=0
    )
    return encodings.select(
        "column_name", "label_value", "code", "train_count", "test_count"
    )


def build_numeric_features(
    listings: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the 12 numeric features, imputing missing or invalid values with training medians."""
    derived = _derived_features()
    enriched = _repartition_listings(listings).withColumns(
        {**derived, "is_training": _is_training()}
    )
    df = enriched.select(
        *passthrough_cols, *derived, "is_training", *LABEL_ENCODED_COLUMNS
    )
    impute_cols = [name for name in derived if dict(df.dtypes)[name] == "double"]
    df = materialize(df.withColumns({name: finite(col(name)) for name in impute_cols}))
    df = impute_medians(df, df.filter("is_training"), impute_cols)
    df = df.fillna(_MISSING_LABEL, list(LABEL_ENCODED_COLUMNS))
    encodings = materialize(build_label_encodings(listings))
    for column, code_col in LABEL_ENCODED_COLUMNS.items():
        encoding = encodings.filter(col("column_name") == column)
        lookup = encoding.select(
            col("label_value").alias(column), col("code").alias(code_col)
        )
        df = lookup_join(df, lookup, column)
    return df.select(*passthrough_cols, *derived, *LABEL_ENCODED_COLUMNS.values())


def fit_description_tfidf(
    listings: DataFrame,
    vocab_size: int = VOCABULARY_SIZE,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Tfidf:
    """Fit a TF-IDF model on the most frequent terms in the training descriptions."""
    return Tfidf.fit(
        _repartition_listings(listings.filter(_is_training())),
        "description",
        vocab_size,
        stop_words,
    )


def compute_description_tfidf(listings: DataFrame, tfidf: Tfidf) -> DataFrame:
    """Return one row per listing and vocabulary term in its description, with the TF-IDF weight."""
    return tfidf.term_weights(
        _repartition_listings(listings), "description", "listing_id"
    )


def build_feature_vectors(listings: DataFrame) -> DataFrame:
    """Return each listing's IDs, its rating as ``label``, and a sparse feature vector."""
    passthrough_cols = ("listing_id", "app_id", "target", "description")
    numeric_df = build_numeric_features(listings, passthrough_cols)
    numeric_cols = numeric_df.columns[len(passthrough_cols) :]
    # Nulls remain only in features that are null in every training row, which no tree can use.
    df = fit_description_tfidf(listings).transform(
        numeric_df.fillna(0, numeric_cols), "description"
    )
    assembled = VectorAssembler(
        inputCols=[*numeric_cols, "tfidf"], outputCol="features"
    ).transform(df)
    return assembled.select(
        "listing_id", "app_id", col("target").alias("label"), "features"
    )


def _derived_features() -> dict[str, Column]:
    price = to_number(col("price"))
    purchase_count, purchase_mean = number_list_stats(col("in_app_purchases"))
    release_date = parse_day_first(col("original_release_date"))
    update_date = parse_day_first(col("current_version_release_date"))
    return {
        "price": price,
        "is_free": indicator(price == 0),
        "log_rating_count": log1p("user_rating_count"),
        "age_rating": to_number(replace("age_rating", lit("+"))),
        "iap_count": purchase_count,
        "iap_avg": purchase_mean,
        "size_mb": col("size_bytes") / 2**20,
        "lang_count": token_count(col("languages")),
        "app_age_days": datediff(update_date, release_date).cast("double"),
        "desc_length": coalesce(length("description"), lit(0)),
    }


def _repartition_listings(listings: DataFrame) -> DataFrame:
    return repartition_for_decoding(listings, "listing_id", MIN_REPARTITION_TEXT_BYTES)


def _is_training() -> Column:
    return col("source_file") == "train"
