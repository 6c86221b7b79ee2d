"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table
directory. All but the last preserve their input columns. Both filters are trained on the labelled
documents of the full corpus, since negative examples have been removed from their own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.llm import queries
from tallyloom.llm.columns import nest_input_columns, unnest_input_columns
from tallyloom.llm.jaccard_join import drop_near_duplicates
from tallyloom.llm.pseudonyms import pseudonymize
from tallyloom.llm.quality_classifier import fit_quality, score_quality
from tallyloom.llm.quality_rules import apply_quality_rules, fit_rules
from tallyloom.llm.shingles import SimilarityConfig
from tallyloom.llm.tables import read_table
from tallyloom.workspace import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base check (e.g. null or short text) or match a learned rule."""
    corpus = read_table(spark, sf_dir, "documents")
    rules = fit_rules(corpus, queries.training_labels(spark, sf_dir))
    return unnest_input_columns(
        apply_quality_rules(nest_input_columns(docs, text=col("text")), rules).filter(
            "kept"
        )
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null text is scored as empty."""
    corpus = read_table(spark, sf_dir, "documents")
    model = fit_quality(corpus, queries.training_labels(spark, sf_dir))
    scored = score_quality(nest_input_columns(docs, text=col("text")), model)
    return unnest_input_columns(scored.filter(col("score") >= queries.MIN_QUALITY))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def replace_personal_values(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving text length. Null text stays null."""
    pseudonymized = pseudonymize(
        nest_input_columns(docs, text=col("text")), queries.get_pseudonym_key(spark)
    )
    return unnest_input_columns(pseudonymized, "text")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences. Null text is one token."""
    return queries.packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("jaccard_join", deduplicate),
    ("pii", replace_personal_values),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
