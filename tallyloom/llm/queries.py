"""The corpus operators with their production settings, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import logging
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from tallyloom.llm import packing, sharding
from tallyloom.llm.columns import null_to_empty
from tallyloom.llm.jaccard_join import near_duplicate_groups
from tallyloom.llm.learning import is_held_out
from tallyloom.llm.pseudonyms import pseudonymize
from tallyloom.llm.quality_classifier import fit_quality, score_quality
from tallyloom.llm.quality_rules import apply_quality_rules, fit_rules
from tallyloom.llm.shingles import SimilarityConfig
from tallyloom.llm.tables import read_table
from tallyloom.llm.tokenization import WordTokenizer
from tallyloom.llm.toxicity import fit_severity, score_severity
from tallyloom.llm.url_filter import apply_url_rules

logger = logging.getLogger(__name__)

MIN_QUALITY = 0.3
SHARDS = 16
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
VOCABULARY_FILE = "word_bpe_49k.json"
PSEUDONYM_KEY_CONF = "spark.tallyloom.pseudonym.secret"
DEMO_KEY = "public key for trial runs"


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected toxicity severity, from 0 (clean) to 3 (most severe)."""
    docs_df = _read_texts(spark, data_dir)
    model = fit_severity(
        docs_df, training_labels(spark, data_dir), "toxic", flag_levels=3
    )
    return score_severity(docs_df, model).drop("text")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with PII replaced by pseudonyms."""
    return pseudonymize(_read_texts(spark, data_dir), get_pseudonym_key(spark))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized_df = _read_texts(spark, data_dir).select(
        "doc_id", load_tokenizer(spark).round_trip("text").alias("coded")
    )
    token_ids = col("coded.ids")
    return tokenized_df.select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rules_df = spark.createDataFrame(
        pa.table({"rule": [*URL_RULES], "verdict": [*URL_RULES.values()]})
    )
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    )
    return verdicts_df.drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard threshold on four-word shingles."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(words=4, percent=85)
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum for verifying the written shards."""
    measured_df = sharding.measure_documents(_read_texts(spark, data_dir))
    checksummed_df = measured_df.withColumn(
        "text_crc32", crc32(null_to_empty("text").cast("binary"))
    )
    return sharding.assign_shards(checksummed_df.drop("text"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training without the held-out labels."""
    docs_df = _read_texts(spark, data_dir)
    return score_quality(
        docs_df, fit_quality(docs_df, training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(_read_texts(spark, data_dir))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and the results of the base checks and learned rules."""
    docs_df = _read_texts(spark, data_dir)
    verdicts_df = apply_quality_rules(
        docs_df, fit_rules(docs_df, training_labels(spark, data_dir))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def packing_manifest(docs_df: DataFrame) -> DataFrame:
    """Pack documents and return their pieces, with a checksum in place of the token ids."""
    pieces_df = packing.split_into_pieces(
        docs_df, load_tokenizer(docs_df.sparkSession).encode_as_bytes("text")
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> WordTokenizer:
    """Load the corpus tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return WordTokenizer(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's key or, if unset, the demo key, whose pseudonyms anyone can reverse."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logger.warning(
            "%s is not set: these pseudonyms protect nothing", PSEUDONYM_KEY_CONF
        )
    return key or DEMO_KEY


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
