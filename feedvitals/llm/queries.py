"""Predefined reports, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from feedvitals.llm.columns import to_hex64
from feedvitals.llm.decontamination import compute_benchmark_overlap
from feedvitals.llm.inputs import read_table
from feedvitals.llm.languages import identify_languages, fit_language_profiles
from feedvitals.llm.licenses import scan_licenses
from feedvitals.llm.mixing import assign_cyclic_weights, mix_sources
from feedvitals.llm.near_duplicates import near_duplicate_groups
from feedvitals.llm.repeated_passages import remove_repeated_passages
from feedvitals.llm.sharding import shard_documents
from feedvitals.llm.toxicity import (
    ClassifierChain,
    score_toxicity,
    train_classifier_chain,
)
from feedvitals.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rules_table

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Weights assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24

_ID_BYTES = 8


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id", to_hex64("fingerprint").alias("fingerprint"), "component_id"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        create_rules_table(spark, URL_RULES),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's longest license match, its word range, and the names of all matched licenses."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    matches_with_length = transform(
        "licenses",
        lambda match: struct(match["stop"] - match["start"], match.alias("match")),
    )
    longest_match = array_max(matches_with_length)["match"]
    return scanned.select(
        "doc_id",
        longest_match["license"].alias("license"),
        longest_match["category"].alias("category"),
        coalesce(longest_match["coverage"], lit(0.0)).alias("coverage"),
        longest_match["start"].alias("start_word"),
        longest_match["stop"].alias("stop_word"),
        size("licenses").cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct("licenses.license")), ",").alias(
            "all_licenses"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training by id hash."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", coalesce(is_held_out, lit(False))
    )
    profiles = fit_language_profiles(docs.where(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), profiles).drop(
        "text"
    )


def train_toxicity_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Train a classifier chain on the two categories in the ``labels`` table: ``low_quality``, then ``toxic``."""
    return train_classifier_chain(
        docs,
        labels.withColumn("low_quality", col("quality") == 0),
        ["low_quality", "toxic"],
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and low-quality probabilities, and whether it is rejected as ``toxic``."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs,
        train_toxicity_chain(docs, read_table(spark, data_dir, "labels")),
        reject=["toxic"],
    )
    return scored.select(
        "doc_id",
        col("rejected").alias("toxic"),
        col("probabilities.toxic").alias("toxic_probability"),
        col("probabilities.low_quality").alias("low_quality_probability"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, flagging 5% or more as contaminated."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return compute_benchmark_overlap(
        docs, benchmark, window_words=13, min_share=0.05
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum. Shards are balanced by row count."""
    sharded = shard_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    text = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text).cast("long") + _ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes found in earlier documents; return removal counts and a hash of the remainder."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    zero = lit(0).cast("long")
    n_removed = aggregate(
        "removed", zero, lambda acc, span: acc + span["stop"] - span["start"]
    )
    return remove_repeated_passages(docs, min_bytes=50).select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words selected per document for a corpus-sized mix with ``SOURCE_WEIGHTS`` and up to three repeats."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.0,
        max_repeats=3,
        shards=SHARDS,
    )
    return mix.documents("doc_id").drop("excerpts")
