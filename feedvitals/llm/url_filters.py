"""URL allowlist and blocklist filtering by hashed host and path rules. Uses only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from feedvitals.functions.parsing import with_column_evaluated_once
from feedvitals.llm.columns import ascii_lower, pack_row_struct

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules table for :func:`apply_url_rules` from a short list of (``host``, ``path``, ``verdict``)."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("array<struct<host string, path string, verdict string>>"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the best matching ``rule``, and its ``verdict``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when the URL's path
    starts with the rule's path. The longest rule takes precedence, with ties broken by the longer host,
    then by ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Each URL is expanded into candidates that combine a host suffix with a path prefix. Candidates are
    prefiltered by a semi join on the first ``prefix_bytes`` of the rules' SHA-256, a table small enough
    to broadcast even for large rule sets. Only the hits are joined to the rules on the full digest.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, is ASCII-lowercased and keeps any
    port. A null URL, or one without ``://``, has an empty host and path. Each input row yields one
    output row, including duplicates and rows with a null id. Existing columns with the four output
    names are overwritten. A rule with a null or empty path matches its whole host. Rules with no host,
    a path missing its leading slash, or an unknown verdict are ignored.
    """
    rules = _with_hash_prefix(_filter_valid_rules(rules), prefix_bytes)
    url = coalesce("url", lit(""))
    parsed = pages.select(
        pack_row_struct(pages, *_OUTPUT_COLUMNS),
        struct(col(id_column).alias("id"), url.alias("url")).alias("key"),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )

    candidates = _with_hash_prefix(
        _expand_url_candidates(parsed, rules), prefix_bytes
    ).select("key", "prefix", "digest")
    matches = candidates.join(rules.select("prefix"), "prefix", "left_semi").join(
        rules.drop("prefix"), "digest"
    )
    precedence = struct(
        F.length("rule"), F.length("host"), col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = matches.groupBy("key").agg(F.max(precedence).alias("winner"))

    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return parsed.join(best_matches, "key", "left").select(
        "row.*", "host", "path", "winner.rule", verdict
    )


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    is_well_formed = col("host").rlike("^[^/]+$") & (
        (col("path") == "") | col("path").startswith("/")
    )
    return rules.where(is_well_formed & col("verdict").isin(ALLOW, BLOCK))


def _expand_url_candidates(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into host suffixes and path prefixes, using only the lengths that occur in ``rules``.

    The longest rule therefore bounds both the two lists collected to the driver and the fan-out per URL.
    """
    rule_sizes = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    label_counts, path_lengths = (
        lit(sorted(values)).cast("array<int>") for values in rule_sizes
    )

    def host_suffix(label_count: Column) -> Column:
        return call_function("substring_index", col("host"), lit("."), -label_count)

    host_suffixes = array_distinct(transform(label_counts, host_suffix))
    path_prefixes = array_distinct(
        transform(path_lengths, lambda length: left("path", length))
    )
    host_candidates = urls.select("key", "path", explode(host_suffixes).alias("host"))
    return host_candidates.select("key", "host", explode(path_prefixes).alias("path"))


def _with_hash_prefix(df: DataFrame, prefix_bytes: int) -> DataFrame:
    df = with_column_evaluated_once(
        df.withColumn("rule", concat("host", "path")),
        "digest",
        unhex(sha2("rule", 256)),
    )
    return df.withColumn("prefix", substring("digest", 1, prefix_bytes))
