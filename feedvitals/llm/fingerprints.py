"""SimHash fingerprints (Charikar, STOC 2002) and near-duplicate search (Manku, Jain and Das Sarma, WWW 2007).

Implemented entirely with built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    inline_outer,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedvitals.llm.columns import tokenize_lowercase
from feedvitals.session import materialize_to_parquet

FINGERPRINT_BITS = 64

# Each 64-bit sum packs two 32-bit lanes, accumulating the votes for two bits that are 32 positions apart.
_LANE_BITS = 32
_LANE_LSB_MASK = 1 | 1 << _LANE_BITS


def compute_simhash(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    shingle_words: int = 3,
    weight: Callable[[Column], Column] = octet_length,
) -> DataFrame:
    """Return each document's ``keys`` and ``fingerprint``, the 64-bit SimHash of its full ``text``.

    A term is a shingle of ``shingle_words`` ASCII-lowercased words; a shorter text is a single term.
    Each occurrence adds its integer ``weight`` to the bits set in its XXH64 hash and subtracts it from
    the others. A fingerprint bit is 1 if its sum is positive. The default weight is the term's byte
    length, which downweights shingles of short, common words. A text's weights must sum to under 2^31.

    Null and blank texts hash to 0, and tied bits are 0. Rows with equal keys, including null keys, are
    aggregated into one row, so repeating a row does not change its fingerprint. Other columns are ignored.
    """
    # Pass the key through a generator so it is evaluated once per text instead of once per term.
    doc_struct = struct(
        struct(*keys).alias("key"), tokenize_lowercase("text").alias("words")
    )
    tokenized = docs.select(inline(array(doc_struct)))
    key_cols = [f"key{i}" for i in range(len(keys))]

    n_terms = greatest(size("words") - (shingle_words - 1), lit(1))
    word_cols = [f"word{offset}" for offset in range(shingle_words)]
    shingles = arrays_zip(
        *(F.slice("words", offset + 1, n_terms) for offset in range(shingle_words))
    )
    terms = tokenized.select(
        *(col("key")[key].alias(key_col) for key, key_col in zip(keys, key_cols)),
        inline_outer(shingles).alias(*word_cols),
    ).select(*key_cols, concat_ws(" ", *word_cols).alias("term"))
    weighted_hashes = terms.select(
        *key_cols,
        xxhash64("term").alias("hash"),
        when(col("term") != "", weight(col("term")))
        .otherwise(0)
        .cast("long")
        .alias("weight"),
    )

    set_bit_sums = [
        F.sum(
            shiftrightunsigned("hash", bit).bitwiseAND(_LANE_LSB_MASK) * col("weight")
        ).alias(f"votes{bit}")
        for bit in range(_LANE_BITS)
    ]
    weight_totals = weighted_hashes.groupBy(*key_cols).agg(
        F.sum("weight").alias("total"), *set_bit_sums
    )
    fingerprint = expr(" | ".join(map(_majority_bit_sql, range(FINGERPRINT_BITS))))
    return weight_totals.select(*key_cols, fingerprint).toDF(*keys, "fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(left.bitwiseXOR(right))


def simhash_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_fingerprint_neighbours(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6, page_size: int = 256
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its sorted ``neighbours`` within Hamming distance ``radius``.

    The bits are split into ``blocks``. Two fingerprints within the radius differ in at most ``radius``
    blocks, so one permutation table is built for each choice of ``blocks - radius`` leading blocks, and
    only entries that share this prefix are compared. Six blocks give 20 tables with prefixes of about
    32 bits, which scales to roughly ten billion fingerprints.

    Fingerprints are deduplicated first. Skewed buckets are split into pages of about ``page_size``
    entries that are scanned by separate tasks, without materializing a row per pair. Fingerprints that
    are null or have no neighbours are omitted.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(f"Need 0 <= radius < blocks <= {FINGERPRINT_BITS}.")
    masks = _build_prefix_masks(blocks, blocks - radius)
    fingerprint = col("fingerprint")
    bucket_cols = ["table", "leading"]

    deduplicated = materialize_to_parquet(
        fingerprints.select(fingerprint).dropna().distinct()
    )
    entries = deduplicated.select(
        fingerprint,
        posexplode(array(*(fingerprint.bitwiseAND(mask) for mask in masks))).alias(
            *bucket_cols
        ),
    )
    candidate_buckets = entries.groupBy(*bucket_cols).count().where(col("count") > 1)
    candidate_buckets = materialize_to_parquet(
        candidate_buckets.select(
            *bucket_cols, ceil(col("count") / page_size).alias("pages")
        )
    )
    entries = materialize_to_parquet(entries.join(candidate_buckets, bucket_cols))

    pages = entries.groupBy(
        *bucket_cols, pmod(xxhash64(fingerprint), "pages").alias("page")
    )
    pages = pages.agg(collect_list(fingerprint).alias("others"))
    probes = entries.select(
        fingerprint,
        *bucket_cols,
        explode(sequence(lit(0), col("pages") - 1)).alias("page"),
    )

    def is_new_neighbour(candidate: Column) -> Column:
        """Accept a neighbour only in the first table it matches, to deduplicate pairs across tables."""
        diff_bits = fingerprint.bitwiseXOR(candidate)
        first_table = coalesce(
            *(
                when(diff_bits.bitwiseAND(mask) == 0, table_idx)
                for table_idx, mask in enumerate(masks)
            )
        )
        return hamming_distance(fingerprint, candidate).between(1, radius) & (
            first_table == col("table")
        )

    matches = probes.join(pages, [*bucket_cols, "page"]).select(
        fingerprint, F.filter("others", is_new_neighbour).alias("found")
    )
    matches = matches.where(size("found") > 0)
    return matches.groupBy(fingerprint).agg(
        sort_array(flatten(collect_list("found"))).alias("neighbours")
    )


def _majority_bit_sql(bit: int) -> str:
    """Build the SQL for one fingerprint bit, which is set if terms with that bit carry over half the total weight."""
    set_bit_weight = f"(shiftright(votes{bit % _LANE_BITS}, {bit - bit % _LANE_BITS}) & {(1 << _LANE_BITS) - 1})"
    return f"if(2 * {set_bit_weight} > total, shiftleft(1L, {bit}), 0L)"


def _build_prefix_masks(n_blocks: int, n_prefix_blocks: int) -> list[int]:
    """Return the bitmask of each table's prefix blocks as a signed 64-bit integer."""
    boundaries = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    masks = map(
        sum,
        combinations(
            [(1 << high) - (1 << low) for low, high in pairwise(boundaries)],
            n_prefix_blocks,
        ),
    )
    return [
        mask - (1 << FINGERPRINT_BITS) if mask >> (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]
