"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnan,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from feedvitals.llm.columns import integer_divide, pack_row_struct, word_count
from feedvitals.llm.frames import join_with_row_numbers, with_cumulative_offsets
from feedvitals.session import materialize_to_parquet

_OUTPUT_COLUMNS = ("size", "source_size", "target", "taken", "excerpts")


@dataclass(frozen=True)
class MixResult:
    """The quotas and per-document allocations computed by :func:`mix_sources`."""

    _rows: DataFrame
    _places: DataFrame
    _quotas: DataFrame

    def quotas(self) -> DataFrame:
        """Return the block count (``blocks``) and starting index (``first_block``) per ``shard`` and ``source``."""
        return self._quotas.select("shard", "origin.source", "first_block", "blocks")

    def documents(self, *columns: str) -> DataFrame:
        """Return every input row, optionally projected to ``columns``, with five allocation columns added.

        ``size`` and ``source_size`` are the word counts of the document and its source, ``target`` is the
        source's target word count, and ``taken`` is the number of words selected from the row, including
        repeats. ``excerpts`` lists the selected ranges as (``shard``, ``first_word``, ``words``). Existing
        columns with these names are replaced.
        """
        column_names = (
            columns or self._rows.select("row.*").drop(*_OUTPUT_COLUMNS).columns
        )
        rows = self._rows.withColumn(
            "row", struct(*(col("row")[name].alias(name) for name in column_names))
        )
        return self._with_choices(rows).select("row.*", *_OUTPUT_COLUMNS)

    def corpus(self) -> DataFrame:
        """Return the input rows unchanged, each repeated as many times as it is selected.

        Texts are never truncated: the document in which a source's last block ends is rounded to a whole
        number of copies.
        """
        selected_df = self._with_choices(self._rows).where(col("taken") > 0)
        n_copies = F.round(col("taken") / col("size")).cast("int")
        return selected_df.select(
            "row", explode(array_repeat(lit(0), n_copies))
        ).select("row.*")

    def _with_choices(self, rows: DataFrame) -> DataFrame:
        n_selected_words = aggregate(
            "excerpts.words", lit(0).cast("long"), lambda acc, n_words: acc + n_words
        )
        return (
            join_with_row_numbers(rows, self._places, "place")
            .withColumn("offset", col("offset") + col("copy") * col("size"))
            .withColumn(
                "excerpts",
                transform(_filter_overlapping_ranges("size"), _build_excerpt),
            )
            .withColumn("taken", n_selected_words)
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 32,
    shards: int = 24,
    seed: int = 0,
) -> MixResult:
    """Sample ``budget_share`` of the total word count, weighting each ``source`` by its ``weight`` in every shard.

    1. The budget is split by weight. Each target is capped at ``max_repeats`` times the source's word
       count, and the excess is redistributed among the other sources until none exceeds its cap.
    2. The budget is divided into blocks of ``block_words``. Shard by shard, each block is assigned to
       the source with the highest quotient ``target / (2 * assigned_blocks + 1)``.
    3. Each source's documents are shuffled using ``seed``, and that sequence is repeated ``max_repeats``
       times. Quotas are filled with consecutive blocks, so nothing is repeated until the whole source
       has been used. Only the final block of a sequence can be partial.

    Null and blank texts have no words and are never selected. Null is treated as a regular source.
    Multiple weights for a source are summed, and a source without a positive weight gets no blocks.
    Ties are broken by source in ascending order, nulls last. Duplicate rows and rows with a null id
    each count as a separate document.
    """
    if min(max_repeats, block_words, shards) < 1 or budget_share < 0:
        raise ValueError(
            "Need at least one repeat, one word per block and one shard, and no negative budget."
        )
    sort_key = struct(
        _null_safe_source_key(),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        "doc_id",
    ).alias("place")
    doc_sizes = (
        docs.select(sort_key, word_count("text").alias("size"))
        .groupBy("place", "size")
        .count()
    )
    doc_sizes = materialize_to_parquet(
        doc_sizes.select("place.origin", "place", "size", expr("size * count AS words"))
    )

    sources = _compute_source_targets(doc_sizes, weights, budget_share, max_repeats)
    quotas = materialize_to_parquet(apportion_blocks(sources, block_words, shards))
    shard_ranges = materialize_to_parquet(
        sources.join(
            _compute_shard_ranges(quotas, sources, block_words, max_repeats),
            "origin",
            "left",
        )
    )

    # Join the shard ranges in a separate step so that Spark can split the partition of a skewed source.
    doc_offsets = with_cumulative_offsets(
        doc_sizes, ["place"], col("words"), within=["origin"]
    )
    doc_offsets = materialize_to_parquet(
        doc_offsets.join(shard_ranges, "origin").withColumn(
            "stretches", _filter_overlapping_ranges("words")
        )
    )
    return MixResult(docs.select(pack_row_struct(docs), sort_key), doc_offsets, quotas)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_cumulative_offsets(
        docs.select("source").distinct(), [col("source").asc_nulls_last()]
    )
    weight = lit([float(weight) for weight in cycle])[
        (col("offset") % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def apportion_blocks(sources: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Compute ``blocks`` and ``first_block`` for each source (``origin``, ``target``) in each ``shard``.

    Sainte-Lague is house-monotone: no source loses a block when the total grows. The blocks of the first
    n shards are therefore apportioned together, and a shard's quota is the difference between consecutive
    cumulative allocations.

    Quotients are not computed for every block. The rounding error is at most half a block per source, so
    a source's allocation is bounded by its share of the total minus and plus the number of sources. Only
    the few candidate blocks between those bounds are ranked.
    """
    sources = sources.where(col("target") > 0).select("origin", "target")
    n_sources, total_words = sources.agg(count("*"), F.sum("target")).first()
    n_blocks = round((total_words or 0) + block_words // 2) // block_words

    def compute_rounded_share(total_blocks: Column) -> Column:
        return floor(
            col("target")
            * greatest(total_blocks, lit(0))
            / lit(total_words).cast("double")
            + 0.5
        )

    cumulative_blocks = integer_divide(
        (col("shard").cast("long") + 1) * n_blocks, shards
    )
    source_shards = sources.withColumn(
        "shard", explode(sequence(lit(0), lit(shards - 1)))
    )
    source_shards = source_shards.withColumn(
        "sure", compute_rounded_share(cumulative_blocks - n_sources)
    )
    remaining_blocks = source_shards.groupBy("shard").agg(
        (cumulative_blocks - F.sum("sure")).alias("open")
    )

    candidates = source_shards.withColumn(
        "held",
        explode(sequence("sure", compute_rounded_share(cumulative_blocks + n_sources))),
    )
    candidates = candidates.withColumn(
        "quotient", col("target") / (2 * col("held") + 1)
    )
    priority_order = [col("quotient").desc(), col("origin.source").asc_nulls_last()]
    ranked = with_cumulative_offsets(candidates, priority_order, within=["shard"]).join(
        remaining_blocks, "shard"
    )
    extra_blocks = count_if(col("offset") < col("open"))
    allocations = ranked.groupBy("origin", "shard").agg(
        (F.min("sure") + extra_blocks).alias("seats")
    )

    previous_total = lag("seats", default=0).over(
        Window.partitionBy("origin").orderBy("shard")
    )
    return allocations.select(
        "origin",
        "shard",
        previous_total.alias("first_block"),
        (col("seats") - previous_total).alias("blocks"),
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("origin")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's word count (``source_size``) and target word count (``target``)."""
    weight = col("weight")
    cap = col("source_size") * max_repeats
    weights = (
        weights.where((weight > 0) & ~isnan(weight))
        .groupBy(_null_safe_source_key())
        .agg(F.sum(weight).alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("words").alias("source_size"))
    sources = materialize_to_parquet(
        source_sizes.join(weights, "origin", "left").withColumn(
            "weight", weight.cast("double")
        )
    )
    sources = sources.fillna({"weight": 0.0})

    # Water-filling: the words per unit of weight increase whenever more sources reach their cap.
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= words_per_weight * weight)
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "origin",
                "source_size",
                least(cap, words_per_weight * weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _compute_shard_ranges(
    quotas: DataFrame, sources: DataFrame, block_words: int, max_repeats: int
) -> DataFrame:
    """Compute the word ranges assigned to each shard, at most ``shards + max_repeats`` ranges per source."""
    repeats = quotas.where(col("blocks") > 0).join(sources, "origin")
    repeats = repeats.withColumn(
        "repeat", explode(sequence(lit(0), lit(max_repeats - 1)))
    )
    start = col("first_block") * block_words - col("repeat") * col("source_size")
    stop = start + col("blocks") * block_words
    shard_range = struct("shard", start.alias("start"), stop.alias("stop"))
    overlapping_df = repeats.where((stop > 0) & (start < col("source_size")))
    return overlapping_df.groupBy("origin").agg(
        sort_array(collect_list(shard_range)).alias("stretches")
    )


def _filter_overlapping_ranges(length_col: str) -> Column:
    """Return the shard ranges that overlap the word range ``[offset, offset + length_col)``."""
    start = col("offset")
    stop = col("offset") + col(length_col)
    shard_ranges = coalesce("stretches", array())
    return F.filter(
        shard_ranges,
        lambda stretch: greatest(stretch["start"], start)
        < least(stretch["stop"], stop),
    )


def _build_excerpt(stretch: Column) -> Column:
    start = greatest(stretch["start"] - col("offset"), lit(0))
    stop = least(stretch["stop"] - col("offset"), col("size"))
    return struct(
        stretch["shard"].alias("shard"),
        start.alias("first_word"),
        (stop - start).alias("words"),
    )
