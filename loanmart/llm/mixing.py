"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size token blocks.

The token budget is split into blocks, which are allocated by highest quotient, first to sources
and then to each source's shards. Each shard concatenates its documents in a seeded order and
samples its quota of consecutive blocks from a seeded offset, wrapping around at the end and making
several passes if the source is upsampled. No token repeats until its whole shard has been sampled.

Only built-in SQL functions are used. Texts are read once and only their sizes are shuffled. A
source with n documents has about sqrt(n) shards, which keeps both shard size and shard count small.
Duplicate rows are counted before the shuffle and distributed across shards in short runs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from loanmart.llm.common import skew_safe_left_join, sanitize_text
from loanmart.runtime import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Small mixes use smaller blocks, so rounding to whole blocks barely affects a source's share.
_BLOCKS_PER_LIGHTEST_SOURCE = 1024
_ROWS_PER_RUN = 1024


def word_count(text: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(sanitize_text(text), lit(_WORD_PATTERN)).cast("long")


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name; unlisted sources are excluded from the mix."""
    cases = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    weight = coalesce(*cases, lit(0.0))
    return lambda sources_df: sources_df.withColumn("weight", weight)


def cycling_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(w) for w in cycle])[source_idx % len(cycle)]
    return lambda sources_df: sources_df.withColumn("weight", weight)


def mix(
    docs_df: DataFrame,
    weighting: Weighting,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    block_tokens: int = 2048,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Compute how many tokens to sample from each document.

    The budget is ``budget_share`` of all tokens, measured by ``size`` (by default the word count
    of ``text``), and is split across sources by weight. Each source is capped at ``max_repeats``
    times its size, with the excess redistributed. A block has at most ``block_tokens`` tokens.

    Returns one row per input row with its key, ``source``, ``size``, ``source_size``, the source's
    ``target``, ``taken`` (sampled tokens, including repeats) and ``copies`` (``taken`` rounded to
    whole documents; at most two documents per shard need rounding).

    Null sources and keys are treated as ordinary values. A null or negative size counts as 0, and
    such documents are never sampled. Duplicate rows are separate documents. Tied quotients go to
    the source or shard that sorts first. Other columns are ignored, and empty input gives an empty
    result. The result is deterministic for the given rows and seed, regardless of partitioning.
    """
    token_count = greatest(
        (word_count("text") if size is None else size).cast("long"), lit(0)
    )
    sizes_df = docs_df.select(
        col(key).alias("id"), col(source).alias("source"), token_count.alias("size")
    )
    runs_df = materialize(_runs(sizes_df, seed))
    sources_df = runs_df.groupBy("source").agg(
        F.sum("tokens").alias("source_size"), ceil(sqrt(count("*")) / 2).alias("shards")
    )
    sources_df = _with_targets(
        weighting(sources_df), budget_share, max_repeats, block_tokens
    )
    sharded_df = skew_safe_left_join(
        runs_df, sources_df, ["source"], spread_by="lot"
    ).withColumn("shard", pmod("lot", "shards"))
    quotas_df = _shard_quotas(sharded_df, max_repeats)
    allocated_df = skew_safe_left_join(
        sharded_df, quotas_df, ["source", "shard"], spread_by="lot"
    )
    copies = coalesce(F.round(try_divide("taken", "size")), lit(0)).cast("int")
    return _sample_blocks(allocated_df, max_repeats, seed).select(
        col("id").alias(key),
        *("source", "size", "source_size", "target", "taken"),
        copies.alias("copies"),
    )


def apportion(
    parties_df: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Allocate each group's ``house`` total as ``seats`` using the Sainte-Laguë method.

    Each row is a party that receives seats in proportion to its ``votes``, up to its ``cap``. Its
    nth seat has the quotient ``votes / (2n - 1)``. Rounding changes an allocation by at most half
    a seat, so lower and upper bounds decide all but a few seats per party. Only those are ranked,
    however large the total. ``votes`` must be positive.
    """
    group_window = Window.partitionBy(*group_cols)
    bounds_df = parties_df.withColumn("_slack", count("*").over(group_window))
    total_seats, slack, votes, cap = map(col, ("house", "_slack", "votes", "cap"))
    bounds_df = _allocate_by_weight(
        bounds_df,
        group_cols,
        greatest(total_seats - slack, lit(0)),
        votes,
        cap,
        into="_won",
    )
    bounds_df = _allocate_by_weight(
        bounds_df, group_cols, total_seats + slack, votes, cap, into="_most"
    )
    bounds_df = bounds_df.withColumns({"_won": floor("_won"), "_most": ceil("_most")})
    bounds_df = bounds_df.withColumn(
        "_open", total_seats - F.sum("_won").over(group_window)
    )

    # Include the lower bound in the sequence so that parties with no extra seats keep their row.
    seats_df = bounds_df.withColumn("_seat", explode(sequence("_won", "_most")))
    quotient = when(col("_seat") > col("_won"), votes / (2 * col("_seat") - 1))
    rank_window = group_window.orderBy(
        quotient.desc_nulls_last(), asc_nulls_last(party_col)
    )
    allocated_df = seats_df.withColumn("_place", row_number().over(rank_window)).filter(
        "_seat = _won OR _place <= _open"
    )
    return allocated_df.groupBy(*parties_df.columns).agg(F.max("_seat").alias("seats"))


def _runs(sizes_df: DataFrame, seed: int) -> DataFrame:
    """Collapse duplicate rows into bounded runs with ``rows`` and ``tokens`` counts.

    Each run gets its own seeded hash, ``lot``, which salts hot or null keys to avoid skew.
    """
    counts_df = sizes_df.groupBy("id", "source", "size").count()
    run_offsets = sequence(lit(0), col("count") - 1, lit(_ROWS_PER_RUN))
    run_length = least(col("count") - col("first"), lit(_ROWS_PER_RUN))
    return counts_df.withColumn("first", explode(run_offsets)).select(
        *("id", "source", "size"),
        run_length.alias("rows"),
        (run_length * col("size")).alias("tokens"),
        xxhash64(lit(seed), "id", "size", "first").alias("lot"),
    )


def _allocate_by_weight(
    rows: DataFrame,
    group_cols: Sequence[str],
    total: Column,
    weight: Column,
    cap: Column,
    into: str,
) -> DataFrame:
    """Allocate ``total`` by weight, redistributing any excess over ``cap`` (water-filling)."""
    group_window = Window.partitionBy(*group_cols)
    ordered_window = group_window.orderBy(try_divide(cap, weight))
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cap = when(weight > 0, cap).otherwise(0)
    remaining_total = total - F.sum(cap).over(running_window) + cap
    remaining_weight = (
        F.sum(weight).over(group_window) - F.sum(weight).over(running_window) + weight
    )
    # For each row, compute the allocation per unit weight if only the preceding rows were capped.
    rates_df = rows.withColumn(into, try_divide(remaining_total, remaining_weight))
    rate = coalesce(F.max(into).over(group_window), lit(0.0))
    return rates_df.withColumn(into, least(cap.cast("double"), weight * rate))


def _with_targets(
    sources_df: DataFrame, budget_share: float, max_repeats: int, block_tokens: int
) -> DataFrame:
    """Add each source's token ``target``, the ``block`` size and total block count (``house``)."""
    global_window = Window.partitionBy()
    weight = col("weight")
    budget = F.sum("source_size").over(global_window) * budget_share
    min_share = try_divide(
        F.min(when(weight > 0, weight)).over(global_window),
        F.sum(weight).over(global_window),
    )
    max_block_size = floor(budget * min_share / _BLOCKS_PER_LIGHTEST_SOURCE)
    block_size = greatest(least(max_block_size, lit(block_tokens)), lit(1))
    sources_df = sources_df.withColumn(
        "weight", greatest(weight.cast("double"), lit(0.0))
    )
    sources_df = sources_df.withColumns({"budget": budget, "block": block_size})
    cap = col("source_size") * max_repeats
    targets_df = _allocate_by_weight(
        sources_df, [], col("budget"), weight, cap, into="target"
    )
    return targets_df.withColumn("house", expr("bigint(round(budget / block))")).drop(
        "budget"
    )


def _shard_quotas(sharded: DataFrame, max_repeats: int) -> DataFrame:
    """Return the token count (``ring``) and block ``quota`` of each non-empty, weighted shard."""
    shards_df = materialize(
        sharded.filter("size > 0 AND weight > 0")
        .groupBy("source", "shard", "weight", "block", "house")
        .agg(F.sum("tokens").alias("ring"))
        .withColumn("cap", expr(f"(ring * {max_repeats} + block - 1) DIV block"))
    )
    grouped_by_source = shards_df.groupBy(
        "source", "house", col("weight").alias("votes")
    )
    source_quotas_df = apportion(
        grouped_by_source.agg(F.sum("cap").alias("cap")), [], "source"
    )
    source_totals_df = source_quotas_df.select("source", col("seats").alias("house"))
    shard_weights_df = shards_df.select(
        "source", "shard", "cap", col("ring").alias("votes")
    )
    shard_quotas_df = apportion(
        skew_safe_left_join(shard_weights_df, source_totals_df, ["source"], "shard"),
        ["source"],
        "shard",
    )
    return shard_quotas_df.selectExpr(
        "source", "shard", "votes AS ring", "seats AS quota"
    )


def _sample_blocks(allocated_df: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """Add ``taken``: the document's tokens covered by the sampled blocks, including repeats."""
    shard_window = Window.partitionBy("source", "shard").orderBy(
        "lot", "id", "size", "rows"
    )
    running_window = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    shard_hash = xxhash64(lit(seed), "source", "shard")
    first_block = pmod(shard_hash, expr("(ring + block - 1) DIV block"))
    offsets_df = allocated_df.withColumns(
        {
            "position": F.sum("tokens").over(running_window) - col("tokens"),
            "start": first_block * col("block"),
        }
    ).withColumn("stop", expr(f"start + least(quota * block, ring * {max_repeats})"))
    docs_df = offsets_df.withColumn("place", explode(sequence(lit(0), col("rows") - 1)))
    docs_df = docs_df.withColumn("position", expr("position + place * size"))

    def count_tokens_before(offset_col: str) -> Column:
        partial_pass = f"least(greatest({offset_col} % ring - position, 0), size)"
        return expr(f"({offset_col} DIV ring) * size + {partial_pass}")

    return docs_df.withColumn(
        "taken",
        coalesce(count_tokens_before("stop") - count_tokens_before("start"), lit(0)),
    )
