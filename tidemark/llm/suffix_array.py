"""Distributed suffix array and longest common prefix (LCP) construction for finding repeats.

The input has one row per symbol: `doc` (a `document_key`), `line` (its position in the document)
and `symbol` (a non-negative integer). A suffix extends to the end of its `stretch`, a run of
consecutive lines in one document, so symbols that occur only once can be omitted.
"""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import run_offsets
from tidemark.operators.ordering import with_window_columns, sort_with_sequence
from tidemark.session import register_pickle_by_value, stage

# Rank assigned to positions past the end of a run.
_END_SENTINEL = -1

_SWEEP_SCHEMA = """
    index bigint, doc struct<id: bigint, hash: bigint>, line bigint, length bigint, lcp bigint
"""


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each suffix's `doc`, `line`, 1-based `index` and `lcp` with the preceding suffix.

    Equal suffixes are spread across partitions like any others, so they do not create hot keys.
    """
    ranked_df, rank_tables = _rank_by_prefix_doubling(symbols)
    sorted_df = with_window_columns(
        ranked_df,
        [],
        ["ranks", "doc", "line"],
        running={"index": F.lit(1)},
        before={"previous": F.col("ranks")},
    )
    return _with_lcp(sorted_df, rank_tables)


def compute_longest_previous_factors(
    suffixes: DataFrame, block_size: int = 4096
) -> DataFrame:
    """Return the `length` of the longest match starting at an earlier position, for each `doc` and
    `line` from `build_suffix_array`. Positions without a match are omitted.

    A suffix's best match is the nearest earlier-starting suffix on either side in the array, so one
    sweep finds all matches within a block. For each LCP interval open at a block boundary, only
    its earliest suffix (the leader) matters outside the block. The leaders form a much shorter
    array, which is swept in increasingly large blocks until a single block remains.
    """
    register_pickle_by_value()
    pending_df, match_dfs = stage(suffixes), []
    suffix_count = pending_df.count()
    current_block_size = block_size
    while True:
        blocks = pending_df.withColumn(
            "block", F.expr(f"index div {current_block_size}")
        ).groupBy("block")
        swept_df = stage(blocks.applyInArrow(_sweep_block, _SWEEP_SCHEMA))
        match_dfs.append(swept_df.filter("length > 0"))
        if current_block_size > suffix_count:
            matches = reduce(DataFrame.union, match_dfs)
            return matches.groupBy("doc", "line").agg(F.max("length").alias("length"))
        pending_df = swept_df.filter(F.isnotnull("lcp"))
        current_block_size = current_block_size * 16


def _rank_by_prefix_doubling(symbols: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Compute the `ranks` of each suffix's first 1, 2, 4, ... symbols, and its `remaining` length.

    Also returns one rank table per doubling step, mapping `head` and `tail` ranks to the new rank.
    A run is processed only until the prefix length covers it, so later passes are cheap.
    """
    ordered_window = Window.partitionBy("doc", "stretch").orderBy("line")

    def with_rank_pair(df: DataFrame, prefix_length: int) -> DataFrame:
        rank = F.element_at("ranks", -1)
        tail = F.lead(rank, prefix_length, _END_SENTINEL).over(ordered_window)
        return stage(df.withColumns({"head": rank, "tail": tail}))

    run_id = F.col("line") - F.row_number().over(
        Window.partitionBy("doc").orderBy("line")
    )
    run_window = Window.partitionBy("doc", "stretch")
    runs = symbols.withColumn("stretch", run_id).select(
        "doc",
        "stretch",
        "line",
        F.count("*").over(run_window).alias("size"),
        (F.max("line").over(run_window) - F.col("line") + 1).alias("remaining"),
        F.array("symbol").alias("ranks"),
    )
    active_df = with_rank_pair(runs, 1)
    completed_dfs = []
    rank_tables = []
    max_run_length = active_df.agg(F.max("size")).first()[0] or 1
    for prefix_length in (
        1 << level for level in range((max_run_length - 1).bit_length())
    ):
        completed_dfs.append(active_df.filter(F.col("size") <= prefix_length))
        pending_df = active_df.filter(F.col("size") > prefix_length)
        rank_pairs = pending_df.select("head", "tail").distinct()
        rank_tables.append(stage(sort_with_sequence(rank_pairs, ["head", "tail"])))
        reranked_df = pending_df.join(rank_tables[-1], ["head", "tail"])
        reranked_df = reranked_df.withColumn(
            "ranks", F.array_append("ranks", F.col("sequence"))
        )
        active_df = with_rank_pair(reranked_df.drop("sequence"), 2 * prefix_length)
    ranked_df = reduce(DataFrame.unionByName, completed_dfs, active_df)
    return ranked_df.select("doc", "line", "remaining", "ranks"), rank_tables


def _with_lcp(sorted_df: DataFrame, rank_tables: list[DataFrame]) -> DataFrame:
    """Compute the `lcp` of adjacent suffixes by bisecting the first prefix whose ranks differ."""
    mismatches = F.zip_with(
        "ranks", "previous", lambda rank, previous_rank: rank != previous_rank
    )
    level = F.col("level")
    # If no rank differs, they share the entire prefix covered by the previous suffix's last rank.
    full_match_length = F.least(
        "remaining", F.expr("shiftleft(1L, size(previous) - 1)")
    )
    compared_df = stage(
        sorted_df.withColumn(
            "level", (F.array_position(mismatches, True) - 1).cast("int")
        ).select(
            "index",
            "doc",
            F.col("line").cast("bigint"),
            F.coalesce(level, F.lit(0)).alias("level"),
            F.when(level < 0, full_match_length).otherwise(0).alias("lcp"),
            F.get("ranks", level).alias("own"),
            F.get("previous", level).alias("other"),
        )
    )
    heads_match = F.col("own_halves.head") == F.col("other_halves.head")
    next_ranks = {
        side: F.when(heads_match, F.col(f"{side}_halves.tail")).otherwise(
            F.col(f"{side}_halves.head")
        )
        for side in ("own", "other")
    }
    pending_df = compared_df.limit(0)
    for lower_level, rank_table in reversed(list(enumerate(rank_tables))):
        pending_df = pending_df.unionByName(
            compared_df.filter(level == lower_level + 1)
        )
        for side in next_ranks:
            rank_pairs = rank_table.selectExpr(
                f"sequence AS {side}", f"struct(head, tail) AS {side}_halves"
            )
            pending_df = pending_df.join(rank_pairs, side, "left")
        lcp = F.col("lcp") + F.when(heads_match, 1 << lower_level).otherwise(0)
        pending_df = pending_df.withColumns({**next_ranks, "lcp": lcp}).drop(
            "own_halves", "other_halves"
        )
    return (
        compared_df.filter(level <= 0)
        .unionByName(pending_df)
        .select("index", "doc", "line", "lcp")
    )


def _sweep_block(block: pa.Table) -> pa.Table:
    """Add the `length` of each suffix's longest previous match within the block.

    `lcp` is recomputed between consecutive boundary leaders and is null for all other suffixes.
    """
    block = block.sort_by("index")
    sort_keys = [(name, "ascending") for name in ("doc.id", "doc.hash", "line")]
    corpus_ranks = np.argsort(
        pc.sort_indices(
            block.flatten(), sort_keys, null_placement="at_start"
        ).to_numpy()
    )
    lcp = block["lcp"].to_numpy()
    reversed_lcp = np.append(np.iinfo(np.int64).max, lcp[:0:-1])
    match_lengths = np.maximum(
        _compute_previous_match_lengths(corpus_ranks, lcp),
        _compute_previous_match_lengths(corpus_ranks[::-1], reversed_lcp)[::-1],
    )

    is_leader = (
        _mark_boundary_leaders(corpus_ranks, lcp)
        | _mark_boundary_leaders(corpus_ranks[::-1], reversed_lcp)[::-1]
    )
    leader_indices = np.flatnonzero(is_leader)
    leader_lcp = np.zeros(len(lcp), np.int64)
    leader_lcp[leader_indices] = np.minimum.reduceat(
        lcp, np.append(0, leader_indices[:-1] + 1)
    )
    result = block.select(["index", "doc", "line"]).append_column(
        "length", pa.array(match_lengths)
    )
    return result.append_column("lcp", pa.array(leader_lcp, mask=~is_leader))


def _compute_previous_match_lengths(
    corpus_ranks: np.ndarray, lcp: np.ndarray
) -> list[int]:
    """Return each suffix's LCP with the nearest preceding entry that starts earlier in the corpus."""
    stack, match_lengths = [], []
    for corpus_rank, match_length in zip(corpus_ranks.tolist(), lcp.tolist()):
        while stack and stack[-1][0] > corpus_rank:
            match_length = min(match_length, stack.pop()[1])
        match_lengths.append(match_length if stack else 0)
        stack.append((corpus_rank, match_lengths[-1]))
    return match_lengths


def _mark_boundary_leaders(corpus_ranks: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Mark the earliest suffix in each group with the same nonzero LCP across the block's start."""
    boundary_lcp = np.minimum.accumulate(lcp)
    is_leader = np.zeros(len(lcp), bool)
    for start, end in pairwise(run_offsets(boundary_lcp, np.array([0]))):
        is_leader[start + corpus_ranks[start:end].argmin()] = boundary_lcp[start] > 0
    return is_leader
