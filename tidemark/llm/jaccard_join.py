"""Cluster documents by exact Jaccard similarity of their word shingles, using a prefix-tree join.

1. *Prefilter.* Deduplicate identical sets and drop those with too many unique shingles to match any
   other. For most sets, counting only part of the hash range is enough to prove this.
2. *Order.* Convert the shingles shared by the remaining sets to `tokens`, sorted rarest first.
3. *Link within blocks.* Group sets that share most of their tokens into bounded-size blocks and join
   each block in a trie. This finds nearly all links, even in very large groups of near-duplicates.
4. *Link across blocks.* Similar sets share at least one prefix token. When such a token occurs in
   more than one cluster, sets probe the tries of the other blocks that contain it. No link between
   clusters is missed, and pairs within a cluster are never enumerated.

Shingles are compared by 57-bit hashes, and whole sets by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import ConfigurationError
from tidemark.llm.arrays import list_array
from tidemark.llm.corpus import (
    annotate,
    document_key,
    stage_lookup,
    read_table,
    temp_column_name,
    sanitize_text,
)
from tidemark.llm.set_trie import SetTrie
from tidemark.llm.shingles import SHINGLE_BITS, compute_shingle_sets
from tidemark.operators.graphs import connected_components
from tidemark.session import stage

# The prefilter samples this multiple of the maximum fraction of unique shingles a set may have.
_PREFILTER_MARGIN = 1.4


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of `width`-word shingles match if `100 * intersection >= percent * union`."""

    width: int = 5
    percent: int = 80
    # Approximate size limits per trie. They affect runtime and memory, never the result.
    block_sets: int = 64
    block_tokens: int = 1_000_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ConfigurationError(
                "The width must be at least 1, and the percentage 1 to 100."
            )


def cluster_similar_documents(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum ID in its cluster.

    Null, empty and blank texts have no shingles and match nothing. Long texts are not truncated.
    Duplicate rows each get a result, and texts that share an ID are evaluated separately. Rows with
    a null ID are matched normally, and `component_id` is null only if every ID in the cluster is
    null. Other columns are ignored.
    """
    return _assign_clusters(documents, config).select(
        F.col("key.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("least_id", "key.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each cluster, plus all rows with no words."""
    key_col = temp_column_name()
    keep_col = temp_column_name()
    duplicates = _assign_clusters(documents, config).filter(F.isnotnull("keeper"))
    keep_flags = duplicates.select(
        F.col("key").alias(key_col), F.expr("key = keeper").alias(keep_col)
    )
    flagged_df = documents.withColumn(key_col, document_key())
    flagged_df = flagged_df.join(stage_lookup(keep_flags.distinct()), key_col, "left")
    representatives = flagged_df.filter(keep_col).dropDuplicates([key_col])
    return (
        flagged_df.filter(F.isnull(keep_col))
        .union(representatives)
        .drop(key_col, keep_col)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents table using five-word shingles and a Jaccard threshold of 0.8."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents"))


def _assign_clusters(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `key` and `size`, plus `least_id` and `keeper` for multi-row clusters."""
    texts = documents.select(document_key().alias("key"), sanitize_text().alias("text"))
    sketches = stage(
        _with_shingles(texts, config, _PREFILTER_MARGIN * (1 - config.percent / 100))
    )
    candidates = texts.join(
        stage_lookup(_prefilter_candidates(sketches, config)), "key", "semi"
    )
    sets = stage(
        _with_shingles(candidates, config, 1.0).drop("key").dropDuplicates(["set_id"])
    )
    members = _link_within_blocks(stage(_order_tokens(sets, config)), config)
    components = connected_components(
        _link_across_blocks(members, config)
    ).withColumnRenamed("node", "label")
    labels = members.join(components, "label", "left")
    labels = stage(labels.select("set_id", F.coalesce("root", "label").alias("label")))

    label = F.coalesce("label", "set_id").alias("label")
    labeled_df = stage(
        sketches.join(labels, "set_id", "left").select("key", "size", label)
    )
    clusters = (
        labeled_df.filter(F.col("size") > 0)
        .groupBy("label")
        .agg(
            F.count("*").alias("rows"),
            F.min(F.struct(F.isnull("key.id"), "key")).alias("least"),
        )
        .filter(F.col("rows") > 1)
        .selectExpr("label", "least.key AS keeper", "least.key.id AS least_id")
    )
    return labeled_df.join(stage(clusters), "label", "left")


def _with_shingles(
    texts: DataFrame, config: SimilarityConfig, fraction: float
) -> DataFrame:
    """Replace `text` with `set_id`, `size` and the `shingles` in `fraction` of the hash range."""

    def shingle_batch(batch: pa.Array) -> tuple:
        shingles, offsets = compute_shingle_sets(batch, config.width)
        digests = map(xxhash.xxh3_64_intdigest, np.split(shingles, offsets[1:-1]))
        sample_indices = np.flatnonzero(shingles < int(fraction * (1 << SHINGLE_BITS)))
        samples = list_array(
            shingles[sample_indices], np.searchsorted(sample_indices, offsets)
        )
        return np.fromiter(digests, np.uint64).view(np.int64), np.diff(offsets), samples

    schema = "set_id bigint, size bigint, shingles array<bigint>"
    return annotate(texts, [F.col("text")], shingle_batch, schema).drop("text")


def _prefilter_candidates(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one document `key` for each set that could be similar to another."""
    postings = sketches.select("set_id", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("last")
    )
    unique_counts = (
        shingle_stats.filter(F.col("set_id") == F.col("last")).groupBy("set_id").count()
    )
    sets = (
        sketches.filter("size > 0")
        .groupBy("set_id", "size")
        .agg(F.min("key").alias("key"))
    )
    max_overlap = F.col("size") - F.coalesce("count", F.lit(0))
    return (
        sets.join(unique_counts, "set_id", "left")
        .filter(_meets_overlap_threshold(max_overlap, config))
        .select("key")
    )


def _meets_overlap_threshold(overlap: Column, config: SimilarityConfig) -> Column:
    return 100 * overlap.cast("bigint") >= config.percent * F.col("size")


def _order_tokens(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each set's sorted `tokens` and its blocking key, `home`.

    The blocking key is the mode, over the set's tokens, of the lowest `set_id` containing each token.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("first_holder")
    )
    frequency_bucket = F.least(F.floor(2 * F.log2("holders")), F.lit(62))
    token = (F.shiftleft(frequency_bucket, SHINGLE_BITS) + F.col("shingle")).alias(
        "token"
    )
    shared_shingles = stage(shingle_stats.filter(F.col("holders") > 1))
    ordered_sets = (
        postings.join(shared_shingles, "shingle")
        .groupBy("set_id", "size")
        .agg(
            F.sort_array(F.collect_list(token)).alias("tokens"),
            F.mode("first_holder", deterministic=True).alias("home"),
        )
    )
    unique_count = F.col("size") - F.size("tokens")
    return ordered_sets.filter(
        _meets_overlap_threshold(F.size("tokens"), config)
    ).withColumn("unshared", unique_count)


def _link_within_blocks(ordered_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each set a `block` and a provisional cluster `label`.

    Large `home` groups are salted into multiple blocks. The group's most representative set, the
    anchor, probes every block and sorts first in each, so all sets linked to it get the same label.
    """
    load_factor = F.greatest(
        F.count("*") / config.block_sets, F.sum(F.size("tokens")) / config.block_tokens
    )
    anchor = F.min(F.struct("unshared", "set_id"))["set_id"]
    groups = ordered_sets.groupBy("home").agg(
        F.ceil(load_factor).alias("parts"), anchor.alias("anchor")
    )
    salted_df = stage(
        ordered_sets.join(stage(groups), "home").withColumn(
            "block", _salted_key("home")
        )
    )
    anchors = salted_df.filter("set_id = anchor AND parts > 1").withColumn(
        "block", _explode_salted_keys("home")
    )
    join_inputs = (
        df.withColumn("label", F.col("set_id")) for df in (salted_df, anchors)
    )
    links = _join_in_tries(*join_inputs, config, among_members=True).toDF(
        "set_id", "label"
    )
    label = F.coalesce("label", "set_id").alias("label")
    labeled_df = salted_df.join(links, "set_id", "left")
    return stage(
        labeled_df.select("set_id", "size", "tokens", "unshared", "block", label)
    )


def _link_across_blocks(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges (`a`, `b`) between cluster labels that cover all cross-block matches."""
    min_overlap = F.expr(f"({config.percent} * size + 99) div 100")
    prefix = F.slice("tokens", 1, (F.size("tokens") - min_overlap + 1).cast("int"))
    postings = members.withColumn("length", F.size("tokens").cast("bigint")).select(
        "set_id",
        "size",
        "length",
        "block",
        "label",
        F.posexplode(prefix).alias("place", "token"),
    )
    # Positional filter: the maximum size of a matching set if this is the first shared token.
    max_match_size = F.expr(
        f"{100 + config.percent} * (length - place) div {config.percent} - size"
    )
    postings = postings.withColumn("reach", max_match_size)
    size_bounds = [
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    ]
    size_filter = F.expr("reach >= least_size AND most_reach >= size")

    cluster_stats = postings.groupBy("token", "label").agg(
        F.count("*").alias("sets"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    largest_cluster = F.max(F.struct("sets", "label"))["label"].alias("largest_class")
    token_stats = cluster_stats.groupBy("token").agg(
        F.count("*").alias("classes"), largest_cluster, *size_bounds
    )
    candidates = postings.join(
        stage(token_stats.filter("classes > 1")), "token"
    ).filter(size_filter)
    candidates = stage(candidates.drop("least_size", "most_reach"))
    target_blocks = candidates.groupBy("token", F.col("block").alias("host")).agg(
        F.min("label").alias("least_label"),
        F.max("label").alias("most_label"),
        *size_bounds,
    )
    # In any cross-cluster pair, at least one set is outside the token's largest cluster.
    probes = stage(
        candidates.filter("label != largest_class")
        .join(target_blocks, "token")
        .filter(
            size_filter
            & F.expr("host != block AND (label != least_label OR label != most_label)")
        )
        .select("set_id", F.col("host").alias("block"))
        .distinct()
    )
    # Mitigate skew by replicating heavily probed blocks and spreading probes across the replicas.
    num_replicas = F.ceil(F.count("*") / config.block_sets).alias("parts")
    replica_counts = stage(probes.groupBy("block").agg(num_replicas))
    build_df = members.join(replica_counts, "block").withColumn(
        "block", _explode_salted_keys("block")
    )
    probes = probes.join(replica_counts, "block").withColumn(
        "block", _salted_key("block")
    )
    probe_df = members.drop("block").join(probes, "set_id")
    return _join_in_tries(build_df, probe_df, config, among_members=False)


def _salted_key(key_col: str) -> Column:
    return F.xxhash64(key_col, F.pmod("set_id", "parts"))


def _explode_salted_keys(key_col: str) -> Column:
    return F.explode(
        F.expr(f"transform(sequence(0, parts - 1), part -> xxhash64({key_col}, part))")
    )


def _join_in_tries(
    build_df: DataFrame,
    probe_df: DataFrame,
    config: SimilarityConfig,
    among_members: bool,
) -> DataFrame:
    """Return edges from each label `a` to the first label `b` of its cluster within a block."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, rows in groupby(_iter_sets(batches), itemgetter(0)):
            edges += _link_block(
                [row[1:] for row in rows], config.percent, among_members
            )
        edge_array = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.record_batch({"a": edge_array[:, 0], "b": edge_array[:, 1]})

    columns = ["block", "set_id", "unshared", "label", "size", "tokens"]
    combined_df = build_df.select(*columns, F.lit(False).alias("visits"))
    combined_df = combined_df.union(probe_df.select(*columns, F.lit(True)))
    partitioned_df = combined_df.repartition("block").sortWithinPartitions(
        "block", "unshared", "set_id"
    )
    return partitioned_df.mapInArrow(link_partition, "a bigint, b bigint")


def _iter_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        fields = (
            batch[name].to_pylist() for name in ("block", "visits", "label", "size")
        )
        yield from zip(
            *fields, (tokens.values.to_numpy() for tokens in batch["tokens"])
        )


def _link_block(
    rows: list[tuple], threshold_percent: int, among_members: bool
) -> list[tuple[int, int]]:
    labels = list(dict.fromkeys(label for _, label, _, _ in rows))
    label_to_index = {label: index for index, label in enumerate(labels)}
    trie = SetTrie(threshold_percent, len(labels))
    for is_probe, label, size, tokens in sorted(rows, key=itemgetter(0)):
        if is_probe or among_members:
            trie.link(label_to_index[label], size, tokens)
        if not is_probe:
            trie.add(label_to_index[label], size, tokens)
    edges = (
        (label, labels[trie.class_of(index)]) for label, index in label_to_index.items()
    )
    return [(label, root) for label, root in edges if label != root]
