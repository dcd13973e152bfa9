"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku et al.,
"Detecting Near-Duplicates for Web Crawling" (2007). Uses only built-in Spark functions.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.errors import ConfigurationError
from tidemark.functions.barrier import projection_barrier
from tidemark.llm.corpus import document_key, sanitize_text
from tidemark.operators.graphs import connected_components
from tidemark.session import stage

FINGERPRINT_BITS = 64

# Terms are weighted by length up to this cap, discounting common words without corpus statistics.
_MAX_WEIGHT = 15
# Cap the occurrences counted per term, or all long texts in a language would look alike.
_MAX_VOTES = 2


@dataclass(frozen=True)
class HammingSearchConfig:
    """Search settings. Near-duplicates differ in at most `radius` bits; other fields affect only cost.

    Near-duplicate fingerprints match in all but at most `radius` of the `blocks`. There is one table
    per combination of matching blocks, keyed as if those blocks were permuted to the front.
    """

    radius: int = 3
    blocks: int = 6
    # Buckets larger than this are split into additional tables.
    bucket_size: int = 128

    def __post_init__(self):
        if (
            not 0 <= self.radius < self.blocks <= FINGERPRINT_BITS
            or self.bucket_size < 2**self.radius
        ):
            raise ConfigurationError(
                "Need radius < blocks <= 64 and bucket_size >= 2 ** radius."
            )

    def table_masks(self) -> list[int]:
        """Return each table's key bitmask as a signed integer."""
        offsets = [
            FINGERPRINT_BITS * index // self.blocks for index in range(self.blocks + 1)
        ]
        block_masks = [
            (1 << end) - (1 << start) for start, end in zip(offsets, offsets[1:])
        ]
        masks = map(sum, combinations(block_masks, self.blocks - self.radius))
        return [
            mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
            for mask in masks
        ]


def compute_fingerprints(documents: DataFrame, key: Column | None = None) -> DataFrame:
    """Compute a 64-bit `fingerprint` of the full `text` per `key` (default: `document_key`).

    Terms are lowercased runs of letters and digits. Each adds its weight to the bits that are set
    in its hash and subtracts it from the others; bits with a positive sum are set. Null texts and
    texts without terms therefore have fingerprint 0. Duplicate rows yield one row, and other
    columns are ignored. Votes are aggregated map-side, so only one row per document is shuffled.
    """
    words = F.split(F.lower(sanitize_text()), r"[^\p{L}\p{M}\p{N}]+")
    terms = F.transform(words, _encode_term)
    key = document_key() if key is None else key
    doc_terms = documents.select(
        projection_barrier(
            {"id": key["id"], "hash": key["hash"], "terms": F.sort_array(terms)}
        )
    )
    capped_terms = (
        f"filter(terms, (term, place) -> NOT term <=> get(terms, place - {_MAX_VOTES}))"
    )
    votes = doc_terms.selectExpr(
        "id", "hash", f"explode_outer({capped_terms}) AS term"
    ).selectExpr(
        "id",
        "hash",
        "xxhash64(term) AS bits",
        f"coalesce(term & {_MAX_WEIGHT}, 0) AS weight",
    )
    bit_sums = (
        f"sum(weight * ((shiftright(bits, {bit}) & 1) * 2 - 1))"
        for bit in range(FINGERPRINT_BITS)
    )
    set_bits = (
        f"if({bit_sum} > 0, shiftleft(1L, {bit}), 0)"
        for bit, bit_sum in enumerate(bit_sums)
    )
    fingerprint = F.expr(
        f"aggregate(array({', '.join(set_bits)}), 0L, (all, bit) -> all | bit)"
    )
    fingerprints = votes.groupBy("id", "hash").agg(fingerprint.alias("fingerprint"))
    return fingerprints.select(F.struct("id", "hash").alias("key"), "fingerprint")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_near_duplicate_pairs(
    fingerprints: DataFrame, config: HammingSearchConfig = HammingSearchConfig()
) -> DataFrame:
    """Return all near-duplicate pairs `a` < `b` of `fingerprint` values, with their `distance`.

    Fingerprints are deduplicated and nulls ignored. Join back to `fingerprints` for the documents.
    """
    neighbours = f"filter(members, b -> a < b AND bit_count(a ^ b) <= {config.radius})"
    pairs = (
        f"flatten(transform(members, a -> transform({neighbours}, b -> struct(a, b))))"
    )
    pairs_df = (
        _build_candidate_buckets(fingerprints, config)
        .selectExpr(f"inline({pairs})")
        .distinct()
    )
    return pairs_df.selectExpr("a", "b", "bit_count(a ^ b) AS distance")


def cluster_near_duplicates(
    fingerprints: DataFrame, config: HammingSearchConfig = HammingSearchConfig()
) -> DataFrame:
    """Add `class_id`, the smallest ID in each connected component of near-duplicates.

    `fingerprints` is the output of `compute_fingerprints` and is read more than once. Each bucket
    emits one edge per member rather than one per pair.
    """
    is_within_radius = (
        f"exists(class, other -> bit_count(member ^ other) <= {config.radius})"
    )
    bucket_clusters = f"""
        aggregate(members, CAST(array() AS array<array<bigint>>), (classes, member) -> array_append(
            filter(classes, class -> NOT {is_within_radius}),
            array_append(flatten(filter(classes, class -> {is_within_radius})), member)))
    """
    clusters = _build_candidate_buckets(fingerprints, config).selectExpr(
        f"explode({bucket_clusters}) AS class"
    )
    edges = clusters.selectExpr("class", "array_min(class) AS a").selectExpr(
        "a", "explode(class) b"
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clustered_df = fingerprints.join(components, "fingerprint", "left")
    clustered_df = stage(
        clustered_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    class_ids = stage(
        clustered_df.groupBy("root").agg(F.min("key.id").alias("class_id"))
    )
    return clustered_df.join(class_ids, "root").select("key", "fingerprint", "class_id")


def _encode_term(word: Column) -> Column:
    """Hash a word to an integer with its weight in the low bits; this sorts much faster than text."""
    weight = F.least(F.length(word), F.lit(_MAX_WEIGHT))
    return F.shiftleft(F.xxhash64(word), _MAX_WEIGHT.bit_length()) + weight


def _refine_masks(num_blocks: int) -> Column:
    """Split a bucket's `varying` bits round-robin into blocks, and OR each block with its `mask`."""
    single_bits = f"transform(sequence(0, {FINGERPRINT_BITS - 1}), bit -> shiftleft(1L, bit) & varying)"
    block_bits = f"filter(array_remove({single_bits}, 0L), (bit, place) -> place % {num_blocks} = part)"
    return F.expr(
        f"transform(sequence(0, {num_blocks - 1}), part -> aggregate({block_bits}, mask, (a, b) -> a | b))"
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, config: HammingSearchConfig
) -> DataFrame:
    """Build buckets of at most `bucket_size` `members` so that every near-duplicate pair shares one.

    The bits that vary within an oversized bucket are split into `radius + 1` further blocks.
    Near-duplicates match in at least one of them, so using one table per block loses no pairs.
    """
    masks = F.array(*(F.lit(mask).cast("bigint") for mask in config.table_masks()))
    distinct_df = fingerprints.select("fingerprint").dropna().distinct()
    entries = stage(distinct_df).withColumn("mask", F.explode(masks))
    is_oversized = F.col("size") > config.bucket_size
    refined_masks = F.when(is_oversized, _refine_masks(config.radius + 1))

    completed_dfs = []
    while True:
        keyed_df = entries.withColumn("bits", F.expr("fingerprint & mask"))
        bucket_stats = keyed_df.groupBy("mask", "bits").agg(
            F.count("*").alias("size"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
        )
        candidate_buckets = bucket_stats.filter("size > 1").withColumn(
            "finer", refined_masks
        )
        bucketed_df = stage(keyed_df.join(stage(candidate_buckets), ["mask", "bits"]))
        completed_dfs.append(
            bucketed_df.filter(~is_oversized).withColumn(
                "level", F.lit(len(completed_dfs))
            )
        )
        oversized_df = bucketed_df.filter(is_oversized)
        if oversized_df.isEmpty():
            buckets = reduce(DataFrame.unionByName, completed_dfs).groupBy(
                "level", "mask", "bits"
            )
            return buckets.agg(F.collect_list("fingerprint").alias("members"))
        entries = oversized_df.select(
            "fingerprint", F.explode("finer").alias("mask")
        ).distinct()
