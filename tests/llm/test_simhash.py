import itertools
import random
import re
import struct
from collections import Counter

import pytest
import xxhash

from tests.llm.corpora import (
    reference_components,
    create_documents,
    create_edge_case_documents,
    edge_case_rows,
    generate_text,
)
from tidemark.errors import ConfigurationError
from tidemark.llm.simhash import (
    HammingSearchConfig,
    compute_fingerprints,
    find_near_duplicate_pairs,
    cluster_near_duplicates,
)

ALL_BITS = 2**64 - 1


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    bit_sums = [0] * 64
    for word, count in Counter(re.findall(r"[^\W_]+", (text or "").lower())).items():
        weight = min(len(word), 15)
        term = (xxhash.xxh64_intdigest(word.encode(), 42) << 4 & ALL_BITS) + weight
        bits = xxhash.xxh64_intdigest(struct.pack("<Q", term), 42)
        for bit in range(64):
            bit_sums[bit] += min(count, 2) * (weight if bits >> bit & 1 else -weight)
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_sums[bit] > 0))


def test_edge_case_fingerprints_match_reference(spark):
    result = compute_fingerprints(
        create_edge_case_documents(spark, "key", "terms", "hash")
    )
    expected = Counter(
        (doc_id, reference_simhash(text)) for doc_id, text in set(edge_case_rows())
    )
    assert (
        Counter((row.key.id, row.fingerprint) for row in result.collect()) == expected
    )


def test_plan_has_no_python_udfs_and_one_shuffle(spark, capsys):
    compute_fingerprints(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "search", [HammingSearchConfig(), HammingSearchConfig(2, 3, bucket_size=30)]
)
def test_hamming_search_matches_brute_force(spark, search):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(30)]
    noisy_fingerprints = (
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 4)))
        for centre in centres * 3 + centres[:1] * 300
    )
    values = [to_signed_int64(bits) for bits in noisy_fingerprints]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(values)), 2)
        if ((values[a] ^ values[b]) & ALL_BITS).bit_count() <= search.radius
    ]
    fingerprints_df = spark.createDataFrame(
        [((doc_id, 0), value) for doc_id, value in enumerate(values)],
        "key struct<id: bigint, hash: bigint>, fingerprint bigint",
    )
    pairs = {
        tuple(sorted((values[a], values[b])))
        for a, b in edges
        if values[a] != values[b]
    }
    assert sorted(
        (row.a, row.b)
        for row in find_near_duplicate_pairs(fingerprints_df, search).collect()
    ) == sorted(pairs)
    clusters = {
        row.key.id: row.class_id
        for row in cluster_near_duplicates(fingerprints_df, search).collect()
    }
    assert clusters == reference_components(len(values), edges)


def test_clustering_ignores_case_and_punctuation(spark):
    text = generate_text(1, 300)
    texts = [text, generate_text(2, 300), text.upper().replace(".", " -"), None, "?"]
    rows = cluster_near_duplicates(
        compute_fingerprints(create_documents(spark, texts))
    ).collect()
    assert {row.key.id: row.class_id for row in rows} == {0: 0, 1: 1, 2: 0, 3: 3, 4: 3}


def test_empty_table(spark):
    assert (
        cluster_near_duplicates(
            compute_fingerprints(create_documents(spark, []))
        ).collect()
        == []
    )


def test_rejects_radius_too_large_for_block_count():
    with pytest.raises(ConfigurationError):
        HammingSearchConfig(radius=6)
