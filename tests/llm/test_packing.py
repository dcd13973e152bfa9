import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_documents,
    create_edge_case_documents,
    edge_case_rows,
    generate_text,
)
from tidemark.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    build_packing_report,
    build_padded_sequences,
)
from tidemark.llm.vocabulary import read_tokenizer_definition


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer_definition("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)


def validate_and_sort_pieces(pieces_df, window):
    """Return pieces in sequence order, asserting that they are contiguous and fit within `window`."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    sequence_lengths = Counter()
    for piece in sorted_pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window
    return sorted_pieces


def unpack_documents(pieces):
    documents = []
    for piece in pieces:
        if piece.start == 0:
            documents.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (documents[-1][0], len(documents[-1][1]))
        documents[-1][1].extend(np.frombuffer(piece.token_ids, "<u4").tolist())
    return [(doc_id, tuple(token_ids)) for doc_id, token_ids in documents]


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_match_brute_force_cost(seed):
    rng = random.Random(seed)
    positions = [0, *itertools.accumulate(rng.randint(1, 6) for _ in range(11))]
    penalties = {position: rng.choice([0, 2, 15]) for position in positions}

    def compute_cost(cuts):
        pairs = itertools.pairwise(cuts)
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else 1e9 for a, b in pairs
        )

    candidates = (
        c for size in range(11) for c in itertools.combinations(positions[1:-1], size)
    )
    min_cost = min(
        compute_cost([0, *inner_cuts, positions[-1]]) for inner_cuts in candidates
    )
    assert (
        compute_cost(find_optimal_cuts(positions, list(penalties.values()), 10))
        == min_cost
    )


def test_whitespace_edge_cases_match_full_text_tokenization(spark, definition, ids_of):
    rng = random.Random(0)
    fragments = [*"  \n\n\t\r\x1c\x85\xa0   　à…a.1", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(2000)]
    pieces = validate_and_sort_pieces(
        pack_documents(create_documents(spark, texts), definition), 2048
    )
    assert unpack_documents(pieces) == [
        (doc_id, ids_of(text)) for doc_id, text in enumerate(texts)
    ]


def test_cuts_prefer_document_then_sentence_boundaries(spark, definition):
    sentence = " one two three four."
    texts = [sentence * 3, sentence * 2, sentence * 7, " word" * 50]
    config = PackingConfig(window=18, truncation_step=1)
    pieces = validate_and_sort_pieces(
        pack_documents(create_documents(spark, texts), definition, config), 18
    )
    assert [piece.start for piece in pieces if piece.doc_id < 2] == [0, 0]
    assert all(piece.start % 5 == 0 for piece in pieces if piece.doc_id == 2)
    assert sum(piece.doc_id == 3 for piece in pieces) == 3


def test_pads_sequences_unless_length_is_power_of_two(spark, definition):
    pieces_df = pack_documents(
        create_documents(spark, ["!", "! !", "! ! !"]),
        definition,
        PackingConfig(window=6),
    )
    sequences = (
        build_padded_sequences(pieces_df, 6, padding_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        (row.length, np.frombuffer(row.token_ids, "<u4").tolist()) for row in sequences
    ] == [
        (5, [0, 1, 0, 5145, 1, 9]),
        (4, [0, 5145, 5145, 1]),
    ]


def test_shards_preserve_order_regardless_of_partitioning(
    spark, definition, like_a_cluster
):
    rows = [(n * n, generate_text(n, 40)) for n in range(60)] + [
        (None, generate_text(n, 40)) for n in range(60)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    first, second = (
        validate_and_sort_pieces(
            pack_documents(
                docs.repartition(n), definition, PackingConfig(window=100), 2000
            ),
            100,
        )
        for n in (1, 5)
    )
    assert first == second
    assert [doc_id for doc_id, _ in unpack_documents(first)] == [None] * 60 + [
        n * n for n in range(60)
    ]
    assert len({piece.sequence_id >> 32 for piece in first if piece.doc_id is None}) > 5


def test_handles_edge_case_rows(spark, definition, ids_of):
    pieces = validate_and_sort_pieces(
        pack_documents(
            create_edge_case_documents(spark, "shard", "block", "start"), definition
        ),
        2048,
    )
    assert Counter(unpack_documents(pieces)) == Counter(
        (doc_id, ids_of(text)) for doc_id, text in edge_case_rows()
    )
    assert pack_documents(create_documents(spark, []), definition).collect() == []
    assert unpack_documents(
        pack_documents(create_documents(spark, [None]), definition).collect()
    ) == [(0, (1,))]


def test_packs_all_sample_corpus_tokens_with_low_padding(spark, samples, ids_of):
    rows = pq.read_table(samples / "sf0.01/documents.parquet").to_pylist()
    token_ids_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4") for row in rows
    }
    pieces = validate_and_sort_pieces(
        build_packing_report(spark, samples / "sf0.01"), 2048
    )
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens / (2048 * len({piece.sequence_id for piece in pieces})) > 0.98
