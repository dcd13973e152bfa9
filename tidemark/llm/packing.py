"""Pack documents, in order, into training sequences, minimising padding and mid-document cuts.

The corpus is partitioned into shards of consecutive documents, which is the only shuffle of text.
Within a shard, dynamic programming chooses the cuts that minimise padding plus penalties: none
between documents, a small one between sentences and a large one inside a sentence.
"""

import os
import re
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tidemark.errors import ConfigurationError
from tidemark.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flat_values,
    positions_within_items,
)
from tidemark.llm.corpus import cache_per_worker, read_table, sanitize_text
from tidemark.llm.vocabulary import TOKEN_ID_DTYPE, read_tokenizer_definition
from tidemark.operators.ordering import with_window_columns
from tidemark.session import register_pickle_by_value, stage

PIECE_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, token_ids binary
"""

_SENTENCE_END_PATTERN = re.compile(r"""[.!?…]["')\]]*\Z""")
_SENTENCE_TERMINATORS = ("\n", "。", "！", "？")
_WORDS_PER_CALL = 256
_TIE_BREAK_RANGE = 1 << 40


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Cut penalties are measured in equivalent padding tokens."""

    window: int = 2048
    end_of_document_id: int = 1
    sentence_penalty: int = 8
    truncation_penalty: int = 64
    # Number of tokens between candidate cuts inside a sentence.
    truncation_step: int = 64

    def __post_init__(self):
        if min(self.window, self.truncation_step) < 1:
            raise ConfigurationError(
                "The window and the truncation step must be at least 1."
            )


def pack_documents(
    documents: DataFrame,
    tokenizer_json: str,
    config: PackingConfig = PackingConfig(),
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Encode documents with a byte-level tokenizer and pack them into sequences.

    Returns one `PIECE_SCHEMA` row per piece (the part of a document within one sequence). Sorted
    by `sequence_id` and `offset`, the pieces contain all token IDs in ascending `doc_id` order,
    nulls first, with ties broken by text hash. `sequence_id` has gaps between shards and is
    independent of input partitioning. Null or empty texts yield only the end-of-document ID, long
    texts span multiple sequences, and duplicate rows are each packed. Other columns are ignored.
    """
    register_pickle_by_value()
    get_tokenizer = cache_per_worker(
        documents.sparkSession, _ShardTokenizer, tokenizer_json
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, get_tokenizer(), config)

    sharded_df = _assign_shards(documents, shard_bytes)
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, PIECE_SCHEMA)


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Select the minimum-cost cuts, at most `window` apart, from ascending `positions`.

    The first and last positions are always included. Total padding is the window times the number
    of sequences, minus a constant, so the cost up to a cut is the window plus its penalty plus the
    minimum cost within the preceding window. A monotonic queue tracks this sliding-window minimum
    in amortised constant time per step.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + window + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def build_padded_sequences(
    pieces: DataFrame, window: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `token_ids` and unpadded `length`.

    A sequence is padded to the window, unless its length is a power of two.
    """
    sorted_token_ids = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))[
        "token_ids"
    ]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            sorted_token_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
    )
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        window
    )
    padding = np.array(padding_id, TOKEN_ID_DTYPE).tobytes()
    padded_ids = F.rpad(
        "token_ids", (padded_length * len(padding)).cast("int"), F.lit(padding)
    )
    return sequences.withColumn("token_ids", padded_ids)


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and add a CRC-32 of each piece's token IDs."""
    pieces = pack_documents(
        documents, read_tokenizer_definition("byte_bpe_50k.json", tokenizer_dir)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def build_packing_report(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position in the training sequences, omitting token IDs."""
    documents = read_table(spark, folder, "documents")
    return pack_with_checksums(documents, tokenizer_dir).drop("token_ids")


def _assign_shards(documents: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign documents to shards of roughly `shard_bytes`, ordered by `doc_id` and `tie_break`.

    Sizes are summed per block of 256 IDs, and a document's offset within its block is interpolated.
    This also spreads texts with a null or heavily duplicated ID across shards.
    """
    doc_id = F.col("doc_id")
    texts = documents.select(doc_id.cast("bigint"), sanitize_text().alias("text"))
    texts = texts.withColumn(
        "block", F.coalesce(F.shiftright(doc_id, 8), F.lit(-(1 << 62)))
    )
    block_stats = texts.groupBy("block").agg(
        F.sum(F.octet_length("text") + 1).alias("bytes"),
        F.min(doc_id).alias("first_id"),
        F.coalesce(F.max(doc_id) - F.min(doc_id) + 1, F.lit(1)).alias("ids"),
    )
    block_offsets = stage(
        with_window_columns(block_stats, [], ["block"], running={"end": F.col("bytes")})
    )
    tie_break = F.pmod(F.xxhash64("text"), _TIE_BREAK_RANGE)
    rank = (
        F.coalesce(doc_id - F.col("first_id"), F.lit(0)) + tie_break / _TIE_BREAK_RANGE
    )
    byte_offset = (
        F.col("end") - F.col("bytes") + F.floor(rank / F.col("ids") * F.col("bytes"))
    )
    shard = F.floor(byte_offset / shard_bytes).alias("shard")
    return texts.join(block_offsets, "block").select(
        shard, doc_id, tie_break.alias("tie_break"), "text"
    )


class _ShardTokenizer:
    """Produces the same IDs as `tokenizers` on whole texts, encoding each distinct word only once.

    No byte-level token spans a visible character and the whitespace after it. Texts can therefore
    be split at those boundaries, and the parts encoded separately or concatenated in another order.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if tokenizer.normalizer or not is_byte_level or pre_tokenizer.add_prefix_space:
            raise ConfigurationError(
                "Packing needs a byte-level tokenizer that leaves text as is."
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        token_ids = range(tokenizer.get_vocab_size())
        self._bytes = np.array(
            [len(tokenizer.id_to_token(token_id)) for token_id in token_ids]
        )
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self._bytes[token_id] = len(added_token.content.encode())
        token_texts = tokenizer.decode_batch([[token_id] for token_id in token_ids])
        self._closes = np.array(
            [bool(_SENTENCE_END_PATTERN.search(text)) for text in token_texts]
        )
        self._opens = np.array([text[:1] == " " for text in token_texts])
        self._always_ends = np.array(
            [text.endswith(_SENTENCE_TERMINATORS) for text in token_texts]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token IDs and per-text offsets."""
        data, text_offsets = flat_values(texts)
        is_boundary = _mark_word_ends(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        token_ids, token_offsets = flat_values(
            self._encode_words(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        return token_ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def sentence_ends(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the exclusive end position of each sentence and line, in tokens."""
        candidates = np.flatnonzero((self._closes | self._always_ends)[token_ids[:-1]])
        return (
            candidates[
                self._always_ends[token_ids[candidates]]
                | self._opens[token_ids[candidates + 1]]
            ]
            + 1
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flat_values(words)
        is_batch_start = ~_mark_word_ends(data)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        encoded_batches = [np.empty(0, TOKEN_ID_DTYPE)]
        for text in (
            binary_array(data, offsets[is_batch_start]).view(pa.string()).to_pylist()
        ):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            encoded_batches.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        token_ids = np.concatenate(encoded_batches)
        return binary_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._bytes[token_ids]), offsets),
        )


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Mark the UTF-8 byte positions where a space or line feed follows a visible character."""
    indices = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A))
    last_byte = data[indices + 1]
    penultimate_byte = data[indices]
    # Every non-ASCII whitespace character has one of these as its penultimate byte.
    may_be_whitespace = (last_byte >= 0x80) & np.isin(
        penultimate_byte, [0x80, 0x81, 0x9A, 0xC2]
    )
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[indices + 2] = (last_byte > 0x20) & ~may_be_whitespace
    return is_word_end


def _find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the positions at which a sequence may end, and their penalties."""
    step = min(config.truncation_step, config.window)
    natural_cuts = np.sort(np.concatenate([doc_offsets, sentence_ends]))
    step_counts = np.maximum(np.diff(natural_cuts) - 1, 0) // step
    forced_cuts = np.repeat(natural_cuts[:-1], step_counts) + step * (
        positions_within_items(lengths_to_offsets(step_counts)) + 1
    )
    cut_groups = [doc_offsets, sentence_ends, forced_cuts]
    penalties = np.repeat(
        [0, config.sentence_penalty, config.truncation_penalty], [*map(len, cut_groups)]
    )
    positions, first_indices = np.unique(np.concatenate(cut_groups), return_index=True)
    return positions.tolist(), penalties[first_indices].tolist()


def _pack_shard(
    shard: pa.Table, tokenizer: _ShardTokenizer, config: PackingConfig
) -> pa.Table:
    sort_keys = [("doc_id", "ascending"), ("tie_break", "ascending")]
    shard = shard.sort_by(sort_keys, null_placement="at_start")
    token_ids, doc_offsets = tokenizer.encode(shard["text"].combine_chunks())
    token_ids = np.insert(token_ids, doc_offsets[1:], config.end_of_document_id)
    doc_offsets += np.arange(len(doc_offsets))
    candidates = _find_candidate_cuts(
        doc_offsets, tokenizer.sentence_ends(token_ids), config
    )
    cuts = np.array(find_optimal_cuts(*candidates, config.window))

    piece_offsets = np.union1d(cuts, doc_offsets)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": (shard["shard"][0].as_py() << 32) + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "token_ids": binary_array(token_ids, piece_offsets),
        }
    )
