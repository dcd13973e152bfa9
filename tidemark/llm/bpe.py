"""Exact byte-pair encoding (BPE) and decoding of a corpus in a single pass, without a shuffle.

Texts are normalized and pre-tokenized according to the tokenizer definition. Words are encoded with
the backtracking encoder, and each worker caches recent results. Decoding looks up each token in a
table of offsets into the concatenated bytes of all tokens.
"""

import json
import struct
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.errors import ConfigurationError
from tidemark.llm.arrays import flat_values, list_array
from tidemark.llm.backtracking import BacktrackingEncoder, BoundedCache
from tidemark.llm.corpus import annotate, cache_per_worker, read_table, sanitize_text
from tidemark.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    build_byte_alphabet,
    read_tokenizer_definition,
)

# Pre-tokenization patterns for the two standard tokenizer configurations.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
LOWER_CASE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The corresponding normalizers and pre-tokenizers, as they appear in tokenizer definitions.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPLIT = {"type": "Split", "behavior": "Removed", "invert": True}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_BYTE_LEVEL_CONFIG = [None, {**_BYTE_LEVEL, "use_regex": True}]
_LOWER_CASE_CONFIG = [
    {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {**_SPLIT, "pattern": {"Regex": LOWER_CASE_WORD_PATTERN}},
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
]
_WORD_CACHE_SIZE = 600_000
_BATCH_BYTES = 2 << 20


class Codec:
    """Byte-level BPE tokenizer built from a JSON definition, with optional end-of-word suffixes."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        _check_supported(config)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        end_of_word_suffix = model.get("end_of_word_suffix") or ""
        self._encoder = BacktrackingEncoder(model["vocab"], merges, end_of_word_suffix)
        self._splitter = _PreTokenizer(config)
        self._word_ids = BoundedCache(self._encode_word, _WORD_CACHE_SIZE)
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special = regex.compile(r"(\L<tokens>)", tokens=list(self._special_ids))

        # Without a decoder, the output is the token strings joined by spaces.
        self._separator = b"" if config["decoder"] else b" "
        token_to_bytes = _make_token_byte_decoder() if config["decoder"] else str.encode
        token_bytes = {
            token_id: token_to_bytes(token)
            for token, token_id in model["vocab"].items()
        }
        token_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._offset_table = pa.array(
            [token_bytes[token_id] for token_id in range(len(token_bytes))]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as packed token IDs. Special tokens map to their own IDs."""
        return pa.array(
            [self._encode_text(text) for text in texts.to_pylist()], pa.binary()
        )

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode packed token IDs, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        ids, offsets = flat_values(packed_ids, TOKEN_ID_DTYPE)
        is_known = ids < len(self._offset_table)
        offsets -= np.searchsorted(np.flatnonzero(~is_known), offsets)
        token_bytes = list_array(self._offset_table.take(ids[is_known]), offsets)
        joined = pc.binary_join(token_bytes, self._separator).to_pylist()
        return [text.decode(errors="replace") for text in joined]

    def _encode_text(self, text: str) -> bytes:
        has_special = any(token in text for token in self._special_ids)
        packed = []
        for index, part in enumerate(
            self._special.split(text) if has_special else [text]
        ):
            if index % 2:
                packed.append(_pack_token_ids([self._special_ids[part]]))
            else:
                packed += map(self._word_ids.__getitem__, self._splitter.words(part))
        return b"".join(packed)

    def _encode_word(self, word: str) -> bytes:
        return _pack_token_ids(self._encoder.encode(word.encode()))


def encode(
    documents: DataFrame, definition: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize `text` into packed `token_ids` without truncation, optionally adding `decoded` text.

    Null and empty texts produce no IDs. All rows are preserved, including duplicates, and existing
    columns with the same names are overwritten.
    """
    get_codec = cache_per_worker(documents.sparkSession, Codec, definition)

    def encode_batch(texts: pa.Array) -> list:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)] if with_decoded else [ids]

    schema = "token_ids binary, decoded string" if with_decoded else "token_ids binary"
    return annotate(documents, [sanitize_text()], encode_batch, schema, _BATCH_BYTES)


def decode(df: DataFrame, definition: str) -> DataFrame:
    """Decode `token_ids` into a new or overwritten `decoded` column. Nulls become empty strings."""
    get_codec = cache_per_worker(df.sparkSession, Codec, definition)
    ids = F.coalesce("token_ids", F.lit(b""))
    return annotate(
        df, [ids], lambda ids: [get_codec().decode(ids)], "decoded string", _BATCH_BYTES
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    definition = read_tokenizer_definition("word_bpe_49k.json", tokenizer_dir)
    return encode(
        read_table(spark, data_dir, "documents"), definition, with_decoded=True
    ).select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


class _PreTokenizer:
    """Normalizes text and splits it into words.

    The standard configurations use a single-regex fast path. Other configurations, and texts whose
    handling may vary between Unicode versions, fall back to the slower `tokenizers` pipeline.
    """

    def __init__(self, config: dict):
        empty_model_config = {
            **config,
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._steps = Tokenizer.from_str(
            json.dumps({**empty_model_config, "added_tokens": []})
        )
        self._to_bytes = _make_token_byte_decoder()
        pipeline_config = [config["normalizer"], config["pre_tokenizer"]]
        self._lowers_case = pipeline_config == _LOWER_CASE_CONFIG
        self._is_usual = self._lowers_case or pipeline_config == _BYTE_LEVEL_CONFIG
        self._pattern = regex.compile(
            LOWER_CASE_WORD_PATTERN if self._lowers_case else BYTE_LEVEL_WORD_PATTERN
        )

    def words(self, text: str) -> list[str]:
        if self._is_usual and _is_unicode_stable(text):
            # Lowercase each character independently, bypassing the final-sigma rule.
            normalized = text.replace("Σ", "σ").lower() if self._lowers_case else text
            return self._pattern.findall(normalized, concurrent=False)
        if self._steps.normalizer:
            text = self._steps.normalizer.normalize_str(text)
        pre_tokens = self._steps.pre_tokenizer.pre_tokenize_str(text)
        return [self._to_bytes(word).decode() for word, _ in pre_tokens]


def _is_unicode_stable(text: str) -> bool:
    """Return whether the text is NFC and has only code points assigned in this Python version."""
    if text.isascii():
        return True
    if not unicodedata.is_normalized("NFC", text):
        return False
    return text.replace("\n", " ").isprintable() or "Cn" not in map(
        unicodedata.category, set(text)
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        options += [
            token[key] for key in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    is_byte_level = '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
    if model["type"] != "BPE" or not is_byte_level or decoder["type"] != "ByteLevel":
        raise ConfigurationError("Only byte-level BPE tokenizers are supported.")
    if any(options):
        raise ConfigurationError(
            "Dropout, subword prefixes and token options are not supported."
        )


def _make_token_byte_decoder() -> Callable[[str], bytes]:
    table = {
        ord(character): byte for byte, character in enumerate(build_byte_alphabet())
    }
    return lambda token: token.translate(table).encode("latin-1")


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
