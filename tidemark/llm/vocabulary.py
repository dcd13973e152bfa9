"""Tokenizer definitions in the JSON format of the `tokenizers` library, and packed token ids."""

import os
from pathlib import Path

from tidemark.errors import ConfigurationError

# Token ids are packed into binary values as little-endian uint32, the layout loaders memory-map.
TOKEN_ID_DTYPE = "<u4"


def read_tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from `folder`, which defaults to the TOKENIZER_DIR env variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return Path(folder, name).read_text(encoding="utf-8")


def build_byte_alphabet() -> list[str]:
    """Build the byte-to-character mapping used by byte-level vocabularies.

    Visible Latin-1 characters map to themselves. The remaining bytes map to consecutive code
    points starting at U+0100.
    """
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
