"""Byte-level BPE tokenizer loaded from a ranks file. Encoding is lossless: any text round-trips unchanged."""

import base64
import os
import re
from pathlib import Path

import tiktoken

from comeback.errors import SettingsError

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Byte-level BPE pre-tokenizer. `\s++$` consumes trailing whitespace without backtracking; matches are unaffected.
PRE_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# Unicode whitespace. Excludes the four separator control characters that Python's `\s` also matches.
WHITESPACE_PATTERN = r"[^\S\x1C-\x1F]"
LONG_WHITESPACE_END_PATTERN = re.compile(
    rf"(?={WHITESPACE_PATTERN}[\S\x1C-\x1F])(?<={WHITESPACE_PATTERN}{{64}})"
)
LONG_TEXT_CHARS = 100_000


def load_encoding(ranks_path: str | None = None) -> tiktoken.Encoding:
    """Load the encoding from `ranks_path` or the default file in TOKENIZER_DIR. Only the driver needs the file."""
    if ranks_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise SettingsError(
                f"Name a file of ranks, or set TOKENIZER_DIR to a folder with {DEFAULT_RANKS_FILE}."
            )
        ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        Path(ranks_path).stem,
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Encode text as token IDs.

    A million spaces before a word would overflow the regex engine's stack. Long texts are therefore split at the
    pre-token boundary that ends each long whitespace run, which does not change the token IDs.
    """
    if len(text) < LONG_TEXT_CHARS:
        return encoding.encode_ordinary(text)
    return [
        token
        for chunk in LONG_WHITESPACE_END_PATTERN.split(text)
        for token in encoding.encode_ordinary(chunk)
    ]
