"""Vectorized tokenization of texts into 64-bit token hashes. Null texts are treated as empty."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermogate.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    random_uint64,
    expand_runs,
    mix64,
    concat_bytes,
)

_SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes(
    _SPACE if chr(byte) in string.whitespace else byte for byte in range(256)
)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# UTF-8 lead bytes of Latin-1 symbols, general punctuation and symbols, CJK punctuation and full-width forms.
_SYMBOL_LEAD_BYTES = b"\xc2\xe2\xe3\xef"
# UTF-8 lead bytes of kana and CJK ideographs, which are written without spaces.
_CJK_LEAD_BYTES = bytes(range(0xE3, 0xEA))


class TokenHashes(NamedTuple):
    """Token hashes for a batch of texts. The tokens of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def concat_with_delimiters(
    texts: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[bytes, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix``, and return the concatenated bytes and the wrapped texts' offsets."""
    return concat_bytes(
        pc.binary_join_element_wise(
            prefix, texts.cast(pa.binary()).fill_null(b""), suffix, b""
        )
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of any length, eight bytes at a time."""
    windows = sliding_uint64_view(data)
    hashes = (
        mix64(windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) >> 3
    span_index, block_index = expand_runs(extra_blocks)
    span_index = long_spans[span_index]
    offsets = 8 * block_index + 8
    block_hashes = mix64(
        windows[starts[span_index] + offsets]
        & _LOW_BYTE_MASKS.take(lengths[span_index] - offsets, mode="clip")
    )
    hashes[long_spans] += np.add.reduceat(
        random_uint64(block_hashes, block_index), lengths_to_offsets(extra_blocks)[:-1]
    )
    return hashes


def _tokenize(texts: pa.Array, translation_table: bytes) -> TokenHashes:
    data, offsets = concat_with_delimiters(texts, b" ", b" ")
    data = data.translate(translation_table)
    in_token = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(in_token[1:] != in_token[:-1])
    starts = edges[::2] + 1
    return TokenHashes(
        hash_spans(data, starts, edges[1::2] - edges[::2]),
        np.searchsorted(starts, offsets),
    )


def tokenize_whitespace(texts: pa.Array) -> TokenHashes:
    """Tokenize on ASCII whitespace, without normalization."""
    return _tokenize(texts, _WHITESPACE_TO_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> TokenHashes:
    """Tokenize into lowercase runs of letters and digits. Each Chinese or Japanese character is its own token."""
    texts = pc.utf8_lower(texts.fill_null(""))
    data, _ = concat_bytes(texts)
    if any(lead in data for lead in _SYMBOL_LEAD_BYTES):
        symbol_pattern = r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{FEFF}-\x{FF0F}\x{FF1A}-\x{FF20}]"
        texts = pc.replace_substring_regex(texts, symbol_pattern, " ")
    if any(lead in data for lead in _CJK_LEAD_BYTES):
        texts = pc.replace_substring_regex(texts, r"[\x{3040}-\x{9FFF}]", r" \0 ")
    return _tokenize(texts, _PUNCTUATION_TO_SPACE)


def hash_ngrams(tokens: TokenHashes, n: int) -> TokenHashes:
    """Hash all token n-grams. A text with fewer than ``n`` tokens, even an empty one, yields one padded n-gram."""
    lengths = np.diff(tokens.bounds)
    starts = tokens.bounds[:-1] + n * np.arange(len(lengths))
    padded = np.zeros(len(tokens.hashes) + n * (len(lengths) + 1), np.uint64)
    text_index, position = expand_runs(lengths)
    padded[starts[text_index] + position] = tokens.hashes
    rolling_hashes = np.zeros(len(padded) - n, np.uint64)
    for offset in range(n):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    ngram_counts = np.maximum(lengths - n + 1, 1)
    text_index, position = expand_runs(ngram_counts)
    return TokenHashes(
        mix64(rolling_hashes[starts[text_index] + position]),
        lengths_to_offsets(ngram_counts),
    )
