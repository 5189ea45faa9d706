"""Whitespace tokenization and word-span hashing for a batch of texts. Words are split on ASCII whitespace."""

from __future__ import annotations

from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from seatwright.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    parent_indices,
    concat_ranges,
)

_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """The words of ``texts`` as one flat array.

    The words of text ``i`` are ``flat[bounds[i]:bounds[i + 1]]``. Null texts are treated as empty.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        self.flat = tokens.values if is_word.all() else tokens.values.filter(is_word)
        self.bounds = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        self.counts = np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        return parent_indices(self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.flat.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words. Index a per-vocabulary result with :attr:`codes` to map it back to every word."""
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        return self._encoded.indices.to_numpy().astype(np.intp)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def covered_by(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a boolean mask of the words covered by any window beginning at ``starts``."""
        size = len(self.flat) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size)
                - np.bincount(starts + width, minlength=size)
            )[:-1]
            > 0
        )


class SpanHasher:
    """Computes a 64-bit polynomial hash of any word span in constant time, independent of the rest of the batch.

    The hash is linear, so collisions between long spans are easy to construct. Use :func:`compute_span_digests`
    when equal hashes must imply equal spans.
    """

    def __init__(self, words: TokenizedTexts):
        num_words = len(words.flat)
        powers = np.full(num_words, _HASH_BASE, np.uint64).cumprod()
        self._inverse_powers = np.full(
            num_words, pow(_HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()
        self._prefixes = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            hash_strings(words.vocabulary)[words.codes] * powers, out=self._prefixes[1:]
        )

    def at(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._prefixes[starts + widths] - self._prefixes[starts])
            * self._inverse_powers[starts]
        )


def hash_windows(words: TokenizedTexts, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` words.

    Hashes are remixed at every doubling of the window so that terms cannot cancel out.
    """
    hashes = hash_strings(words.vocabulary)[words.codes]
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * _HASH_BASE + hashes[step:])
        current_width = current_width + step
    return hashes


def compute_span_digests(
    words: TokenizedTexts, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return the first 128 bits of each word span's SHA-256 digest as two 64-bit integers."""
    buffer, offsets = to_byte_buffer(pc.binary_replace_slice(words.flat, 0, 0, " "))
    data = buffer.tobytes()
    spans = zip(offsets[starts].tolist(), offsets[starts + widths].tolist())
    digests = b"".join([sha256(data[start:end]).digest() for start, end in spans])
    return np.frombuffer(digests, "<i8").reshape(-1, 4)[:, :2]


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
