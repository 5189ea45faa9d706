"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from seatwright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    split_at_byte_pairs,
    parent_indices,
    concat_ranges,
)
from seatwright.llm.frames import ROW_INDEX_COLUMN, PerTask, map_texts
from seatwright.llm.vocabularies import read_vocabulary

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 1 << 20
_REMEMBERED_WORDS = 300_000
_PLAIN_WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")
# Non-ASCII whitespace characters, encoded as UTF-8.
_MULTIBYTE_WHITESPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)
_PROBE_TEXT = "It's 42. The end,  at last!\nÉcole; x: y? Don't stop...  ΟΔΟΣ, 東京 a.b"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = 2048,
    end_id: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and split into chunks of up to ``max_length`` ids, without a shuffle.

    Returns one row per chunk with the ``keep`` columns plus the following, which replace any of the same name: ``piece``
    (zero-based chunk index), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32).
    A null or empty text yields one chunk containing only ``end_id``. Duplicate rows are preserved, and empty input
    gives empty output. A long text is tokenized in one pass and needs about 40 times its size in task memory.
    """
    chunker = PerTask(
        partial(
            _TokenChunker, read_vocabulary(tokenizer_file).decode(), max_length, end_id
        ),
        _SLICE_BYTES,
    )
    return map_texts(
        docs, chunker, "piece int, start long, length long, ids binary", keep
    )


class WordEncoder:
    """Produces the same ids as tokenizing whole texts, but tokenizes each distinct word once and caches the result.

    Common pre-tokenizers always split before a space that follows a visible character, and between a letter and
    sentence punctuation. They also map Latin-letter words character by character, so such words can be passed directly
    to the tokenizer's model, which is four times as fast. If these assumptions fail on a probe text, the encoder falls
    back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._separable = np.zeros((256, 256), bool)
        self._separable[ord("!") :, ord(" ")] = True
        self._separable[
            np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))
        ] = True
        for token in map(str.encode, self._special):
            self._separable[list(token[:-1]), list(token[1:])] = False

        expected_ids, lowercase_ids = map(
            self._ask, (_PROBE_TEXT, _PROBE_TEXT.encode().lower().decode())
        )
        self._ignores_case = expected_ids == lowercase_ids
        self._merge, self._spelling = (
            self._tokenizer.model.tokenize,
            self._learn_spelling(),
        )
        self._forget()
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            self._separable[:], self._spelling = False, None
            self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if (
            len(self._words) > _REMEMBERED_WORDS
            or len(self._ids) > 16 * _REMEMBERED_WORDS
        ):
            self._keep_earliest(_REMEMBERED_WORDS // 2)
        data, text_offsets = to_byte_buffer(self._fold_case(texts))
        normalized_data = _MULTIBYTE_WHITESPACE.sub(
            lambda match: b"\n" * len(match[0]), data.tobytes()
        )
        word_offsets = split_at_byte_pairs(
            np.frombuffer(normalized_data, np.uint8), text_offsets, self._separable
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)[words.indices.to_numpy()]
        token_counts = self._sizes[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._sizes)[cache_indices], token_counts)
        ]
        return (
            ids,
            lengths_to_offsets(token_counts)[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _fold_case(self, texts: pa.Array) -> pa.Array:
        """Lowercase ASCII letters if the tokenizer is case-insensitive.

        Batches containing a special token are left unchanged, because the tokenizer matches those before lowercasing.
        """
        if not self._ignores_case:
            return texts
        lowercased = pc.ascii_lower(texts)
        data = to_byte_buffer(lowercased)[0].tobytes()
        return (
            texts
            if any(token.encode().lower() in data for token in self._special)
            else lowercased
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        cache_indices = np.full(len(words), -1)
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        encoded = list(
            map(
                self._ids_of,
                new_words.cast(pa.large_string()).to_numpy(zero_copy_only=False),
            )
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._sizes = np.concatenate(
            [self._sizes, np.fromiter(map(len, encoded), np.int64)]
        )
        self._ids = np.concatenate(
            [self._ids, np.fromiter(chain.from_iterable(encoded), ID_TYPE)]
        )
        return cache_indices

    def _ids_of(self, word: str) -> list[int]:
        if self._spelling and _PLAIN_WORD.fullmatch(word):
            return [token.id for token in self._merge(word.translate(self._spelling))]
        return self._ask(word)

    def _ask(self, text: str) -> list[int]:
        """Encode one text with the full tokenizer. Unlike the batch API, this runs on the task's own thread."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn_spelling(self) -> dict[int, str] | None:
        """Build a translation table from a plain word's space and letters to the model's input characters.

        Returns None if there is no pre-tokenizer or an added token could occur inside a plain word.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or any(
            token.strip().isalpha() for token in self._special
        ):
            return None

        def preprocess(word: str) -> str:
            normalized = word if normalizer is None else normalizer.normalize_str(word)
            return "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )

        space_marker = preprocess(" a").removesuffix("a")
        letter_codes = (
            code for code in range(256) if _PLAIN_WORD.fullmatch(f" {chr(code)}")
        )
        return {
            ord(" "): space_marker,
            **{
                code: preprocess(f" {chr(code)}").removeprefix(space_marker)
                for code in letter_codes
            },
        }

    def _keep_earliest(self, words: int) -> None:
        """Evict the newest cache entries, since frequent words tend to be seen first.

        Keeps at most ``words`` entries and ``16 * words`` token ids.
        """
        offsets = lengths_to_offsets(self._sizes[:words])
        n_kept = np.searchsorted(offsets, 16 * words, "right") - 1
        self._words, self._sizes, self._ids = (
            self._words[:n_kept],
            self._sizes[:n_kept],
            self._ids[: offsets[n_kept]],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._sizes = np.empty(0, np.int64)
        self._ids = np.empty(0, ID_TYPE)


class _TokenChunker:
    def __init__(self, tokenizer_json: str, max_length: int, end_id: int):
        self.encoder = WordEncoder(tokenizer_json)
        self.max_length = max_length
        self.end_id = end_id

    def __call__(self, batch: pa.RecordBatch) -> dict:
        ids, offsets = self.encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], self.end_id)
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // self.max_length)
        row_indices = parent_indices(chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_lengths = np.minimum(
            token_counts[row_indices] - chunk_indices * self.max_length, self.max_length
        )
        packed_ids = to_binary_array(
            ids.view(np.uint8), lengths_to_offsets(chunk_lengths) * ID_TYPE.itemsize
        )
        return {
            ROW_INDEX_COLUMN: row_indices,
            "piece": chunk_indices,
            "start": chunk_indices * self.max_length,
            "length": chunk_lengths,
            "ids": packed_ids,
        }
