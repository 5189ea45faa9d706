"""Build and sample the SentencePiece segmentation lattice for a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from seatwright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    split_at_byte_pairs,
    parent_indices,
)

_SPACE_MARKER = "▁"
_UNKNOWN_SURFACE = " ⁇ ".encode()

# UTF-8 character length by leading byte; 0 for continuation bytes.
_UTF8_CHAR_LENGTHS = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])


class Vocabulary:
    """A model's pieces stored as a byte trie, with log-weights scaled by ``alpha`` (the inverse temperature).

    Unigram scores are already log-probabilities. A BPE model has only merge ranks, so its pieces are
    weighted by Zipf's law in the order they were learned.
    """

    def __init__(self, model: bytes, alpha: float = 1.0):
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        ids = range(processor.get_piece_size())
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if processor.unk_id() in self.byte_ids:
            raise ValueError("the model needs byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = (
            piece for piece in ids if not any(check(piece) for check in special_checks)
        )
        piece_bytes = {
            piece: processor.id_to_piece(piece).replace(_SPACE_MARKER, " ").encode()
            for piece in normal_ids
        }
        surfaces = {**piece_bytes, processor.unk_id(): _UNKNOWN_SURFACE}
        surfaces.update(
            (piece, bytes([byte])) for byte, piece in enumerate(self.byte_ids.tolist())
        )
        self._surfaces = pa.array(
            [surfaces.get(piece, b"") for piece in ids], pa.large_binary()
        )
        self._prefix = (
            b" " if processor.normalize("a").startswith(_SPACE_MARKER) else b""
        )

        scores = np.array([processor.get_score(piece) for piece in ids])
        if (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf / zipf.sum())
        self.log_weights = alpha * scores
        self._build_trie(piece_bytes)

    def _build_trie(self, piece_bytes: dict[int, bytes]) -> None:
        """Build the trie's transition table, where state 0 is both the root and the dead state.

        Byte pairs that are never adjacent within a piece are marked ``separable``.
        """
        transitions: dict[tuple[int, int], int] = {}
        terminal_states = []
        self.separable = np.tile(_UTF8_CHAR_LENGTHS > 0, (256, 1))
        for surface in piece_bytes.values():
            state = 0
            for byte in surface:
                state = transitions.setdefault((state, byte), len(transitions) + 1)
            terminal_states.append(state)
        for byte_pair in {
            pair for surface in piece_bytes.values() for pair in pairwise(surface)
        }:
            self.separable[byte_pair] = False
        self.trie = np.zeros(
            (len(transitions) + 1, 256), np.min_scalar_type(len(transitions))
        )
        self.trie[tuple(np.array(list(transitions)).T)] = list(transitions.values())
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[terminal_states] = list(piece_bytes)

    def normalise(self, text: str | None) -> bytes:
        return (
            self._processor.normalize(text).replace(_SPACE_MARKER, " ").encode()
            if text
            else b""
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Out-of-vocabulary ids decode as the unknown piece."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._processor.unk_id(),
        )
        data, offsets = to_byte_buffer(self._surfaces.take(valid_ids))
        texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        return [
            text.removeprefix(self._prefix).decode(errors="replace")
            for text in texts.to_pylist()
        ]


class Lattice:
    """All segmentations of a batch of normalized texts, as edges with exact transition probabilities.

    Texts are split into chunks that no piece can span, and identical chunks share their nodes. Each node represents
    a chunk suffix. Nodes are ordered by suffix length (their level), so the backward pass takes one step per level.
    """

    def __init__(self, vocabulary: Vocabulary, texts: Sequence[bytes]):
        data, self.text_bounds = to_byte_buffer(pa.array(texts, pa.large_binary()))
        self._chunk_bounds = split_at_byte_pairs(
            data, self.text_bounds, vocabulary.separable
        )
        self._text_of_chunk = (
            np.searchsorted(self.text_bounds, self._chunk_bounds[:-1], "right") - 1
        )
        chunks = to_binary_array(data, self._chunk_bounds).dictionary_encode()
        chunk_bytes, offsets = to_byte_buffer(chunks.dictionary)
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        self._rank = np.argsort(longest_first)[chunks.indices.to_numpy()]

        level_sizes = np.bincount(np.diff(offsets), minlength=1)[::-1].cumsum()[::-1]
        self._level = lengths_to_offsets(level_sizes)
        suffix_length = parent_indices(level_sizes).astype(np.int32)
        rank = (np.arange(len(suffix_length)) - self._level[suffix_length]).astype(
            np.int32
        )
        position = offsets[1:][longest_first][rank] - suffix_length
        self.source, self.piece, self.length = _build_edges(
            vocabulary, chunk_bytes, position, suffix_length
        )
        self._target = (
            self._level[suffix_length[self.source] - self.length] + rank[self.source]
        )
        self.first_edge = lengths_to_offsets(
            np.bincount(self.source, minlength=len(suffix_length))
        )
        self._weigh(vocabulary.log_weights[self.piece])

    def _weigh(self, scores: np.ndarray) -> None:
        backward_scores = np.zeros(self._level[-1])
        for low, high in pairwise(self._level[1:]):
            edges = slice(self.first_edge[low], self.first_edge[high])
            scores[edges] += backward_scores[self._target[edges]]
            backward_scores[low:high] = np.logaddexp.reduceat(
                scores[edges], self.first_edge[low:high] - edges.start
            )
        self.log_probability = scores - backward_scores[self.source]

        self._cumulative = np.exp(self.log_probability)
        edges = self.first_edge[self._level[1] : -1]
        ends = self.first_edge[self._level[1] + 1 :]
        self._cumulative[ends - 1] = np.inf
        while len(edges):
            has_more = edges + 2 < ends
            edges, ends = edges[has_more] + 1, ends[has_more]
            self._cumulative[edges] += self._cumulative[edges - 1]

    def complete(
        self, prefix_lengths: np.ndarray, uniforms: np.ndarray
    ) -> list[np.ndarray]:
        """Sample the edges after each text's first ``prefix_lengths`` bytes, given one random number per byte."""
        position = np.maximum(
            self._chunk_bounds[:-1],
            (self.text_bounds[:-1] + prefix_lengths)[self._text_of_chunk],
        )
        remaining = self._chunk_bounds[1:] - position
        position = position[remaining > 0]
        node = self._level[remaining[remaining > 0]] + self._rank[remaining > 0]
        sampled_edges = np.full(self.text_bounds[-1], -1, np.int32)
        while len(node):
            edge = self.first_edge[node]
            draws = uniforms[position]
            pending = np.flatnonzero(self._cumulative[edge] <= draws)
            while len(pending):
                edge[pending] += 1
                pending = pending[self._cumulative[edge[pending]] <= draws[pending]]
            sampled_edges[position] = edge
            node = self._target[edge]
            active = np.flatnonzero(node >= self._level[1])
            position = position[active] + self.length[edge[active]]
            node = node[active]
        starts = np.flatnonzero(sampled_edges >= 0)
        return np.split(
            sampled_edges[starts], np.searchsorted(starts, self.text_bounds[1:-1])
        )


def _build_edges(
    vocabulary: Vocabulary,
    chunk_bytes: np.ndarray,
    position: np.ndarray,
    suffix_length: np.ndarray,
) -> list[np.ndarray]:
    """Return the source node, piece and length of every edge, sorted by node and then by descending length.

    Unknown characters use byte fallback.
    """
    nonterminal_nodes = np.flatnonzero(suffix_length).astype(np.int32)
    nodes = nonterminal_nodes
    state = np.zeros(len(nonterminal_nodes), np.intp)
    start = position[nonterminal_nodes]
    max_length = suffix_length[nonterminal_nodes]
    needs_fallback = suffix_length > 0
    edge_batches = []
    for length in count(1):
        state = vocabulary.trie.ravel()[
            state * 256 + chunk_bytes[start + (length - 1)]
        ].astype(np.intp)
        piece = vocabulary.piece_at[state]
        matched = np.flatnonzero(piece >= 0)
        edge_batches.append(
            (nodes[matched], piece[matched], np.full(len(matched), length, np.int16))
        )
        if length <= _UTF8_CHAR_LENGTHS.max():
            needs_fallback[
                nodes[
                    matched[_UTF8_CHAR_LENGTHS[chunk_bytes[start[matched]]] == length]
                ]
            ] = False
        active = np.flatnonzero((state > 0) & (max_length > length))
        nodes = nodes[active]
        state = state[active]
        start = start[active]
        max_length = max_length[active]
        if not len(nodes):
            break
    nodes = nonterminal_nodes[needs_fallback[nonterminal_nodes]]
    edge_batches.append(
        (
            nodes,
            vocabulary.byte_ids[chunk_bytes[position[nodes]]],
            np.ones(len(nodes), np.int16),
        )
    )
    columns = [np.concatenate(parts) for parts in zip(*reversed(edge_batches))]
    sort_order = np.argsort(columns[0], kind="stable")
    return [values[sort_order] for values in columns]
