"""SentencePiece encoding and decoding, with distinct segmentations sampled for each text.

Sampling uses the Gumbel-top-k trick: each segmentation's key is its log-probability plus Gumbel noise, and the k
largest keys form a sample without replacement (Kool, van Hoof and Welling, 2019). An A* search over the lattice finds
them without enumerating all segmentations. Each hypothesis is a prefix whose priority is the largest key among its
completions. Its best child inherits that key, so the search reaches a complete segmentation without backtracking.
Siblings along the path get Gumbel keys truncated at the parent's key and are added to the agenda (a priority queue).
Path completion is vectorized across all texts in a batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwright.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from seatwright.llm.frames import ROW_INDEX_COLUMN, PerTask, map_texts
from seatwright.llm.lattice import Lattice, Vocabulary
from seatwright.llm.vocabularies import read_vocabulary
from seatwright.llm.words import hash_strings

_STEPS_PER_BATCH = 128

# Upper bound on a Gumbel variate generated from a double-precision uniform.
_MAX_GUMBEL = 37.0

_SAMPLES_SCHEMA = "sample int, ids array<int>, log_probability double, log_inclusion double, lossless boolean"


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    samples: int = 2,
    sharpness: float = 0.3,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each ``text`` (all of them if fewer exist), without a shuffle.

    Returns one row per segmentation, with the ``keep`` columns plus these, which replace any of the same name:
    ``sample`` (zero-based index); ``ids``; ``log_probability``; ``log_inclusion`` (log inclusion probability, for
    weighting estimates); and ``lossless`` (whether the ids decode to the original text, which holds unless the
    model's normaliser changes it). A lower ``sharpness`` gives more varied segmentations.

    Sampling is deterministic given ``seed``, ``doc_id`` (which may be null) and the text, so duplicate rows and task
    retries give the same result. A null or empty text has one segmentation with no ids. Empty input gives empty
    output. Long texts are not split; sampling one takes roughly 100 times its size in task memory.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")
    sampler = PerTask(
        partial(_Sampler, read_vocabulary(model_file), samples, sharpness, seed)
    )
    return map_texts(docs, sampler, _SAMPLES_SCHEMA, keep, ["doc_id"])


def decode(ids: Column | str, model_file: str) -> Column:
    """Decode an array of token ids to text. A null or empty array decodes to an empty string.

    Control ids are skipped, null or out-of-vocabulary ids decode as the unknown piece, and invalid bytes as U+FFFD.
    """
    model = read_vocabulary(model_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model)
        for batch in batches:
            yield pa.array(vocabulary.decode(batch), pa.string())

    return F.arrow_udf(decode_batches, "string")(ids)


class _SearchState:
    """Agenda and results of the A* search for one text. Hypotheses that cannot reach the top k are pruned."""

    def __init__(self, lattice: Lattice, rng: np.random.Generator, samples: int):
        self.lattice = lattice
        self.random = rng
        self.samples = samples
        self.agenda = [(rng.gumbel(), np.empty(0, np.int32))]
        self.found: list[tuple[np.ndarray, float]] = []

    def accept(self, completion: np.ndarray) -> None:
        """Pop the best hypothesis, record it with its completion, and add the alternative branches to the agenda."""
        lattice = self.lattice
        key, prefix = self.agenda.pop(0)
        path = np.concatenate([prefix, completion])
        cum_log_probs = np.concatenate([[0.0], lattice.log_probability[path].cumsum()])
        self.found.append((lattice.piece[path], cum_log_probs[-1]))
        capacity = self.samples + 1 - len(self.found)
        for start in range(len(prefix), len(path), _STEPS_PER_BATCH):
            if (
                len(self.agenda) == capacity
                and cum_log_probs[start] + _MAX_GUMBEL < self.agenda[-1][0]
            ):
                break
            nodes = lattice.source[path[start : start + _STEPS_PER_BATCH]]
            out_degrees = lattice.first_edge[nodes + 1] - lattice.first_edge[nodes]
            step = np.repeat(np.arange(start, start + len(nodes)), out_degrees)
            edge = concat_ranges(lattice.first_edge[nodes], out_degrees)
            is_alternative = edge != path[step]
            step, edge = step[is_alternative], edge[is_alternative]
            untruncated_keys = (
                cum_log_probs[step]
                + lattice.log_probability[edge]
                + self.random.gumbel(size=len(edge))
            )
            keys = -np.logaddexp(-key, -untruncated_keys)
            self.agenda += [
                (keys[i], np.append(path[: step[i]], edge[i]))
                for i in np.argsort(keys)[-capacity:]
            ]
            self.agenda = sorted(self.agenda, key=itemgetter(0), reverse=True)[
                :capacity
            ]

    def log_inclusion(self, log_probability: float) -> float:
        """Return the log-probability that a segmentation's key exceeds the largest key outside the sample."""
        margin = log_probability - self.agenda[0][0] if self.agenda else math.inf
        return (
            margin
            if margin < -30
            else math.log(-math.expm1(-math.exp(min(margin, 30))))
        )


class _Sampler:
    def __init__(self, model: bytes, samples: int, sharpness: float, seed: int):
        self.vocabulary = Vocabulary(model, sharpness)
        self.samples = samples
        self.seed = seed

    def __call__(self, batch: pa.RecordBatch) -> dict:
        texts = batch["text"].fill_null("").to_pylist()
        lattice = Lattice(
            self.vocabulary, [self.vocabulary.normalise(text) for text in texts]
        )
        id_hashes = hash_strings(
            batch["doc_id"].cast(pa.string()).fill_null("")
        ).tolist()
        searches = [
            _SearchState(
                lattice, np.random.default_rng([self.seed, id_hash]), self.samples
            )
            for id_hash in id_hashes
        ]
        sizes = np.diff(lattice.text_bounds)
        for _ in range(self.samples):
            prefix_lengths = [
                lattice.length[s.agenda[0][1]].sum() if s.agenda else size
                for s, size in zip(searches, sizes)
            ]
            uniforms = np.concatenate(
                [search.random.random(size) for search, size in zip(searches, sizes)]
            )
            for search, completion in zip(
                searches, lattice.complete(np.array(prefix_lengths), uniforms)
            ):
                if search.agenda:
                    search.accept(completion)

        results = [
            (
                row,
                sample_index,
                pieces,
                log_probability,
                search.log_inclusion(log_probability),
            )
            for row, search in enumerate(searches)
            for sample_index, (pieces, log_probability) in enumerate(search.found)
        ]
        rows, sample_indices, pieces, log_probabilities, log_inclusions = zip(*results)
        ids = to_list_array(
            np.concatenate(pieces),
            lengths_to_offsets(np.array([len(piece_ids) for piece_ids in pieces])),
        )
        return {
            ROW_INDEX_COLUMN: np.array(rows),
            "sample": sample_indices,
            "ids": ids,
            "log_probability": log_probabilities,
            "log_inclusion": log_inclusions,
            "lossless": [
                texts[row] == decoded
                for row, decoded in zip(rows, self.vocabulary.decode(ids))
            ],
        }
