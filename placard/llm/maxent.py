"""Per-batch computations for a hashed maximum-entropy language model with a class-factored softmax.

The model follows Mikolov et al., "Strategies for training large scale neural network language models" (2011):
``P(word | history) = P(class | history) * P(word | class, history)``. Each history feature (an n-gram or skip-gram)
is hashed to a weight row for the classes and, combined with the class, to a weight row for that class's members.

Classes and members form a square grid of *cells*. The most frequent words each get a dedicated cell in the first
half. Every other word is assigned a class by its suffix hash and a shared member by its prefix hash. Unigram counts
provide the base distribution and distinguish words within a cell. The softmax is therefore exact for any vocabulary
size while costing only two short rows per feature. Only the target word is mapped to a cell: histories are hashed
from the words' own 64-bit keys.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placard.llm.batches import expand_ranges, hash_values, combine_hashes, split_words

_TOKENS_PER_STEP = 2048
# At or above this value, a float32 use count lacks the precision to detect a row repeated within a batch.
_MAX_EXACT_USE_COUNT = 2**24 - 1


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters: ``width`` classes of ``width`` members, and ``2 ** hash_bits`` weight rows per template.

    A template lists the backward offsets of a feature's words: (1, 2) is the trigram, and (2,) skips one word.
    """

    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    width: int = 32
    hash_bits: int = 17
    learning_rate: float = 0.2

    @property
    def rows(self) -> int:
        return len(self.templates) << self.hash_bits

    @property
    def own_cells(self) -> int:
        """Number of most frequent words that get a dedicated cell."""
        return self.width // 2 * self.width


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: ``numbers`` indexes the distinct ``keys``, and ``counts`` holds tokens per text."""

    keys: np.ndarray
    shared_cells: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray


def tokenize(texts: list[bytes], architecture: Architecture) -> Tokens:
    """Split each text into ASCII-lowercased words and append the empty word as an end token."""
    words, counts = split_words([text.lower() for text in texts])
    vocabulary = pa.concat_arrays(
        [words.dictionary, pa.array([b""], pa.large_binary())]
    )
    token_ids = np.insert(
        words.indices.to_numpy(), np.cumsum(counts), len(words.dictionary)
    )
    width = architecture.width
    first_shared_cell = architecture.own_cells
    suffix_bucket = hash_values(
        pc.binary_slice(pc.binary_reverse(vocabulary), 0, 2)
    ) % (width - width // 2)
    prefix_bucket = hash_values(pc.binary_slice(vocabulary, 0, 2)) % width
    cells = (first_shared_cell + suffix_bucket * width + prefix_bucket).astype(np.int64)
    return Tokens(hash_values(vocabulary).view(np.int64), cells, token_ids, counts + 1)


def history_features(
    word_keys: np.ndarray, counts: np.ndarray, architecture: Architecture
) -> np.ndarray:
    """Compute each template's feature hash at each token. Histories never cross text boundaries."""
    positions = expand_ranges(np.zeros_like(counts), counts)
    features = np.zeros((len(architecture.templates), len(word_keys)), np.uint64)
    for hashes, template in zip(features, architecture.templates):
        for lag in template:
            hashes[:] = combine_hashes(
                hashes,
                np.where(positions >= lag, np.roll(word_keys, lag), -1).view(np.uint64),
            )
    return features


class FactoredSoftmax:
    """A class-factored softmax, parameterized by ``weights`` and the smoothed unigram mass of each cell."""

    def __init__(
        self, architecture: Architecture, weights: np.ndarray, unigram_mass: np.ndarray
    ):
        self.architecture = architecture
        self.weights = weights
        self.uses = np.zeros(architecture.rows, np.float32)
        mass_grid = np.maximum(unigram_mass, 1e-30).reshape(architecture.width, -1)
        self._priors = np.log(np.vstack([mass_grid, mass_grid.sum(axis=1)])).astype(
            np.float32
        )

    def _choices(
        self, features: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return weight row indices, logits and targets, first for the tokens' classes and then for their members."""
        width = self.architecture.width
        hash_bits = self.architecture.hash_bits
        classes, members = np.divmod(cells, width)
        prior_indices = np.append(np.full(len(cells), width), classes)
        rows = (
            combine_hashes(np.tile(features, 2), prior_indices.view(np.uint64))
            >> (64 - hash_bits)
        ).view(np.int64)
        rows += np.arange(len(rows))[:, None] << hash_bits
        logits = self._priors.take(prior_indices, axis=0)
        for template_rows in rows:
            logits += self.weights.take(template_rows, axis=0)
        # Use one column per prediction so that max and sum reductions operate on contiguous rows.
        logits = np.ascontiguousarray(logits.T)
        logits -= logits.max(axis=0)
        return rows, logits, np.append(classes, members)

    def log_probabilities(self, features: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each cell given its history."""
        result = np.empty(len(cells))
        for start in range(0, len(cells), _TOKENS_PER_STEP):
            batch = slice(start, start + _TOKENS_PER_STEP)
            _, logits, targets = self._choices(features[:, batch], cells[batch])
            factor_log_probs = logits[targets, np.arange(len(targets))] - np.log(
                np.exp(logits).sum(axis=0)
            )
            result[batch] = factor_log_probs.reshape(2, -1).sum(
                axis=0, dtype=np.float64
            )
        return result

    def learn(self, features: np.ndarray, cells: np.ndarray) -> None:
        """Run gradient ascent on the tokens' log-likelihood in shuffled mini-batches."""
        order = np.random.default_rng(0).permutation(len(cells))
        for start in range(0, len(cells), _TOKENS_PER_STEP):
            batch = order[start : start + _TOKENS_PER_STEP]
            rows, logits, targets = self._choices(features[:, batch], cells[batch])
            gradient = np.exp(logits)
            gradient /= -gradient.sum(axis=0)
            gradient[targets, np.arange(len(targets))] += 1
            gradient = np.ascontiguousarray(gradient.T)
            for template_rows in rows:
                self._update(template_rows, gradient)

    def _update(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Apply a gradient step with a per-row learning rate that decays with the row's use count.

        The rate is capped so that a row repeated within a batch moves by at most its mean gradient.
        """
        width = self.architecture.width
        prev_uses = self.uses[rows]
        np.add.at(self.uses, rows, np.float32(1))
        batch_uses = np.maximum(self.uses[rows] - prev_uses, 1)
        rates = np.minimum(
            self.architecture.learning_rate / np.sqrt(1 + prev_uses / width),
            1 / batch_uses,
        )
        updates = gradient * rates[:, None]
        # Most rows occur once per batch and are overwritten whole. Only repeated rows need element-wise accumulation.
        repeated = np.flatnonzero(
            (batch_uses > 1) | (prev_uses >= _MAX_EXACT_USE_COUNT)
        )
        flat_indices = rows[repeated, None] * width + np.arange(width)
        np.add.at(
            self.weights.reshape(-1),
            flat_indices.ravel(),
            updates.take(repeated, axis=0).ravel(),
        )
        updates[repeated] = 0
        updates += self.weights.take(rows, axis=0)
        row_dtype = f"V{self.weights.strides[0]}"
        self.weights.view(row_dtype).put(rows, updates.view(row_dtype))
