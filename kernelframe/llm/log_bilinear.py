"""A class-factored log-bilinear network over a fixed set of units, trained by noise-contrastive estimation.

The embeddings of the preceding units are multiplied by position-specific matrices and summed into a predicted
vector. The next unit is then predicted in two steps, first its class and then its index within the class, each by
a softmax over dot products with that vector. See Mnih and Teh, "A Fast and Simple Algorithm for Training Neural
Probabilistic Language Models", 2012, and Baltescu and Blunsom, "Pragmatic Neural Language Modelling in
Machine Translation", 2015.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from kernelframe.functions.batches import reduce_partitions
from kernelframe.session import ample_tasks

# End-of-text unit, also used to pad the context at the start of a text.
END = 0
CONTEXT = 3
WIDTH = 16
NOISE_SAMPLES = 2
LEARNING_RATE = 0.08
BLOCK_TOKENS = 1 << 18
PRODUCT_TOKENS = 1024
# exp(x) neither overflows nor underflows in float32 for |x| up to this value.
MAX_EXPONENT = 60
SHARD_TOKENS = 1 << 21
# Maps each training stage's first shard to its batch size in tokens. Parameter averaging needs a good shared
# initialization, so early stages use few shards and small batches.
STAGES = {0: 1 << 12, 1: 1 << 14, 7: 1 << 15}


def build_contexts(units: np.ndarray) -> np.ndarray:
    """Return the ``CONTEXT`` units preceding each unit, nearest first. ``units`` holds concatenated complete texts."""
    contexts = np.full((len(units), CONTEXT), END, units.dtype)
    for lag in range(1, CONTEXT + 1):
        contexts[lag:, lag - 1] = units[:-lag]
        if lag > 1:
            contexts[contexts[:, lag - 2] == END, lag - 1] = END
    return contexts


@dataclass(frozen=True)
class LogBilinear:
    """A network whose ``weights`` stack the input embeddings, output embeddings and context matrices row-wise.

    Output ids cover the units (conditional on their class), followed by the classes. ``priors`` holds each
    output's fixed log-probability, so the weights learn only context-dependent corrections to the unigram model.
    """

    weights: np.ndarray
    priors: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, seed: int) -> LogBilinear:
        """Initialize a network that predicts each unit in proportion to its count, which must be positive.

        The number of units must be a perfect square, as the number of classes equals the units per class.
        """
        counts_by_class = counts.reshape(math.isqrt(len(counts)), -1)
        class_totals = counts_by_class.sum(axis=1)
        priors = np.log(
            np.append(
                counts_by_class / class_totals[:, None],
                class_totals / class_totals.sum(),
            )
        )
        input_emb = np.random.default_rng(seed).normal(0, 0.05, (len(counts), WIDTH))
        context_weights = [np.eye(WIDTH) / lag for lag in range(1, CONTEXT + 1)]
        weights = np.vstack(
            [input_emb, np.zeros((len(priors), WIDTH)), *context_weights]
        )
        return cls(weights.astype(np.float32), priors.astype(np.float32))

    @property
    def branches(self) -> int:
        """The number of classes, which is also the number of units per class."""
        return math.isqrt(len(self.priors))

    def log_probabilities(self, units: np.ndarray) -> np.ndarray:
        """Return the normalized natural log-probability of each unit in a concatenation of complete texts."""
        input_emb, output_emb, context_weights = self._parts(self.weights)
        contexts = build_contexts(units)
        result = np.zeros(len(units))
        # Each predicted vector has a trailing 1, so the matrix product adds the priors as a bias term.
        output_weights = np.column_stack([output_emb, self.priors]).reshape(
            -1, self.branches, WIDTH + 1
        )
        for block in _slices(0, len(units), BLOCK_TOKENS):
            order = block.start + np.argsort(units[block], kind="stable")
            class_ids, unit_offsets = np.divmod(units[order], self.branches)
            predicted = np.ones((len(order), WIDTH + 1), np.float32)
            log_probs = np.zeros(len(order))
            for rows in _slices(0, len(order), PRODUCT_TOKENS):
                context_emb = input_emb.take(contexts.take(order[rows], axis=0), axis=0)
                predicted[rows, :WIDTH] = (
                    context_emb.reshape(len(context_emb), -1) @ context_weights
                )
                log_probs[rows] = _log_softmax(
                    output_weights[-1], predicted[rows], class_ids[rows]
                )
            for class_id, bounds in enumerate(
                pairwise(np.searchsorted(class_ids, np.arange(self.branches + 1)))
            ):
                for rows in _slices(*bounds, PRODUCT_TOKENS):
                    log_probs[rows] += _log_softmax(
                        output_weights[class_id], predicted[rows], unit_offsets[rows]
                    )
            result[order] = log_probs
        return result

    def fit(
        self,
        texts: DataFrame,
        n_tokens: int,
        seed: int,
        stages: Mapping[int, int] = STAGES,
    ) -> LogBilinear:
        """Train for one epoch on ``texts``, which has a binary ``units`` column and an ``order`` column.

        Texts are sharded by ``order``. Within a stage, each shard trains its own replica of the weights,
        and the replicas are averaged (McDonald, Hall and Mann, 2010). Shard assignment depends only on the
        data, so partitioning and task retries affect only floating-point rounding. ``stages`` maps each
        stage's first shard, starting at 0, to its batch size in tokens.
        """
        n_shards = math.ceil(n_tokens / SHARD_TOKENS)
        network = self
        for first_shard, end_shard in pairwise(
            [*sorted(start for start in stages if start < n_shards), n_shards]
        ):
            sharded = texts.withColumn(
                "shard", pmod("order", lit(n_shards)).cast("int")
            )
            sharded = sharded.filter(col("shard").between(first_shard, end_shard - 1))
            sharded = sharded.repartitionById(
                min(end_shard - first_shard, ample_tasks(texts.sparkSession)), "shard"
            )
            network = network._averaged(
                sharded.sortWithinPartitions("shard", "order"),
                stages[first_shard],
                seed,
            )
        return network

    def _averaged(
        self, sharded: DataFrame, batch_tokens: int, seed: int
    ) -> LogBilinear:
        def train_shards(batches):
            rows = (row for batch in batches for row in batch.to_pylist())
            for shard, texts in groupby(rows, itemgetter("shard")):
                rng = np.random.default_rng([seed, shard])
                yield np.append(
                    self.trained(map(itemgetter("units"), texts), batch_tokens, rng),
                    np.float32(1),
                )

        total = reduce_partitions(
            sharded, train_shards, np.add, np.zeros(self.weights.size + 1, np.float32)
        )
        return (
            replace(self, weights=total[:-1].reshape(self.weights.shape) / total[-1])
            if total[-1]
            else self
        )

    def trained(
        self, texts: Iterable[bytes], batch_tokens: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Return a copy of the weights updated by one AdaGrad pass over a stream of texts."""
        network = replace(self, weights=self.weights.copy())
        gradient = np.zeros_like(self.weights)
        squared_grad_sums = np.ones(len(self.weights), np.float32)
        for units in _blocks(texts, get_unit_dtype(self.branches**2)):
            order = rng.permutation(len(units))
            contexts = build_contexts(units).take(order, axis=0)
            units = units[order]
            for batch in _slices(0, len(units), batch_tokens):
                candidates = self.with_noise(units[batch], rng)
                for rows in _slices(0, len(candidates), PRODUCT_TOKENS):
                    network.add_nce_gradient(
                        gradient, contexts[batch][rows], candidates[rows]
                    )
                squared_grad_sums += np.einsum("ij,ij->i", gradient, gradient)
                gradient *= (LEARNING_RATE * np.sqrt(WIDTH / squared_grad_sums))[
                    :, None
                ]
                network.weights[:] += gradient
                gradient[:] = 0
        return network.weights

    def add_nce_gradient(
        self, gradient: np.ndarray, contexts: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Accumulate, in place, the NCE log-likelihood gradient for classifying ``candidates`` as targets or noise."""
        input_emb, output_emb, context_weights = self._parts(self.weights)
        context_emb = input_emb.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = context_emb @ context_weights
        candidate_emb = output_emb.take(candidates, axis=0)
        scores = (
            np.einsum("now,nw->no", candidate_emb, predicted) + self.priors[candidates]
        )
        errors = -0.5 - 0.5 * np.tanh(
            (scores - math.log(NOISE_SAMPLES / self.branches)) / 2
        )
        errors[:, :2] += 1

        grad_input_emb, grad_output_emb, grad_context_weights = self._parts(gradient)
        grad_predicted = np.einsum("no,now->nw", errors, candidate_emb)
        _scatter_add_rows(
            grad_output_emb, candidates, np.einsum("no,nw->now", errors, predicted)
        )
        _scatter_add_rows(grad_input_emb, contexts, grad_predicted @ context_weights.T)
        grad_context_weights += context_emb.T @ grad_predicted

    def with_noise(self, units: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return each unit's two target ids (unit and class), followed by uniform noise samples for both."""
        targets = np.column_stack(
            [units, self.branches**2 + units.astype(np.int64) // self.branches]
        )
        offsets = np.repeat(targets - targets % self.branches, NOISE_SAMPLES, axis=1)
        return np.hstack(
            [
                targets,
                offsets
                + rng.integers(self.branches, size=offsets.shape, dtype=np.uint16),
            ]
        )

    def _parts(self, weights: np.ndarray) -> list[np.ndarray]:
        return np.split(weights, [self.branches**2, -CONTEXT * WIDTH])


def get_unit_dtype(n_units: int) -> np.dtype:
    """Return the smallest little-endian dtype that can represent ``n_units`` unit ids."""
    return np.min_scalar_type(n_units - 1).newbyteorder("<")


def _log_softmax(
    output_weights: np.ndarray, predicted: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log-probability of the target output for each predicted vector.

    NCE training keeps the unnormalized sums near 1, so the numerically stable log-sum-exp fallback is rarely needed.
    """
    logits = output_weights @ predicted.T
    target_logits = logits[targets, np.arange(len(targets))]
    with np.errstate(over="ignore", divide="ignore"):
        log_sums = np.log(np.exp(logits, out=logits).sum(axis=0))
    if np.abs(log_sums).max() > MAX_EXPONENT:
        log_sums = np.logaddexp.reduce(output_weights @ predicted.T, axis=0)
    return target_logits - log_sums


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values``, accumulating over duplicate row indices.

    ``np.add.at`` is only fast on flat arrays, and viewing float32 pairs as complex64 halves the number of updates.
    """
    flat_indices = rows.reshape(-1, 1).astype(np.int64) * (WIDTH // 2) + np.arange(
        WIDTH // 2
    )
    np.add.at(
        table.ravel().view(np.complex64),
        flat_indices.ravel(),
        values.ravel().view(np.complex64),
    )


def _slices(start: int, stop: int, step: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + step, stop)) for offset in range(start, stop, step)
    )


def _blocks(texts: Iterable[bytes], dtype: np.dtype) -> Iterator[np.ndarray]:
    """Concatenate complete texts into arrays of about ``BLOCK_TOKENS`` units."""
    block = bytearray()
    for text in texts:
        block += text
        if len(block) >= BLOCK_TOKENS * dtype.itemsize:
            yield np.frombuffer(block, dtype)
            block = bytearray()
    yield np.frombuffer(block, dtype)
