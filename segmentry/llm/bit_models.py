"""The arithmetic of logistic context mixing (Mahoney, 2005), on arrays inside tasks.

A gram is a byte together with the bytes before it, packed into one number with that byte lowest. Everything the
corpus model says about a byte depends on its gram alone, so it is worked out once per distinct gram. Predictions
are logits, which the compression literature calls stretched probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from segmentry.llm.batches import lengths_to_offsets, concat_ranges

# No UTF-8 text holds this byte. It is the context before a text, and is predicted once as its end.
BOUNDARY_BYTE = b"\xff"
# A context is one number: up to seven bytes, and above them how many they are.
ORDER_SHIFT = 56
_PRIOR_COUNT = 0.3
_CONFIDENCE_THRESHOLDS = (0.5, 2.5, 20.0)
_N_CONFIDENCE_LEVELS = len(_CONFIDENCE_THRESHOLDS) + 1
_N_GATES = 8 * _N_CONFIDENCE_LEVELS**2
_KNOTS = np.linspace(-12, 12, 13)
_MIXER_RATE = 0.1
_REFINER_RATE = 0.02
_DOCUMENT_RATE = 0.1
_MAX_GAIN_STEP = 0.05
_MAX_LOGIT = 30
_GRAMS_PER_UPDATE = 256
_BLOCK_BYTES = 128
_TEXTS_PER_BATCH = 64
_BIT_POSITIONS = np.arange(8)
_NEGATIVE_IDENTITY = -np.eye(8, dtype=np.float32)[:, None, :]


def extract_ngrams(
    texts: Sequence[bytes], context_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte and of every end of the texts, and how many that makes for each text."""
    lengths = np.array([len(text) + 1 for text in texts])
    joined = BOUNDARY_BYTE * 7 + (BOUNDARY_BYTE * 8).join(texts) + BOUNDARY_BYTE
    windows = np.ndarray(len(joined) - 7, ">u8", joined, strides=(1,)).astype(np.uint64)
    grams = windows[
        concat_ranges(lengths_to_offsets(lengths + 7)[:-1], lengths)
    ] & np.uint64(256 ** (context_bytes + 1) - 1)
    return grams.view(np.int64), lengths


def unpack_bits(grams: np.ndarray) -> np.ndarray:
    """The eight bits of each gram's byte, highest first."""
    return np.unpackbits(grams.astype(np.uint8)).reshape(-1, 8)


def _get_bit_prefixes(grams: np.ndarray) -> np.ndarray:
    """For each of the eight bits, those of the same byte before it, behind a leading 1: a number from 1 to 255."""
    return ((grams & 255) | 256).astype(np.int16)[:, None] >> (
        8 - _BIT_POSITIONS
    ).astype(np.int16)


def extract_contexts(grams: np.ndarray, order: int) -> np.ndarray:
    """The context of ``order`` earlier bytes of each gram."""
    return (grams >> 8) & (256**order - 1) | (order << ORDER_SHIFT)


@dataclass(frozen=True)
class ContextCounts:
    """Exactly how often each byte followed each of some ``contexts``. Those of ``others`` count as well.

    A cell is 256 times a context's place, plus a byte. ``cells`` are sorted and ``running`` adds up their counts.
    Bytes that start with the same bits are thus neighbours, and the count of any bit is one difference.
    """

    contexts: np.ndarray
    cells: np.ndarray
    running: np.ndarray
    others: ContextCounts | None = None

    @classmethod
    def of(cls, rows: pa.Table, others: ContextCounts | None = None) -> ContextCounts:
        """From rows of ``context``, ``byte`` and ``times``. Copies of a row count once."""
        contexts, places = np.unique(rows["context"].to_numpy(), return_inverse=True)
        cells, firsts = np.unique(
            places * 256 + rows["byte"].to_numpy(), return_index=True
        )
        return cls(
            contexts,
            cells,
            lengths_to_offsets(rows["times"].to_numpy()[firsts]),
            others,
        )

    def places(self, contexts: np.ndarray) -> np.ndarray:
        """The place of each context among this table's own, or -1."""
        if len(self.contexts) == 0:
            return np.full(len(contexts), -1)
        places = self.contexts.searchsorted(contexts)
        return np.where(self.contexts.take(places, mode="clip") == contexts, places, -1)

    def bit_counts(self, grams: np.ndarray, order: int) -> np.ndarray:
        """For each bit, how often a 0 and a 1 followed its ``order`` earlier bytes and the known bits of its own."""
        endings, numbers = np.unique(
            grams.view(np.uint64) & np.uint64(256 ** (order + 1) - 1),
            return_inverse=True,
        )
        endings = endings.view(np.int64)
        cells = self.places(extract_contexts(endings, order)) * 256 + (endings & 255)
        low = self._sum_below(cells & -256)
        high = self._sum_below((cells & -256) + 256)
        seen = np.empty((len(endings), 8, 2), np.float32)
        for place, bit in enumerate(128 >> _BIT_POSITIONS):
            middle = self._sum_below(cells & -bit | bit)
            is_one = cells & bit > 0
            seen[:, place, 0], seen[:, place, 1] = middle - low, high - middle
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        if self.others is not None:
            seen[cells < 0] = self.others.bit_counts(endings[cells < 0], order)
        return seen.take(numbers, axis=0)

    def _sum_below(self, cells: np.ndarray) -> np.ndarray:
        return self.running.take(self.cells.searchsorted(cells))


def predict_bit_logits(
    counts: ContextCounts,
    grams: np.ndarray,
    orders: Sequence[int],
    leave_out: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Each predictor's logit for each bit, and the gate that picks the weights to mix them with.

    The gate is the bit's place and how well the two longest contexts are known. ``leave_out`` takes one
    occurrence of each gram out of the counts, so that weights learned from counted text hold for new text.
    """
    logits = np.empty((len(grams), 8, len(orders)), np.float32)
    gates = np.tile(_BIT_POSITIONS.astype(np.uint8), (len(grams), 1))
    ones = unpack_bits(grams)
    for place, order in enumerate(orders):
        seen = counts.bit_counts(grams, order)
        n_zeros, n_ones = seen[..., 0], seen[..., 1]
        if leave_out:
            n_zeros = n_zeros - (1 - ones)
            n_ones = n_ones - ones
        logits[..., place] = np.log((n_ones + _PRIOR_COUNT) / (n_zeros + _PRIOR_COUNT))
        if order in orders[-2:]:
            total = n_zeros + n_ones
            gates = gates * np.uint8(_N_CONFIDENCE_LEVELS)
            for step in _CONFIDENCE_THRESHOLDS:
                gates += total > step
    return logits, gates


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Mixer:
    """``weights`` per gate and predictor, and an adaptive probability map that refines the mixed logit.

    For each run of known bits, the map holds ``corrections`` at evenly spaced logits and interpolates between them.
    """

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls, n_predictors: int) -> Mixer:
        """The plain mean of the predictors."""
        weights = np.full((_N_GATES, n_predictors), 1 / n_predictors, np.float32)
        return cls(weights, np.zeros(256 * len(_KNOTS), np.float32))

    def parameters(self) -> np.ndarray:
        """Everything learned, as one vector."""
        return np.concatenate([self.weights.ravel(), self.corrections])

    def with_parameters(self, parameters: np.ndarray) -> Mixer:
        """A mixer of the same shape with other ``parameters``."""
        weights, corrections = np.split(
            parameters.astype(np.float32), [self.weights.size]
        )
        return Mixer(weights.reshape(self.weights.shape), corrections)

    def _refine(
        self, mixed: np.ndarray, grams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The correction of each logit, the entry of the map below it, and the share of the entry above."""
        lowest = float(_KNOTS[0])
        spacing = float(_KNOTS[1] - _KNOTS[0])
        position = np.clip((mixed - lowest) / spacing, 0, len(_KNOTS) - 1.001)
        below = _get_bit_prefixes(grams) * np.int16(len(_KNOTS)) + position.astype(
            np.int16
        )
        share = position - np.floor(position)
        return (
            self.corrections.take(below) * (1 - share)
            + self.corrections.take(below + 1) * share,
            below,
            share,
        )

    def learn(
        self,
        counts: ContextCounts,
        grams: np.ndarray,
        times: np.ndarray,
        orders: Sequence[int],
    ) -> None:
        """One online pass: predict a few grams, then move weights and map against the error with AdaGrad steps."""
        weight_history = np.ones(self.weights.shape)
        map_history = np.ones(self.corrections.shape)
        for start in range(0, len(grams), _GRAMS_PER_UPDATE):
            few = grams[start : start + _GRAMS_PER_UPDATE]
            often = times[start : start + _GRAMS_PER_UPDATE, None]
            logits, gates = predict_bit_logits(counts, few, orders, leave_out=True)
            mixed = np.einsum("gbp,gbp->gb", logits, self.weights[gates])
            correction, below, share = self._refine(mixed, few)

            error = often * (unpack_bits(few) - _sigmoid(mixed))
            pulls = [
                np.bincount(gates.ravel(), (error * own).ravel(), _N_GATES)
                for own in np.moveaxis(logits, 2, 0)
            ]
            _adagrad_step(
                self.weights, np.column_stack(pulls), weight_history, _MIXER_RATE
            )

            error = often * (unpack_bits(few) - _sigmoid(mixed + correction))
            entries = np.stack([below, below + 1])
            shares = np.stack([1 - share, share])
            pull = np.bincount(
                entries.ravel(), (shares * error).ravel(), len(self.corrections)
            )
            _adagrad_step(self.corrections, pull, map_history, _REFINER_RATE)

    def evidence(
        self, counts: ContextCounts, grams: np.ndarray, orders: Sequence[int]
    ) -> np.ndarray:
        """For each bit, the terms whose sum is the logit of its true value: the weighted predictors and the map."""
        logits, gates = predict_bit_logits(counts, grams, orders)
        logits *= self.weights.take(gates, axis=0)
        correction, _, _ = self._refine(
            logits @ np.ones(len(orders), np.float32), grams
        )
        terms = np.concatenate([logits, correction[..., None]], axis=2)
        return terms * (2 * unpack_bits(grams).astype(np.float32) - 1)[..., None]


def _adagrad_step(
    parameters: np.ndarray, pull: np.ndarray, history: np.ndarray, rate: float
) -> None:
    history += pull**2
    parameters += rate * pull / np.sqrt(history)


def compute_code_lengths(
    evidence: np.ndarray, gram_numbers: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The bits that each text takes, given the number of each of its grams in ``evidence``.

    The mixer goes on learning within a text: each term has a gain, which starts at 1 and takes a gradient step
    after every block of bytes has been coded. Texts of like length advance side by side but share nothing.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    bits = np.zeros(len(lengths))
    for texts in np.array_split(
        np.argsort(-lengths), -(-len(lengths) // _TEXTS_PER_BATCH)
    ):
        gains = np.ones((len(texts), evidence.shape[2]), np.float32)
        for done in range(0, lengths[texts[0]], _BLOCK_BYTES):
            active = texts[lengths[texts] > done]
            places = np.arange(done, done + _BLOCK_BYTES)
            terms = evidence.take(
                gram_numbers.take(starts[active, None] + places, mode="clip"), axis=0
            )
            bits[active] += _compute_block_code_lengths(
                terms, places < lengths[active, None], gains[: len(active)]
            )
    return bits


def _compute_block_code_lengths(
    terms: np.ndarray, is_text: np.ndarray, gains: np.ndarray
) -> np.ndarray:
    """The bits of one block of each of some texts, whose ``gains`` then take their step."""
    n_texts, _, _, n_terms = terms.shape
    # One product with a block-diagonal matrix mixes all bits of a byte, much faster than eight narrow ones.
    mixing = (_NEGATIVE_IDENTITY * gains[:, None, :, None]).reshape(n_texts, -1, 8)
    odds_against = np.exp(
        np.minimum(terms.reshape(n_texts, _BLOCK_BYTES, -1) @ mixing, _MAX_LOGIT)
    )
    odds_against[~is_text] = 0
    inverse_chances = 1 + odds_against

    pull = (odds_against / inverse_chances).reshape(n_texts, 1, -1) @ terms.reshape(
        n_texts, -1, n_terms
    )
    gains += (pull[:, 0] * (_DOCUMENT_RATE / _BLOCK_BYTES)).clip(
        -_MAX_GAIN_STEP, _MAX_GAIN_STEP
    )
    # Sixteen such factors cannot overflow a double, and then share one logarithm.
    return np.log2(
        inverse_chances.reshape(n_texts, 16, -1).prod(axis=1, dtype=np.float64)
    ).sum(axis=1)
