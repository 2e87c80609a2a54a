"""Cutting a slice of texts into units and hashing them, inside a task.

Each distinct word is normalised and hashed once. The cuts inside long sentences and the digests of the units are
then array arithmetic on those hashes.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash

from segmentry.llm.batches import lengths_to_offsets, concat_ranges
from segmentry.llm.units import find_unit_bounds

MAX_SENTENCE_WORDS = 15
WINDOW_WORDS = 10

# By code point. The last entry follows the last white space of Unicode, and stands for all that come after it.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
# The increment, and the shifts and multipliers, of SplitMix64 (Steele et al., 2014).
_MIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass(frozen=True)
class HashedUnits:
    """The units of some texts, text after text. Those of one text make up all of it."""

    text_offsets: np.ndarray
    """At which unit each text starts, and where the last one ends."""
    starts: np.ndarray
    ends: np.ndarray
    """Like ``starts``, in code points of the unit's own text."""
    n_words: np.ndarray
    digests: np.ndarray
    """128 bits, as two rows of longs. They ignore case, Unicode composition and the kind and amount of spacing."""
    lines: HashedUnits | None = None
    """The whole lines, if the units are parts of lines. A line never shares its digest with a part."""

    @property
    def levels(self) -> list[HashedUnits]:
        """All that is compared: these units, and any lines that they divide."""
        return [self] if self.lines is None else [self, self.lines]

    @classmethod
    def of(cls, texts: Sequence[str], unit: str) -> HashedUnits:
        """Cut into paragraphs, lines or sentences, and sentences of over ``MAX_SENTENCE_WORDS`` into fragments."""
        origins = lengths_to_offsets([len(text) for text in texts])
        opens_unit = _mark_unit_starts(texts, origins, unit)
        word_starts, hashes = _hash_words("".join(texts), opens_unit)

        whole_units = np.searchsorted(word_starts, np.flatnonzero(opens_unit))
        is_divided = (np.diff(whole_units) > MAX_SENTENCE_WORDS) & (unit == "sentence")
        opens_unit[
            word_starts[_find_winnowing_boundaries(hashes[0], whole_units, is_divided)]
        ] = True
        bounds = np.flatnonzero(opens_unit)
        word_bounds = np.searchsorted(word_starts, bounds)
        digests = _compute_unit_digests(
            hashes,
            *_expand_with_context(word_bounds, whole_units, is_divided),
            word_bounds[:-1],
        )

        lines = None
        if unit == "sentence":
            line_bounds = np.flatnonzero(_mark_unit_starts(texts, origins, "line"))
            line_words = np.searchsorted(word_starts, line_bounds)
            line_digests = ~_compute_unit_digests(
                hashes, line_words[:-1], np.diff(line_words), line_words[:-1]
            )
            lines = cls(
                *_to_text_offsets(line_bounds, origins),
                np.diff(line_words),
                line_digests,
            )
        return cls(
            *_to_text_offsets(bounds, origins), np.diff(word_bounds), digests, lines
        )


def _mark_unit_starts(
    texts: Sequence[str], origins: np.ndarray, unit: str
) -> np.ndarray:
    """For each character of the joined texts, and for their end, whether a unit starts there."""
    opens_unit = np.append(np.zeros(origins[-1], bool), True)
    for origin, text in zip(origins, texts):
        opens_unit[origin:][find_unit_bounds(text, unit)] = True
    return opens_unit


def _to_text_offsets(bounds: np.ndarray, origins: np.ndarray) -> tuple[np.ndarray, ...]:
    """At which unit each text starts, and the start and the end of each unit in its own text."""
    text_offsets = np.searchsorted(bounds, origins)
    origin = np.repeat(origins[:-1], np.diff(text_offsets))
    return text_offsets, bounds[:-1] - origin, bounds[1:] - origin


def _hash_words(text: str, opens_unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words start, and the 128-bit hashes of their normal forms as two rows. No word spans two units."""
    is_space = _IS_SPACE.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    starts = np.flatnonzero((opens_unit | np.append(True, is_space))[:-1] & ~is_space)

    data = text.encode()
    character_starts = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10)
    buffers = [
        None,
        pa.py_buffer(np.append(character_starts[starts], len(data))),
        pa.py_buffer(data),
    ]
    words = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    hashed = b"".join(
        xxhash.xxh3_128_digest(
            unicodedata.normalize("NFC", word.rstrip()).casefold().encode()
        )
        for word in words.dictionary.to_numpy(zero_copy_only=False)
    )
    return starts, np.frombuffer(hashed, np.uint64).reshape(-1, 2).T.take(
        words.indices.to_numpy(), axis=1
    )


def _find_winnowing_boundaries(
    hashes: np.ndarray, sentence_bounds: np.ndarray, is_divided: np.ndarray
) -> np.ndarray:
    """In the divided sentences, a cut after the word with the least hash in every window (Schleimer et al., 2003).

    A passage is thus cut at the same words wherever it stands, and no fragment is longer than a window, not even
    in a stretch that has no punctuation or says the same few words over and over.
    """
    keys = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    windows = concat_ranges(
        sentence_bounds[:-1][is_divided],
        np.diff(sentence_bounds)[is_divided] - WINDOW_WORDS,
    )
    return (
        reduce(np.minimum, (keys[step:][windows] for step in range(WINDOW_WORDS)))
        & _LOW_32_BITS_MASK
    ) + 1


def _expand_with_context(
    bounds: np.ndarray, sentence_bounds: np.ndarray, is_divided: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The first word and the number of words that stand for each unit.

    In a large corpus nearly any few words have been seen before. A fragment therefore counts as repeated only if
    a whole window of its sentence is: that which starts with it, or else the last.
    """
    sentences = np.searchsorted(sentence_bounds[1:-1], bounds[:-1], side="right")
    is_fragment = is_divided[sentences] & (np.diff(bounds) > 0)
    windows = np.minimum(bounds[:-1], sentence_bounds[sentences + 1] - WINDOW_WORDS)
    return np.where(is_fragment, windows, bounds[:-1]), np.where(
        is_fragment, WINDOW_WORDS, np.diff(bounds)
    )


def _compute_unit_digests(
    hashes: np.ndarray,
    first_words: np.ndarray,
    n_hashed: np.ndarray,
    own_words: np.ndarray,
) -> np.ndarray:
    """Sum each unit's word hashes, scrambled with their distance from its own first word so that order counts."""
    words = concat_ranges(first_words, n_hashed)
    mixed = (
        hashes.take(words, axis=1)
        + (words - np.repeat(own_words, n_hashed)).astype(np.uint64) * _MIX_INCREMENT
    )
    for shift, multiplier in _MIX_STEPS:
        mixed ^= mixed >> shift
        mixed *= multiplier
    running = np.pad(mixed, ((0, 0), (1, 0))).cumsum(axis=1)
    return np.diff(running.take(lengths_to_offsets(n_hashed), axis=1)).view(np.int64)
