"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirline.llm.words import GOLDEN_GAMMA, distinct, ngram_hashes, mix64, split_words
from weirline.session import ship_with_tasks

ship_with_tasks(__name__)

_ELEMENTS_PER_BATCH = 1 << 16
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles, and the text index of each hash.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_size`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingle_hashes = ngram_hashes(hashes, shingle_size)
    sets = [
        (
            distinct(shingle_hashes[start : stop - shingle_size + 1])
            if stop - start >= shingle_size
            else ngram_hashes(hashes[start:stop], max(stop - start, 1))
        )
        for start, stop in pairwise(words.bounds.tolist())
    ]
    return np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))


def compute_signatures(
    elements: np.ndarray, set_indices: np.ndarray, n_sets: int, n_slots: int
) -> np.ndarray:
    """Return a signature of ``n_slots`` values for each set.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity.

    Each element permutes the slots and generates the value ``j + r`` for the slot of rank ``j``,
    with ``r`` uniform in [0, 1). Each slot keeps its minimum. An element has a low rank in only a
    few slots, so the minima come from different elements, giving lower variance than independent
    hashes. A set stops early once all of its slots hold values below ``j``.

    Values are fixed-point numbers, with the rank in the upper 32 bits.
    """
    signatures = np.full((n_sets, n_slots), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        _update_signatures(signatures, elements[batch], set_indices[batch])
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding by band index to decorrelate the bands."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for slot in range(bands.shape[2]):
        keys = mix64(keys * GOLDEN_GAMMA + bands[:, :, slot])
    return keys.view(np.int64)


def _update_signatures(
    signatures: np.ndarray, rng_states: np.ndarray, set_indices: np.ndarray
) -> None:
    """Update signatures in place with vectorised Fisher-Yates shuffles, seeded by each element."""
    n_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(rng_states)
    )
    offsets = np.arange(len(rng_states)) * n_slots
    active_sets = distinct(set_indices)
    for rank in range(n_slots):
        unfinished = signatures[active_sets].max(axis=1) >= rank << 32
        if not unfinished.any():
            return
        if not unfinished.all():
            active_sets = active_sets[unfinished]
            is_active = np.isin(set_indices, active_sets)
            rng_states = rng_states[is_active]
            set_indices = set_indices[is_active]
            offsets = offsets[is_active]
        rng_states = rng_states + GOLDEN_GAMMA
        random_bits = mix64(rng_states)
        swap_indices = (
            offsets
            + rank
            + ((random_bits >> 32) * (n_slots - rank) >> 32).view(np.int64)
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_indices * n_slots + slots,
            (random_bits & _LOW_32_MASK) + (rank << 32),
        )
