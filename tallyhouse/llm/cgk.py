"""Locality-sensitive hashing for edit distance: a random-walk embedding with sampled coordinates.

The embedding is from Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for Embedding and
Computing Edit Distance in the Low Distance Regime" (2016). At each step the walk emits the current
symbol, and a random bit derived from the step and that symbol decides whether it advances. Walks
over similar strings resynchronize after an edit, so few edits give a small Hamming distance. A hash
key is a sample of the walk's output. Each repetition has its own random bits and sampled steps.
"""

import math

import numpy as np

STEPS_PER_SYMBOL = 2
SAMPLED_STEPS = 3

TRIALS = 1000
REPETITIONS_PER_ROUND = 16
MAX_REPETITIONS = 4096


def random_symbols(count: int, seed: int) -> np.ndarray:
    """Generate random 64-bit symbols. All are odd, since 0 is reserved for padding."""
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count) | 1


class CGKHash:
    """Independent repetitions of the CGK hash, for strings of up to ``max_length`` symbols."""

    def __init__(self, repetitions: range, max_length: int, seed: int):
        rngs = [np.random.default_rng([seed, repetition]) for repetition in repetitions]
        self._samples = np.array([rng.random(SAMPLED_STEPS) for rng in rngs])
        steps = STEPS_PER_SYMBOL * max_length
        self._coins = np.array(
            [rng.integers(-(2**63), 2**63, steps) | 1 for rng in rngs]
        )

    def keys(self, strings: np.ndarray) -> np.ndarray:
        """Return a hash key per repetition and row, or 0 if a sample falls past the row's end."""
        num_rows, length = strings.shape
        symbols = np.pad(strings, [(0, 0), (0, 1)]).ravel()
        sampled_steps = (self._samples * STEPS_PER_SYMBOL * length).astype(np.int64)
        positions = np.tile(np.arange(num_rows) * (length + 1), (len(sampled_steps), 1))
        keys = np.ones(positions.shape, np.int64)
        for step in range(sampled_steps.max() + 1):
            # The product's sign is the random bit. Padding gives 0, so the walk stops there.
            output = symbols[positions] * self._coins[:, step, None]
            active_repetitions = np.flatnonzero((sampled_steps == step).any(axis=1))
            keys[active_repetitions] *= output[active_repetitions]
            positions += output < 0
        return keys


def estimate_repetitions(
    recall: float, length: int, edit_rate: float, seed: int
) -> int:
    """Estimate the repetitions needed to reach ``recall`` at the maximum edit distance.

    The theoretical bound is far too loose to use, so this runs a simulation: apply the maximum
    number of random edits to strings of this length, then add repetitions until enough of them
    collide with their originals.
    """
    rng = np.random.default_rng(seed)
    originals, edit_symbols = random_symbols(2 * TRIALS * length, seed).reshape(
        2, TRIALS, length
    )
    edited = np.zeros_like(originals)
    for row, (original, symbols) in enumerate(
        zip(originals, edit_symbols, strict=True)
    ):
        string = original.tolist()
        for symbol in symbols[: min(math.ceil(edit_rate * length), length - 1)]:
            pos = rng.integers(len(string))
            edit_type = rng.integers(3)
            string[pos : pos + 1] = ([], [symbol], [symbol, string[pos]])[edit_type]
        edited[row, : len(string)] = string[:length]

    for start in range(0, MAX_REPETITIONS, REPETITIONS_PER_ROUND):
        hasher = CGKHash(range(start, start + REPETITIONS_PER_ROUND), length, seed)
        keys = hasher.keys(originals)
        missed = ~((keys == hasher.keys(edited)) & (keys != 0)).any(axis=0)
        originals = originals[missed]
        edited = edited[missed]
        if len(originals) <= (1 - recall) * TRIALS:
            return start + REPETITIONS_PER_ROUND
    raise ValueError(
        f"a recall of {recall} is out of reach at an edit rate of {edit_rate}"
    )
