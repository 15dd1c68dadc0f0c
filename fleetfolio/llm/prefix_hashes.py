"""Polynomial prefix hashes for a batch of texts (Karp and Rabin, 1987).

After one pass over the code points, hashing any span takes a subtraction and two multiplications, and finding the
longest common extension of two positions takes a binary search. Spans are hashed modulo three 32-bit primes.
The bases are fixed so that hashes can be persisted; they do not protect against adversarial collisions.
"""

from collections.abc import Sequence

import numpy as np

from fleetfolio.llm.batches import sizes_to_offsets

PRIMES = np.array([[4_294_967_291], [4_294_967_279], [4_294_967_231]], np.uint64)
BASES = np.array([[2_654_435_761], [2_246_822_519], [3_266_489_917]], np.uint64)


class PrefixHashes:
    """Prefix hashes of the concatenated texts, where text ``i`` spans ``starts[i]`` to ``ends[i]``."""

    def __init__(self, texts: Sequence[str]):
        offsets = sizes_to_offsets([len(text) for text in texts])
        self.starts, self.ends = offsets[:-1], offsets[1:]
        # Add 1 to each code point so that trailing NUL characters affect the hash.
        code_points = np.frombuffer(
            "".join(texts).encode("utf-32-le"), np.uint32
        ) + np.uint64(1)
        self._powers = _powers(len(code_points) + 1)
        self._sums = np.zeros_like(self._powers)
        terms = np.multiply(self._powers[:, :-1], code_points, out=self._sums[:, 1:])
        np.cumsum(np.remainder(terms, PRIMES, out=terms), axis=1, out=terms)
        highest_powers = zip(self._powers[:, -1].tolist(), PRIMES.ravel().tolist())
        self._lowest_power = np.array(
            [[pow(power, -1, prime)] for power, prime in highest_powers], np.uint64
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return position-independent hashes, one column per span."""
        inverse_powers = self._powers[:, -1 - starts] * self._lowest_power % PRIMES
        return (
            (self._sums[:, ends] - self._sums[:, starts])
            % PRIMES
            * inverse_powers
            % PRIMES
        )

    def sliding(self, span: range, width: int) -> np.ndarray:
        """Return a 32-bit rolling hash of each window of ``width`` in ``span``, comparable only within this instance."""
        prefix_sums = self._sums[0, span.start : span.stop + 1]
        scale_factors = self._powers[0, ::-1][span.start : span.stop + 1 - width]
        return (
            (prefix_sums[width:] - prefix_sums[:-width])
            % PRIMES[0]
            * scale_factors
            % PRIMES[0]
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        """Return each span's hashes as a 24-digit hex string."""
        return [
            column.tobytes().hex()
            for column in self.hashes(starts, ends).T.astype(">u4")
        ]

    def equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return (
            self.hashes(left, left + lengths) == self.hashes(right, right + lengths)
        ).all(axis=0)

    def extensions(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limits: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension after (or before) each position pair, in code points, up to ``limits``."""
        low, high = np.zeros_like(limits), limits
        while (low < high).any():
            mid = (low + high + 1) // 2
            is_equal = self.equal(left - backward * mid, right - backward * mid, mid)
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid - 1)
        return low


def _powers(count: int) -> np.ndarray:
    powers = np.ones((len(PRIMES), count), np.uint64)
    n_computed = 1
    while n_computed < count:
        next_powers = powers[:, n_computed : 2 * n_computed]
        np.multiply(
            powers[:, : next_powers.shape[1]],
            powers[:, n_computed - 1 : n_computed] * BASES % PRIMES,
            out=next_powers,
        )
        next_powers %= PRIMES
        n_computed *= 2
    return powers
