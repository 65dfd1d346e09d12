"""Composable polynomial hashes of sequences, as Spark SQL expressions.

A sequence is treated as the coefficients of a polynomial, evaluated at one base modulo each of a
few primes. (Fingerprint, length) pairs form a monoid: the fingerprint of a concatenation can be
computed from the fingerprints and lengths of its parts.
"""

import random
from collections.abc import Callable, Sequence

# The product of two residues, and the sum of 2**32 of them, fit into 63 bits.
PRIMES = (2147483647, 2147483629, 2147483587)


class SequenceHash:
    """Builds SQL expressions that fingerprint sequences of up to `max_length` items.

    A fingerprint is a struct with one field per prime. `lanes` holds the field names.
    """

    def __init__(
        self, seed: int, max_length: int, primes: Sequence[int] = PRIMES
    ) -> None:
        rng = random.Random(seed)
        self.lanes = [f"lane{index}" for index in range(len(primes))]
        self._primes = primes
        self._points = [rng.randrange(2, prime) for prime in primes]
        self._bits = max_length.bit_length()

    def empty(self) -> str:
        """Return the fingerprint of an empty sequence."""
        return self._each(lambda lane, prime, base: "0L")

    def single(self, *fields: str) -> str:
        """Return the fingerprint of a single item. Its fields must be non-null."""
        item = ", ".join(fields)
        return self._each(
            lambda lane, prime, base: f"pmod(xxhash64({base}, {item}), {prime})"
        )

    def shifted(self, fingerprint: str, offset: str) -> str:
        """Return the contribution of a subsequence starting at `offset` to the full fingerprint."""
        return self.joined(self.empty(), offset, fingerprint)

    def summed(self, sum_lane: Callable[[str], str]) -> str:
        """Return the full fingerprint from the per-lane sums of its `shifted` parts."""
        return self._each(lambda lane, prime, base: f"{sum_lane(lane)} % {prime}")

    def joined(self, first: str, first_length: str, second: str) -> str:
        """Return the fingerprint of the concatenation of two sequences."""

        def combine_lane(lane: str, prime: int, base: int) -> str:
            shifted_expr = f"{second}.{lane}"
            for bit in range(self._bits):
                factor = f"if(getbit({first_length}, {bit}) = 1, {pow(base, 1 << bit, prime)}, 1)"
                shifted_expr = f"{shifted_expr} * {factor} % {prime}"
            return f"({first}.{lane} + {shifted_expr}) % {prime}"

        return self._each(combine_lane)

    def _each(self, build_expr: Callable[[str, int, int], str]) -> str:
        lanes = zip(self.lanes, self._primes, self._points, strict=True)
        return f"struct({', '.join(f'{build_expr(*lane)} AS {lane[0]}' for lane in lanes)})"
