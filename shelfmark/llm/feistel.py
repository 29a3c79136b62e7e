"""A keyed permutation over an integer range of any size, built on a Feistel network."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field
from math import isqrt, prod

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Follows Black and Rogaway, "Ciphers with arbitrary finite domains" (2002), with keyed BLAKE2b as round function.

    Each combination of ``tweak`` and domain size selects an independent permutation.
    """

    key: bytes = field(repr=False)

    def shift(self, value: int, size: int, tweak: str, step: int = 1) -> int:
        """Return the number ``step`` positions after ``value`` in a keyed cyclic ordering of ``range(size)``.

        Unlike plain encryption, this has no fixed points. A step of -1 inverts a step of 1.
        """
        position = self._walk(value, size, tweak, backwards=False)
        return self._walk((position + step) % size, size, tweak, backwards=True)

    def shift_digits(
        self, digits: Sequence[int], radices: Sequence[int], tweak: str, step: int = 1
    ) -> list[int]:
        """Apply ``shift`` to the digits of a mixed-radix number."""
        value = 0
        for digit, radix in zip(digits, radices):
            value = value * radix + digit
        value = self.shift(value, prod(radices), tweak, step)
        shifted = []
        for radix in reversed(radices):
            value, digit = divmod(value, radix)
            shifted.append(digit)
        return shifted[::-1]

    def _walk(self, value: int, size: int, tweak: str, backwards: bool) -> int:
        """Permute over the smallest square domain covering ``size``, cycle-walking until the result is in range."""
        modulus = isqrt(size - 1) + 1
        keyed_hash = hashlib.blake2b(
            f"{tweak}|{size}|".encode(), key=hashlib.sha256(self.key).digest()
        )

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hash.copy()
            hasher.update(b"%d|%d" % (round_index, half))
            return int.from_bytes(hasher.digest())

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(ROUNDS):
                if backwards:
                    left, right = (
                        right - round_function(ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            if (value := left * modulus + right) < size:
                return value
