"""Keyed, format-preserving permutations of integer ranges and strings."""

import hashlib
import math
from collections.abc import Sequence

ROUNDS = 10


class Permutation:
    """A family of permutations derived from a secret key. Set `inverse` to invert them."""

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._step = -1 if inverse else 1

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute `value` within `range(size)`. Each tweak selects its own permutation.

        A Feistel network defines a secret ordering of the range, and each value maps to its
        successor in that ordering, so there are no fixed points unless `size` is 1.
        """
        prefix = self._key + f"{tweak}/{size:x}/".encode()
        position = _encipher(value, size, prefix, range(ROUNDS))
        return _encipher(
            (position + self._step) % size, size, prefix, range(ROUNDS)[::-1]
        )

    def string(self, value: str, alphabets: Sequence[str], tweak: str) -> str:
        """Permute `value` within the set of strings whose i-th character is in `alphabets[i]`."""
        rank = 0
        for character, alphabet in zip(value, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(character)
        pattern = "".join(alphabet[0] for alphabet in alphabets)
        rank = self.number(rank, math.prod(map(len, alphabets)), f"{tweak}/{pattern}")
        characters = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            characters.append(alphabet[index])
        return "".join(reversed(characters))


def _encipher(value: int, size: int, prefix: bytes, rounds: range) -> int:
    """Apply a balanced Feistel network until the result is below `size` (cycle walking).

    To decrypt, pass the same rounds in reverse order.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    half_bytes = (half_bits + 7) // 8
    mask = (1 << half_bits) - 1
    while True:
        left, right = value >> half_bits, value & mask
        for round_index in rounds:
            message = prefix + bytes([round_index]) + right.to_bytes(half_bytes)
            round_output = int.from_bytes(hashlib.shake_256(message).digest(half_bytes))
            left, right = right, left ^ (round_output & mask)
        value = right << half_bits | left
        if value < size:
            return value
