"""Keyed permutations of finite integer ranges, and format-preserving encryption of strings.

The construction is the Feistel network with cycle walking of Black and Rogaway (CT-RSA 2002), with
SHAKE-256 as the round function.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from hashlib import shake_256
from math import isqrt, prod

MIN_KEY_BYTES = 16

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A cipher that defines one permutation per domain size and tweak. Set `inverse` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def __post_init__(self):
        if len(self.key) < MIN_KEY_BYTES:
            raise ValueError(f"the key must have at least {MIN_KEY_BYTES} bytes")

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute an integer within the range 0 to `domain_size - 1`."""
        modulus = isqrt(domain_size - 1) + 1
        keyed_hash = shake_256(
            b"%d:%b%d:%b:" % (len(self.key), self.key, domain_size, tweak.encode())
        )

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hash.copy()
            hasher.update(b"%x:%x" % (round_index, half))
            return int.from_bytes(hasher.digest(modulus.bit_length() // 8 + 16))

        # The network permutes modulus**2 values, which may exceed the domain, so cycle-walk into it.
        while True:
            left, right = divmod(value, modulus)
            if self.inverse:
                for round_index in reversed(range(_ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size:
                return value

    def digits(
        self, digits: Sequence[int], radices: Sequence[int], tweak: str
    ) -> list[int]:
        """Permute a mixed-radix number, given as digits that are each below their radix."""
        value = 0
        for digit, radix in zip(digits, radices):
            value = value * radix + digit
        value = self.number(value, prod(radices), tweak)
        result = []
        for radix in reversed(radices):
            value, digit = divmod(value, radix)
            result.append(digit)
        return result[::-1]

    def text(self, text: str, alphabets: Sequence[str], tweak: str) -> str:
        """Permute a string, keeping each character in its alphabet. Others are left unchanged."""
        alphabet_by_char = {
            char: alphabet for alphabet in alphabets for char in alphabet
        }
        eligible_chars = [char for char in text if char in alphabet_by_char]
        indices = [alphabet_by_char[char].index(char) for char in eligible_chars]
        permuted = iter(
            self.digits(
                indices, [len(alphabet_by_char[char]) for char in eligible_chars], tweak
            )
        )
        return "".join(
            alphabet_by_char[char][next(permuted)] if char in alphabet_by_char else char
            for char in text
        )
