"""Deterministic random values derived from a seed, a row key and a draw name.

Spark's ``rand`` depends on partitioning. Hash-based values are stable across repartitioning and
task retries.
"""

import hashlib
from dataclasses import dataclass


@dataclass(frozen=True)
class KeyedRandom:
    """Builds independent random draws for each row, keyed by the SQL expression ``key``."""

    seed: int
    key: str

    def fraction(self, name: str) -> str:
        """Draw a uniform double in ``[0, 1)``."""
        return f"(shiftrightunsigned({self._bits(name)}, 11) * {2**-53!r}d)"

    def between(self, name: str, low: float | str, high: float | str) -> str:
        """Draw a uniform double between ``low`` and ``high``."""
        return f"({low} + {self.fraction(name)} * ({high} - {low}))"

    def whole(self, name: str, low: int | str, high: int | str) -> str:
        """Draw a uniform integer between ``low`` and ``high``, inclusive."""
        return f"int({low} + pmod({self._bits(name)}, 1L + {high} - {low}))"

    def uuid(self) -> str:
        """Generate a deterministic version 4 UUID."""

        def hex_digits(group: int, width: int) -> str:
            return f"lpad(hex({self._bits(f'uuid {group}')} & {16**width - 1}L), {width}, '0')"

        groups = f"{hex_digits(1, 8)}, '-', {hex_digits(2, 4)}, '-4', {hex_digits(3, 3)}, '-a', {hex_digits(4, 3)}"
        return f"lower(concat({groups}, '-', {hex_digits(5, 12)}))"

    def _bits(self, name: str) -> str:
        salt = int.from_bytes(
            hashlib.sha256(f"{self.seed}:{name}".encode()).digest()[:7]
        )
        return f"xxhash64({self.key}, {salt}L)"
