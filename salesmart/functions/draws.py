"""Deterministic random column generators.

Each value is a hash of the row key, a salt and the seed. Unlike ``rand(seed)``, it stays the
same when rows are reordered, repartitioned or recomputed after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class UniformSampler:
    """Uniform sampler keyed on the ``key`` column. Different salts give independent samples."""

    key: str
    seed: int = DEFAULT_SEED

    def unit(self, salt: str) -> Column:
        """Sample a double in ``[0, 1)``."""
        bits = F.xxhash64(self.key, F.xxhash64(F.lit(salt), F.lit(self.seed)))
        return F.shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )

    def below(self, salt: str, bound: int | Column) -> Column:
        """Sample an integer in ``[0, bound)``."""
        return F.floor(self.unit(salt) * bound)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        return (self.below(salt, high - low + 1) + low).cast("int")

    def real(self, salt: str, low: float | Column, high: float | Column) -> Column:
        """Sample a double between ``low`` and ``high``."""
        return self.unit(salt) * (high - low) + low

    def day(self, salt: str, start_date: date, end_date: date) -> Column:
        """Sample a date between ``start_date`` and ``end_date``, inclusive."""
        return F.date_add(
            F.lit(start_date), self.integer(salt, 0, (end_date - start_date).days)
        )

    def choice(self, salt: str, values: Sequence) -> Column:
        """Sample one element from a short list of values."""
        return F.element_at(F.lit(list(values)), self.integer(salt, 1, len(values)))
