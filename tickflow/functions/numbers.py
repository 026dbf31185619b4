"""Number parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or scientific notation with optional surrounding spaces. A cast alone would also accept
# "NaN", "12.5d" and hexadecimal numbers.
_NUMBER_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)? *\z"

_LIMB_DIGITS = 18
_LIMB_BASE = 10**_LIMB_DIGITS
_MAX_DOUBLE_LIMBS = 18


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def parse_number(text: Column) -> Column:
    """Parse a string to the nearest double, returning null if invalid and infinity on overflow."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def format_two_decimals(value: Column) -> Column:
    """Format a finite double's exact binary value to two decimals (half-even, sign preserved).

    `format_string` rounds the shortest decimal representation instead, turning 2.675 into 2.68.
    `format_number` is exact only while that representation is still precise to two decimals.
    """
    magnitude = F.abs(value)
    cents = F.rint(magnitude % 1 * 100).cast("int")
    integer_part = magnitude - magnitude % 1 + F.floor(cents / 100)
    sign = F.when(value < 0, "-").otherwise("")
    return F.when(
        magnitude < 1e12, F.call_function("format_number", value, F.lit("0.00"))
    ).otherwise(
        F.format_string(
            "%s%s.%02d", sign, _format_exact_integer(integer_part), cents % 100
        )
    )


def _format_exact_integer(value: Column) -> Column:
    """Format a positive integral double exactly by doubling its mantissa in decimal limbs."""
    exponent = F.greatest(F.floor(F.log2(value)) - 55, F.lit(0)).cast("int")
    mantissa = (value / F.pow(2.0, exponent)).cast("long")
    zeros = F.array_repeat(F.lit(0).cast("long"), _MAX_DOUBLE_LIMBS - 1)

    def double_limbs(limbs: Column, _: Column) -> Column:
        def double_with_carry(limb: Column, index: Column) -> Column:
            carry = F.when(F.get(limbs, index + 1) >= _LIMB_BASE // 2, 1).otherwise(0)
            return limb * 2 % _LIMB_BASE + carry

        return F.transform(limbs, double_with_carry)

    limbs = F.aggregate(
        F.array_repeat(F.lit(0), exponent),
        F.array_append(zeros, mantissa),
        double_limbs,
    )
    padded = F.transform(
        limbs, lambda limb: F.lpad(limb.cast("string"), _LIMB_DIGITS, "0")
    )
    return F.ltrim(F.array_join(padded, ""), F.lit("0"))
