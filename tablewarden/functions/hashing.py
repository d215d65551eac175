"""Deterministic hashes for integer keys that preserve data types and nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    shiftleft,
    shiftright,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

# 64-bit FNV-1a parameters. The FNV prime is 2**40 + 435.
_FNV_OFFSET_BASIS = 0xCBF29CE484222325
_FNV_PRIME_SHIFT = 40
_FNV_PRIME_LOW_BITS = 435


def _long_literal(value: int) -> Column:
    return expr(f"{value}L")


def fnv1a_64(value: Column) -> Column:
    """Compute the signed FNV-1a hash of a bigint's eight little-endian bytes.

    ANSI arithmetic raises on overflow, so the state is split at the prime's high bit into 40-bit
    and 24-bit parts, which can process two consecutive bytes without overflowing. The loop is
    unrolled because generated code is dozens of times faster than `aggregate` with a lambda.
    """
    low_bits = 2**_FNV_PRIME_SHIFT - 1
    low_mask = _long_literal(low_bits)
    high_mask = _long_literal(2 ** (64 - _FNV_PRIME_SHIFT) - 1)
    zero = _long_literal(0)
    byte_mask = _long_literal(0xFF)
    factor = _long_literal(_FNV_PRIME_LOW_BITS)
    # Coalesce null to zero and restore it at the end to avoid a null check in every step.
    non_null_value = coalesce(value, zero)
    null_or_zero = value.bitwiseAND(zero)

    def xor_byte(state: Column, byte_index: int) -> Column:
        return state.bitwiseXOR(
            shiftright(non_null_value, 8 * byte_index).bitwiseAND(byte_mask)
        )

    low = _long_literal(_FNV_OFFSET_BASIS & low_bits)
    high = _long_literal(_FNV_OFFSET_BASIS >> _FNV_PRIME_SHIFT)
    for byte_index in range(0, 8, 2):
        first_product = xor_byte(low, byte_index) * factor
        mixed = xor_byte(first_product, byte_index + 1)
        second_product = mixed * factor
        carry = shiftright(second_product, _FNV_PRIME_SHIFT)
        high = (high * (factor * factor) + first_product + mixed + carry).bitwiseAND(
            high_mask
        )
        low = second_product.bitwiseAND(low_mask)
    return shiftleft(high, _FNV_PRIME_SHIFT).bitwiseOR(low).bitwiseOR(null_or_zero)


def murmur3_32(value: Column) -> Column:
    """Compute the signed 32-bit x86 Murmur3 hash (seed 42) of an int's four little-endian bytes."""
    return when(value.isNotNull(), F.hash(value))


def row_digest(*columns: str) -> Column:
    """Compute a SHA-256 digest of the columns, for use when raw values must not be stored."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def set_fingerprint(*columns: str) -> Column:
    """Aggregate a group of distinct rows into an order-independent fingerprint.

    The 128-bit fingerprint allows sets to be compared without collecting their rows.
    """
    partial_hashes = (bit_xor(xxhash64(lit(seed), *columns)) for seed in (1, 2))
    return concat(*(lpad(lower(F.hex(part)), 16, "0") for part in partial_hashes))
