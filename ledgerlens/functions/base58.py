"""Base58Check addresses decoded with Column arithmetic, inside the JVM.

A reported address is 34 Base58 digits encoding a 25-byte big-endian number: a version byte,
the 20-byte account and a 4-byte checksum. That number needs 200 bits, more than any Spark
numeric type holds, so it is built as five 40-bit limbs. Each limb starts as a sum of 34
products ``digit * (limb of 58**k)``, which stays below 2**52, and the carries are then
propagated from the lowest limb up. Every step is a bigint or array expression evaluated in
the JVM: no Python runs per row, and malformed input gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Base58 alphabet (no 0, O, I or l), in digit order.
ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
LENGTH = 34
LIMB_BITS = 40
LIMBS = 5  # 5 * 40 = 200 bits = 25 bytes
_MASK = (1 << LIMB_BITS) - 1
_VALID = rf"^[{ALPHABET}]{{{LENGTH}}}$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _weight_limbs(position: int) -> list[int]:
    """Limbs, least significant first, of the place value of the digit at ``position``."""
    weight = 58 ** (LENGTH - 1 - position)
    return [(weight >> (LIMB_BITS * j)) & _MASK for j in range(LIMBS)]


def _limb_sum_sql(digits: str, limb: int) -> str:
    """SQL summing ``digit * (limb of its place value)`` over the 34 digits."""
    weights = ", ".join(f"{_weight_limbs(i)[limb]}L" for i in range(LENGTH))
    return (
        f"aggregate(zip_with({digits}, array({weights}), (d, w) -> CAST(d AS BIGINT) * w), "
        f"CAST(0 AS BIGINT), (acc, x) -> acc + x)"
    )


def with_base58check(
    df: DataFrame,
    address: str,
    hex_col: str = "hex_address",
    ok_col: str = "checksum_ok",
) -> DataFrame:
    """Add the decoded ``0x`` account and a checksum flag for the Base58Check ``address``.

    Surrounding white space is ignored. ``hex_col`` is ``0x`` and the 20 account bytes in
    lower-case hex; ``ok_col`` says whether the last 4 bytes equal the start of the double
    SHA-256 of the first 21. Anything that is not exactly 34 Base58 digits gives
    ``(NULL, false)``.

    Three projections: the digits as one array, the five limb sums as one array, then the
    carries and the hex text. Few intermediate columns keep query planning cheap when the
    result is joined. The sums come out of an ``explode`` of one element, which filters on the
    result don't pass: pushed below the sums, a filter would work them out anew for every use.
    """
    tmp = "_b58"
    staged = df.withColumn(f"{tmp}_text", strip_space(F.col(address)))
    staged = staged.withColumns(
        {
            f"{tmp}_valid": F.coalesce(F.col(f"{tmp}_text").rlike(_VALID), F.lit(False)),
            f"{tmp}_digits": F.expr(
                f"transform(sequence(1, {LENGTH}), "
                f"i -> instr('{ALPHABET}', substr({tmp}_text, i, 1)) - 1)"
            ),
        }
    )
    limb_sums = F.array(*[F.expr(_limb_sum_sql(f"{tmp}_digits", j)) for j in range(LIMBS)])
    staged = staged.select("*", F.explode(F.array(limb_sums)).alias(f"{tmp}_sums"))
    sums = F.col(f"{tmp}_sums")
    # Carry propagation, lowest limb first: v_j = s_j + (v_{j-1} >> 40).
    v = [sums[0]]
    for j in range(1, LIMBS):
        v.append(sums[j] + F.shiftright(v[j - 1], LIMB_BITS))
    limbs = [v[j] if j == LIMBS - 1 else v[j].bitwiseAND(F.lit(_MASK)) for j in range(LIMBS)]
    staged = staged.withColumn(
        f"{tmp}_hex",
        F.concat(*[F.lpad(F.lower(F.hex(limb)), LIMB_BITS // 4, "0") for limb in reversed(limbs)]),
    )
    hex50 = F.col(f"{tmp}_hex")
    valid = F.col(f"{tmp}_valid")
    digest = F.sha2(F.unhex(F.sha2(F.unhex(F.substring(hex50, 1, 42)), 256)), 256)
    staged = staged.withColumns(
        {
            hex_col: F.when(valid, F.concat(F.lit("0x"), F.substring(hex50, 3, 40))),
            ok_col: F.when(valid, F.substring(digest, 1, 8) == F.substring(hex50, 43, 8)).otherwise(
                F.lit(False)
            ),
        }
    )
    return staged.drop(*[c for c in staged.columns if c.startswith(tmp + "_")])


def hex_to_base58check(hex_address: str, version: int = 0x41) -> str:
    """Encode a ``0x`` account as a Base58Check address (driver-side, for building inputs)."""
    import hashlib

    body = bytes([version]) + bytes.fromhex(hex_address[2:])
    check = hashlib.sha256(hashlib.sha256(body).digest()).digest()[:4]
    n = int.from_bytes(body + check, "big")
    out = ""
    while n:
        n, r = divmod(n, 58)
        out = ALPHABET[r] + out
    return out.rjust(LENGTH, ALPHABET[0])
