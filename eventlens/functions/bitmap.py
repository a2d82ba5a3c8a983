"""The one-hash visitor bitmap: map a user id to one of 2^29 slots.

The hash folds ``h = h * 25 + code`` over the characters of the decimal user
id in wrapping 32-bit arithmetic and keeps the low 29 bits.  Because 2^29
divides 2^32, reducing modulo 2^29 after every step gives the same low bits,
and keeps every intermediate value small enough for checked long arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the bitmap: 2^29 slots, hash multiplier 25.
SLOT_BITS = 29
HASH_MULTIPLIER = 25

# A long has at most 19 digits and a sign.
_MAX_DECIMAL_CHARS = 20


def bitmap_slot(user_id: Column | str, bits: int = SLOT_BITS, multiplier: int = HASH_MULTIPLIER) -> Column:
    """Slot of ``user_id`` in a ``2^bits`` one-hash bitmap; null for a null id.

    The fold is unrolled over the longest possible decimal text.  Positions
    past the end multiply by one and add ``ascii('') = 0``, so they leave the
    hash unchanged; the expression stays linear in size and fully code-generated.
    """
    text = (F.col(user_id) if isinstance(user_id, str) else user_id).cast("string")
    n = F.length(text)
    modulus = F.lit(1 << bits).cast("long")
    h = F.lit(0).cast("long")
    for i in range(1, _MAX_DECIMAL_CHARS + 1):
        step = F.when(n >= i, F.lit(multiplier).cast("long")).otherwise(F.lit(1).cast("long"))
        h = F.pmod(h * step + F.ascii(F.substring(text, i, 1)).cast("long"), modulus)
    return F.when(text.isNotNull(), h)
