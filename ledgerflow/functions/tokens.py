"""Tokens in place of ids: they join like the ids, and only the key turns them back.

An id's two halves go through four rounds of a Feistel network with a SHA-256 round
function, a permutation of all 64-bit numbers.  So different ids always have different
tokens, and no table of them is needed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 4
HALF = (1 << 32) - 1


def _round_secrets(key: str) -> list[Column]:
    """A secret for each round; plans and logs show these, never the key."""
    return [F.lit(hashlib.sha256(f"{i}:{key}".encode()).hexdigest()) for i in range(ROUNDS)]


def _permute(value: Column, secrets: list[Column]) -> Column:
    def mix(halves: Column, secret: Column) -> Column:
        digest = F.sha2(F.concat(secret, halves["right"].cast("string")), 256)
        mask = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
        return F.struct(halves["right"].alias("left"), halves["left"].bitwiseXOR(mask).alias("right"))

    halves = F.struct(F.shiftrightunsigned(value, 32).alias("left"), value.bitwiseAND(F.lit(HALF)).alias("right"))
    # The halves change places once more at the end, so the same rounds in reverse order undo the network.
    return F.aggregate(F.array(*secrets), halves, mix, lambda h: F.shiftleft(h["right"], 32).bitwiseOR(h["left"]))


def token(value: Column, key: str) -> Column:
    """The token (bigint) of an id under ``key``; null for null."""
    value = value.cast("bigint")
    return F.when(value.isNotNull(), _permute(value, _round_secrets(key)))


def id_of(value: Column, key: str) -> Column:
    """The id that ``token`` turned into ``value`` under the same key."""
    return F.when(value.isNotNull(), _permute(value, _round_secrets(key)[::-1]))
