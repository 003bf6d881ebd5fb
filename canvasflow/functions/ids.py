"""Long user ids in fewer bytes, for sending and comparing them.

An id is 88 random letters in base64, so the ids take most of what a log's
shuffle sends, and no codec of a shuffle makes random letters shorter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _base64(packed: Column) -> Column:
    """Base64 in one line; Spark breaks it after 76 letters."""
    return F.replace(F.base64(packed), F.lit("\r\n"), F.lit(""))


def packed_id(user_id: str) -> Column:
    """The id as bytes: six bits for each letter of a base64 text, any other text as it is."""
    text = F.col(user_id)
    letters = F.try_to_binary(text, F.lit("base64"))
    return F.when(_base64(letters) == text, F.concat(F.lit(b"\x01"), letters)).otherwise(
        F.concat(F.lit(b"\x00"), text.cast("binary")))


def unpacked_id(packed: str) -> Column:
    """The id that ``packed_id`` packed."""
    rest = F.expr(f"substring({packed}, 2)")
    return F.when(F.substring(packed, 1, 1) == F.lit(b"\x01"), _base64(rest)).otherwise(rest.cast("string"))


def id_digest(user_id: str) -> Column:
    """Half of the id's SHA-256, 16 bytes, where users only need telling apart."""
    return F.substring(F.unhex(F.sha2(user_id, 256)), 1, 16)
