"""Record ids: random and repeatable version 4 UUIDs, and the key check of the user table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hex digits in any case, anchored with \A and \z so a trailing newline does not pass.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

VALID = "valid"
NULL_KEY = "null_key"
INVALID_KEY = "invalid_key"


def is_uuid(c: Column) -> Column:
    """True when ``c`` is UUID text, false for anything else including NULL."""
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def key_status(key: Column) -> Column:
    """``null_key`` when there is no key, ``invalid_key`` when it is not a UUID, else ``valid``."""
    return (
        F.when(key.isNull(), F.lit(NULL_KEY))
        .when(~is_uuid(key), F.lit(INVALID_KEY))
        .otherwise(F.lit(VALID))
    )


def normalized_key(key: Column) -> Column:
    """The key in lower case when it is a UUID, else NULL; upper- and lower-case spellings merge."""
    return F.when(is_uuid(key), F.lower(key))


def random_uuid() -> Column:
    """A fresh random version 4 UUID per row, lower case.

    It changes whenever the plan is recomputed, so jobs write rows carrying it before anything reads
    them twice.
    """
    return F.expr("uuid()")


def seeded_uuid(seed: Column, namespace: str = "user:") -> Column:
    """A repeatable UUID-shaped id from ``md5(namespace || seed)``, with the version 4 and variant digits set.

    h = md5 hex; id = h[1..8] '-' h[9..12] '-4' h[14..16] '-8' h[18..20] '-' h[21..32] (1-based).
    """
    h = F.md5(F.concat(F.lit(namespace), seed.cast("string")))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-8"),
        F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )
