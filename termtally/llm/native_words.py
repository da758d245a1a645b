"""Words of a text as a Spark array, without leaving the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Digits, letters a-z and every character beyond ASCII make up words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def folded_words(text: Column) -> Column:
    """The words of ``text`` in order, A-Z as a-z; none for a null text."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(folded, F.lit(WORD), F.lit(0))


def phrase_hash(words: Column, start: Column, offsets) -> Column:
    """One 64-bit hash of the words at ``start`` plus each offset; places past
    the end count as absent."""
    return F.xxhash64(*[F.get(words, start + offset) for offset in offsets])
