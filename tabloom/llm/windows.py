"""Word windows of a text inside Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.llm.tables import let

SPACE = r"[\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def window_hashes(words: Column, window: int) -> Column:
    """A 64-bit hash of each run of ``window`` words, in order; none if there are fewer words.

    Hashes of runs are joined in pairs to hashes of runs twice as long, so a
    window costs a few steps, not one for each of its words.
    """
    def joined(hashes: Column, shift: int) -> Column:
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + shift))))

    def whole(w: Column) -> Column:
        hashes, reach = F.transform(w, lambda x: F.xxhash64(x)), 1
        while reach < window:
            shift = min(reach, window - reach)
            hashes, reach = joined(hashes, shift), reach + shift
        return F.slice(hashes, 1, F.greatest(F.size(w) - window + 1, F.lit(0)))

    return let(words, whole)
