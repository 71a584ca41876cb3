"""Document fingerprints by winnowing hashes of word n-grams.

Of every window of consecutive n-gram hashes the smallest is kept, the rightmost of equal
ones. Two texts that share a passage of ``GRAM_WORDS + WINDOW_GRAMS - 1`` words therefore
share a hash, and its positions lead to the passage. Very long words, as in scripts without
spaces, count as one word for each character. Short texts also get hashes of character n-grams.
All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW_GRAMS = 10
# Words of this many characters are taken apart.
LONG_WORD = 30
# Texts of fewer words than this also have marks of characters; seven shared ones suffice.
FEW_WORDS = 60
GRAM_CHARACTERS, WINDOW_CHARACTER_GRAMS = 5, 3
_POSITION_BITS = 31
_LAST = (1 << _POSITION_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _words(text: Column) -> Column:
    def taken_apart(words: Column) -> Column:
        single = F.flatten(F.transform(words, lambda w: F.when(F.length(w) >= LONG_WORD, _characters(w)).otherwise(F.array(w))))
        return F.when(F.exists(words, lambda w: F.length(w) >= LONG_WORD), single).otherwise(words)

    return _let(F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\t-\r]+"), lambda w: w != ""), taken_apart)


def fingerprint(text: Column, gram_words: int = GRAM_WORDS, window_grams: int = WINDOW_GRAMS) -> Column:
    """The selected word n-grams of a text as an array of (hash, position), by position.

    ``position`` is the number of words before the n-gram. NULL texts and texts without
    words have an empty fingerprint; a text with fewer words than an n-gram has one n-gram
    of all its words.
    """
    return _marks(_words(text), gram_words, window_grams)


def full_fingerprint(text: Column) -> Column:
    """``fingerprint`` and, if the text has few words, the marks of its characters.

    White space counts as characters too. Such a mark has a negative hash, and its position is the
    number of characters before it. An empty text has no marks.
    """
    characters = F.when(F.size(_words(text)) < FEW_WORDS, _characters(text))
    fine = _marks(F.coalesce(characters, F.array().cast("array<string>")), GRAM_CHARACTERS, WINDOW_CHARACTER_GRAMS)
    fine = F.transform(fine, lambda m: F.struct((-m["hash"] - 1).alias("hash"), m["position"].alias("position")))
    return F.concat(fingerprint(text), fine)


def _marks(units: Column, gram_words: int, window_grams: int) -> Column:
    """The selected n-grams of a sequence of words or characters."""

    def grams(words: Column) -> Column:
        # Hash above, distance from the end below: the least of equal hashes is the rightmost.
        hashed = F.transform(
            F.slice(words, F.lit(1), F.greatest(F.size(words) - (gram_words - 1), F.least(F.size(words), F.lit(1)))),
            lambda word, i: F.shiftleft(
                F.shiftrightunsigned(F.xxhash64(word, *(F.get(words, i + j) for j in range(1, gram_words))), 32), _POSITION_BITS
            ) + (F.lit(_LAST) - i),
        )
        return _let(hashed, winnowed)

    def winnowed(keys: Column) -> Column:
        windows = F.greatest(F.size(keys) - (window_grams - 1), F.least(F.size(keys), F.lit(1)))
        return F.array_distinct(
            F.transform(F.slice(keys, F.lit(1), windows), lambda _, i: F.array_min(F.slice(keys, i + 1, F.lit(window_grams))))
        )

    return F.transform(
        _let(units, grams),
        lambda k: F.struct(
            F.shiftright(k, _POSITION_BITS).alias("hash"), (F.lit(_LAST) - k.bitwiseAND(_LAST)).cast("int").alias("position")
        ),
    )


def fingerprint_text(marks: Column) -> Column:
    """A fingerprint as text: ``hash@position`` of each n-gram, the hash in hexadecimal digits."""
    return F.array_join(F.transform(marks, lambda m: F.concat(F.hex(m["hash"]), F.lit("@"), m["position"])), " ")


def likeness(one: Column, two: Column) -> Column:
    """Share of the hashes of two fingerprints that both have, 0 to 1; two empty ones are alike.

    Marks of characters count only if both have some.
    """
    fine = F.exists(one["hash"], lambda h: h < 0) & F.exists(two["hash"], lambda h: h < 0)
    first, second = (F.when(fine, m["hash"]).otherwise(F.filter(m["hash"], lambda h: h >= 0)) for m in (one, two))
    shared = F.size(F.array_intersect(first, second))
    every = F.size(F.array_union(first, second))
    return F.when(every == 0, 1.0).otherwise(shared / every)
