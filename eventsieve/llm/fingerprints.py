"""Document fingerprints by winnowing, in built-in expressions only.

A short word is one token.  A longer one, or a text without spaces, has a token
starting at every character, so that tokens do not depend on what comes before.
Every run of tokens is hashed.  Of each window of consecutive run hashes the
smallest is kept, the rightmost of equal ones, with its position.  Two texts
that share a passage of at least ``grams + window - 1`` tokens therefore share
the hash of a fingerprint entry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Most characters of a token; longer words have a token of this many at every character.
TOKEN_CHARACTERS = 8
_CHARACTER = r"[^\x20\x09-\x0D]"
# The group is the token.  The match moves on by one character while more than a
# token is left of the word, and else to the word's end.
_TOKEN = (rf"(?=({_CHARACTER}{{1,{TOKEN_CHARACTERS}}}))"
          rf"(?:{_CHARACTER}(?={_CHARACTER}{{{TOKEN_CHARACTERS}}})|{_CHARACTER}{{1,{TOKEN_CHARACTERS}}})")
# Positions start again from 0 after this many bits; hashes are not affected.
_PLACE_BITS = 24


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _joined(values: Column, by: int, combine) -> Column:
    """Combine each value with the one ``by`` places later; ``by`` or fewer values stay as they are."""

    def pairs(v: Column) -> Column:
        left = F.greatest(F.size(v) - by, F.lit(0))
        both = F.zip_with(F.slice(v, F.lit(1), left), F.slice(v, F.lit(by + 1), left), combine)
        return F.when(F.size(v) > by, both).otherwise(v)

    return _once(values, pairs)


def winnow(text: Column, doublings: int = 1, window_doublings: int = 2) -> Column:
    """Fingerprint of a text: array of longs, hash in the high bits, position in the low.

    Runs have ``2**doublings`` tokens and windows ``2**window_doublings``
    runs.  A shorter text is hashed as far as it goes.  A null, empty or blank
    text has an empty fingerprint; equal texts have equal ones.
    """
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), F.lit(1))
    hashes = F.transform(tokens, lambda t: F.xxhash64(t))
    for i in range(doublings):
        hashes = _joined(hashes, 1 << i, lambda a, b: F.xxhash64(a, b))
    low = (1 << _PLACE_BITS) - 1
    placed = F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR((F.lit(low) - i.bitwiseAND(F.lit(low))).cast("long")))
    for i in range(window_doublings):
        placed = _joined(placed, 1 << i, lambda a, b: F.least(a, b))
    return F.array_distinct(placed)


def entry_hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, _PLACE_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints' distinct hashes that both have (0 to 1).

    ``a`` and ``b`` come from :func:`entry_hashes`.  Two empty ones are alike.
    """

    def share(sides: Column) -> Column:
        a, b = sides["a"], sides["b"]
        total = F.size(a) + F.size(b)
        return _once(F.size(F.array_intersect(a, b)),
                     lambda both: F.when(total == 0, F.lit(1.0)).otherwise(both / (total - both)))

    return _once(F.struct(a.alias("a"), b.alias("b")), share)


def fingerprint_text(fingerprint: Column) -> Column:
    """A short printable form: equal fingerprints, and only those, print alike."""
    return F.sha2(F.array_join(fingerprint.cast("array<string>"), ","), 256)
