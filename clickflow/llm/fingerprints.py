"""Document fingerprints that tell how much two versions of a text differ, and in which pieces.

A text is cut into paragraphs, long ones further at ends of sentences, and what
is still long at places that its characters decide. Each piece has a 64-bit key: 40 bits of its hash and a 24-bit check on them.
The keys are dealt into groups of a few, and each group has an invertible Bloom
lookup sketch: every key is added, by exclusive or, to one cell in each of five tables.
A cell whose check is right holds one key; taking it out of its other cells lays
more keys open, until all are recovered. A group gets the smallest sketch that gives back all of its keys.

Subtracting the sketches of two texts removes the keys they share, and peeling
recovers those that differ. If they are too many for the sketch, the keys of both
are entered into larger ones, which is tried again. So two stored fingerprints are
all that a comparison needs.

Everything is a column expression, so texts and sketches never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STOPS = ".!?。！？．｡।॥؟۔።፧፨។៕"  # of many scripts
_IN = rf"[^\n{STOPS}]"
# After 120 characters a piece ends with the sentence or line, if that is at most 120 more. Else it ends where a character
# comes back after one other, so that cuts fall in the same places again after an edit; without such a place, after a
# white space, and at the latest after about 240 characters.
PIECES = (
    rf"[^\n]{{1,120}}+(?:{_IN}{{0,120}}+(?!{_IN})[{STOPS}]*|{_IN}{{0,120}}?({_IN}){_IN}\1|{_IN}{{0,120}}?\s|{_IN}{{0,120}})"
)
CHECK_BITS = 24
TABLES = 5  # one for each byte of the hash, so that different keys are apart in some table
WIDTHS = (4, 16, 256)  # cells of each table in a sketch, and in the larger ones tried after it
ROUNDS = 8  # of taking out all keys that lie open; a sketch that needs more counts as too small
GROUP_KEYS = 10  # keys that share a sketch, at most on average


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once, however often ``then`` names it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _check(payload: Column) -> Column:
    return F.xxhash64(payload).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))


def piece_keys(text: Column) -> Column:
    """The distinct keys of a text's pieces. A null text has none."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECES), F.lit(0))

    def key(piece: Column) -> Column:
        payload = F.shiftrightunsigned(F.xxhash64(piece), CHECK_BITS)
        return F.shiftleft(payload, CHECK_BITS).bitwiseOR(_check(payload))

    return F.array_distinct(F.transform(pieces, key))


def _toggled(cells: Column, key: Column) -> Column:
    """A sketch after a key is added, or taken out if it is there: both are the same exclusive or."""
    width = F.floor(F.size(cells) / TABLES).cast("int")

    def place(table: int) -> Column:
        byte = F.shiftrightunsigned(key, CHECK_BITS + 8 * table)
        return width * table + byte.bitwiseAND((width - 1).cast("long")).cast("int")

    places = F.array(*(place(table) for table in range(TABLES)))
    change = lambda at: F.transform(cells, lambda c, i: F.when(F.array_contains(at, i), c.bitwiseXOR(key)).otherwise(c))
    return _let(places, change)


def sketch(keys: Column, width: Column) -> Column:
    """The cells of all tables, one table after the other. ``width``, the cells of a table, is a power of two up to 256."""
    return F.aggregate(keys, F.array_repeat(F.lit(0).cast("long"), width * TABLES), _toggled)


def _is_key(cell: Column) -> Column:
    return (cell != 0) & (_check(F.shiftrightunsigned(cell, CHECK_BITS)) == cell.bitwiseAND(F.lit((1 << CHECK_BITS) - 1)))


def peeled(cells: Column) -> Column:
    """The keys that a sketch, or the difference of two, gives back; null if some stay mixed up."""

    def take_out(state: Column, _: Column) -> Column:
        def without(keys: Column) -> Column:
            left = F.aggregate(keys, state["cells"], _toggled)
            return F.when(F.size(keys) == 0, state).otherwise(F.struct(left.alias("cells"), F.concat(state["keys"], keys).alias("keys")))

        return _let(F.array_distinct(F.filter(state["cells"], _is_key)), without)

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("keys"))
    rounds = F.array_repeat(F.lit(0), ROUNDS)
    return F.aggregate(rounds, start, take_out, lambda s: F.when(F.forall(s["cells"], lambda c: c == 0), s["keys"]))


def _first(widths: Column, attempt: Callable[[Column], Column]) -> Column:
    """The first attempt that isn't null; ``widths`` are the cells of a table to try."""
    return F.aggregate(widths, F.lit(None).cast("array<bigint>"), lambda found, width: F.coalesce(found, attempt(width)))


def _smallest(keys: Column) -> Column:
    """The first sketch that gives back all of its keys."""

    def attempt(width: Column) -> Column:
        whole = lambda cells: (F.size(peeled(cells)) == F.size(keys)) | (width == WIDTHS[-1])
        return _let(sketch(keys, width), lambda cells: F.when(whole(cells), cells))

    return _first(F.array(*map(F.lit, WIDTHS)), attempt)


def _sketches(keys: Column, groups: Column) -> Column:
    """One sketch for each group of keys."""
    dealt = F.transform(keys, lambda k: F.struct(F.pmod(F.xxhash64(k), groups).alias("group"), k.alias("key")))

    def of(pairs: Column) -> Column:
        own = lambda group: F.transform(F.filter(pairs, lambda p: p["group"] == group), lambda p: p["key"])
        return F.transform(F.sequence(F.lit(0).cast("long"), groups - 1), lambda group: _let(own(group), lambda k: _smallest(k)))

    return _let(dealt, of)


def fingerprint(text: Column) -> Column:
    """A text's number of pieces and the sketches of its groups of keys. Equal texts have equal ones."""

    def of(keys: Column) -> Column:
        bits = F.greatest(F.ceil(F.log2(F.size(keys) / GROUP_KEYS)), F.lit(0))
        groups = F.when(F.size(keys) == 0, 1).otherwise(F.pow(F.lit(2.0), bits)).cast("long")
        return F.struct(F.size(keys).alias("pieces"), _let(groups, lambda g: _sketches(keys, g)).alias("sketches"))

    return _let(piece_keys(text), of)


def digits(print_: Column) -> Column:
    """A fingerprint as text: the number of pieces, then the cells of each group in hexadecimal digits."""
    cells = F.transform(print_["sketches"], lambda s: F.array_join(F.transform(s, lambda c: F.lower(F.hex(c))), ","))
    return F.concat(print_["pieces"].cast("string"), F.lit(":"), F.array_join(cells, ";"))


def differing_keys(a: Column, b: Column) -> Column:
    """The keys of the pieces that only one of two texts has, from their fingerprints."""

    def subtracted(pair: Column, width: Column) -> Column:
        entered = lambda cells: F.when(F.size(cells) == width * TABLES, cells).otherwise(sketch(peeled(cells), width))
        return _let(F.transform(pair, lambda c: entered(c)), lambda p: peeled(F.zip_with(p[0], p[1], lambda c, d: c.bitwiseXOR(d))))

    def of_group(x: Column, y: Column) -> Column:
        fits = lambda width: width * TABLES >= F.greatest(F.size(x), F.size(y))
        differing = _first(F.filter(F.array(*map(F.lit, WIDTHS)), fits), lambda width: subtracted(F.array(x, y), width))
        return F.when(x == y, F.array().cast("array<bigint>")).otherwise(differing)

    def in_groups(groups: Column) -> Column:
        def dealt(sketches: Column) -> Column:
            again = _let(F.flatten(F.transform(sketches, peeled)), lambda keys: _sketches(keys, groups.cast("long")))
            return F.when(F.size(sketches) == groups, sketches).otherwise(again)

        both = F.transform(F.array(a["sketches"], b["sketches"]), dealt)
        return _let(both, lambda p: F.flatten(F.zip_with(p[0], p[1], of_group)))

    return _let(F.greatest(F.size(a["sketches"]), F.size(b["sketches"])), in_groups)


def likeness(a: Column, b: Column) -> Column:
    """Shared pieces as a part of all pieces of two texts, from their fingerprints; 1 for two texts without any."""
    both = a["pieces"] + b["pieces"]
    # Of the pieces of both texts, shared ones count twice.
    part = _let(F.size(differing_keys(a, b)), lambda d: (both - d) / (both + d))
    return F.when(both == 0, 1.0).otherwise(part).cast("double")
