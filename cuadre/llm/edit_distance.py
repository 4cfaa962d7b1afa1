"""Edit distance up to a small limit, as built-in expressions.

Edits insert, delete or replace one code point of a string, or one item of an array.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.llm.corpus import let

# A sketch holds one parity word for the grams of each of these sizes.
_GRAM_SIZES = (1, 2)


def bounded_edit_distance(one: Column, other: Column, limit: int) -> Column:
    """The Levenshtein distance of two strings, or ``limit + 1`` if it is greater than ``limit`` (30 at most).

    What the strings share at either end cannot change the distance and is cut off first.
    """

    def after(head: Column) -> Column:
        rests = [F.substr(text, head + 1) for text in (one, other)]
        return let(
            _common_affix_length(*rests, F.right), lambda tail: cores(rests, tail)
        )

    def cores(rests: list[Column], tail: Column) -> Column:
        rows, columns = (
            let(F.left(rest, F.length(rest) - tail), _code_points) for rest in rests
        )
        return F.struct(rows.alias("rows"), columns.alias("columns"))

    distance = let(
        let(_common_affix_length(one, other, F.left), after),
        lambda c: _banded_edit_distance(c.rows, c.columns, limit),
    )
    return F.when(F.abs(F.length(one) - F.length(other)) > limit, limit + 1).otherwise(
        distance
    )


def bounded_array_distance(one: Column, other: Column, limit: int) -> Column:
    """``bounded_edit_distance`` for two arrays without nulls, such as the words of two lines."""

    def turned_rests(pair: Column) -> Column:
        """Both arrays without their shared start, reversed. Done twice, this leaves what lies between shared ends."""
        agree = F.zip_with(
            pair.one, pair.other, lambda left, right: left.eqNullSafe(right)
        )
        first_change = F.array_position(F.array_append(agree, False), False).cast("int")

        def rests(start: Column) -> Column:
            return F.struct(
                *(
                    F.reverse(F.slice(pair[side], start, F.size(pair[side]))).alias(
                        side
                    )
                    for side in sides
                )
            )

        return let(first_change, rests)

    def distance(pair: Column) -> Column:
        too_far = F.abs(F.size(pair.one) - F.size(pair.other)) > limit
        cores = let(turned_rests(pair), turned_rests)
        return F.when(too_far, limit + 1).otherwise(
            let(cores, lambda core: _banded_edit_distance(core.one, core.other, limit))
        )

    sides = {"one": one, "other": other}
    return let(
        F.struct(*(items.alias(side) for side, items in sides.items())), distance
    )


def gram_sketch(text: Column) -> Column:
    """For each gram size, 64 bits: whether an odd number of the text's grams hash to that bit."""
    return array_sketch(_code_points(text))


def array_sketch(items: Column) -> Column:
    """``gram_sketch`` for the items of an array."""

    def parity(points: Column, size: int) -> Column:
        def bit(_: Column, start: Column) -> Column:
            gram = [F.get(points, start + step) for step in range(size)]
            return _bit(F.pmod(F.hash(*gram), F.lit(64)))

        return F.aggregate(
            F.transform(points, bit),
            _long(0),
            lambda bits, flipped: bits.bitwiseXOR(flipped),
        )

    return let(
        items, lambda points: F.array(*(parity(points, size) for size in _GRAM_SIZES))
    )


def may_be_within_distance(one: Column, other: Column, limit: int) -> Column:
    """False only if two texts are more than ``limit`` edits apart: an edit swaps q grams of size q for q others."""
    close = [
        F.bit_count(one[at].bitwiseXOR(other[at])) <= 2 * size * limit
        for at, size in enumerate(_GRAM_SIZES)
    ]
    return reduce(lambda left, right: left & right, close)


def _banded_edit_distance(rows: Column, columns: Column, limit: int) -> Column:
    """Myers' bit-vector recurrence on a diagonal band (Hyyrö, Nordic Journal of Computing 10, 2003).

    Bit k stands for the diagonal ``k - limit``. ``rises`` and ``falls`` mark the cells that are one more or
    one less than the cell above them, and the distance is followed along the diagonal of the last cell.
    """
    if not 0 <= limit <= 30:
        raise ValueError(
            "the band must fit in a 64-bit word: the limit is between 0 and 30"
        )
    width = 2 * limit + 1
    band = (1 << width) - 1
    above_table = (1 << limit) - 1
    slant = F.size(rows) - F.size(columns)

    def state(rises: Column, falls: Column, distance: Column) -> Column:
        return F.struct(
            rises.alias("rises"), falls.alias("falls"), distance.alias("distance")
        )

    def matches(column: Column) -> Column:
        point = F.get(columns, column)
        return sum(
            F.when(F.get(rows, column + (k - limit)) == point, _long(1 << k)).otherwise(
                0
            )
            for k in range(width)
        )

    def free_diagonals(before: Column, equal: Column) -> Column:
        carried = (equal.bitwiseAND(before.rises) + before.rises).bitwiseXOR(
            before.rises
        )
        return carried.bitwiseOR(equal).bitwiseOR(before.falls).bitwiseAND(band)

    def advance(before: Column, free: Column) -> Column:
        grows = before.falls.bitwiseOR(F.bitwise_not(free.bitwiseOR(before.rises)))
        shrinks = free.bitwiseAND(before.rises)
        below = F.shiftright(free, 1)
        return state(
            shrinks.bitwiseOR(F.bitwise_not(below.bitwiseOR(grows))).bitwiseAND(band),
            below.bitwiseAND(grows),
            before.distance + 1 - F.getbit(free, slant + limit),
        )

    def step(before: Column, column: Column) -> Column:
        free = let(matches(column), lambda equal: free_diagonals(before, equal))
        return F.when(before.distance > limit, before).otherwise(
            let(free, lambda bits: advance(before, bits))
        )

    start = state(_long(band ^ above_table), _long(above_table), F.abs(slant))
    return F.aggregate(
        F.transform(columns, lambda _, column: column), start, step
    ).distance


def _common_affix_length(
    one: Column, other: Column, end: Callable[[Column, Column], Column]
) -> Column:
    """How many code points two strings share at one end, by binary search."""

    def search(shorter: Column) -> Column:
        def extend(shared: Column, power: Column) -> Column:
            longer = shared + _bit(power).cast("int")
            return F.when(
                (longer <= shorter) & (end(one, longer) == end(other, longer)), longer
            ).otherwise(shared)

        return F.aggregate(
            F.sequence(F.length(F.bin(shorter)) - 1, F.lit(0)), F.lit(0), extend
        )

    return let(F.least(F.length(one), F.length(other)), search)


def _code_points(text: Column) -> Column:
    return F.slice(F.split(text, ""), 1, F.length(text))


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", _long(1), position)
