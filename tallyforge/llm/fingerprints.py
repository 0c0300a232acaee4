"""Document fingerprints by winnowing, in Spark SQL functions alone.

Every run of ``gram`` consecutive words has a hash. Of each ``window`` runs in a
row the least hash is selected, the rightmost if it occurs twice, together with
its position. Two texts that share a passage of ``gram + window - 1`` words share
a selected hash, and runs shorter than ``gram`` words never match by themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_BITS = 31
POSITIONS = (1 << POSITION_BITS) - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _from(values: Column, start: int, length: Column) -> Column:
    """``length`` values from the one at ``start`` on; none if ``length`` is negative."""
    return F.slice(values, start + 1, F.greatest(length, F.lit(0)))


def _pairwise(values: Column, distance: int, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with the one ``distance`` further on, as far as there is one."""
    return _with(values, lambda known: F.zip_with(
        _from(known, 0, F.size(known) - distance),
        _from(known, distance, F.size(known) - distance), join))


def _least_in_windows(values: Column, window: int) -> Column:
    """The least of each ``window`` values in a row; of all values if there are fewer."""
    def least(all_values: Column) -> Column:
        result, width = all_values, 1
        while width < window:
            step = min(width, window - width)
            result, width = _pairwise(result, step, lambda a, b: F.least(a, b)), width + step
        return F.when(F.size(all_values) >= window, result).when(
            F.size(all_values) > 0, F.array(F.array_min(all_values))).otherwise(all_values)
    return _with(values, least)


def fingerprint(text: Column, gram: int = 3, window: int = 8) -> Column:
    """The selected (hash, position) pairs of a text column as an array of numbers.

    A number holds 32 bits of the hash above the position, which counts words from
    the end of ``POSITIONS`` down: that way the least number of a window is its least
    hash, the rightmost of equals. Words are runs of other than ASCII white space. A
    text of fewer than ``gram`` words is one run; null and empty texts have none.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def runs(all_hashes: Column) -> Column:
        result = all_hashes
        for distance in range(1, gram):
            result = F.zip_with(_from(result, 0, F.size(all_hashes) - distance),
                                _from(all_hashes, distance, F.size(all_hashes) - distance),
                                lambda a, b: F.xxhash64(a, b))
        return F.when(F.size(all_hashes) >= gram, result).when(
            F.size(all_hashes) > 0, F.array(F.xxhash64(all_hashes))).otherwise(all_hashes)

    placed = F.transform(_with(hashes, runs), lambda value, place: F.shiftleft(
        F.shiftright(value, 32), POSITION_BITS).bitwiseOR(F.lit(POSITIONS).cast("long") - place))
    return F.array_distinct(_least_in_windows(F.coalesce(placed, F.array().cast("array<long>")), window))


def fingerprint_text(marks: Column) -> Column:
    """A fingerprint as text: ``hash:position`` in hexadecimal, joined by commas."""
    return F.array_join(F.transform(marks, lambda mark: F.concat(
        F.substring(F.hex(F.shiftright(mark, POSITION_BITS)), -8, 8), F.lit(":"),
        F.hex(F.lit(POSITIONS).cast("long") - mark.bitwiseAND(F.lit(POSITIONS).cast("long"))))), ",")


def likeness(one: Column, other: Column) -> Column:
    """Jaccard likeness of the hashes of two fingerprints; 1 if both are empty."""
    def hashes(marks: Column) -> Column:
        return F.array_distinct(F.transform(marks, lambda mark: F.shiftright(mark, POSITION_BITS)))
    return _with(F.struct(hashes(one).alias("a"), hashes(other).alias("b")), lambda sets: _with(
        F.size(F.array_intersect(sets["a"], sets["b"])).cast("double"), lambda shared: F.when(
            F.size(sets["a"]) + F.size(sets["b"]) == 0, F.lit(1.0)).otherwise(
            shared / (F.size(sets["a"]) + F.size(sets["b"]) - shared))))
