"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 128


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating `value` once. Spark otherwise re-evaluates it per reference in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def array_sum(numbers: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-negative integer array using `combine` (sum or maximum).

    Appending to an array copies it, so the scan runs in blocks to limit copying on long arrays.
    """

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(last(acc), x)),
        )

    def last(values: Column) -> Column:
        return F.element_at(values, -1)

    def scan_blocks(blocks: Column) -> Column:
        carries = scan(
            F.transform(blocks, lambda block: last(scan(block, F.lit(0)))), F.lit(0)
        )
        carries = F.slice(carries, 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                carries,
                lambda block, carry: F.slice(scan(block, carry), 2, _BLOCK_SIZE),
            )
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    return let(let(numbers, split_into_blocks), scan_blocks)
