"""Replacement values for masking PII. All but the card hash are independent of the original value."""

from collections.abc import Sequence
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.functions import draws
from swipewatch.functions.literals import array_literal
from swipewatch.functions.numeric import round_half_even

# A synthetic city name concatenates one entry from each list, in order.
CITY_PARTS = (
    [
        "",
        "",
        "",
        "",
        "Cape ",
        "Fort ",
        "Glen ",
        "Lower ",
        "Mount ",
        "Old ",
        "Port ",
        "Upper ",
    ],
    (
        "Alder Amber Birch Bramble Caribou Cedar Cinder Copper Fern Frost Granite Harrow Heron Juniper "
        "Kestrel Larch Loon Marten Moss Otter Pebble Quill Raven Sable Sorrel Tamarack Thistle Willow"
    ).split(),
    "bank bourne brook cliff combe dale field ford gate haven hollow mere ridge stead vale wick".split(),
)

# Letters allowed in the first and subsequent positions of a Canadian postal code.
_FIRST_LETTERS = "ABCEGHJKLMNPRSTVXY"
_LETTERS = "ABCEGHJKLMNPRSTVWXYZ"
POSTAL_PARTS = (_FIRST_LETTERS, digits, _LETTERS, digits, _LETTERS, digits)


def card_hash(card_number: Column, secret: Column | None = None) -> Column:
    """Return the SHA-256 hex digest of the card number.

    Card numbers can be brute-forced, so pass a `secret` if the hashes will be shared externally.
    """
    return F.sha2(card_number if secret is None else F.concat(secret, card_number), 256)


def synthetic_city(key: Column, seed: int) -> Column:
    """Generate a synthetic city name."""
    return _concat_random_parts(CITY_PARTS, "city", key, seed)


def postal_code(key: Column, seed: int) -> Column:
    """Generate a synthetic postal code such as ``K1A0B1``."""
    return _concat_random_parts(POSTAL_PARTS, "postal_code", key, seed)


def jitter_coordinate(
    centre: Column, max_offset: float, salt: str, key: Column, seed: int
) -> Column:
    """Sample a coordinate uniformly within `max_offset` degrees of `centre`, rounded to 6 decimal places."""
    return round_half_even(
        centre + (2 * draws.random_uniform(salt, key, seed) - 1) * max_offset, 6
    )


def _concat_random_parts(
    parts: Sequence[Sequence[str]], salt: str, key: Column, seed: int
) -> Column:
    sampled_parts = [
        draws.choice(array_literal(options, "string"), f"{salt}/{index}", key, seed)
        for index, options in enumerate(parts)
    ]
    return F.concat(*sampled_parts)
