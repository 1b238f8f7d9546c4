"""String cleaning and strict parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from swipewatch.functions.literals import map_to_group

# Every character with the Unicode property White_Space.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Validate the format first, since a cast alone accepts padding, exponents, "Infinity" and partial dates.
_INTEGER_PATTERN = r"[+-]?\d+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TYPE_PATTERNS = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    # With more than 308 digits before the decimal point, a double may overflow.
    DoubleType(): r"[+-]?(\d{1,308}(\.\d*)?|\.\d+)",
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN + r" \d{2}:\d{2}:\d{2}",
}


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if the format or the value is invalid."""
    if data_type == StringType():
        return text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def parse_flag(value: Column) -> Column:
    """Return 1 for ``1`` or ``True``, 0 for ``0`` or ``False``, and null for anything else."""
    return map_to_group(value.cast("string"), {1: ("1", "True"), 0: ("0", "False")})
