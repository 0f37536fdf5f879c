"""String conversions for hex identifiers, flags and release versions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_RELEASE_PATTERN = r"\Av?[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z"


def hex_prefixed(identifier: Column) -> Column:
    """Replace an identifier's first two characters with ``0x``, regardless of their value."""
    return F.concat(F.lit("0x"), F.substr(identifier, F.lit(3)))


def yes_no(flag: Column) -> Column:
    """Map true to ``Y``, and false or null to ``N``."""
    return F.when(flag, "Y").otherwise("N")


def release_numbers(version: Column) -> Column:
    """Parse a version like ``v1.10.2`` into the sortable array ``[1, 10, 2]``; other formats yield null."""
    return F.when(
        version.rlike(_RELEASE_PATTERN),
        F.split(F.ltrim(version, F.lit("v")), r"\.").try_cast("array<int>"),
    )


def format_release_version(version_parts: Column) -> Column:
    """Format a version array like ``[1, 10, 2]`` as ``1.10.2``."""
    return F.array_join(version_parts.cast("array<string>"), ".")
