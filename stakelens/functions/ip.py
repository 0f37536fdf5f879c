"""Parse IPv4 and IPv6 addresses and networks into bit strings.

An address is normalised to 32 or 128 bits, regardless of notation. The length identifies the
address family, and network membership reduces to a prefix match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV6_GROUPS = 8

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_GROUP = "[0-9A-Fa-f]{1,4}"
_OPTIONAL_GROUPS = rf"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"
_FEWER_THAN_EIGHT_GROUPS = "(?!(?::*+[^:]++){8})"

_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_IPV6 = rf"\A(?:{_GROUP}(?::{_GROUP}){{7}}|{_FEWER_THAN_EIGHT_GROUPS}{_OPTIONAL_GROUPS}::{_OPTIONAL_GROUPS})\z"
_CIDR = r"\A[^/]+/([0-9]{1,3})\z"


def is_ipv4(text: Column) -> Column:
    """Check for a dotted-decimal IPv4 address without leading zeros or padding."""
    return text.rlike(_IPV4)


def is_ipv6(text: Column) -> Column:
    """Check for a full or ``::``-compressed IPv6 address without a zone ID, port or dotted IPv4 suffix."""
    return text.rlike(_IPV6)


def ipv4_subnet(text: Column) -> Column:
    """Return the /24 subnet of an IPv4 address, or null for any other input."""
    return F.when(
        is_ipv4(text), F.concat(F.substring_index(text, ".", 3), F.lit(".0/24"))
    )


def _to_bit_string(numbers: Column, base: int, width: int) -> Column:
    return F.array_join(
        F.transform(
            numbers, lambda number: F.lpad(F.conv(number, base, 2), width, "0")
        ),
        "",
    )


def _ipv6_bits(text: Column) -> Column:
    def part_to_bits(index: int) -> Column:
        groups = F.array_remove(
            F.split(F.split_part(text, F.lit("::"), F.lit(index)), ":"), ""
        )
        return _to_bit_string(groups, base=16, width=16)

    omitted_groups = IPV6_GROUPS - F.regexp_count(text, F.lit(_GROUP))
    return F.concat(
        part_to_bits(1), F.repeat(F.lit("0" * 16), omitted_groups), part_to_bits(2)
    )


def address_bits(text: Column) -> Column:
    """Return an IP address as a bit string, or null if it is invalid."""
    ipv4_bits = _to_bit_string(F.split(text, r"\."), base=10, width=8)
    return F.when(is_ipv4(text), ipv4_bits).when(is_ipv6(text), _ipv6_bits(text))


def network_bits(cidr: Column) -> Column:
    """Return the address part of a CIDR block as a bit string, including host bits."""
    return address_bits(F.substring_index(cidr, "/", 1))


def network_family(cidr: Column) -> Column:
    """Infer a network's address width (32 or 128 bits) from its notation, without validating it."""
    return F.when(cidr.contains(":"), 128).otherwise(32)


def prefix_length(cidr: Column) -> Column:
    """Return the prefix length from ``address/length``, or null for any other format."""
    return F.regexp_extract(cidr, _CIDR, 1).try_cast("int")
