"""Longest-prefix matching of IP addresses to networks, as an equi-join.

A range join would compare every address with every network. Instead, each distinct address is
masked to each prefix length in use, and those few prefixes serve as join keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.evaluation import with_pushdown_barrier
from stakelens.functions.ip import (
    address_bits,
    network_bits,
    network_family,
    prefix_length,
)
from stakelens.operators.joins import lookup_join

_HALVES = ("high", "low")
_HALF_BITS = 64


def _with_halves(df: DataFrame, bits: Column) -> DataFrame:
    """Filter to rows with valid ``bits``, adding the address ``family`` and the bits as two left-aligned longs."""
    padded = F.rpad("bits", len(_HALVES) * _HALF_BITS, "0")
    halves = [
        F.conv(F.substring(padded, 1 + i * _HALF_BITS, _HALF_BITS), 2, -10)
        .cast("long")
        .alias(name)
        for i, name in enumerate(_HALVES)
    ]
    valid_df = df.withColumn("bits", with_pushdown_barrier(bits)).filter(
        F.col("bits").isNotNull()
    )
    return valid_df.select(
        *df.columns,
        F.inline(F.array(F.struct(F.length("bits").alias("family"), *halves)))
    )


def _apply_prefix_mask(df: DataFrame) -> DataFrame:
    """Keep the first ``length`` bits of the two address halves."""

    def mask_half(name: str, prefix_bits: Column) -> Column:
        host_bits = F.greatest(_HALF_BITS - prefix_bits, F.lit(0))
        return F.when(
            prefix_bits > 0, F.call_function("shiftright", F.col(name), host_bits)
        ).otherwise(0)

    return df.withColumns(
        {
            name: mask_half(name, F.col("length") - i * _HALF_BITS)
            for i, name in enumerate(_HALVES)
        }
    )


def with_longest_prefix(
    df: DataFrame, address_col: str, networks: DataFrame, cidr_col: str
) -> DataFrame:
    """Add the columns of the most specific network that contains each row's address.

    They are null if the address is invalid or unmatched. Host bits of a network are ignored,
    and ties between equivalent networks are broken by the smallest ``cidr_col`` string.
    """
    family = network_family(F.col(cidr_col))
    length = prefix_length(F.col(cidr_col))
    valid_networks = networks.filter(length <= family).withColumn("length", length)
    # Safe to broadcast: there are two address families, with at most 33 and 129 prefix lengths.
    lengths = F.broadcast(
        valid_networks.groupBy(family.alias("family")).agg(
            F.collect_set("length").alias("lengths")
        )
    )
    addresses = _with_halves(
        df.select(address_col).distinct(), address_bits(F.col(address_col))
    )
    address_prefixes = _apply_prefix_mask(
        addresses.join(lengths, "family").withColumn("length", F.explode("lengths"))
    )
    network_prefixes = _apply_prefix_mask(
        _with_halves(valid_networks, network_bits(F.col(cidr_col)))
    )

    network = F.struct(cidr_col, *networks.drop(cidr_col).columns).alias("network")
    matches = address_prefixes.join(network_prefixes, ["family", "length", *_HALVES])
    longest_matches = matches.groupBy(address_col).agg(
        F.min(F.struct(-F.col("length"), network)).alias("best")
    )
    return lookup_join(df, longest_matches, address_col).select(
        *df.columns, "best.network.*"
    )
