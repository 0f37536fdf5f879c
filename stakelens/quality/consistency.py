"""Cross-table consistency checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.chain import ETH_PER_VALIDATOR
from stakelens.sources.schemas import ETH
from stakelens.staging.deposits import normalize_deposit_identifiers, get_primary_labels


def compute_join_coverage(
    join_name: str, left_keys: DataFrame, right_keys: DataFrame
) -> DataFrame:
    """Return a one-row summary of dropped rows and fan-out when joining two single-column key tables.

    Of the ``left_rows``, ``null_keys`` have a null join key, ``unmatched`` have no match and ``multiplied``
    have several. ``joined_rows`` is the size of the inner join, computed from counts without running it.
    """
    all_keys = left_keys.toDF("key").withColumn("is_left", F.lit(True))
    all_keys = all_keys.union(right_keys.withColumn("is_left", F.lit(False)))
    has_key = F.col("key").isNotNull()
    is_left = F.col("is_left")
    left_count = F.col("left")
    right_count = F.col("right")
    key_counts = all_keys.groupBy("key").agg(
        F.count_if(is_left).alias("left"), F.count_if(~is_left).alias("right")
    )

    def sum_if(condition: Column, row_count: Column = left_count) -> Column:
        return F.coalesce(F.sum(F.when(condition, row_count)), F.lit(0))

    return key_counts.agg(
        F.lit(join_name).alias("link"),
        sum_if(F.lit(True)).alias("left_rows"),
        sum_if(~has_key).alias("null_keys"),
        sum_if(has_key & (right_count == 0)).alias("unmatched"),
        sum_if(has_key & (right_count > 1)).alias("multiplied"),
        sum_if(has_key, left_count * right_count).alias("joined_rows"),
    )


def find_depositor_discrepancies(
    deposits: DataFrame, depositor_info: DataFrame
) -> DataFrame:
    """Find depositors whose reported total differs from their deposit count times the stake per validator.

    Pass ``deposits`` as stored; exact duplicates are counted once.
    """
    expected = F.col("expected_eth")
    reported = F.col("reported_eth")
    expected_df = normalize_deposit_identifiers(deposits.distinct()).groupBy(
        "depositor"
    )
    expected_df = expected_df.agg(
        (F.count("*") * ETH_PER_VALIDATOR).cast(ETH).alias("expected_eth")
    )
    reported_df = depositor_info.groupBy("depositor").agg(
        F.max("eth_deposited").alias("reported_eth")
    )
    discrepancy_type = (
        F.when(reported.isNull(), "not_reported")
        .when(expected.isNull(), "no_deposits")
        .when(reported > expected, "reported_higher")
        .otherwise("reported_lower")
    )
    return (
        expected_df.join(reported_df, "depositor", "full")
        .filter(F.col("depositor").isNotNull() & ~expected.eqNullSafe(reported))
        .withColumn("finding", discrepancy_type)
    )


def diff_labels(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Return depositors whose primary label would be ``added``, ``removed`` or ``relabelled``."""
    old, new = F.col("old_label"), F.col("new_label")
    return (
        get_primary_labels(old_labels)
        .withColumnRenamed("label", "old_label")
        .join(
            get_primary_labels(new_labels).withColumnRenamed("label", "new_label"),
            "depositor",
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "change",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("relabelled"),
        )
    )
