"""Dashboard marts for deposits and staking entities. Input deposits must already be normalised."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.chain import ETH_PER_VALIDATOR, rounded_ratio, displayed_return
from stakelens.functions.utc import load_timestamp, subtract_months
from stakelens.operators.joins import count_occurrences, lookup_join, anti_join
from stakelens.staging.deposits import UNKNOWN_ENTITY, join_deposits_to_validators
from stakelens.staging.figures import (
    TOTAL_DEPOSITORS,
    TOTAL_VALIDATORS,
    WEEKLY_DEPOSITORS,
    WEEKLY_VALIDATORS,
)

# Display label for the totals of unlabelled depositors.
UNLABELLED_GROUP = "Others"


def depositor_staking(depositor_info: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum reported ETH by label, in total and for the last 30 days, counting a depositor once per label row.

    Unlabelled depositors are grouped into a separate row, even if a real label has the same name.
    """
    amounts = depositor_info.groupBy("depositor").agg(
        F.sum("eth_deposited").alias("total_eth_deposited"),
        F.sum("eth_deposited_last_30days").alias("eth_deposited_last_30days"),
    )
    # Summing over the label rows is exact, whereas decimal multiplication would lose precision.
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("total_eth_deposited", "eth_deposited_last_30days")
    ]
    # With a single outer join, the label rows of a skewed depositor key could not be split across tasks.
    labelled = lookup_join(labels, amounts, "depositor", "inner")
    unlabelled = anti_join(amounts, labels, "depositor")
    all_amounts = labelled.unionByName(unlabelled, allowMissingColumns=True)
    label_totals = all_amounts.groupBy("label").agg(
        F.min("depositor_type").alias("depositor_type"), *sum_exprs
    )
    return label_totals.fillna({"label": UNLABELLED_GROUP}).withColumnRenamed(
        "label", "depositor_label"
    )


def depositor_performance(
    deposits: DataFrame,
    labels: DataFrame,
    validator_info: DataFrame,
    performance: DataFrame,
    as_of: datetime,
    count_once: bool = False,
) -> DataFrame:
    """Compute the funded validator's annualised return for each deposit by a labelled depositor.

    Duplicate join keys in any input fan out. With ``count_once``, a depositor's top-ups and repeated
    validator records are deduplicated.
    """
    labelled_deposits = deposits.join(labels, "depositor")
    funded_validators = join_deposits_to_validators(
        labelled_deposits, validator_info
    ).select("depositor", "label", "validatorindex")
    return (
        (funded_validators.distinct() if count_once else funded_validators)
        .join(performance, "validatorindex")
        .select(
            F.col("label").alias("depositor_label"),
            displayed_return(F.col("performance31d")).alias("apr"),
            load_timestamp(as_of),
        )
    )


def staking_client_distribution(
    deposits: DataFrame,
    labels: DataFrame,
    validator_info: DataFrame,
    latest_clients: DataFrame,
    as_of: datetime,
    count_once: bool = False,
) -> DataFrame:
    """Count funded validators by staking entity and latest client, sorted by both.

    Every matching combination of deposit, validator record, latest-client row and label row is counted.
    With ``count_once``, a depositor's top-ups and repeated validator records are deduplicated.
    """
    deposit_keys = deposits.select("depositor", F.col("validator").alias("pubkey"))
    validator_keys = validator_info.select(
        "pubkey", F.col("validatorindex").alias("validator_index")
    )
    if count_once:
        deposit_keys = deposit_keys.distinct()
        validator_keys = validator_keys.distinct()
    # Pre-aggregate one side of each join, so duplicates multiply counts instead of fanning out rows.
    client_counts_by_pubkey = (
        validator_keys.join(
            count_occurrences(latest_clients, "guesses"), "validator_index"
        )
        .groupBy("pubkey", "client")
        .agg(F.sum("guesses").alias("guesses"))
    )
    return (
        deposit_keys.join(client_counts_by_pubkey, "pubkey")
        .groupBy("depositor", "client")
        .agg(F.sum("guesses").alias("guesses"))
        .join(
            count_occurrences(labels.select("depositor", "label"), "labels"),
            "depositor",
            "left",
        )
        .groupBy(
            F.coalesce("label", F.lit(UNKNOWN_ENTITY)).alias("staking_entity"), "client"
        )
        .agg(
            F.sum(F.col("guesses") * F.coalesce("labels", F.lit(1))).alias(
                "tot_validators"
            ),
            load_timestamp(as_of),
        )
        .orderBy("staking_entity", "client")
    )


def staking_overview(figures: DataFrame, as_of: datetime) -> DataFrame:
    """Return the headline totals, with the last month's sign-ups as a fraction of all earlier ones.

    A total published twice produces two rows, and a missing total produces none. ``figures`` is a
    small published dataset that doesn't grow with the chain tables.
    """
    is_recent = F.col("week") >= F.lit(subtract_months(as_of, 1))

    def collect_figures(series: str) -> Column:
        return F.collect_list(F.when(F.col("series") == series, F.struct("figure")))

    def sum_signups(series: str, in_period: Column) -> Column:
        return F.coalesce(
            F.sum(F.when((F.col("series") == series) & in_period, F.col("figure"))),
            F.lit(0),
        )

    def compute_growth_rate(series: str) -> Column:
        return rounded_ratio(
            sum_signups(series, is_recent), sum_signups(series, ~is_recent)
        )

    return (
        figures.agg(
            collect_figures(TOTAL_VALIDATORS).alias("validators"),
            collect_figures(TOTAL_DEPOSITORS).alias("depositors"),
            compute_growth_rate(WEEKLY_DEPOSITORS).alias("depositor_change"),
            compute_growth_rate(WEEKLY_VALIDATORS).alias("validator_change"),
        )
        .withColumn("validators", F.explode("validators"))
        .withColumn("depositors", F.explode("depositors"))
        .select(
            F.col("validators.figure").alias("num_validators"),
            F.col("depositors.figure").alias("total_depositors"),
            (F.col("validators.figure") * ETH_PER_VALIDATOR).alias("eth_deposited"),
            "depositor_change",
            "validator_change",
            load_timestamp(as_of),
        )
    )
