"""Explicit schemas, which avoid an extra inference pass on read and prevent schema drift."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
ETH = DecimalType(28, 9)
TOTAL = DecimalType(38, 9)
WHOLE_TOTAL = DecimalType(38, 0)
# Chain epochs are unsigned 64-bit integers, and the maximum value is a sentinel for "not set".
EPOCH = DecimalType(20, 0)


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType(schema.fields + build_schema(**fields).fields)


PEER_DOCUMENT = build_schema(
    node_id=STRING,
    pubkey=STRING,
    ip=STRING,
    tcp_port=INT,
    udp_port=INT,
    user_agent_raw=STRING,
    score=LONG,
    is_connectable=BOOLEAN,
    last_connected=LONG,
    last_updated=LONG,
    user_agent=build_schema(name=STRING, version=STRING, os=STRING),
    geo_location=build_schema(
        asn=build_schema(name=STRING, domain=STRING, type=STRING),
        country=STRING,
        state=STRING,
        city=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    sync=build_schema(status=BOOLEAN),
    exported_at=TIMESTAMP,
)

FLAT_PEER = build_schema(
    node_id=STRING,
    pubkey=STRING,
    ip=STRING,
    tcp_port=INT,
    udp_port=INT,
    user_agent_raw=STRING,
    score=LONG,
    is_connectable=STRING,
    nw_last_connected=STRING,
    nw_last_updated=STRING,
    user_agent_name=STRING,
    user_agent_version=STRING,
    user_agent_os=STRING,
    geo_location_name=STRING,
    geo_location_domain=STRING,
    geo_location_type=STRING,
    geo_location_country=STRING,
    geo_location_state=STRING,
    geo_location_city=STRING,
    geo_location_latitude=DOUBLE,
    geo_location_longitude=DOUBLE,
    sync_status=STRING,
    last_updated=TIMESTAMP,
)

VALIDATOR_INFO = build_schema(
    validatorindex=LONG,
    pubkey=STRING,
    activationeligibilityepoch=EPOCH,
    activationepoch=EPOCH,
    exitepoch=EPOCH,
    withdrawableepoch=EPOCH,
    balance=LONG,
    effectivebalance=LONG,
    lastattestationslot=LONG,
    name=STRING,
    slashed=BOOLEAN,
    status=STRING,
    withdrawalcredentials=STRING,
)

DEPOSIT = build_schema(
    block_number=LONG,
    block_time=TIMESTAMP,
    depositor=STRING,
    validator=STRING,
    withdrawal_credential=STRING,
)

NODE_PAGE = build_schema(ip=STRING, fetched_at=TIMESTAMP, html=STRING)
CLIENT_LOOKUP = build_schema(
    ip=STRING, client_id=STRING, client_name=STRING, last_updated=TIMESTAMP
)
ASN_RANGE = build_schema(
    network=STRING, autonomous_system_number=LONG, autonomous_system_organization=STRING
)
FEED_RESPONSE = build_schema(
    response_id=LONG, feed=STRING, run_at=TIMESTAMP, body=STRING
)
BLOCK_PREDICTION = build_schema(
    proposer_index=LONG, slot=LONG, best_guess_single=STRING
)
BLOCK_PROPOSAL = build_schema(
    proposer_index=LONG, slot=LONG, predicted_client=STRING, last_updated=TIMESTAMP
)
VALIDATOR_PERFORMANCE = build_schema(
    validatorindex=LONG, performance1d=LONG, performance7d=LONG, performance31d=LONG
)
DEPOSITOR_LABEL = build_schema(depositor=STRING, label=STRING, depositor_type=STRING)
DEPOSITOR_INFO = build_schema(
    depositor=STRING, eth_deposited=ETH, eth_deposited_last_30days=ETH
)
WEEKLY_SIGNUP = build_schema(first_deposit_week=TIMESTAMP, validator_count=LONG)
STAKING_FIGURE = build_schema(series=STRING, week=TIMESTAMP, figure=LONG)

# The tables in a data directory, each a Parquet file or directory named ``<name>.parquet``.
INPUT_TABLES = {
    "peers": PEER_DOCUMENT,
    "node_pages": NODE_PAGE,
    "client_lookups": CLIENT_LOOKUP,
    "asn_ranges": ASN_RANGE,
    "feed_responses": FEED_RESPONSE,
    "block_proposals": BLOCK_PROPOSAL,
    "validator_info": VALIDATOR_INFO,
    "validator_performance": VALIDATOR_PERFORMANCE,
    "deposits": DEPOSIT,
    "depositor_labels": DEPOSITOR_LABEL,
    "depositor_info": DEPOSITOR_INFO,
    "staking_figures": STAKING_FIGURE,
}

# The tables that feed loads append to or replace.
FEED_TABLES = (
    "block_proposals",
    "validator_info",
    "validator_performance",
    "deposits",
    "depositor_labels",
    "depositor_info",
    "staking_figures",
)
