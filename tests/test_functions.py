"""Test column expressions against hand-checked values and Python's standard library."""

import ipaddress
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stakelens.functions import chain, hosting, ip, json_values, text, utc
from stakelens.staging.peers import node_clients
from tests.support import AS_OF, day, create_df, collect_rows, settings


def assert_column_results(spark, function, data_type: str, cases: dict) -> None:
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert (
        dict(
            collect_rows(
                input_df.select("value", function(F.col("value")).alias("result"))
            )
        )
        == cases
    )


def test_hex_prefix_replaces_first_two_characters(spark):
    cases = {
        "\\xAb12": "0xAb12",
        "0xab12": "0xab12",
        "éé9 ": "0x9 ",
        "a": "0x",
        "": "0x",
        None: None,
    }
    assert_column_results(spark, text.hex_prefixed, "string", cases)


def test_yes_no_treats_null_as_no(spark):
    assert_column_results(
        spark, text.yes_no, "boolean", {True: "Y", False: "N", None: "N"}
    )


def test_release_numbers(spark):
    invalid_versions = [
        "1.2",
        "1.2.3.4",
        "V1.2.3",
        "vv1.2.3",
        "1.2.3\n",
        "1.2.3-rc",
        "1.2.1234567890",
        "١.2.3",
        "",
        None,
    ]
    cases = {
        "v1.10.0": [1, 10, 0],
        "01.002.999999999": [1, 2, 999999999],
        **dict.fromkeys(invalid_versions),
    }
    assert_column_results(spark, text.release_numbers, "string", cases)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_time_conversions_use_utc_in_any_session_time_zone(spark, zone):
    formatted_times = {
        0: "1970-01-01 00:00:00",
        -1: "1969-12-31 23:59:59",
        1647138600: "2022-03-13 02:30:00",
        None: None,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_column_results(
            spark,
            chain.slot_date,
            "long",
            {3598: date(2020, 12, 1), 3599: date(2020, 12, 2), None: None},
        )
        assert_column_results(
            spark, utc.second_to_text, "long", {**formatted_times, 2**62: None}
        )
        assert_column_results(
            spark,
            utc.text_to_second,
            "string",
            {formatted: second for second, formatted in formatted_times.items()}
            | {"?": None},
        )


def test_slot_zero_is_genesis(spark):
    assert_column_results(
        spark,
        chain.slot_time,
        "long",
        {0: datetime(2020, 12, 1, 12, 0, 23, tzinfo=timezone.utc)},
    )
    assert chain.first_slot_at_or_after(datetime(2022, 5, 1)) == 3711599


def test_slots_outside_timestamp_range_return_null(spark):
    for function in (chain.slot_time, chain.slot_date):
        assert_column_results(
            spark, function, "long", dict.fromkeys([10**13, 2**63 - 1, -(2**63)])
        )


def test_subtract_months_preserves_time_and_clamps_day():
    assert utc.subtract_months(datetime(2022, 3, 31, 7), 1) == datetime(
        2022, 2, 28, 7, tzinfo=timezone.utc
    )
    assert utc.subtract_months(AS_OF, 11) == datetime(2021, 12, 15, tzinfo=timezone.utc)


def test_displayed_return_rounds_half_away_from_zero(spark):
    cases = {
        120000000: 0.045,
        400000: 0.0002,
        -400000: -0.0002,
        399999: 0.0001,
        2**63 - 1: 3458764513.8205,
        None: None,
    }
    assert_column_results(spark, chain.displayed_return, "long", cases)


def test_gwei_to_eth_is_exact(spark):
    assert_column_results(
        spark,
        chain.gwei_to_eth,
        "long",
        {1: Decimal("1e-9"), 2**63 - 1: Decimal("9223372036.854775807")},
    )


def test_hosting_provider_uses_first_matching_rule(spark):
    cases = {
        "AMAZON-02": "Amazon",
        "ASN-GOOGLE": "Google",
        "oracle via amazon": "Amazon",
        "hetznerish": "Hetzner Online GmbH",
        "Attenda Ltd": "Others",
        "magyar TELEKOM\nplc": "Others",
        " OVH": " OVH",
        "Microſoft": "Microſoft",
        "Linode": "Linode",
        None: None,
    }
    assert_column_results(spark, hosting.hosting_provider, "string", cases)


def test_case_sensitive_option_applies_to_most_hosting_rules(spark):
    cases = {
        "AMAZON-02": "Amazon",
        "amazon": "amazon",
        "Attenda": "Attenda",
        "hetzner": "Hetzner Online GmbH",
    }
    assert_column_results(
        spark,
        lambda name: hosting.hosting_provider(name, case_sensitive=True),
        "string",
        cases,
    )


def expected_bits(ip_string: str) -> str | None:
    try:
        address = ipaddress.ip_address(ip_string)
    except ValueError:
        return None
    is_supported = address.version == 4 or not set(ip_string) & set(".%")
    return format(address, "b") if is_supported else None


IP_STRINGS = st.one_of(
    st.ip_addresses().map(str),
    st.ip_addresses(v=6).map(lambda address: address.exploded.upper()),
    st.lists(
        st.sampled_from(["", "0", "1", "a", "Ff", "abcd", "12345", "g"]), max_size=10
    ).map(":".join),
    st.lists(
        st.sampled_from(["0", "1", "01", "255", "256", "", " 1", "1\n"]),
        min_size=3,
        max_size=5,
    ).map(".".join),
)


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(st.lists(IP_STRINGS, min_size=60, max_size=100))
def test_ip_parsing_matches_standard_library(spark, ip_strings):
    ip_strings += ["::", "1::", "1:2:3:4:5:6:7::", "1:2:3:4::5:6:7:8"]
    ip_strings += ["::ffff:1.2.3.4", "fe80::1%0", "[::1]", "1.2.3.4:5"]
    assert_column_results(
        spark,
        ip.address_bits,
        "string",
        {ip_string: expected_bits(ip_string) for ip_string in ip_strings},
    )


def test_iso_timestamps_require_time_zone(spark):
    cases = {
        "2022-11-01T00:00:00Z": day(1),
        "2022-11-01T12:00+06:00": day(1.25),
        "2022-10-31 18:00:00.000-0600": day(1),
        **dict.fromkeys(
            ["2022-11-01T00:00:00", "2022", "2022-13-01T00:00:00Z", "now", "", None]
        ),
    }
    assert_column_results(spark, json_values.iso_instant, "string", cases)


def table(*rows: str) -> str:
    return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"


def test_node_clients_parses_html_pages(spark):
    # These pages are synthetic, and many are deliberately malformed.
    id_row = "<th>Client id</th><td>id</td>"
    client_row = "<th>Client</th><td>gorse</td>"
    miss = ("", "")
    old_client_row = client_row.replace("gorse", "old")
    cases = {
        table(id_row, client_row): ("id", "gorse"),
        table(id_row, client_row)
        .replace("<t", "<T")
        .replace("<Td", '<Td title="<b>tip</b>"'): ("id", "gorse"),
        table(
            "<td><i>Client\n\t id</i></td><td> a&nbsp; &amp;lt;&lt;b&gt;&quot;&#39;<br></td>",
            client_row,
        ): (
            "a &lt;<b>\"'",
            "gorse",
        ),
        table(id_row, client_row, "<td>Client</td><td>heath</td>"): ("id", "heath"),
        table(id_row, client_row, "<td>Client</td><td> <b></b> </td>"): ("id", None),
        f"<tablet><table><thead><tr>{id_row}</tr></thead><tr>{client_row}</tr></table>{table('<td></td>')}": (
            "id",
            "gorse",
        ),
        "<p>x</p>" * 50_000
        + table(*["<td>k</td><td>v</td>"] * 5_000, id_row, client_row): ("id", "gorse"),
        f"<!-- {table(id_row, old_client_row)} -->{table(id_row, client_row)}": (
            "id",
            "gorse",
        ),
        table(id_row, client_row).replace(
            "</table>", f"<!--\n<tr>{old_client_row}</tr>--></table>"
        ): ("id", "gorse"),
        f"<SCRIPT async>write('<table>')</script ><style>/* <table> */</style>{table(id_row, client_row)}": (
            "id",
            "gorse",
        ),
        f'<!--><a title="<!-- <script>">{table(id_row, client_row)}': ("id", "gorse"),
        f"<!-- {table(id_row, client_row)}": miss,
        table(id_row): miss,
        table(id_row, client_row.replace("Client", "client")): miss,
        table(id_row, client_row, "<td>a</td><td>b</td><td>c</td>"): miss,
        table(id_row, client_row, ""): miss,
        table(
            id_row, client_row, f"<td>inner</td><td>{table(id_row, client_row)}</td>"
        ): miss,
        table("<td>banner</td><td></td>") + table(id_row, client_row): miss,
        table(id_row, client_row)[:-1]: miss,
        "<table><tr><td " * 20_000: miss,
        "": miss,
        None: miss,
    }
    pages_df = create_df(
        spark,
        "node_pages",
        [(str(index), day(1), html) for index, html in enumerate(cases)],
    )
    actual = {
        int(index): tuple(client_fields)
        for index, _, *client_fields in collect_rows(node_clients(pages_df))
    }
    assert actual == dict(enumerate(cases.values()))
