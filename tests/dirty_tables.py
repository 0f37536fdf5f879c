"""Generate small, low-cardinality input tables so that every job is tested with nulls, ties and duplicates.

All rows, including the credentials and the malformed response bodies and pages, are synthetic test data.
"""

import json
import random
from decimal import Decimal

from tests.support import day, make_responses, make_query_result_body

ADDRESSES = [
    *[f"10.0.1.{host}" for host in (1, 2, 10, 15, 200)],
    *[
        "10.0.2.5",
        "10.9.0.0",
        "11.0.0.1",
        "12.1.1.1",
        "192.0.2.255",
        "010.0.1.1",
        "10.0.1.256",
        " 10.0.1.1",
    ],
    *[
        "2001:db8::5",
        "2001:DB8:0:0:0:0:0:5",
        "2001:db8:1::",
        "::",
        "2001:db8::5::1",
        "10.0.1.1:80",
        "junk",
        "",
        None,
    ],
]
NETWORKS = [
    ("10.0.0.0/8", 1, "Amazon.com, Inc."),
    ("10.0.1.77/24", 2, "hetzner cloud"),
    ("10.0.1.0/24", 3, "Deutsche TELEKOM"),
    ("10.0.1.2/32", 4, None),
    ("10.0.1.8/29", 5, "Linode, LLC"),
    ("11.0.0.0/33", 6, "Too long"),
    ("12.0.0.0", 7, "No length"),
    ("128.0.0.0/1", 2**32 - 2, "Microſoft"),
    ("2001:db8::/32", 8, " OVH padded"),
    ("2001:0DB8::4/126", 9, "ASN-GOOGLE"),
    ("::/0", 10, "Attenda"),
]
CLIENTS = [
    "Alder",
    "Alder",
    "Birch",
    "Cedar",
    "alder",
    "Alder ",
    "Uncertain",
    "Ünal",
    "",
    None,
]
SLOTS = [
    0,
    3598,
    3599,
    3899,
    4200,
    262143,
    262144,
    600000,
    3711598,
    3711599,
    4000000,
    5000000,
    None,
]
EPOCHS = [
    0,
    1,
    112,
    113,
    5000,
    160537,
    160538,
    1000000,
    1000001,
    -1,
    2**63 - 1,
    2**64 - 1,
    None,
]
REWARDS = [
    0,
    400000,
    -400000,
    1200000,
    120000000,
    120000001,
    120000002,
    119000000,
    -5000000000,
    None,
]
LABELS = ["Pool", "Pool", "pool", "Exchange", "Others", "Unknown", "Étoile", "", None]
AMOUNTS = [
    Decimal(32),
    Decimal(64),
    Decimal(96),
    Decimal("0.000000001"),
    Decimal("1234.123456789"),
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "[",
    "<html></html>",
    '{"error": "denied"}',
    "null",
    "7",
    "[] trailing",
    '{"data": 1}',
]


class DirtyTableGenerator:
    """Generates reproducible dirty input tables from a random seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, value):
        return None if self.random.random() < 0.12 else value

    def repeated(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 4)
        return self.random.sample(rows, len(rows))

    def index(self, upper_bound: int = 40) -> int | None:
        return self.maybe(
            self.random.randrange(-1, upper_bound) * self.pick([1, 1, 1, 3])
        )

    def identifier(
        self, kind: str, cardinality: int, prefixes: tuple = ("0x",)
    ) -> str | None:
        if self.random.random() < 0.05:
            return self.pick(["", "x", "0x", f"0x{kind.upper()}1"])
        return self.maybe(
            f"{self.pick(prefixes)}{kind}{self.random.randrange(cardinality)}"
        )

    def peer(self, node_index: int, export_day: int) -> dict:
        choice, nullable = self.pick, self.maybe
        geo_location = {
            "asn": nullable(
                {
                    "name": choice(["Net", None]),
                    "type": choice(["hosting", "isp", "Hosting", None]),
                }
            ),
            "country": choice(["North", "South", "Unknown", None]),
            "city": choice(["Port", "port", None]),
            "latitude": choice([0.0, 10.5, -89.0, 91.0, None]),
            "longitude": choice([0.0, 179.9, -179.9, 20.0, None]),
        }
        version = choice(
            [
                "v1.9.2",
                "1.10.0",
                "v01.10.0",
                f"v2.0.{export_day % 3}",
                "v1.2",
                "vv1.2.3",
                "1.2.3\n",
                "",
                None,
            ]
        )
        return {
            "node_id": f"node{node_index}",
            "exported_at": day(export_day),
            "ip": choice(ADDRESSES),
            "tcp_port": choice([9000, 13000, 31337, None]),
            "is_connectable": export_day != 4
            and choice([True, True, True, True, False, None]),
            "last_connected": choice([0, -1, 1667000000, None]),
            "last_updated": choice([0, 100, 1667000000 - 10 * (export_day % 5), None]),
            "user_agent": nullable(
                {
                    "name": choice(["alder", "alder", "birch", "Birch", "", None]),
                    "version": version,
                }
            ),
            "geo_location": nullable(geo_location),
            "sync": nullable({"status": choice([True, False, None])}),
        }

    def page(self) -> str | None:
        client = self.pick(["gorse", "heath", "<b>heath</b>&nbsp;", ""])
        rows = f"<tr><th>Client id</th><td>id {client}</td></tr><tr><td>Client</td><td>{client}</td></tr>"
        table = f"<table>{rows}</table>"
        return self.pick(
            [
                table,
                table,
                table,
                table[:-3],
                f"<table></table>{table}",
                "<p>none</p>",
                None,
            ]
        )

    def block(self) -> tuple:
        return self.index(), self.pick(SLOTS), self.pick(CLIENTS)

    def validator(self, num_validators: int = 40) -> dict:
        choice = self.pick
        return {
            "validatorindex": self.index(num_validators),
            "pubkey": self.identifier("b", 40),
            "activationepoch": choice(EPOCHS),
            "exitepoch": choice(EPOCHS),
            "balance": choice([32000000000, 31999999999, 1, None]),
            "lastattestationslot": choice([5, 6, None]),
            "name": choice(["", "名前", None]),
            "slashed": choice([True, False, False, None]),
            "status": choice(["pending", "exited", None]),
        }

    def performance(self, num_validators: int = 40) -> dict:
        rewards = {f"performance{days}d": self.pick(REWARDS) for days in (1, 7, 31)}
        return {"validatorindex": self.index(num_validators), **rewards}

    def deposit(self, num_pubkeys: int = 40) -> dict:
        prefixes = ("\\x", "\\x", "0x")
        return {
            "block_number": self.maybe(11052984 + self.random.randrange(6)),
            "block_time": self.maybe(
                day(self.pick([-700, -61, -60, 0.99999, 1, 6.99999, 7, 40]))
            ),
            "depositor": self.identifier("a", 45, prefixes),
            "validator": self.identifier("b", num_pubkeys, prefixes),
            "withdrawal_credential": self.identifier("c", 1500, prefixes),
        }

    def feed_row(self, feed: str, run: int) -> dict:
        if feed == "blocks":
            proposer, slot, predicted_client = self.block()
            slot = self.pick([slot, 5000000 + self.random.randrange(3 + run % 3 * run)])
            return {
                "proposer_index": proposer,
                "slot": slot,
                "best_guess_single": predicted_client,
            }
        if feed in ("deposits", "deposits_v2"):
            block_time = self.pick(
                ["2022-11-01T00:00:00Z", "2022-11-01T01:30:00.25+05:30", "soon", None]
            )
            return {
                **self.deposit(),
                "block_number": 11052983 + self.random.randrange(12),
                "block_time": block_time,
            }
        amounts = [32, 1e-9, 0.1, None]
        return {
            "validator_info": self.validator(60),
            "validator_performance": self.performance(60),
            "depositor_labels": {
                "depositor": self.identifier("a", 20),
                "label": self.pick(LABELS),
            },
            "depositor_info": {
                "depositor": self.identifier("a", 45),
                "eth_deposited": self.pick(amounts),
            },
            "weekly_signups": {
                "first_deposit_week": day(self.pick([-30, -16, 0])).isoformat(),
                "validator_count": 7,
            },
        }[feed]

    def body(self, feed: str, run: int):
        if run != 2 and self.random.random() < 0.25:
            return self.pick(MALFORMED_BODIES)
        rows = [self.feed_row(feed, run) for _ in range(self.random.randrange(9))]
        for row in rows[::3]:
            row[self.pick(list(row))] = self.pick(["12", 1.5, True, [1], {"a": 1}])
        rows += self.random.sample([None, 3, "row", [], {}], self.random.randrange(2))
        if feed == "blocks":
            return rows
        if feed.startswith("validator"):
            return {"data": rows[0] if len(rows) == 1 else rows}
        return json.dumps(make_query_result_body(*rows), indent=1, ensure_ascii=False)

    def tables(self) -> dict[str, list]:
        choice, with_duplicates = self.pick, self.repeated
        feeds = [
            "blocks",
            "validator_info",
            "validator_performance",
            "deposits",
            "deposits_v2",
        ]
        feeds += ["depositor_labels", "depositor_info", "weekly_signups"]
        responses = [
            (feed, run, self.body(feed, run))
            for feed in feeds
            for run in range(1, 7)
            for _ in range(2)
        ]
        responses += [
            ("Blocks", 1, []),
            (
                "deposits",
                3,
                make_query_result_body(self.feed_row("deposits", 3), state="PENDING"),
            ),
        ]
        weekly_rows = [
            (series, self.maybe(day(day_offset)), self.maybe(self.random.randrange(50)))
            for series in ("weekly_validators", "weekly_depositors")
            for day_offset in (-40, -23, -16.00001, -16, -2, 20)
        ]
        return {
            "peers": with_duplicates(
                [
                    self.peer(n, e)
                    for n in range(60)
                    for e in range(1, 10)
                    if self.random.random() < 0.6
                ]
            ),
            "node_pages": with_duplicates(
                [(ip, day(n), self.page()) for ip in ADDRESSES[:-5] for n in (1, 3, 5)]
            ),
            "client_lookups": with_duplicates(
                [
                    (
                        choice(ADDRESSES[3:12]),
                        "id",
                        choice(["", "", "", None, "gorse"]),
                        day(choice([1, 3])),
                    )
                    for _ in range(14)
                ]
            ),
            "asn_ranges": NETWORKS,
            "feed_responses": make_responses(*with_duplicates(responses)),
            "block_proposals": with_duplicates(
                [(*self.block(), day(choice([1, 2]))) for _ in range(400)]
            ),
            "validator_info": with_duplicates([self.validator() for _ in range(90)]),
            "validator_performance": with_duplicates(
                [self.performance() for _ in range(70)]
            ),
            "deposits": with_duplicates(
                [
                    self.deposit(num_pubkeys)
                    for num_pubkeys in (40, 4000)
                    for _ in range(200)
                ]
            ),
            "depositor_labels": with_duplicates(
                [
                    (
                        self.identifier("a", 20),
                        choice(LABELS),
                        choice(["pool", "whale", None]),
                    )
                    for _ in range(20)
                ]
            ),
            "depositor_info": with_duplicates(
                [
                    (self.identifier("a", 60), choice(AMOUNTS), choice(AMOUNTS))
                    for _ in range(60)
                ]
            ),
            "staking_figures": with_duplicates(
                [
                    *weekly_rows,
                    ("total_validators", None, 9),
                    ("total_depositors", None, None),
                ]
            ),
        }
