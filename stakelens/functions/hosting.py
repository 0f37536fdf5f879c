"""Map a network operator's registered name to the hosting provider shown on the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# (pattern, provider) pairs matched against the operator name. The first match wins.
PROVIDER_RULES = (
    ("AMAZON", "Amazon"),
    ("GOOGLE", "Google"),
    ("ORACLE", "Oracle"),
    ("MICROSOFT", "Microsoft"),
    ("^CONTABO", "Contabo"),
    ("^HETZNER", "Hetzner Online GmbH"),
    ("^OVH", "OVH SAS"),
    ("^ATT", "Others"),
    ("^COMCAST", "Others"),
    ("^UUNET", "Others"),
    ("^TWC", "Others"),
    ("^ASN", "Others"),
    ("Telekom", "Others"),
    ("Free SAS", "Others"),
)

# Patterns that ignore case even in case-sensitive mode.
CASE_INSENSITIVE_PATTERNS = ("^CONTABO", "^HETZNER", "^OVH")


def normalise_operator_name(organization: Column) -> Column:
    """Replace commas with dashes to match the stored format of operator names."""
    return F.translate(organization, ",", "-")


def hosting_provider(name: Column, case_sensitive: bool = False) -> Column:
    """Return the provider of the first matching rule, falling back to ``name``.

    Only ASCII case is ignored. Upper-casing the name would map characters such as the long s to
    ASCII and cause false matches. If ``case_sensitive``, only ``CASE_INSENSITIVE_PATTERNS`` ignore case.
    """

    def matches_pattern(pattern: str) -> Column:
        return name.rlike(
            pattern
            if case_sensitive and pattern not in CASE_INSENSITIVE_PATTERNS
            else f"(?i){pattern}"
        )

    matches = [
        F.when(matches_pattern(pattern), provider)
        for pattern, provider in PROVIDER_RULES
    ]
    return F.coalesce(*matches, name)
