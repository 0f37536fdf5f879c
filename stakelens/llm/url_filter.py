"""URL filtering with allowlists and blocklists of any size.

Each rule is indexed by one literal token that every matching URL must contain: the least frequent one
in the input URLs. A URL's tokens look up a few candidate rules, and only their regular expressions
are evaluated. Rules and URLs are both DataFrames, so the lookup is an equi-join.

A rule is matched against the lowercase host and the path, separated by a tab. A compiled rule has
its text (``rule``), ``verdict``, ``regex``, ``tokens`` and ``priority``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.llm.tasks import unique_column_name
from stakelens.operators.joins import lookup_join
from stakelens.sources.folders import snapshot

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pornography, pill sellers, advertising and spam.
BLOCKED_HOST_WORDS = (
    *("bets", "betting", "casino", "jackpot", "poker", "roulette"),
    *("adult", "escort", "porn", "xxx"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "popunder", "spam", "warez"),
)

# Every URL has this token. It is the index key for rules without a complete literal token.
WILDCARD_TOKEN = ""

# Salt the join key to reduce skew, since a token like "com" appears in most URLs.
NUM_SALTS = 16

_SUBDOMAINS = r"\A(?:[^/]*\.)?"
_END_OF_HOST = r"\t(?=/|\z)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_complete_tokens(pattern: Column) -> Column:
    """Extract the alphanumeric tokens that are not adjacent to a ``*`` wildcard."""
    return F.regexp_extract_all(
        _ascii_lower(pattern), F.lit("(?<![a-z0-9*])[a-z0-9]++(?![*])"), 0
    )


def compile_site_rules(sites: DataFrame, priority: int = 1) -> DataFrame:
    """Compile rules from rows of ``verdict`` and a literal ``host`` and ``path``.

    A rule matches its host and all subdomains by path prefix. A null path is treated as empty.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return sites.select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.concat(
            F.lit(_SUBDOMAINS),
            _escape_regex(host),
            F.lit(_END_OF_HOST),
            _escape_regex(path),
        ).alias("regex"),
        _extract_complete_tokens(
            F.concat(F.translate(F.concat_ws(" ", host, path), "*", " "), F.lit("*"))
        ).alias("tokens"),
        F.lit(priority).alias("priority"),
    )


def compile_pattern_rules(patterns: DataFrame, priority: int = 0) -> DataFrame:
    """Compile rules from rows of ``verdict`` and wildcard patterns for the full ``host`` and full ``path``.

    In a pattern, ``*`` matches any characters and ``^`` matches an alphanumeric token boundary:
    ``*^ads^*`` matches ``ads-1.example`` but not ``roads.example``. A null pattern defaults to ``*``.
    """
    host = _ascii_lower(F.coalesce("host", F.lit("*")))
    path = F.coalesce("path", F.lit("*"))

    def to_regex(pattern: Column, wildcard_regex: str) -> Column:
        with_boundaries = F.replace(
            _escape_regex(pattern),
            F.lit(r"\^"),
            F.lit(r"(?:(?<!\p{Alnum})|(?!\p{Alnum}))"),
        )
        return F.replace(with_boundaries, F.lit(r"\*"), F.lit(wildcard_regex))

    regex_parts = (
        F.lit(r"(?s)\A"),
        to_regex(host, "[^/]*"),
        F.lit(_END_OF_HOST),
        to_regex(path, ".*"),
        F.lit(r"\z"),
    )
    return patterns.select(
        F.concat_ws(" ", host, path).alias("rule"),
        "verdict",
        F.concat(*regex_parts).alias("regex"),
        _extract_complete_tokens(F.concat_ws(" ", host, path)).alias("tokens"),
        F.lit(priority).alias("priority"),
    )


def _explode_tokens(match_targets: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all(_ascii_lower(F.col("subject")), F.lit("[a-z0-9]+"), 0)
    return match_targets.withColumn(
        "token", F.explode(F.array_union(tokens, F.array(F.lit(WILDCARD_TOKEN))))
    )


def _url_match_target() -> Column:
    url = F.col("url").cast("string")
    return F.concat_ws("\t", url_host(url), url_path(url))


def build_rule_index(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Deduplicate the compiled rules and index each by its least frequent ``token`` in the page URLs."""
    frequencies = (
        _explode_tokens(pages.select(_url_match_target().alias("subject")))
        .groupBy("token")
        .count()
    )
    valid_rules = rules.filter(
        F.col("regex").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    rule_tokens = valid_rules.withColumn(
        "token", F.explode(F.array_append("tokens", WILDCARD_TOKEN))
    )
    token_sort_key = F.struct(
        F.coalesce("count", F.lit(0)), -F.length("token"), "token"
    )
    return (
        lookup_join(rule_tokens, frequencies, "token")
        .groupBy("rule", "verdict", "regex", "priority")
        .agg(F.min(token_sort_key)["token"].alias("token"))
    )


def with_url_rule(
    pages: DataFrame, rules: DataFrame, output_col: str = "url_rule"
) -> DataFrame:
    """Add or replace ``output_col`` with the best compiled rule that matches each row's ``url``.

    The struct holds ``rule``, ``verdict`` and ``priority``, and is null if no rule matches. Matches
    are ranked by highest priority, then longest rule, then ``block`` over ``allow``, then reverse
    alphabetical order. A null URL, or one without ``://``, has an empty host and path. Rules without
    a verdict are ignored.
    """
    index = build_rule_index(rules, pages).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    match_targets = pages.select(_url_match_target().alias("subject")).distinct()
    salted_tokens = _explode_tokens(match_targets).withColumn(
        "salt", F.pmod(F.hash("subject"), F.lit(NUM_SALTS))
    )
    matches = salted_tokens.join(snapshot(index).rows, ["token", "salt"]).filter(
        F.regexp_like("subject", F.col("regex"))
    )
    top_ranked = F.max(F.struct("priority", F.length("rule"), "verdict", "rule"))
    best_rule = F.struct(
        *(top_ranked[field].alias(field) for field in ("rule", "verdict", "priority"))
    )

    join_key = unique_column_name(pages, f"{output_col}_subject")
    best_matches = matches.groupBy(F.col("subject").alias(join_key)).agg(
        best_rule.alias(output_col)
    )
    keyed_pages = pages.withColumn(join_key, _url_match_target()).drop(output_col)
    return keyed_pages.join(snapshot(best_matches).rows, join_key, "left").drop(
        join_key
    )
