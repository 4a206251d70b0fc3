"""Allow or block pages by host and path rules, scaling to any number of rules.

Each URL is expanded into the host-suffix and path-prefix expressions that could match a rule. These are equi-joined to
the rules on a four-byte SHA-256 prefix, and candidate matches are verified against the full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import materialize
from starloom.llm.ranges import long_array
from starloom.operators.joins import lookup_join
from starloom.scratch import release

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PREFIX_BYTES = 4


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, its best matching `rule`, and the `verdict`.

    `rules` has a `host`, a `path` that is empty or starts with a slash, and a `verdict`. A rule matches its host and
    all subdomains when its path is a prefix of the page's path. The longest rule takes precedence, with ties broken by
    longer host and then by block over allow. If no rule matches, `rule` is null and the verdict is `default`. Host
    matching is case-insensitive for ASCII letters only.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Every row gets a verdict,
    including duplicates, and existing columns with the four output names are replaced. Rules missing a host or verdict
    are ignored, and a null rule path is treated as empty.
    """
    parsed_pages = pages.select(
        F.struct("*").alias("page"), _extract_address(F.col("url")).alias("address")
    )
    addresses = materialize(parsed_pages.select("address").distinct(), "addresses")
    matched_rules = materialize(
        _best_matching_rules(addresses, _clean_rules(rules)), "url-rules"
    )
    release(addresses)
    pages_with_rules = lookup_join(
        parsed_pages, matched_rules, "address", "address", ["rule", "verdict"]
    )
    new_cols = {
        "host": _extract_host(),
        "path": _path(),
        "rule": F.col("rule"),
        "verdict": F.coalesce("verdict", F.lit(default)),
    }
    passthrough_cols = [
        F.col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in new_cols
    ]
    return pages_with_rules.select(
        *passthrough_cols, *[value.alias(name) for name, value in new_cols.items()]
    )


def _extract_address(url: Column) -> Column:
    """Return the lowercased host and the path as one string. The path, if any, starts at the first slash."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.concat(_ascii_lower(host), path)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _UPPER, _UPPER.lower())


def _extract_host() -> Column:
    return F.substring_index("address", "/", 1)


def _path() -> Column:
    return F.substr("address", F.length(_extract_host()) + 1)


def _count_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _with_hash(rows: DataFrame, expression: Column) -> DataFrame:
    hashed = rows.withColumn("digest", F.unhex(F.sha2(expression, 256)))
    return hashed.withColumn(
        "prefix",
        F.conv(F.hex(F.substring("digest", 1, _PREFIX_BYTES)), 16, 10).cast("long"),
    )


def _clean_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter((F.col("host") != "") & F.isnotnull("verdict"))
    return valid_rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )


def _build_lookup_expressions(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Truncate each address to every host label count and path length used by the rules, and hash the results."""
    label_counts, path_lengths = rules.agg(
        F.collect_set(_count_labels(F.col("host"))), F.collect_set(F.length("path"))
    ).first()
    parts = addresses.select(
        "address", _extract_host().alias("host"), _path().alias("path")
    )
    suffixes = parts.withColumn(
        "labels", F.explode(long_array(label_counts).cast("array<int>"))
    )
    suffixes = suffixes.filter(F.col("labels") <= _count_labels(F.col("host")))
    candidates = suffixes.withColumn(
        "length", F.explode(long_array(path_lengths).cast("array<int>"))
    )
    expression = F.expr(
        "concat(substring_index(host, '.', -labels), left(path, length))"
    )
    return _with_hash(
        candidates.filter(F.col("length") <= F.length("path")), expression
    ).select("address", "prefix", "digest")


def _best_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    rule = F.concat("host", "path")
    precedence = [F.length(rule), F.length("host"), F.col("verdict") == BLOCK]
    ranked_rule = F.struct(*precedence, rule.alias("rule"), "verdict")
    hashed_rules = _with_hash(rules.distinct(), rule).select(
        "prefix", F.col("digest").alias("rule_digest"), ranked_rule.alias("hit")
    )
    candidates = lookup_join(
        _build_lookup_expressions(addresses, rules),
        hashed_rules,
        "prefix",
        "prefix",
        ["rule_digest", "hit"],
    )
    best_matches = (
        candidates.filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("address")
        .agg(F.max("hit").alias("hit"))
    )
    return best_matches.select("address", "hit.rule", "hit.verdict")
