"""Match rules for linking duplicate accounts, and precision estimates for each rule.

Accounts that have shared a customer number are known duplicates, but not all duplicates have shared one. This makes it
a positive-unlabelled learning problem (Elkan and Noto, 2008): a rule's precision is the rate at which shared numbers
confirm its links, relative to that of the strict rule, whose links are assumed correct. If the strict rule has too few
confirmed links, the precision of the other rules cannot be estimated.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import link_to_smallest
from starloom.operators.rows import drop_null_keys, union_all
from starloom.operators.similarity import find_spelling_variants

STRICT_RULE = "name and birth date"
TYPO_RULE = "misspelled name and birth date"
# The fields that must match under each loose rule.
LOOSE_RULES = {
    "first name, birth date and country": ("first_name", "birthdate", "country"),
    "last name, birth date and country": ("last_name", "birthdate", "country"),
    "name and country": ("name", "country"),
}
RULES = (STRICT_RULE, TYPO_RULE, *LOOSE_RULES)

# Below this count, the strict rule's confirmation rate is too noisy to use as a baseline.
_MIN_CONFIRMED_LINKS = 10
# Standard normal quantile for a one-sided 95% confidence bound.
_Z_SCORE = 1.645


class RuleScore(NamedTuple):
    """A rule's link count, confirmed link count and precision, excluding links found by stricter rules.

    `precision` is the estimate and `least_precision` its 95% lower confidence bound. Both are None without enough data.
    """

    rule: str
    link_count: int
    confirmed_count: int
    precision: float | None
    least_precision: float | None


def propose_links(accounts: DataFrame) -> DataFrame:
    """Return candidate links between accounts (`node` to `parent`), each with the strictest `rule` that matches.

    A rule links each account only to the matching account with the smallest id, so the cost is linear.
    """
    strict_links = link_to_smallest(accounts, ["name", "birthdate"], "customer_id")
    spellings = (
        drop_null_keys(accounts, ["birthdate", "name"])
        .groupBy("birthdate", "name")
        .agg(F.min("customer_id"))
    )
    typo_links = (
        find_spelling_variants(spellings.toDF("block", "text", "id"))
        .select("id_b", "id_a")
        .toDF("node", "parent")
    )
    loose_links = [
        link_to_smallest(accounts, fields, "customer_id")
        for fields in LOOSE_RULES.values()
    ]

    ranked_strict, *ranked_others = [
        links.withColumn("place", F.lit(rank))
        for rank, links in enumerate([strict_links, typo_links, *loose_links])
    ]
    # Exclude accounts already linked by the strict rule: they would only duplicate their parent's other links.
    additional_links = union_all(ranked_others).join(strict_links, "node", "left_anti")
    strictest_rule = F.lit(list(RULES))[F.min("place")]
    return (
        ranked_strict.unionByName(additional_links)
        .groupBy("node", "parent")
        .agg(strictest_rule.alias("rule"))
    )


def score_rules(links: DataFrame) -> list[RuleScore]:
    """Score every rule from `links`, which must have `rule` and `is_confirmed` columns."""
    count_rows = (
        links.groupBy("rule").agg(F.count("*"), F.count_if("is_confirmed")).collect()
    )
    counts = dict.fromkeys(RULES, (0, 0)) | {
        rule: (total, confirmed) for rule, total, confirmed in count_rows
    }
    strict_counts = counts.pop(STRICT_RULE)
    other_scores = [
        RuleScore(rule, *rule_counts, *_relative_rate(*rule_counts, *strict_counts))
        for rule, rule_counts in counts.items()
    ]
    return [RuleScore(STRICT_RULE, *strict_counts, 1.0, 1.0), *other_scores]


def _relative_rate(
    total: int, confirmed: int, strict_total: int, strict_confirmed: int
) -> tuple[float | None, ...]:
    """Return the ratio of two confirmation rates and its Katz lower confidence bound (0.5 continuity correction)."""
    if not total or strict_confirmed < _MIN_CONFIRMED_LINKS:
        return None, None
    ratio = confirmed / total * strict_total / strict_confirmed
    variance = (
        1 / (confirmed + 0.5)
        - 1 / (total + 1)
        + 1 / (strict_confirmed + 0.5)
        - 1 / (strict_total + 1)
    )
    return min(ratio, 1.0), min(ratio * math.exp(-_Z_SCORE * math.sqrt(variance)), 1.0)
