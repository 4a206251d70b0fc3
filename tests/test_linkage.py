"""Tests for record linkage on synthetic customers with known ground-truth identities."""

from collections import defaultdict
from datetime import timedelta
from unicodedata import normalize

import pytest

from starloom.clock import TODAY
from starloom.identity import queries
from starloom.identity.linkage import Linkage
from starloom.identity.rules import STRICT_RULE, TYPO_RULE, score_rules
from starloom.plans.silver import silver_demographics, silver_locations
from starloom.session import create_local_dataframe
from starloom.sources.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from tests.support import as_multiset, day, extract, run_sql

CREATE_DATE = day("2024-01-01")


def build_linkage(spark, crm_rows, demographic_rows, location_rows):
    return Linkage(
        extract(spark, CUSTOMERS, crm_rows),
        silver_demographics(extract(spark, DEMOGRAPHICS, demographic_rows), TODAY),
        silver_locations(extract(spark, LOCATIONS, location_rows)),
    )


def test_links_misspellings_but_not_namesakes_or_twins(spark):
    crm_rows = []
    demographic_rows = []
    location_rows = []
    expected_clusters = defaultdict(set)

    def add_account(person_id, first_name, last_name, birthdate):
        customer_id = len(demographic_rows) + 1
        crm_rows.append(
            (
                customer_id,
                f"CU{customer_id}",
                first_name,
                last_name,
                "S",
                "F",
                CREATE_DATE,
            )
        )
        demographic_rows.append((f" nasCU{customer_id}", birthdate, "F"))
        location_rows.append((f"CU–{customer_id}", "DE"))
        expected_clusters[person_id].add(customer_id)
        return customer_id

    for n in range(120):
        first_name, last_name, birthdate = (
            f"First{n}",
            f"Last{n}",
            day("1970-01-01") + timedelta(n),
        )
        customer_id = add_account(n, first_name, last_name, birthdate)
        if n < 80:
            duplicate_id = add_account(
                n, first_name.upper(), last_name + "x" * (n % 2), birthdate
            )
            # Only some duplicate accounts have a record with the original customer number.
            if n < 50:
                crm_rows.append(
                    (
                        duplicate_id,
                        f"cu{customer_id} ",
                        first_name,
                        last_name,
                        "S",
                        "F",
                        CREATE_DATE - timedelta(1),
                    )
                )
        elif n < 100:
            add_account(
                ("namesake", n), first_name, last_name, birthdate + timedelta(9_000)
            )
        else:
            add_account(("twin", n), "Twin", last_name, birthdate)

    linkage = build_linkage(spark, crm_rows, demographic_rows, location_rows)
    assert {row.rule for row in linkage.rules().collect() if row.is_trusted} == {
        STRICT_RULE,
        TYPO_RULE,
    }
    actual_clusters = defaultdict(set)
    for row in linkage.crosswalk().collect():
        actual_clusters[row.master_id] |= {row.customer_id} - {None}
    assert sorted(map(sorted, actual_clusters.values())) == sorted(
        map(sorted, expected_clusters.values())
    )


@pytest.mark.parametrize(
    ("strict", "loose", "precision"),
    [
        ((1_000, 0), (1_000, 1), None),
        ((1_000, 1), (1_000, 1), None),
        ((1_000, 100), (10, 1), 1),
    ],
)
def test_single_confirmed_link_does_not_give_high_confidence(
    spark, strict, loose, precision
):
    counts_by_rule = {STRICT_RULE: strict, "name and country": loose}
    links = [
        (rule, n < confirmed)
        for rule, (total, confirmed) in counts_by_rule.items()
        for n in range(total)
    ]
    score = score_rules(
        create_local_dataframe(spark, links, "rule string, is_confirmed boolean")
    )[-1]
    assert score.precision == precision and (score.least_precision is None) == (
        precision is None
    )
    assert (score.least_precision or 0) < 0.7


def test_name_matching_ignores_case_whitespace_and_accents(spark):
    names = ["Zoë-Léa", normalize("NFD", "ZOË-LÉA"), "\tzoe lea "]
    crm_rows = [
        (n, f"CU{n}", name, "Müller", "S", "F", CREATE_DATE)
        for n, name in enumerate(names, start=1)
    ]
    demographic_rows = [
        (customer_number, day("1980-05-05"), "F") for _, customer_number, *_ in crm_rows
    ]
    assert build_linkage(spark, crm_rows, demographic_rows, []).masters().count() == 1


def test_master_record_applies_survivorship_rules_per_field(spark):
    crm_rows = [
        (2, "CU2", "Ann", "Old", "S", None, day("2020-01-01")),
        (2, "CU2", " ", "New ", "m", "?", day("2021-01-01")),
        (None, "cu2", None, None, None, None, None),
        (3, "0000", "Bo", "One", "S", "M", CREATE_DATE),
        (4, "0000", "Cy", "Two", "S", "M", CREATE_DATE),
    ]
    birthdate = day("1980-05-05")
    placeholder_date = day("1900-01-01")
    demographic_rows = [
        ("NASNASCU2", placeholder_date, "female"),
        ("CU2", birthdate, ""),
        ("CU9", birthdate, "M"),
        (None, birthdate, "M"),
    ]
    masters_df = build_linkage(
        spark,
        crm_rows,
        demographic_rows,
        [("CU-2", "US"), ("CU-2", "USA"), ("CU-2", "DE")],
    ).masters()
    assert as_multiset(masters_df) == as_multiset(
        [
            (
                "id:2",
                "CU2",
                "Ann",
                "New",
                "Married",
                "Female",
                birthdate,
                "United States",
            ),
            ("id:3", None, "Bo", "One", "Single", "Male", None, None),
            ("id:4", None, "Cy", "Two", "Single", "Male", None, None),
            ("number:CU9", "CU9", None, None, None, "Male", birthdate, None),
        ]
    )


def test_linkage_preserves_all_records_and_maps_each_account_to_one_master(
    spark, messy_dir, cluster_like
):
    rows = queries.link_customer_records(spark, messy_dir).collect()
    for source in (CUSTOMERS, DEMOGRAPHICS, LOCATIONS):
        linked_count = sum(row.source_records for row in rows if row.source == source)
        assert [(linked_count,)] == run_sql(messy_dir, f"SELECT count(*) FROM {source}")
    account_master_pairs = {
        (row.customer_id, row.master_id) for row in rows if row.customer_id is not None
    }
    assert len(account_master_pairs) == len(dict(account_master_pairs)) and all(
        master_id for _, master_id in account_master_pairs
    )


def test_strict_rule_has_high_confirmation_rate_on_sample_data(spark, sample_dir):
    strict_score = queries.customer_match_rules(spark, sample_dir).first()
    assert (
        strict_score.rule == STRICT_RULE
        and strict_score.confirmed_count > 0.8 * strict_score.link_count
    )
