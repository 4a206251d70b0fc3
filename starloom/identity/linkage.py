"""Record linkage: match each person's CRM and ERP records and merge them into a master record.

1. Repair malformed customer numbers, which links ERP rows and CRM records without an id to their accounts.
2. Treat accounts that have ever shared a customer number as the same person.
3. Use those known duplicates to estimate the precision of match rules on name, birth date and country.
4. Compute connected components with the trusted rules' links and build one master record per component.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.identity.profiles import (
    build_account_profiles,
    most_frequent_erp_values,
    latest_crm_values,
    source_records,
)
from starloom.identity.rules import propose_links, score_rules
from starloom.operators.components import (
    connected_components,
    link_to_smallest,
    replace_by_root,
)
from starloom.operators.joins import lookup_join
from starloom.operators.rows import drop_null_keys
from starloom.operators.skew import find_hot_keys
from starloom.scratch import pin
from starloom.session import create_local_dataframe, run_concurrently


class Linkage:
    """Resolve identities across raw CRM customer records and cleansed ERP demographics and locations.

    Match rules are scored on construction. A rule is trusted if its estimated precision is at least `min_precision`
    and the 95% lower confidence bound on that precision is at least `min_precision_lower_bound`.
    """

    def __init__(
        self,
        raw_customers: DataFrame,
        demographics: DataFrame,
        locations: DataFrame,
        min_precision: float = 0.85,
        min_precision_lower_bound: float = 0.7,
    ):
        self._records = pin(
            source_records(raw_customers, demographics, locations), "source-records"
        )
        self._known_roots, links = run_concurrently(
            raw_customers.sparkSession,
            lambda: connected_components(
                link_to_smallest(self._records, ["customer_number"], "customer_id")
            ),
            lambda: pin(
                propose_links(pin(build_account_profiles(self._records), "accounts")),
                "proposed-links",
            ),
        )
        hot_keys = find_hot_keys(links, "parent")
        for endpoint_col in ("node", "parent"):
            links = replace_by_root(links, endpoint_col, self._known_roots, hot_keys)
        self._links = links
        self._scores = score_rules(
            links.withColumn("is_confirmed", F.col("node") == F.col("parent"))
        )
        self._trusted = [
            score.rule
            for score in self._scores
            if score.precision is not None
            and score.precision >= min_precision
            and score.least_precision >= min_precision_lower_bound
        ]

    def rules(self) -> DataFrame:
        """Return each match rule's score and whether it is trusted."""
        return create_local_dataframe(
            self._records.sparkSession,
            [(*score, score.rule in self._trusted) for score in self._scores],
            "rule string, link_count bigint, confirmed_count bigint, precision double, least_precision double, "
            "is_trusted boolean",
        )

    def masters(self) -> DataFrame:
        """Return one master record per person, keyed by smallest account id, or by customer number if ERP-only."""
        return (
            drop_null_keys(self._linked_records, ["master_id"])
            .groupBy("master_id")
            .agg(*latest_crm_values(), *most_frequent_erp_values())
            .withColumn("gender", F.coalesce("gender", "erp_gender"))
            .drop("erp_gender")
        )

    def crosswalk(self) -> DataFrame:
        """Map each source's customer ids and numbers to their master records. Records with neither have no master."""
        by_key = self._linked_records.groupBy(
            "source", "customer_id", "source_number", "master_id"
        )
        source_keys = by_key.agg(F.count("*").alias("source_records"))
        masters = self.masters()
        hot_keys = find_hot_keys(self._linked_records, "master_id")
        return lookup_join(
            source_keys,
            masters,
            "master_id",
            "master_id",
            masters.drop("master_id").columns,
            hot=hot_keys,
        )

    @cached_property
    def _linked_records(self) -> DataFrame:
        trusted_links = self._links.filter(F.col("rule").isin(self._trusted)).select(
            "node", "parent"
        )
        roots = connected_components(self._known_roots.union(trusted_links))

        owners = self._records.groupBy("customer_number").agg(
            F.min("customer_id").alias("owner")
        )
        resolved = lookup_join(
            self._records, owners, "customer_number", "customer_number", ["owner"]
        )
        resolved = replace_by_root(
            resolved.withColumn("account", F.coalesce("customer_id", "owner")),
            "account",
            roots,
        )

        master_id = F.coalesce(
            F.concat(F.lit("id:"), "account"),
            F.concat(F.lit("number:"), "customer_number"),
        )
        return pin(
            resolved.select(*self._records.columns, master_id.alias("master_id")),
            "linked-records",
        )
