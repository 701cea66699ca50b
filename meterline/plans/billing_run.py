"""One monthly billing run as a lazy graph of named DataFrames.

Each property is one step of the run; asking for a step builds its plan from
the steps it needs, and nothing executes until an action. The usage fact table
is read once, into the usage pre-aggregate, and every later usage step reads
that. Catalyst prunes columns and pushes filters into the Parquet scans; AQE
picks broadcast or sort-merge for each join at run time from actual sizes.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.config import RunConfig
from meterline.operators import audit, identity, ledgers, price_book, publishing, rating, rosters, terms, usage
from meterline.plans.storage import scratch_path, write_and_read
from meterline.sources.tables import BillingInputs


_SHARED_RUNS: dict[tuple, "BillingRun"] = {}
_SHARED_LOCK = threading.Lock()
# Tenants with their customers that every executor can hold; more are joined by a shuffle.
BROADCAST_TENANTS = 5_000_000


class BillingRun:
    """The steps of one billing run over a set of inputs and a run config.

    Stage boundaries (crosswalk, usage pre-aggregate, price terms, terms with
    usage, run terms, matched usage, metered usage, billable usage, pruned terms) are written once as Parquet
    tables under the shared checkpoint folder when ``materialize`` is set:
    later steps read them many times, and a written table both keeps each
    plan small and survives the loss of the executors that computed it.
    """

    def __init__(self, inputs: BillingInputs, config: RunConfig | None = None,
                 materialize: bool = True, stage_dir: str | None = None) -> None:
        self.inputs = inputs
        self.config = config or RunConfig()
        self.materialize = materialize
        self._stage_dir = stage_dir
        self._stages: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str, config: RunConfig | None = None,
                 materialize: bool = True, stage_dir: str | None = None) -> "BillingRun":
        return cls(BillingInputs.from_dir(spark, tables_dir), config, materialize, stage_dir)

    @classmethod
    def shared(cls, spark: SparkSession, tables_dir: str, config: RunConfig | None = None) -> "BillingRun":
        """The session's run over ``tables_dir`` and ``config``, created on first use.

        A run's inputs are one month's immutable tables, so every job of the
        run in this session reads the stages it has already written instead
        of recomputing them.
        """
        key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), config or RunConfig())
        with _SHARED_LOCK:
            run = _SHARED_RUNS.get(key)
            if run is None:
                run = _SHARED_RUNS[key] = cls.from_dir(spark, tables_dir, config)
        return run

    def as_of(self, cutoff: dt.datetime) -> "BillingRun":
        """The same run over the usage that had landed by ``cutoff``.

        Both runs share what does not depend on usage. Their usage is combined in
        one shuffle, unless this run has written its own already.
        """
        landed = self.inputs.usage_readings.where(F.col("landed_at") <= F.lit(cutoff))
        earlier = BillingRun(dataclasses.replace(self.inputs, usage_readings=landed), self.config, self.materialize)
        if self.materialize:
            with self._lock:
                earlier._stages.update(crosswalk=self.crosswalk, formatted_terms=self.formatted_terms)
                if "usage_preaggregate" not in self._stages:
                    both = self._stage(usage.usage_preaggregate_since(self.inputs.usage_readings, cutoff), "usage_since")
                    self._stages["usage_preaggregate"] = usage.preaggregate_side(both)
                    earlier._stages["usage_preaggregate"] = usage.preaggregate_side(both, "early_")
        return earlier

    @property
    def stage_dir(self) -> str:
        if self._stage_dir is None:
            self._stage_dir = scratch_path(self.inputs.usage_readings.sparkSession, "billing-run")
        return self._stage_dir

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write a stage as a table and read it back, or keep it lazy.

        Each stage is written once per run, also when several threads of the
        session ask for it at the same time.
        """
        if not self.materialize:
            return df
        with self._lock:
            if name not in self._stages:
                self._stages[name] = write_and_read(df, f"{self.stage_dir}/{name}")
            return self._stages[name]

    # Customers -----------------------------------------------------------
    @cached_property
    def crosswalk(self) -> DataFrame:
        return self._stage(identity.tenant_crosswalk(self.inputs.customer_records), "crosswalk")

    @cached_property
    def tenant_owners(self) -> DataFrame:
        """The crosswalk, broadcast where it is joined: usage is not shuffled to find its customers."""
        return F.broadcast(self.crosswalk) if self.materialize and self.crosswalk.count() <= BROADCAST_TENANTS else self.crosswalk

    @cached_property
    def primary_tenant(self) -> DataFrame:
        return identity.primary_tenant(self.tenant_owners)

    # Price book ----------------------------------------------------------
    @cached_property
    def price_tags(self) -> DataFrame:
        return price_book.tag_price_files(self.inputs.price_cells)

    @cached_property
    def price_rows(self) -> DataFrame:
        return price_book.conform_price_book(self.inputs.price_cells)

    @cached_property
    def enriched_price_rows(self) -> DataFrame:
        return price_book.enrich_price_book(self.price_rows, self.crosswalk, self.inputs.event_types,
                                            self.inputs.integration_items)

    @cached_property
    def formatted_terms(self) -> DataFrame:
        formatted = price_book.format_terms(self.enriched_price_rows, self.config)
        return self._stage(formatted, "formatted_terms")

    # Usage ---------------------------------------------------------------
    @cached_property
    def contract_columns(self) -> DataFrame:
        return usage.choose_contract_column(self.inputs.usage_readings)

    @cached_property
    def clean_usage(self) -> DataFrame:
        return usage.clean_usage(self.inputs.usage_readings)

    @cached_property
    def usage_rejects(self) -> DataFrame:
        return usage.usage_rejects(self.inputs.usage_readings)

    @cached_property
    def usage_preaggregate(self) -> DataFrame:
        return self._stage(usage.usage_preaggregate(self.inputs.usage_readings), "usage_preaggregate")

    @cached_property
    def usage_rollup(self) -> DataFrame:
        return usage.usage_rollup(self.usage_preaggregate, self.tenant_owners)

    @cached_property
    def invoice_split_keys(self) -> DataFrame:
        return usage.invoice_split_keys(self.usage_preaggregate, self.tenant_owners)

    # Rosters -------------------------------------------------------------
    @cached_property
    def support_roster(self) -> DataFrame:
        return rosters.clean_support_roster(self.inputs.support_roster)

    @cached_property
    def prepaid_roster(self) -> DataFrame:
        return rosters.clean_prepaid_roster(self.inputs.prepaid_roster)

    @cached_property
    def customer_pct(self) -> DataFrame:
        return rosters.customer_support_pct(self.support_roster, self.crosswalk)

    # Terms ---------------------------------------------------------------
    @cached_property
    def terms_with_usage(self) -> DataFrame:
        return self._stage(terms.terms_with_usage(self.formatted_terms, self.usage_preaggregate), "terms_with_usage")

    @cached_property
    def support_terms(self) -> DataFrame:
        return terms.add_support_terms(self.terms_with_usage, self.support_roster, self.inputs.event_types,
                                       self.config)

    @cached_property
    def prepaid_terms(self) -> DataFrame:
        return terms.add_prepaid_terms(self.terms_with_usage, self.prepaid_roster, self.inputs.event_types,
                                       self.config)

    @cached_property
    def run_terms(self) -> DataFrame:
        run_terms = terms.union_terms(self.terms_with_usage, self.support_terms, self.prepaid_terms)
        return self._stage(run_terms, "run_terms")

    @cached_property
    def classified_terms(self) -> DataFrame:
        return terms.classify_terms(self.run_terms)

    # Rating --------------------------------------------------------------
    @cached_property
    def matched_usage(self) -> DataFrame:
        """The usage rollup with the metered term of each group, billed or not."""
        return self._stage(rating.match_terms(self.usage_rollup, self.classified_terms), "matched_usage")

    @cached_property
    def metered_usage(self) -> DataFrame:
        metered = rating.metered_usage(self.matched_usage, self.primary_tenant, self.invoice_split_keys, self.config)
        return self._stage(metered, "metered_usage")

    @cached_property
    def first_rates(self) -> DataFrame:
        return rating.first_rates(self.classified_terms, self.config.per_contract)

    @cached_property
    def rated_usage(self) -> DataFrame:
        return rating.rate_usage(self.metered_usage, self.first_rates)

    @cached_property
    def contract_split_keys(self) -> DataFrame:
        return rating.contract_split_keys(self.metered_usage)

    @cached_property
    def metered_totals(self) -> DataFrame:
        return rating.customer_metered_totals(self.rated_usage)

    @cached_property
    def support_surcharge(self) -> DataFrame:
        return rating.support_surcharge(self.classified_terms, self.customer_pct, self.metered_totals,
                                        self.contract_split_keys, self.config)

    @cached_property
    def prepaid_drawdown(self) -> DataFrame:
        return rating.prepaid_drawdown(self.classified_terms, self.metered_totals, self.support_surcharge,
                                       self.first_rates, self.contract_split_keys, self.config)

    @cached_property
    def billable_detail(self) -> DataFrame:
        detail = rating.billable_detail(self.metered_usage, self.support_surcharge, self.prepaid_drawdown)
        return self._stage(detail, "billable_detail")

    @cached_property
    def billable_usage(self) -> DataFrame:
        return rating.billable_usage(self.billable_detail)

    @cached_property
    def pruned_terms(self) -> DataFrame:
        return self._stage(terms.prune_terms(self.run_terms, self.billable_usage), "pruned_terms")

    @cached_property
    def customer_charge_totals(self) -> DataFrame:
        return rating.customer_charge_totals(self.metered_usage, self.rated_usage, self.support_surcharge,
                                             self.prepaid_drawdown)

    # Reports -------------------------------------------------------------
    @cached_property
    def prepaid_by_tenant(self) -> DataFrame:
        """Prepaid amount per tenant, attributed as the run's options say."""
        if self.config.per_contract:
            return ledgers.prepaid_by_term_tenant(self.billable_detail, self.pruned_terms)
        return ledgers.prepaid_by_tenant(self.billable_usage, self.pruned_terms)

    @cached_property
    def commit_consumption(self) -> DataFrame:
        """Commit consumption per tenant and contract name, as the run's options say."""
        if self.config.per_contract:
            return ledgers.commit_consumption_per_contract(self.metered_usage, self.support_surcharge,
                                                           self.classified_terms)
        return ledgers.commit_consumption(self.billable_usage, self.pruned_terms)

    # Contracts -----------------------------------------------------------
    @cached_property
    def contract_matches(self) -> DataFrame:
        """Planned contracts with the platform contracts that already exist for them."""
        plan = publishing.contract_plan(self.pruned_terms)
        return publishing.match_contracts(plan, self.inputs.table("contract_records"))

    @cached_property
    def contract_ids(self) -> DataFrame:
        """Each pruned term with its customer's contract id, '' when there is none yet."""
        return publishing.attach_contract_ids(self.pruned_terms, self.contract_matches)

    # Audits --------------------------------------------------------------
    @cached_property
    def coverage_gaps(self) -> DataFrame:
        return audit.coverage_gaps(self.formatted_terms, self.terms_with_usage, self.matched_usage)

    def run_reconciliation(self) -> DataFrame:
        """Row counts at each stage of the run, one row per metric.

        Each count is a scalar subquery over its own step, so the whole table
        is one query whose steps share the usage pre-aggregate.
        """
        def n(df: DataFrame):
            return df.select(F.count("*")).scalar()

        def total_rows(df: DataFrame):
            return df.select(F.coalesce(F.sum("rows"), F.lit(0))).scalar()

        u = self.inputs.usage_readings
        pre = self.usage_preaggregate
        bill = self.billable_usage
        usage_rows = n(u)
        keyed = total_rows(pre)
        resolved = total_rows(pre.join(self.crosswalk.select("tenant_id"), "tenant_id", "left_semi"))
        rollup_groups = n(self.matched_usage)
        groups_billed = n(self.metered_usage)
        price_rows = n(self.price_rows)
        with_usage = n(self.terms_with_usage)
        metrics = {
            "usage_rows": usage_rows,
            "usage_no_tenant": usage_rows - keyed,
            "usage_unclaimed": keyed - resolved,
            "usage_resolved": resolved,
            "rollup_groups": rollup_groups,
            "groups_billed": groups_billed,
            "groups_unbilled": rollup_groups - groups_billed,
            "price_rows": price_rows,
            "terms_with_usage": with_usage,
            "terms_without_usage": price_rows - with_usage,
            "support_terms_added": n(self.support_terms),
            "prepaid_terms_added": n(self.prepaid_terms),
            "terms_pruned_away": n(self.run_terms) - n(self.pruned_terms),
            "billable_rows": n(bill),
            "billable_customers": bill.select(F.count_distinct("customer_id")).scalar(),
            "billable_skus": bill.select(F.count_distinct(F.lower("event_type_name"))).scalar(),
        }
        pairs = F.array(*[F.struct(F.lit(k).alias("metric"), v.cast("bigint").alias("value"))
                          for k, v in metrics.items()])
        return u.sparkSession.range(1).select(F.inline(pairs))
