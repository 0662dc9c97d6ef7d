"""Warehouse maintenance jobs: incremental merges, quarantine recovery and deduplication."""

from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallystar.functions.arithmetic import money_or_zero
from tallystar.operators import audits, cleaning, incremental, quarantine
from tallystar.operators.screening import apply_bloom_filter, sure_misses
from tallystar.schemas import FEED_COLUMNS
from tallystar.session import run_concurrently
from tallystar.sources.extracts import export_csv
from tallystar.sources.releases import Release, Store
from tallystar.sources.warehouse import (
    APPLIED_UPDATES,
    DIM_CAMPAIGN,
    DIM_PARTNER,
    DEDUPLICATED_FACT,
    FACT,
    MONTHLY_LEDGER,
    PARTNER_HISTORY,
    QUARANTINE,
    RECOVERED_ROWS,
    REMOVED_DUPLICATES,
    UNNUMBERED_UPDATES,
    Warehouse,
)
from tallystar.sources.workspace import checkpoint, materialize


def apply_updates(warehouse: Warehouse, updates: DataFrame, run_id: str) -> None:
    """Merge a batch of raw updates into all tables in one release.

    Batches may be replayed or arrive out of order: each `update_id` is applied once, and an
    older version of a row or partner never replaces a newer one.
    """
    applied_updates = warehouse.read(APPLIED_UPDATES)
    new_updates = updates.join(applied_updates, "update_id", "left_anti").distinct()
    validated = materialize(cleaning.validate(new_updates))
    if not validated.isEmpty():
        load = IncrementalLoad(warehouse, validated, run_id)

        def merge_facts_and_ledger() -> None:
            load.extend_campaigns()
            load.merge_facts()
            load.refresh_ledger()

        independent_steps = (
            load.merge_partners,
            load.set_aside,
            load.recover_rejects,
            load.record_applied,
        )
        run_concurrently(warehouse.spark, merge_facts_and_ledger, *independent_steps)
        load.publish()
    warehouse.register()


class IncrementalLoad:
    """The steps that merge one batch of validated updates into a warehouse.

    Each step writes its tables and reports what it changed. All steps compare against the
    pre-load snapshot, and no changes are visible until `publish`. Existing rows are treated as
    older than every update, unless their version is recorded in `APPLIED_UPDATES`.
    """

    def __init__(self, warehouse: Store, validated: DataFrame, run_id: str) -> None:
        self._validated = validated
        self._clean = cleaning.clean_rows(validated)
        self._before = warehouse.current()
        self._draft = warehouse.draft(f"update.{run_id}")
        self._marked: DataFrame | None = None

    def record_applied(self) -> None:
        """Record these updates' ids and versions for later loads."""
        self._draft.append(
            APPLIED_UPDATES, self._validated.withColumn("clean", cleaning.is_clean())
        )

    def set_aside(self) -> None:
        """Quarantine rejected updates and store valid ones with no `source_row_id` separately."""
        draft = self._draft
        rejects = cleaning.quarantine_rows(self._validated)
        unkeyed_updates = self._clean.filter("source_row_id IS NULL")
        run_concurrently(
            draft.store.spark,
            lambda: draft.append(QUARANTINE, rejects),
            lambda: draft.append(UNNUMBERED_UPDATES, unkeyed_updates),
        )

    def recover_rejects(self) -> DataFrame:
        """Record the quarantined rows that these updates repair and return every row's status."""
        stored_rejects = self._before.read(QUARANTINE)
        fact = self._before.read(FACT)
        status = materialize(
            quarantine.repair_status(stored_rejects, self._clean, fact)
        )
        recovered = self._draft.read(RECOVERED_ROWS)
        repaired = status.filter("repair IS NOT NULL").select("repair.*")
        self._draft.append(
            RECOVERED_ROWS, repaired.join(recovered, "source_row_id", "left_anti")
        )
        return status

    def merge_partners(self) -> DataFrame:
        """Upsert partner names and types (SCD Type 1) and return the dimension with `change`."""
        existing = self._before.read(DIM_PARTNER)
        updates = self._clean.select(*existing.columns, "sent_at", "update_id")
        latest = self._still_newest(
            incremental.latest_versions(updates, ["partner_id"]), "partner_id"
        )
        merged = checkpoint(incremental.upsert_partners(existing, latest))
        self._draft.replace(DIM_PARTNER, merged)
        return merged

    def extend_campaigns(self) -> DataFrame:
        """Append new campaigns and return the dimension with an `is_new` flag."""
        existing = self._before.read(DIM_CAMPAIGN)
        self._draft.append(
            DIM_CAMPAIGN, incremental.find_new_campaigns(existing, self._clean)
        )
        is_existing = col("campaign_id") <= existing.agg(F.max("campaign_id")).scalar()
        return self._draft.read(DIM_CAMPAIGN).withColumn(
            "is_new", ~is_existing.eqNullSafe(True)
        )

    def merge_facts(self) -> DataFrame:
        """Rewrite the affected month partitions and return the full fact table with `change`.

        Only fact rows that may be superseded are shuffled for the join. A legacy fact table
        with no storage layout yet is shuffled in full: at most once for the join and once for
        the layout. Run `extend_campaigns` first, as every campaign must have an id.
        """
        fact = self._before.read(FACT)
        update_keys = self._current.select("source_row_id")
        has_layout = FACT.name in self._before.folders
        candidates = apply_bloom_filter(fact, update_keys) if has_layout else fact
        flagged = materialize(incremental.mark_superseded(candidates, self._current))
        self._marked, superseded = flagged, flagged.filter("superseded")
        campaigns = self._draft.read(DIM_CAMPAIGN)
        changes = materialize(
            incremental.fact_changes(fact, superseded, self._current, campaigns)
        )
        unchanged = flagged.filter("NOT superseded").withColumn("change", lit("kept"))
        merged = unchanged.select(*changes.columns).union(changes)
        affected_months = FACT.partitions_of(
            superseded.select("click_date").union(changes.select("click_date"))
        )
        if not has_layout:
            self._draft.replace_partitions(FACT, affected_months, merged)
            return merged
        self._draft.amend(
            self._before,
            FACT,
            affected_months,
            partial(sure_misses, keys=update_keys),
            merged,
        )
        return merged.unionByName(
            sure_misses(fact, update_keys).withColumn("change", lit("kept"))
        )

    def refresh_ledger(self) -> DataFrame:
        """Apply the updates to the monthly ledger and return the restatements."""
        if self._marked is None:
            superseded = incremental.find_superseded_facts(
                self._before.read(FACT), self._current
            )
        else:
            superseded = self._marked.filter("superseded")
        changes = checkpoint(incremental.ledger_changes(superseded, self._current))
        if MONTHLY_LEDGER.name in self._before.folders:
            ledger = self._before.read(MONTHLY_LEDGER)
        else:
            ledger = incremental.monthly_ledger(self._before.read(FACT))
        self._draft.replace(
            MONTHLY_LEDGER, incremental.apply_ledger_changes(ledger, changes)
        )
        return incremental.restatements(self._draft.read(MONTHLY_LEDGER), changes)

    def publish(self) -> Release:
        """Atomically publish the changes from all completed steps and return the new release."""
        self._draft.publish()
        return self._draft

    @cached_property
    def _current(self) -> DataFrame:
        return self._still_newest(
            incremental.current_rows(self._clean), "source_row_id"
        )

    def _still_newest(self, latest: DataFrame, key: str) -> DataFrame:
        updates = materialize(latest)
        if APPLIED_UPDATES.name not in self._before.folders:
            return updates
        applied_updates = self._before.read(APPLIED_UPDATES).filter("clean")
        return materialize(
            incremental.filter_stale_updates(updates, applied_updates, key)
        )


def describe_release(
    release: Release, initial_partners: DataFrame, load_id: int
) -> DataFrame:
    """Return one row of table counts, revenue and the number of changed `initial_partners`."""
    partners = release.read(DIM_PARTNER)
    revenue = col("revenue")
    metric_dfs = (
        partners.select(lit(1).alias("partner_rows")),
        initial_partners.subtract(partners).select(lit(1).alias("updated_partners")),
        release.read(DIM_CAMPAIGN).select(lit(1).alias("campaign_rows")),
        release.read(FACT).select(
            lit(1).alias("fact_rows"), revenue.alias("fact_revenue")
        ),
        release.read(QUARANTINE).select(lit(1).alias("quarantine_rows")),
        release.read(MONTHLY_LEDGER).select(
            lit(1).alias("monthly_rows"), revenue.alias("monthly_revenue")
        ),
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    agg_exprs = (
        (money_or_zero(F.sum(name)) if name.endswith("revenue") else count(name)).alias(
            name
        )
        for name in combined.columns
    )
    return combined.agg(lit(load_id).cast("bigint").alias("load_id"), *agg_exprs)


def rebuild_partner_history(
    store: Store, initial_partners: DataFrame, all_updates: DataFrame, run_id: str
) -> DataFrame:
    """Rebuild the partner history from a dimension snapshot and all subsequent updates."""
    draft = store.draft(run_id)
    history = incremental.build_partner_history(
        initial_partners, cleaning.clean_feed(all_updates)
    )
    draft.replace(PARTNER_HISTORY, history)
    draft.publish()
    return draft.read(PARTNER_HISTORY)


def deduplicate_fact(store: Store, run_id: str) -> DataFrame:
    """Write and return the deduplicated fact table, saving the removed duplicates separately."""
    draft = store.draft(run_id)
    fact = draft.read(FACT)
    draft.replace(DEDUPLICATED_FACT, audits.deduplicate(fact))
    draft.replace(
        REMOVED_DUPLICATES,
        audits.find_removed_duplicates(fact, draft.read(DEDUPLICATED_FACT)),
    )
    draft.publish()
    return draft.read(DEDUPLICATED_FACT)


def restore_quarantine(rejects: DataFrame, output_dir: str) -> DataFrame:
    """Export quarantined rows as a CSV feed that can be corrected and reloaded."""
    restored = materialize(quarantine.replay_quarantine(rejects))
    export_csv(restored.select(*FEED_COLUMNS), output_dir, "restored_feed")
    return restored
