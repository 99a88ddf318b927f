"""Orchestration of a single warehouse load, from raw records to the mart."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame

from tallyhouse.ingest.raw import ingested_between
from tallyhouse.model.crm import (
    CUSTOMERS,
    PLANS,
    SUBSCRIPTIONS,
    TRANSACTIONS,
    Entity,
    EntityReader,
)
from tallyhouse.model.policy import INITIAL_WATERMARK
from tallyhouse.model.table import Table
from tallyhouse.model.tables import (
    AUDIT_COLUMNS,
    CLEAN_CUSTOMERS,
    CLEAN_PLANS,
    CLEAN_SUBSCRIPTIONS,
    CLEAN_TABLES,
    CLEAN_TRANSACTIONS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PLAN,
    DQ_LOG,
    FACT_SUBSCRIPTION,
    FACT_TRANSACTION,
    LOADED_TABLES,
    SALES_MART,
    STAR_TABLES,
)
from tallyhouse.operators.keys import assign_surrogate_keys
from tallyhouse.operators.membership import KeySet
from tallyhouse.operators.merge import any_column_differs, merge_changes
from tallyhouse.plans import clean, mart, star
from tallyhouse.plans.runs import complete_run, start_run, utc_now
from tallyhouse.quality.checks import fact_findings, raw_findings
from tallyhouse.quality.log import is_raw_issue, merge_findings
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import (
    Draft,
    IncompatibleLoadError,
    Release,
    Warehouse,
)

logger = logging.getLogger(__name__)

# Key in a release's progress metadata that lists the tables its runs load.
_LOADED_TABLES_KEY = "loaded tables"

# Upstream tables that must be loaded before each table.
_TABLE_DEPENDENCIES = {
    CLEAN_SUBSCRIPTIONS: (CLEAN_CUSTOMERS, CLEAN_PLANS),
    CLEAN_TRANSACTIONS: (CLEAN_SUBSCRIPTIONS,),
    DIM_CUSTOMER: (CLEAN_CUSTOMERS,),
    DIM_PLAN: (CLEAN_PLANS,),
    FACT_SUBSCRIPTION: (CLEAN_TRANSACTIONS, DIM_CUSTOMER, DIM_DATE, DIM_PLAN),
    FACT_TRANSACTION: (FACT_SUBSCRIPTION,),
    DQ_LOG: (FACT_TRANSACTION,),
    SALES_MART: (FACT_TRANSACTION,),
}


def run_load(
    warehouse: Warehouse,
    raw_reader: EntityReader | None = None,
    clock: datetime | None = None,
    is_new: Column | None = None,
    strict: bool = False,
) -> Release:
    """Merge records received since the last completed run into every layer; the initial load uses the same logic.

    Reads the warehouse's own raw layer unless `raw_reader` is given. A failed constraint raises
    `ConstraintViolation`: the run then stays RUNNING, publishes nothing, and the next run covers its window.
    """
    load = Load(
        warehouse,
        raw_reader or warehouse.release().raw,
        clock or utc_now(),
        is_new,
        strict=strict,
    )
    load.build()
    return load.publish()


def resolve_dependencies(tables: Collection[Table]) -> set[Table]:
    """Return the tables and their transitive dependencies."""
    return set(tables).union(
        *(resolve_dependencies(_TABLE_DEPENDENCIES.get(table, ())) for table in tables)
    )


def require_same_tables(release: Release, tables: Collection[Table]) -> list[str]:
    """Return the table names, including dependencies; raise `IncompatibleLoadError` if they differ from earlier runs.

    All tables share one watermark, so a table skipped by a run would never receive the rows in that run's window.
    """
    names = sorted(table.full_name for table in resolve_dependencies(tables))
    if mismatched := set(names) ^ set(release.progress.get(_LOADED_TABLES_KEY, names)):
        raise IncompatibleLoadError(
            f"every run must load the same tables; this one differs in {', '.join(sorted(mismatched))}"
        )
    return names


class Load:
    """A run that has been logged as RUNNING. Its writes are not visible until `publish` is called.

    `raw_reader` reads the raw records. Rows in the run's window are merged, unless the raw-row predicate
    `is_new` overrides that filter. With `retry_refused`, subscriptions and payments rejected by earlier
    runs are retried; this requires a full scan, so it is intended for occasional repairs.
    Text over the length limit is stored untruncated with a warning, or fails the run if `strict` is set.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        raw_reader: EntityReader,
        clock: datetime,
        is_new: Column | None = None,
        retry_refused: bool = False,
        strict: bool = False,
    ) -> None:
        self._began = utc_now()
        self.run, base_release = start_run(warehouse, clock)
        self.draft = Draft(base_release, strict)
        self._spark = warehouse.spark
        self._raw = raw_reader
        self._resellers = clean.find_hot_customers(raw_reader)
        self._is_new = self.run.window if is_new is None else is_new
        self._retry_refused = retry_refused
        self._tables: set[Table] = set()
        self._is_built = False
        logger.info("run %d covers %s to %s", self.run.run_id, self.run.lower, clock)

    def build(self, tables: Collection[Table] = LOADED_TABLES) -> None:
        """Write the tables and their dependencies, raising `ConstraintViolation` if a constraint fails.

        Each step reads the persisted output of earlier steps, so losing an executor recomputes only part of one step.
        Steps process upstream changes and are skipped if there are none.
        """
        self._tables = resolve_dependencies(tables)
        # Build dimensions before the expensive steps to fail fast: they are small and cause most aborted runs.
        self._build_dimensions()
        # The data quality rules read only the raw layer, so they run concurrently with the fact build.
        run_concurrently(
            self._spark,
            [self._build_facts, *self._wanted({DQ_LOG: self._log_raw_issues})],
        )
        check_keys = partial(
            self.draft.check_keys,
            [t for t in (*CLEAN_TABLES, *STAR_TABLES) if t in self._tables],
        )
        final_steps = self._wanted(
            {DQ_LOG: self._verify_facts, SALES_MART: self._refresh_mart}
        )
        run_concurrently(self._spark, [check_keys, *final_steps])
        self._is_built = True

    def publish(self) -> Release:
        """Atomically publish all built tables and mark the run as completed."""
        if not self._is_built:
            raise RuntimeError(f"run {self.run.run_id} has not been built successfully")
        self.draft.progress[_LOADED_TABLES_KEY] = require_same_tables(
            self.draft, self._tables
        )
        complete_run(
            self.draft, self.run, ended_at=self.run.clock + (utc_now() - self._began)
        )
        release = self.draft.publish()
        logger.info(
            "run %d is published as release %d", self.run.run_id, release.number
        )
        return release

    def _build_dimensions(self) -> None:
        self._write(
            {
                CLEAN_CUSTOMERS: partial(
                    self._load_clean, CUSTOMERS, ignore_case=CUSTOMERS.caseless
                ),
                CLEAN_PLANS: partial(self._load_clean, PLANS),
                DIM_DATE: self._load_calendar,
            }
        )
        self._write(
            {
                DIM_CUSTOMER: self._load_customer_versions,
                DIM_PLAN: self._load_plan_dimension,
            }
        )

    def _build_facts(self) -> None:
        self._write({CLEAN_SUBSCRIPTIONS: partial(self._load_clean, SUBSCRIPTIONS)})
        self._write({CLEAN_TRANSACTIONS: partial(self._load_clean, TRANSACTIONS)})
        self._write({FACT_SUBSCRIPTION: self._load_subscription_facts})
        self._write({FACT_TRANSACTION: self._load_transaction_facts})

    def _write(self, steps: Mapping[Table, Callable[[], None]]) -> None:
        run_concurrently(self._spark, self._wanted(steps))

    def _wanted(
        self, steps: Mapping[Table, Callable[[], None]]
    ) -> list[Callable[[], None]]:
        """Return the steps for the tables being built."""
        return [step for table, step in steps.items() if table in self._tables]

    def _upsert(
        self,
        table: Table,
        df: DataFrame,
        ignore_case: Sequence[str] = (),
        ids: DataFrame | None = None,
    ) -> None:
        """Insert new rows and update changed ones; unchanged rows keep their audit timestamps."""
        has_changed = any_column_differs(
            table.columns_except(*table.key, table.surrogate, *AUDIT_COLUMNS),
            ignore_case,
        )
        source_df = df.withColumns(dict.fromkeys(AUDIT_COLUMNS, self.run.now)).to(
            table.schema
        )
        find_changes = partial(
            merge_changes, key=table.key, replace_when=has_changed, keep=["created_at"]
        )
        self.draft.upsert(table, source_df, find_changes, ids)

    def _is_due(self, table: Table, *inputs: Table) -> bool:
        return self.draft.has_changed(*inputs) or not self.draft.has(table)

    def _load_clean(self, entity: Entity, ignore_case: Sequence[str] = ()) -> None:
        # The plan catalogue is reconciled in full; other entities are deduplicated within the new rows only.
        records = (
            self._raw(entity)
            if entity is PLANS
            else self._raw(entity).filter(self._is_new)
        )
        valid_records = clean.clean_records(
            entity,
            records,
            self.draft.clean,
            self._resellers,
            by_parent=bool(entity.parents),
        )
        self._upsert(
            entity.clean, valid_records, ignore_case, records.select(entity.id)
        )
        if self._retry_refused and entity.parents:
            prior_records = self._raw(entity).filter(
                ingested_between(INITIAL_WATERMARK, self.run.lower)
            )
            self._upsert(
                entity.clean,
                clean.recover_missing_records(
                    entity, prior_records, self.draft.clean, is_stored=True
                ),
            )

    def _load_calendar(self) -> None:
        find_missing_dates = partial(
            merge_changes, key=DIM_DATE.key, replace_when=False
        )
        self.draft.upsert(
            DIM_DATE, star.build_date_dimension(self._spark), find_missing_dates
        )

    def _load_plan_dimension(self) -> None:
        if self._is_due(DIM_PLAN, CLEAN_PLANS):
            self._upsert(DIM_PLAN, self.draft.changes(CLEAN_PLANS))

    def _load_customer_versions(self) -> None:
        if self._is_due(DIM_CUSTOMER, CLEAN_CUSTOMERS):
            build_versions = partial(
                star.customer_versions,
                now=self.run.now,
                dimension=self.draft.read(DIM_CUSTOMER),
            )
            customers = self.draft.changes(CLEAN_CUSTOMERS)
            self.draft.upsert(
                DIM_CUSTOMER,
                customers,
                build_versions,
                customers.select(CUSTOMERS.source_id),
            )

    def _load_subscription_facts(self) -> None:
        if not self._is_due(
            FACT_SUBSCRIPTION, CLEAN_SUBSCRIPTIONS, CLEAN_TRANSACTIONS, DIM_CUSTOMER
        ):
            return
        inputs = [
            self.draft.read(CLEAN_SUBSCRIPTIONS),
            self.draft.read(CLEAN_TRANSACTIONS),
        ]
        if self.draft.has(FACT_SUBSCRIPTION):
            affected_ids = KeySet.of(
                self.draft.scratch.store(star.subscriptions_to_refresh(self.draft)),
                "source_sub_id",
            )
            inputs = [affected_ids.keep(df) for df in inputs]
        dimensions = map(self.draft.read, (DIM_CUSTOMER, DIM_PLAN))
        facts = star.build_subscription_facts(*inputs, *dimensions, self._resellers)
        self.draft.upsert(
            FACT_SUBSCRIPTION, facts, ids=inputs[0].select("source_sub_id")
        )

    def _load_transaction_facts(self) -> None:
        if self._is_due(FACT_TRANSACTION, CLEAN_TRANSACTIONS, FACT_SUBSCRIPTION):
            payments, subscriptions = map(
                self.draft.read, (CLEAN_TRANSACTIONS, FACT_SUBSCRIPTION)
            )
            if self.draft.has(FACT_TRANSACTION):
                payments = star.payments_to_refresh(self.draft)
                subscriptions = star.prune_subscription_facts(payments, subscriptions)
            facts = star.build_transaction_facts(payments, subscriptions)
            self._upsert(FACT_TRANSACTION, facts, ids=payments.select("source_tx_id"))

    def _refresh_mart(self) -> None:
        inputs = map(
            self.draft.read,
            (FACT_SUBSCRIPTION, FACT_TRANSACTION, DIM_CUSTOMER, DIM_PLAN),
        )
        self.draft.replace(
            SALES_MART,
            mart.build_mart_from_star(*inputs, self._resellers, self.draft.scratch),
        )

    def _log_raw_issues(self) -> None:
        """Write raw-layer issues to the data quality log; `_verify_facts` appends the fact table issues."""
        existing_log = self.draft.base.read(DQ_LOG)
        merged_log = self._record(
            existing_log.filter(is_raw_issue()),
            raw_findings(self._raw, self._resellers),
        )
        self.draft.replace(
            DQ_LOG, assign_surrogate_keys(merged_log, "log_id", existing_log)
        )

    def _verify_facts(self) -> None:
        existing_log = self.draft.base.read(DQ_LOG).filter(~is_raw_issue())
        inputs = map(
            self.draft.read,
            (
                CLEAN_SUBSCRIPTIONS,
                CLEAN_TRANSACTIONS,
                FACT_SUBSCRIPTION,
                FACT_TRANSACTION,
            ),
        )
        merged_log = self._record(existing_log, fact_findings(*inputs))
        self.draft.append(
            DQ_LOG,
            assign_surrogate_keys(
                merged_log, "log_id", existing_log.union(self.draft.read(DQ_LOG))
            ),
        )
        self.draft.check_keys([DQ_LOG])

    def _record(self, dq_log: DataFrame, findings: DataFrame) -> DataFrame:
        """Merge findings into the data quality log, materializing them first if the log already exists.

        A merge reads its source twice unless the target is empty, and findings are expensive to compute.
        """
        is_initial_load = not self.draft.base.has(DQ_LOG)
        return merge_findings(
            dq_log,
            findings if is_initial_load else self.draft.scratch.store(findings),
            self.run,
        )
