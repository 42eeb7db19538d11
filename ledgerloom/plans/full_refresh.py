"""Entry point that runs all four jobs and computes control totals for the published tables."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ledgerloom.functions.amounts import total
from ledgerloom.operators.conform import union_batches
from ledgerloom.plans import billing, ledger, master_data, personnel
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.warehouse import Warehouse

Step = Callable[[Warehouse, Settings], object]

# The tables to reconcile after a run, and the column that is summed in each.
CONTROL_COLUMNS = {
    "sales_targets": "target_amount",
    "customer_master": None,
    "material_groups": None,
    "gl_lines": "amount",
    "trial_balance": "closing_debit",
    "billing_lines": "amount_payable",
    "billing_mart": "amount_before_discount",
    "personnel_cost": "planned_cost",
}


class RefreshError(RuntimeError):
    """Raised when stages fail or cannot start. `stages` maps each to its exception; all others were published."""

    def __init__(self, stages: dict[str, BaseException]):
        super().__init__(f"not refreshed: {', '.join(stages)}")
        self.stages = stages


def refresh(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Run every job and return the control totals. A failed stage blocks only its downstream stages."""
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=8) as pool:

        def submit_stage(
            name: str, step: Step, depends_on: tuple[str, ...] = ()
        ) -> None:
            def run_stage() -> None:
                for dependency in depends_on:
                    futures[dependency].result()
                step(warehouse, settings)

            futures[name] = pool.submit(
                inheritable_thread_target(warehouse.spark)(run_stage)
            )

        submit_stage("master data", master_data.refresh)
        submit_stage("statements", ledger.refresh_statements)
        submit_stage("ledger lines", ledger.load_lines)
        submit_stage("billing lines", billing.load_lines)
        submit_stage("balances", ledger.rebuild_balances, depends_on=("ledger lines",))
        submit_stage("personnel cost", personnel.refresh, depends_on=("ledger lines",))
        submit_stage(
            "billing mart",
            billing.rebuild_mart,
            depends_on=("billing lines", "master data"),
        )

    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise RefreshError(failures) from next(iter(failures.values()))
    return compute_control_totals(warehouse, settings)


def compute_control_totals(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Return the row count and control total of each published table, within the periods that a run covers."""
    periods = {
        "trial_balance": (settings.history_start,),
        "personnel_cost": (settings.personnel_month, settings.personnel_month),
    }

    def summarize_table(name: str, column: str | None) -> DataFrame:
        df = (
            warehouse[name].read_between(*periods[name])
            if name in periods
            else warehouse[name].read()
        )
        return df.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            total(column or lit(0)).alias("control_total"),
        )

    return union_batches(
        *(summarize_table(name, column) for name, column in CONTROL_COLUMNS.items())
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a scratch warehouse from the tables in `data_dir` and return the control totals."""
    return refresh(Warehouse.scratch(spark, data_dir), DEFAULT_SETTINGS)
