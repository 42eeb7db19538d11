"""The personnel cost job: write one month to the report table."""

from pyspark.sql.functions import lit

from ledgerloom.periods import month_end
from ledgerloom.personnel.cost import build_monthly_report
from ledgerloom.settings import Settings
from ledgerloom.warehouse import Warehouse


def refresh(warehouse: Warehouse, settings: Settings) -> None:
    """Overwrite the report partition for `settings.personnel_month` using the currently published ledger."""
    month = settings.personnel_month
    inputs = warehouse.inputs
    gl_lines = warehouse["gl_lines"].read_between(month, month_end(month))
    report = build_monthly_report(
        inputs["staff_lines"], gl_lines, inputs["cost_accounts"], month
    )
    warehouse["personnel_cost"].replace_partitions(
        report.withColumn("report_month", lit(month)), [month]
    )
