"""Consolidated trial balance: the companies' combined ledgers, less intercompany eliminations.

Every elimination is a balanced journal entry, so it never changes the ledger's overall balance.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lag,
    least,
    lit,
    struct,
    trim,
    when,
)

from ledgerloom import settings
from ledgerloom.functions.amounts import (
    cast_to_total_type,
    credit_amount,
    debit_amount,
    null_to_zero,
    divide_if_positive,
    total,
)
from ledgerloom.functions.dates import truncate_to_month
from ledgerloom.functions.predicates import (
    has_prefix,
    in_months,
    is_counterparty,
    all_not_null,
)
from ledgerloom.ledger import trial
from ledgerloom.ledger.subledgers import get_customer_closing_balances
from ledgerloom.operators.aggregates import fill_missing_months
from ledgerloom.operators.balances import get_net_closing_balances
from ledgerloom.operators.conform import union_batches
from ledgerloom.periods import month_start

# The layers of a consolidated balance: the total before eliminations, then each elimination type.
LAYERS = ("combined", "eliminated_balances", "eliminated_sales", "eliminated_margins")

SALES_ACCOUNTS = (
    settings.REVENUE_ACCOUNTS,
    settings.DEDUCTION_ACCOUNTS,
    settings.OTHER_INCOME_ACCOUNTS,
)


@dataclass(frozen=True)
class ConsolidationGroup:
    """The companies to consolidate and the offset accounts for elimination entries."""

    companies: Sequence[str]
    difference_account: str = "336"
    cost_of_sales_account: str = "63210001"
    inventory_account: str = "15610001"

    def trades_with(self, party_col: str) -> Column:
        """Check whether the customer or vendor in `party_col` is another company in the group."""
        return col(party_col).isin(*self.companies) & is_counterparty(party_col)


def consolidate(
    lines: DataFrame,
    billing: DataFrame,
    chart_of_accounts: DataFrame,
    stored_trial_balance: DataFrame,
    stored_receivables: DataFrame,
    group: ConsolidationGroup,
    start_date: date,
    end_date: date,
    stock: DataFrame | None = None,
) -> DataFrame:
    """Return one row per account and month with the signed closing balance of each layer, and their sum.

    - `combined`: the companies' stored closing balances before `start_date` plus subsequent postings.
    - `eliminated_balances`: eliminates intercompany receivables and payables. Any mismatch between the
      two sides remains on the difference account.
    - `eliminated_sales`: eliminates intercompany sales against cost of sales.
    - `eliminated_margins`: eliminates the seller's unrealised profit in the buyer's inventory. Inventory
      comes from the counted lots in `stock` if provided, and is otherwise estimated from billed quantities.
    """
    seed_month = month_start(start_date, -1)
    in_group = col("company").isin(*group.companies)
    is_group_account = in_group & all_not_null("gl_account")
    postings = _filter_group_postings(lines, group, start_date, end_date)
    is_subledger_account = has_prefix(
        "gl_account", settings.RECEIVABLE_ACCOUNTS, settings.PAYABLE_ACCOUNTS
    )
    elimination_layer = when(
        group.trades_with("customer") | group.trades_with("vendor"),
        when(is_subledger_account, "eliminated_balances").when(
            has_prefix("gl_account", *SALES_ACCOUNTS), "eliminated_sales"
        ),
    )
    movements = postings.groupBy(
        "gl_account", "month_start", elimination_layer.alias("layer")
    ).agg(total("amount").alias("combined"), total("amount").alias("internal"))

    stored_balances = get_net_closing_balances(
        stored_trial_balance.filter(is_group_account), trial.ACCOUNT_KEYS, seed_month
    )
    intercompany_receivables = get_customer_closing_balances(
        stored_receivables.filter(is_group_account & group.trades_with("customer")),
        seed_month,
    )
    opening_balances = union_batches(
        stored_balances.selectExpr("gl_account", "net AS combined"),
        intercompany_receivables.selectExpr(
            "gl_account", "net AS internal", "'eliminated_balances' AS layer"
        ),
    ).withColumn("month_start", lit(seed_month))

    if stock is None:
        margins = estimate_margin_changes(lines, billing, group, start_date, end_date)
    else:
        margins = _compute_margin_changes(
            compute_inventory_margins(lines, stock, group, start_date, end_date),
            end_date,
        )
    inventory_cols = {
        "gl_account": lit(group.inventory_account),
        "layer": lit("eliminated_margins"),
    }
    margins = margins.withColumnRenamed("amount", "internal")

    journal = _add_eliminations(
        union_batches(movements, opening_balances, margins.withColumns(inventory_cols)),
        group,
    )
    return _compute_closing_balances(
        journal, chart_of_accounts, seed_month, end_date
    ).filter(col("month_start") >= start_date)


def _filter_group_postings(
    lines: DataFrame, group: ConsolidationGroup, start_date: date, end_date: date
) -> DataFrame:
    is_group_posting = (
        col("company").isin(*group.companies)
        & all_not_null("gl_account")
        & col("reversed_with").isNull()
    )
    postings = lines.filter(
        is_group_posting & in_months("posting_date", start_date, end_date)
    )
    return postings.withColumn("month_start", truncate_to_month("posting_date"))


def compute_margin_rates(
    lines: DataFrame, group: ConsolidationGroup, start_date: date, end_date: date
) -> DataFrame:
    """Compute the `margin_rate`, from 0 to 1, on cumulative intercompany sales per `seller` and month.

    The cost of an invoice is posted as a single line, under an arbitrary one of its materials. A per-material
    rate would therefore show most of them as pure profit.
    """
    measures = {
        "sales": when(has_prefix("gl_account", *SALES_ACCOUNTS), -col("amount")),
        "cost": when(
            has_prefix("gl_account", settings.COST_OF_SALES_ACCOUNTS), col("amount")
        ),
    }
    monthly_totals = (
        _filter_group_postings(lines, group, start_date, end_date)
        .filter(group.trades_with("customer"))
        .groupBy(col("company").alias("seller"), "month_start")
        .agg(*(total(amount).alias(name) for name, amount in measures.items()))
    )
    running_sales, running_cost = (
        F.sum(name).over(Window.partitionBy("seller").orderBy("month_start"))
        for name in measures
    )
    margin_rate = least(
        debit_amount(divide_if_positive(running_sales - running_cost, running_sales)),
        lit(1),
    ).alias("margin_rate")
    return fill_missing_months(
        monthly_totals, ["seller"], list(measures), start_date, end_date
    ).select("seller", "month_start", margin_rate)


def compute_inventory_margins(
    lines: DataFrame,
    stock: DataFrame,
    group: ConsolidationGroup,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Aggregate counted intercompany inventory and its unrealised profit per `holder`, `seller` and month.

    Codes are trimmed and lots are deduplicated. Negative stock carries no profit, and neither do goods
    from a seller that has not posted any intercompany sales yet.
    """
    trimmed_codes = {name: trim(name) for name in ("company", "vendor", "material")}
    inventory = (
        stock.filter(
            in_months("stock_date", start_date, end_date) & (col("stock_value") > 0)
        )
        .withColumns({**trimmed_codes, "month_start": truncate_to_month("stock_date")})
        .filter(col("company").isin(*group.companies) & group.trades_with("vendor"))
        .select(*trimmed_codes, "month_start", "quantity", "stock_value")
        .distinct()
        .groupBy(
            col("company").alias("holder"), col("vendor").alias("seller"), "month_start"
        )
        .agg(count("*").alias("lot_count"), total("stock_value").alias("stock_value"))
    )
    margin_rate = null_to_zero("margin_rate")
    return inventory.join(
        compute_margin_rates(lines, group, start_date, end_date),
        ["seller", "month_start"],
        "left",
    ).select(
        *inventory.columns,
        margin_rate.alias("margin_rate"),
        cast_to_total_type(col("stock_value") * margin_rate).alias("unrealised_margin"),
    )


def _compute_margin_changes(inventory_margins: DataFrame, end_date: date) -> DataFrame:
    """Convert inventory snapshots to monthly changes by reversing each month's margin in the following month."""
    entry_sql = "struct(month_start, unrealised_margin AS amount)"
    reversal_sql = "struct(add_months(month_start, 1) AS month_start, -unrealised_margin AS amount)"
    return inventory_margins.selectExpr(
        f"inline(array({entry_sql}, {reversal_sql}))"
    ).filter(col("month_start") <= end_date)


def estimate_margin_changes(
    lines: DataFrame,
    billing: DataFrame,
    group: ConsolidationGroup,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Estimate the monthly change in unrealised profit on intercompany inventory, returned as `amount`.

    A company is assumed to sell intercompany goods first. Any quantity of a material bought but not yet
    resold is in stock, and carries the seller's rate from `compute_margin_rates` at the time of sale. Stock
    is floored at zero, so a sale of other goods does not consume a later purchase.
    """
    is_intercompany_sale = group.trades_with("customer")
    in_scope = col("company").isin(*group.companies) & in_months(
        "billing_date", start_date, end_date
    )
    shipments = billing.filter(in_scope & col("cancelled").isNull()).withColumn(
        "month_start", truncate_to_month("billing_date")
    )
    sales = (
        _filter_group_postings(lines, group, start_date, end_date)
        .filter(is_intercompany_sale & has_prefix("gl_account", *SALES_ACCOUNTS))
        .groupBy(col("company").alias("seller"), "customer", "material", "month_start")
        .agg(total("amount").alias("amount"))
        .join(
            compute_margin_rates(lines, group, start_date, end_date),
            ["seller", "month_start"],
        )
    )
    movements = union_batches(
        shipments.selectExpr(
            "company AS holder", "material", "month_start", "quantity AS sold"
        ),
        shipments.filter(is_intercompany_sale).selectExpr(
            "customer AS holder", "material", "month_start", "quantity AS bought"
        ),
        sales.selectExpr(
            "customer AS holder",
            "material",
            "month_start",
            "-amount * margin_rate AS margin",
        ),
    ).withColumn("margin", cast_to_total_type(col("margin")))
    measures = ("bought", "sold", "margin")
    running_window = Window.partitionBy("holder", "material").orderBy("month_start")
    net_quantity = col("bought") - col("sold")
    unsold_ratio_sql = "IF(bought > 0, least(stock / bought, 1), 0)"
    return (
        movements.filter(all_not_null("material"))
        .groupBy("holder", "material", "month_start")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures))
        .withColumns(
            {name: F.sum(name).over(running_window).cast("double") for name in measures}
        )
        .withColumn(
            "stock",
            net_quantity - least(F.min(net_quantity).over(running_window), lit(0)),
        )
        .withColumn(
            "held",
            cast_to_total_type(expr(f"greatest(margin, 0) * {unsold_ratio_sql}")),
        )
        .select(
            "month_start",
            (col("held") - lag("held", default=0).over(running_window)).alias("amount"),
        )
    )


def _add_eliminations(entries: DataFrame, group: ConsolidationGroup) -> DataFrame:
    """Build journal lines by layer, moving each `internal` amount to the offset account for its `layer`."""
    is_balance_elimination = col("layer") == "eliminated_balances"
    offset_account = when(is_balance_elimination, group.difference_account).otherwise(
        group.cost_of_sales_account
    )
    source_line = struct("gl_account", "combined", (-col("internal")).alias("moved"))
    offset_line = struct(
        when(all_not_null("layer"), offset_account).alias("gl_account"),
        lit(None).alias("combined"),
        col("internal").alias("moved"),
    )
    return (
        entries.select("month_start", "layer", inline(array(source_line, offset_line)))
        .filter(all_not_null("gl_account"))
        .withColumns(
            {layer: expr(f"IF(layer = '{layer}', moved, 0)") for layer in LAYERS[1:]}
        )
    )


def _compute_closing_balances(
    entries: DataFrame, chart_of_accounts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    monthly_totals = entries.groupBy("gl_account", "month_start").agg(
        *(total(layer).alias(layer) for layer in LAYERS)
    )
    running_window = Window.partitionBy("gl_account").orderBy("month_start")
    layer_sum = expr(" + ".join(LAYERS))
    return (
        fill_missing_months(
            monthly_totals, ["gl_account"], LAYERS, start_date, end_date
        )
        .withColumn("movement", layer_sum)
        .withColumns({layer: F.sum(layer).over(running_window) for layer in LAYERS})
        .join(trial.get_latest_accounts(chart_of_accounts), "gl_account", "left")
        .select(
            "gl_account",
            "account_name",
            "month_start",
            *LAYERS,
            debit_amount(layer_sum - col("movement")).alias("opening_debit"),
            credit_amount(layer_sum - col("movement")).alias("opening_credit"),
            "movement",
            debit_amount(layer_sum).alias("closing_debit"),
            credit_amount(layer_sum).alias("closing_credit"),
        )
    )
