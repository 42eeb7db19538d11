"""Business configuration for a run: dates, companies, accounts and workbook folders."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Any

from ledgerloom.periods import month_start

# Account number prefixes of the account classes in the chart of accounts.
RECEIVABLE_ACCOUNTS = "131"
PAYABLE_ACCOUNTS = "331"
REVENUE_ACCOUNTS = "511"
DEDUCTION_ACCOUNTS = "521"
COST_OF_SALES_ACCOUNTS = "632"
OTHER_INCOME_ACCOUNTS = "711"
INCOME_ACCOUNTS = ("5", "7")
EXPENSE_ACCOUNTS = ("6", "8")

FEED_KINDS = ("targets", "customers", "materials")


@dataclass(frozen=True)
class FeedFolder:
    """A team's workbook folder and the scope of master data rows that it covers."""

    path: str
    feed_kind: str
    scope_owner: str | None = None
    scope_channel: str | None = None
    scope_division: str | None = None

    def __post_init__(self) -> None:
        if self.feed_kind not in FEED_KINDS:
            raise ValueError(
                f"feed_kind of {self.path} must be one of {', '.join(FEED_KINDS)}"
            )
        # As a number, channel 01 would lose its leading zero and match no stored row.
        scope = self.scope_owner, self.scope_channel, self.scope_division
        if not all(isinstance(code, str | None) for code in scope):
            raise ValueError(f"the scope codes of {self.path} must be text")


@dataclass(frozen=True)
class Settings:
    """Parameters of one run. All date windows derive from `run_date`, never from the system clock.

    Receivables are computed incrementally from earlier runs. The first run starts from the stored balances of
    `receivables_anchor` (default: the open month); `check_anchor` rejects an anchor month missing from them.
    Receivables are merged into the trial balance from `merge_start` (default: the earliest month merged by any run).
    `number_range_starts` lists the first document number of each number range in the source system.
    """

    run_date: date
    history_start: date = date(2022, 1, 1)
    billing_start: date = date(2023, 1, 1)
    lookback_days: int = 60
    mart_lookback_days: int = 30
    closing_days: int = 20
    receivables_anchor: date | None = None
    check_anchor: bool = True
    merge_start: date | None = None
    statement_days: int = 10
    companies: tuple[str, ...] = (
        "1000",
        "1100",
        "1300",
        "2000",
        "3000",
        "4000",
        "5000",
        "6000",
    )
    statement_companies: tuple[str, ...] = (
        "1000",
        "1100",
        "2000",
        "3000",
        "4000",
        "5000",
        "6000",
    )
    company_bounds: tuple[tuple[int, int], ...] = (
        (0, 1000),
        (1001, 1999),
        (2000, 7000),
    )
    account_bounds: tuple[tuple[int, int], ...] = (
        (0, 49_999_999),
        (50_000_000, 91_111_040_000),
    )
    target_years: tuple[int, ...] = (2023, 2024)
    personnel_month: date = date(2023, 7, 1)
    number_range_starts: tuple[int, ...] = tuple(range(10**9, 10**10, 10**8))
    local_currency: str = "VND"
    currency_factors: Mapping[str, int] = field(default_factory=lambda: {"USD": 10})
    workbook_folders: tuple[FeedFolder, ...] = ()

    def __post_init__(self) -> None:
        for name in (
            "history_start",
            "personnel_month",
            "receivables_anchor",
            "merge_start",
        ):
            if getattr(self, name) and getattr(self, name).day != 1:
                raise ValueError(f"{name} must be the first day of a month")
        if self.run_date < self.history_start:
            raise ValueError("run_date lies before history_start")

    @classmethod
    def from_mapping(cls, run_date: date, config: Mapping[str, Any]) -> "Settings":
        """Build settings from a mapping of plain values, such as a parsed TOML file."""
        kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config.items()
        }
        kwargs["workbook_folders"] = tuple(
            FeedFolder(**folder) for folder in kwargs.get("workbook_folders", ())
        )
        return cls(run_date, **kwargs)

    @property
    def lookback_start(self) -> date:
        """The first date that a reload re-extracts from the source."""
        return self.run_date - timedelta(days=self.lookback_days)

    @property
    def seed_month(self) -> date:
        """The month whose stored closing balances are the opening balances at `history_start`."""
        return month_start(self.history_start, -1)

    @property
    def previous_month(self) -> date:
        """The latest complete month."""
        return month_start(self.run_date, -1)

    @property
    def current_month(self) -> date:
        return month_start(self.run_date)

    @property
    def next_month(self) -> date:
        return month_start(self.run_date, 1)

    @property
    def previous_year(self) -> int:
        """The latest complete year."""
        return self.run_date.year - 1

    @property
    def open_month(self) -> date:
        """The earliest month whose accounting period is still open."""
        return month_start(self.run_date - timedelta(days=self.closing_days))

    @property
    def statement_month(self) -> date:
        """The earliest month whose profit-and-loss statement may still change."""
        return month_start(self.run_date - timedelta(days=self.statement_days))

    @property
    def mart_cutoff(self) -> date:
        """The first billing date that an incremental refresh of the mart rebuilds."""
        return self.current_month - timedelta(days=self.mart_lookback_days)

    @property
    def coming_months(self) -> tuple[date, date]:
        """The range from next month through December of its year. A December run covers the whole next year."""
        return self.next_month, date(self.next_month.year, 12, 1)


# The predefined queries report as of this date, using whatever data is stored. Jobs take their own `Settings`.
DEFAULT_SETTINGS = Settings(run_date=date(2024, 2, 10), check_anchor=False)
