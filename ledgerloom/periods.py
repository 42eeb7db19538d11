"""Calendar arithmetic for the date parameters of a run."""

from datetime import date, timedelta


def month_start(day: date, shift: int = 0) -> date:
    """Return the first day of the month containing `day`, offset by `shift` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + shift, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    """Return the last day of the month containing `day`."""
    return month_start(day, 1) - timedelta(days=1)


def month_count(start_date: date, end_date: date) -> int:
    """Return the number of calendar months from `start_date` to `end_date`, inclusive."""
    return (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )


def month_starts(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each calendar month from `start_date` to `end_date`, inclusive."""
    return [
        month_start(start_date, shift)
        for shift in range(month_count(start_date, end_date))
    ]
