"""SQL expression builders for date arithmetic."""


def truncate_to_month(date: str) -> str:
    """Truncate ``date`` to the first day of its month."""
    return f"trunc(CAST({date} AS DATE), 'MM')"


def month_number(date: str) -> str:
    """Return the months since January of year 0, so consecutive months differ by one."""
    return f"(year({date}) * 12 + month({date}) - 1)"


def month_start(month_index: str) -> str:
    """Convert a :func:`month_number` to the first day of that month."""
    return f"add_months(DATE'2000-01-01', ({month_index}) - 2000 * 12)"


def calendar_month_diff(start: str, end: str) -> str:
    """Count month boundaries between two dates: 31 January to 1 February is 1, the reverse -1."""
    return f"CAST({month_number(end)} - {month_number(start)} AS BIGINT)"


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a ``TIMESTAMP_NTZ``."""
    return f"(TIMESTAMP_NTZ'1970-01-01 00:00:00' + ({micros}) * INTERVAL '0.000001' SECOND)"
