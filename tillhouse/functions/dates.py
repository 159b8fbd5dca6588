"""Date arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""


def month_start(timestamp: str) -> str:
    """Return SQL that truncates a date or timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the exact seconds from `start` to `end`, negative if `end` is earlier."""
    return f"CAST(({end}) - ({start}) AS DECIMAL(20, 6))"
