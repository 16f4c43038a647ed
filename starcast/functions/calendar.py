"""UTC calendar fields of epoch seconds.

None depends on the session's time zone or locale, and all are null for a number too large to be a time.
"""

from collections.abc import Iterable

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
# A timestamp counts microseconds in 64 bits.
MAX_TIMESTAMP_SECONDS = 2**63 // 10**6

# Axis labels of the residual charts: every month, and every fourth hour.
MONTH_LABELS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
HOUR_LABELS = {0: "midnight", 4: "4 am", 8: "8 am", 12: "noon", 16: "4 pm", 20: "8 pm"}


def utc_datetime(ts: str = "ts") -> str:
    """The wall-clock time, as a timestamp without time zone."""
    return f"timestampadd(SECOND, {_valid_epoch_seconds(ts)}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def utc_date(ts: str = "ts") -> str:
    """The calendar date."""
    return f"date_from_unix_date(int(floor({_valid_epoch_seconds(ts)} / {SECONDS_PER_DAY})))"


def utc_year(ts: str = "ts") -> str:
    """The calendar year."""
    return f"year({utc_date(ts)})"


def utc_month(ts: str = "ts") -> str:
    """The month, 1 to 12."""
    return f"month({utc_date(ts)})"


def utc_hour(ts: str = "ts") -> str:
    """The hour, 0 to 23, also for times before 1970."""
    return f"int(pmod({_valid_epoch_seconds(ts)}, {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR})"


def month_label(month: str) -> str:
    """The English three-letter name of a month number."""
    return _map_to_label(month, enumerate(MONTH_LABELS, 1))


def hour_label(hour: str) -> str:
    """The spoken name of every fourth hour, and null for the others."""
    return _map_to_label(hour, HOUR_LABELS.items())


def _valid_epoch_seconds(ts: str) -> str:
    return f"IF({ts} >= -{MAX_TIMESTAMP_SECONDS} AND {ts} <= {MAX_TIMESTAMP_SECONDS}, {ts}, NULL)"


def _map_to_label(value: str, labels: Iterable[tuple[int, str]]) -> str:
    cases = " ".join(f"WHEN {number} THEN '{label}'" for number, label in labels)
    return f"CASE {value} {cases} END"
