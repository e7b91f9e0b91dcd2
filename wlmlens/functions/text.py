"""Text parsing of telemetry columns, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert kinds as the warehouse writes them, and the short labels the weekly
# longest-statements report shows for them.  Other kinds pass unchanged.
SHORT_ALERT_LABELS = {
    "Very selective query filter": "Filter",
    "Scanned a large number of deleted rows": "Deleted",
    "Nested Loop Join in the query plan": "Nested Loop",
    "Distributed a large number of rows across the network": "Distributed",
    "Broadcasted a large number of rows across the network": "Broadcast",
    "Missing query planner statistics": "Stats",
}

# Step labels of operators that can spill to disk (hash, sort, aggregate).
SPILL_LABEL_PREFIXES = ("hash", "sort", "aggr")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def alert_kind(event: Column | str = "event") -> Column:
    """Alert kind: the event text before its first ``:``, without surrounding spaces."""
    return F.trim(F.split_part(_c(event), F.lit(":"), F.lit(1)))


def short_alert_label(kind: Column) -> Column:
    """The short label of an alert kind; unknown kinds and NULL pass through."""
    mapping = F.create_map(*[F.lit(x) for pair in SHORT_ALERT_LABELS.items() for x in pair])
    return F.coalesce(mapping[kind], kind)


def is_spill_step(label: str = "label", is_diskbased: str = "is_diskbased", userid: str = "userid") -> Column:
    """A user step of a hash, sort or aggregate operator that ran on disk."""
    lab = F.col(label)
    prefix = lab.startswith(SPILL_LABEL_PREFIXES[0])
    for p in SPILL_LABEL_PREFIXES[1:]:
        prefix = prefix | lab.startswith(p)
    return (F.col(is_diskbased) == "t") & prefix & (F.col(userid) > 1)


def rstrip_spaces(col: Column | str) -> Column:
    """Remove trailing spaces only (tabs and leading blanks stay)."""
    return F.rtrim(_c(col))


def operator_name(label: Column | str = "label") -> Column:
    """Step operator: the label text before its first space."""
    return F.split_part(_c(label), F.lit(" "), F.lit(1))
