"""ecopulse: product and growth analytics for multi-community platforms, on Spark.

The library turns raw platform tables (accounts, memberships, visitors, the
action log, content, bookmarks, searches and notification deliveries) into
funnel, activation, engagement, retention, content, search, notification and
health reports.  Every report is a function that takes a ``Tables`` bundle and
typed parameters and returns a lazy DataFrame built from Spark's own operators,
so Catalyst can push filters into the scans, prune columns and pick join
strategies at runtime.
"""

from ecopulse.functions.periods import Period
from ecopulse.sources.tables import Tables

__all__ = ["Period", "Tables"]
