"""Parameters of the standard daily run.

The batch jobs in ``zonelens.plans`` take these as keyword defaults; a
scheduler passes its own run date and settings instead.
"""

import datetime as dt

# Run date of the daily pipelines (forward DNS, ccTLD publication).
TARGET_DATE = dt.date(2026, 5, 31)
# Days searched back from the run date for the newest published data.
LOOK_BACK_DAYS = 7
# Record-history retention.
RETENTION_DAYS = 180
RETENTION_AS_OF = dt.date(2026, 11, 20)
# Days before this move from the live history to the archive.
ARCHIVE_BEFORE = dt.date(2026, 5, 25)
# Daily snapshots kept per measurement source.
SNAPSHOTS_KEPT = 7
# Targets for active resolution and reverse lookups.
TOP_TARGETS = 1000
PTR_TARGETS = 10000
# Shared values held by more domains than this do not link clusters.
CLUSTER_MAX_DEGREE = 500
# Analyst search examples.
SEARCH_PREFIX = "secure-"
SEARCH_SUBSTRING = "norvexa"
SEARCH_FUZZY_WORD = "quillpay"
SEARCH_FUZZY_MAX_DISTANCE = 2
SEARCH_FUZZY_LIMIT = 100
SEARCH_EXACT = "norvexa-login.com"
SEARCH_ENDING = ".co.uk"
SEARCH_TLDS = ("com", "se", "ch")
# Hosts an investigator pivots from: record type and response.
PIVOT_HOSTS = [("A", "212.40.7.10"), ("NS", "ns1.parkwyse.net"), ("MX", "mx1.mailwyre.net")]
# Provider whose nameservers mean that a domain is parked.
PARKING_PROVIDER = "parkwyse.net"
# Zone files that later zone changes are applied to.
ZONE_SNAPSHOT = dt.date(2026, 5, 24)
# Parts of the current-state table that are rewritten on their own; one for each GB or so.
STATE_BUCKETS = 16
