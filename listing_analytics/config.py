"""Defaults of the listing pipeline.

Every value here is a parameter of the operators that use it; these are the
defaults the analysis was tuned with.
"""

from __future__ import annotations

import datetime as dt

# Start of the analysed history. Earlier snapshots come from unreliable test
# runs with long gaps; they stay in the stored table but are never analysed.
ANALYSIS_CUTOFF = dt.datetime(2026, 7, 14, 0, 3, 11, tzinfo=dt.timezone.utc)

# Prices are stored in copper; 1 gold = 10,000 copper.
COPPER_PER_GOLD = 10_000

# Interquartile-range fence: keep Q1 - k*IQR <= price <= Q3 + k*IQR, with the
# lower bound never below floor * Q1 (a backstop against near-zero listings).
FENCE_K = 1.5
FENCE_FLOOR = 0.1

# Percentile used by the superseded single-cut fence.
P99 = 0.99

# Freshness of the stored history: warn after 2 hours, error after 6 hours.
FRESHNESS_WARN_SECONDS = 2 * 3600
FRESHNESS_ERROR_SECONDS = 6 * 3600

# Dashboard local time: a fixed UTC-7 offset (Pacific daylight time, no DST),
# and the daylight-saving-aware zone that replaces it.
LOCAL_FIXED_OFFSET = "-07:00"
LOCAL_ZONE = "America/Los_Angeles"

# Supply-shock thresholds: price up by at least `rise` while supply falls by
# at least `drop`, both as fractions of the previous hour.
SHOCK_RISE = 0.2
SHOCK_DROP = 0.2

# Name search: only the 50 highest-id hits count; an unresolved name shows
# its 5 highest-id candidates.
SEARCH_PAGE_SIZE = 50
CANDIDATE_COUNT = 5

# Catalogue locale used for names.
NAME_LOCALE = "en_US"
