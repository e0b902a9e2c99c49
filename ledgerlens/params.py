"""Parameters of the revenue models.

Dates that the source system took from the wall clock are parameters here, so
that a model gives the same answer whenever it runs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    # The product whose subscriptions define recurring revenue.
    core_product_id: int = 1
    # "Today" for durations and tenure in the profile views.
    as_of: dt.date = dt.date(2025, 12, 31)
    # Last ledger month when no core subscription has a cancel date.
    default_horizon: dt.date = dt.date(2025, 12, 1)
    # Highest cohort period shown in the wide triangle and the mean curve.
    max_cohort_period: int = 12
    # Period picked by the cohort snapshot report.
    snapshot_period: int = 6
    # First month of the monthly health history.
    history_start: dt.date = dt.date(2023, 7, 1)


DEFAULT = Params()
