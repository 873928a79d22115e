"""Default dates for job parameters.

Jobs never read the system clock, so results are deterministic for the same arguments. Scheduled
runs pass their own dates; the CLI passes the current date.
"""

from datetime import date

RUN_DATE = date(2024, 3, 1)
"""As-of date for computing account and issue ages."""

REFRESH_DATE = date(2024, 4, 1)
"""Run date for jobs that ingest the change feeds first."""

TRAINING_CUTOFF = date(2023, 7, 1)
"""Models train on data before this date and score the rest."""

LAPSE_TRAINING_DATE = date(2023, 9, 1)
LAPSE_SCORING_DATE = date(2023, 12, 1)
"""As-of dates for selecting the active accounts that the lapse model trains on and scores."""
