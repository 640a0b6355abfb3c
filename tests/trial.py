"""Shared run settings for tests, using the sample data's run date and a small number of boosting rounds."""

from datetime import date

from seatgauge import RunSettings

TRIAL_ROUNDS = 10
TRIAL_RUN = RunSettings(run_date=date(2024, 1, 31)).with_trees(rounds=TRIAL_ROUNDS)
