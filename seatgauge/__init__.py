"""Estimate competitors' load factors from their published fares, on Spark.

An airline knows both its own fares and its own bookings. This library models the relationship between
them and applies the model to competitors, for which only fares are available.
"""

from seatgauge.settings import OutlierSettings, RunSettings, TreeSettings
from seatgauge.sources.inputs import Inputs

__all__ = ["Inputs", "OutlierSettings", "RunSettings", "TreeSettings"]
