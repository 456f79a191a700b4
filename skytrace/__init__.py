"""skytrace: Spark DataFrame operators for aircraft trajectories and other keyed time series.

The library turns daily files of position reports into clean tracks, per-track
features and a labelled dataset joined to a flight list, together with the
data-quality reports and exploration tables that go with them. Every operator is
a function of DataFrames built from Spark's own expressions, so Catalyst plans,
prunes and pushes down the whole pipeline.
"""

from skytrace.schema import POINT_COLUMNS, FEATURE_COLUMNS, DEFAULT_MAX_GAP

__all__ = ["POINT_COLUMNS", "FEATURE_COLUMNS", "DEFAULT_MAX_GAP"]
