"""Water-level labels: below 50 is normal, below 80 is warn, anything higher is alarm."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label thresholds on the water level vc.
WARN_LEVEL = 50
ALARM_LEVEL = 80


def level_label(vc: Column) -> Column:
    return F.when(vc < WARN_LEVEL, "normal").when(vc < ALARM_LEVEL, "warn").otherwise("alarm")


def level_labels(vc: Column) -> Column:
    """Labels as an array, so a reading could carry several; here it always holds one."""
    return F.array(level_label(vc))
