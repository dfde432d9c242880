"""Search-service telemetry on Spark: latency, errors, SLAs, cost, privacy and alerts."""

from searchlens.periods import Period, Ticks
from searchlens.settings import LogFormat, Settings

__all__ = ["LogFormat", "Period", "Settings", "Ticks"]
