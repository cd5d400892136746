"""Lower size thresholds so that small test inputs exercise the large-data code paths."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from ladderkey import workspace
from ladderkey.operators import (
    curve,
    intervals,
    isotonic,
    joins,
    key_audits,
    key_ring,
    ranking,
    scans,
    splitting,
)

LIMITS = {
    curve: {"BLOCK_POINTS": 97},
    splitting: {"MIN_PIECE_POINTS": 24, "MAX_PIECE_POINTS": 300},
    isotonic: {"CHUNK_ROWS": 37, "MAX_PARTS": 8},
    intervals: {"IN_MEMORY_ENDS": 0, "CROWDED": 8, "FINE_DIVISION_ENDS": 400},
    joins: {"BROADCAST_ROWS": 0, "HOT_KEY_SAMPLE": 1.0},
    key_audits: {"FLATNESS_BINS": 4},
    ranking: {"BINS_PER_E": 1},
    key_ring: {"FETCHED_BUCKETS": 0},
    scans: {"WINDOW_ROWS": 0, "SLICE_ROWS": (1, 5_000_000)},
    workspace: {"ONE_TASK_ROWS": 0},
}
SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def lowered_limits(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower thresholds to force multi-block and multi-piece columns, multi-slice scans and shuffle joins."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        for module, overrides in LIMITS.items():
            for name, value in overrides.items():
                monkeypatch.setattr(module, name, value)
        try:
            for name, value in SETTINGS.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name in SETTINGS:
                spark.conf.unset(name)
