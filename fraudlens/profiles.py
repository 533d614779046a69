"""Detector settings.

Two profiles exist: ``V2`` is the deployed detector (tiered score, loose validation, rejected
records only counted) and ``V1`` the strict one (flat score, strict validation, dead letters).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    name: str
    window_seconds: int
    velocity_threshold: int
    alert_points: int
    # risk-level cut-offs in points: (MEDIUM, HIGH, CRITICAL)
    level_cutoffs: tuple[int, int, int]
    strict_ingest: bool


V2 = Profile(name="v2", window_seconds=60, velocity_threshold=5, alert_points=50,
             level_cutoffs=(55, 70, 85), strict_ingest=False)
V1 = Profile(name="v1", window_seconds=60, velocity_threshold=5, alert_points=70,
             level_cutoffs=(50, 75, 90), strict_ingest=True)


def profile_named(name: str) -> Profile:
    return {"v1": V1, "v2": V2}[name]
