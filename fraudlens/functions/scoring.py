"""Rule scores, alert gate, velocity floor, risk level and reason text, in whole points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.functions.parsing import tenths_text
from fraudlens.profiles import Profile


def _draw(seed: int, key: Column, term: str) -> Column:
    """A uniform draw in [0, 1) hashed from (seed, key, term): the same row always gets the same draw."""
    h = F.conv(F.substring(F.md5(F.concat_ws("|", F.lit(str(seed)), key.cast("string"), F.lit(term))), 1, 13),
               16, 10).cast("double")
    return h / F.lit(float(16 ** 13))


def tiered_points(count: Column, hour: Column, weekend: Column, deviation: Column,
                  risk: Column, amount_norm: Column, jitter_key: Column | None = None,
                  seed: int = 42) -> Column:
    """Deployed score: base 5 plus the top matching tier of each factor, capped at 98.

    Each tier is ``a + U(b)``: without ``jitter_key`` the draw is 0 (the low end, whole
    points); with it, the draw is hashed from (seed, key, factor), so reruns agree.
    """
    def tier(term: str, low: int, spread: int) -> Column:
        if jitter_key is None or spread == 0:
            return F.lit(low)
        return F.lit(low) + _draw(seed, jitter_key, term) * F.lit(spread)

    def pick(term: str, options: list[tuple[Column, int, int]]) -> Column:
        expr = F.lit(0)
        for cond, low, spread in reversed(options):
            expr = F.when(cond, tier(term, low, spread)).otherwise(expr)
        return expr

    velocity = pick("velocity", [(count >= 10, 65, 15), (count >= 8, 50, 10), (count >= 6, 35, 10),
                                 (count >= 4, 20, 8)])
    night = pick("night", [(hour.between(2, 5), 15, 10)])
    unusual = pick("deviation", [(deviation > 3, 25, 15), (deviation > 2, 15, 10), (deviation > 1, 8, 0)])
    place = pick("location", [(risk > 0.7, 30, 15), (risk > 0.5, 15, 10)])
    size = pick("amount", [(amount_norm > 0.8, 20, 10), (amount_norm > 0.5, 10, 5), (amount_norm > 0.3, 5, 0)])
    weekend_night = F.when(weekend & hour.between(0, 4), 8).otherwise(0)
    return F.least(F.lit(5) + velocity + night + unusual + place + size + weekend_night, F.lit(98))


def flat_points(count: Column, hour: Column, deviation: Column, risk: Column,
                amount_norm: Column) -> Column:
    """Strict score: base 10 plus flat factor weights, capped at 100."""
    points = (F.lit(10)
              + F.when(count > 3, 30).otherwise(0)
              + F.when(hour.between(2, 5), 15).otherwise(0)
              + F.when(deviation > 2, 20).otherwise(0)
              + F.round(risk * 20).cast("int")
              + F.when(amount_norm > 0.5, 10).otherwise(0))
    return F.least(points, F.lit(100))


def velocity_floor(count: Column, profile: Profile) -> Column:
    if profile.name == "v1":
        return F.lit(85)
    return F.when(count >= 10, 95).when(count >= 8, 80).when(count >= 6, 65).otherwise(55)


def final_points(raw: Column, triggered: Column, count: Column, profile: Profile) -> Column:
    return F.when(triggered, F.greatest(raw, velocity_floor(count, profile))).otherwise(raw)


def risk_level(points: Column, profile: Profile) -> Column:
    medium, high, critical = profile.level_cutoffs
    return (F.when(points >= critical, "CRITICAL").when(points >= high, "HIGH")
            .when(points >= medium, "MEDIUM").otherwise("LOW"))


def risk_level_from_score(score: Column) -> Column:
    """Level of a 0..1 score with the deployed cut-offs."""
    return (F.when(score >= 0.85, "CRITICAL").when(score >= 0.70, "HIGH")
            .when(score >= 0.55, "MEDIUM").otherwise("LOW"))


def fraud_reason(triggered: Column, count: Column, deviation: Column, risk: Column, hour: Column,
                 raw: Column, window_seconds: int = 60) -> Column:
    parts = F.concat_ws(
        "; ",
        F.when(triggered, F.concat(F.lit("Velocity violation: "), count.cast("string"),
                                   F.lit(f" txns in {window_seconds}s"))),
        F.when(deviation > 2, F.concat(F.lit("Unusual amount (deviation: "), tenths_text(deviation),
                                       F.lit("x)"))),
        F.when(risk > 0.5, F.lit("High-risk location detected")),
        F.when(hour.between(2, 5), F.lit("Suspicious transaction time")),
    )
    fallback = F.when(raw >= 80, F.lit("ML model high confidence fraud prediction")).otherwise(
        F.lit("Multiple risk factors detected"))
    return F.coalesce(F.nullif(parts, F.lit("")), fallback)


SEVERITY = {"CRITICAL": 4, "HIGH": 3, "MEDIUM": 2, "LOW": 1}


def severity_rank(level: Column) -> Column:
    """CRITICAL 4 > HIGH 3 > MEDIUM 2 > LOW 1 > any other text 0."""
    expr = F.lit(0)
    for name, rank in SEVERITY.items():
        expr = F.when(level == name, rank).otherwise(expr)
    return expr
