"""Column functions for the trend metrics: labels, velocity, score, type.

All are plain arithmetic and ``when`` ladders over Columns, evaluated inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the composite trend score: frequency, sentiment, momentum.
FREQUENCY_WEIGHT = 0.4
SENTIMENT_WEIGHT = 0.3
MOMENTUM_WEIGHT = 0.3

# Sentiment labels by score band; anything else (5 and above, NaN, null) is UNKNOWN.
SENTIMENT_LABELS = [
    (1.0, "VERY_NEGATIVE"),
    (2.0, "NEGATIVE"),
    (3.0, "NEUTRAL"),
    (4.0, "POSITIVE"),
    (5.0, "VERY_POSITIVE"),
]

NEUTRAL_SENTIMENT = 2.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c, low: float, high: float) -> Column:
    return F.greatest(F.lit(low), F.least(F.lit(high), _col(c)))


def sentiment_label(score) -> Column:
    """Label of a 0..4 sentiment score; the first band the score is below wins."""
    s = _col(score)
    ladder = None
    for bound, label in SENTIMENT_LABELS:
        ladder = (F.when(s < bound, label) if ladder is None else ladder.when(s < bound, label))
    return ladder.otherwise("UNKNOWN")


def velocity(frequency, previous_frequency) -> Column:
    """Growth rate against the previous observed window; 1.0 for a first one."""
    f, p = _col(frequency), _col(previous_frequency)
    return (
        F.when(p.isNull(), F.lit(1.0))
        .when(p > 0, (f - p) / p)
        .when(f > 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )


def trend_score(frequency, sentiment, momentum, clamp_frequency: bool = False) -> Column:
    """0.4 * sqrt(f)/10 + 0.3 * (s + 1)/10 + 0.3 * (1 + m)/2, clamped to [0, 1].

    ``clamp_frequency`` first caps the frequency part sqrt(f)/10 at 1.
    """
    freq_part = F.sqrt(_col(frequency)) / 10.0
    if clamp_frequency:
        freq_part = F.least(freq_part, F.lit(1.0))
    raw = (
        FREQUENCY_WEIGHT * freq_part
        + SENTIMENT_WEIGHT * ((_col(sentiment) + 1.0) / 10.0)
        + MOMENTUM_WEIGHT * ((_col(momentum) + 1.0) / 2.0)
    )
    return clamp(raw, 0.0, 1.0)


def trend_type(velocity_col, momentum_col) -> Column:
    """Six trend types from velocity and momentum; first rule that holds wins."""
    v, m = _col(velocity_col), _col(momentum_col)
    return (
        F.when((v > 0.5) & (m > 0.1), "EMERGING_POSITIVE")
        .when((v > 0.5) & (m < -0.1), "EMERGING_DECLINING")
        .when(v > 0.2, "RISING")
        .when(v < -0.2, "FALLING")
        .when((F.abs(v) < 0.1) & (F.abs(m) < 0.05), "STABLE")
        .otherwise("NEUTRAL")
    )


def trend_strength(frequency, sentiment, consistency) -> Column:
    """0.4 * min(f/100, 1) + 0.3 * |s - 2|/2 + 0.3 * consistency."""
    return (
        0.4 * F.least(_col(frequency) / 100.0, F.lit(1.0))
        + 0.3 * (F.abs(_col(sentiment) - NEUTRAL_SENTIMENT) / 2.0)
        + 0.3 * _col(consistency)
    )


def sentiment_divergence(sentiment_a, sentiment_b) -> Column:
    return F.abs(_col(sentiment_a) - _col(sentiment_b)) / 2.0


def zscore(value, mean, std) -> Column:
    """(value - mean) / std, 0.0 when std is 0 or unknown."""
    s = _col(std)
    return F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise((_col(value) - _col(mean)) / s)


def min_max_normalize(value, low, high) -> Column:
    """(value - low) / (high - low), 0.5 when the range is empty."""
    lo, hi = _col(low), _col(high)
    return F.when(hi == lo, F.lit(0.5)).otherwise((_col(value) - lo) / (hi - lo))
