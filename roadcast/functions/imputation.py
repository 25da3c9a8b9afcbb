"""Rules that turn a traffic record's congestion status into an estimated speed.

The first rule that holds wins.  ``code`` is the section's status, else the
road-level status; ``desc`` is the road-level status text.  Every rule after
the first needs a free-flow speed.  Texts are substring tests on these exact
Chinese words: 严重 (severe), 拥堵 (congested), 缓行 (slow), 畅通 / 通畅 (clear).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPEED_MIN = 0.0
SPEED_MAX = 150.0

# (label, words in the status text, status code, share of free-flow speed)
ESTIMATE_RULES = [
    ("estimated_severe", ["严重"], 4, 0.30),
    ("estimated_congested", ["拥堵"], 3, 0.50),
    ("estimated_slow", ["缓行"], 2, 0.75),
    ("estimated_free_flow", ["畅通", "通畅"], 1, 1.00),
]


def raw_speed(speed: Column, lo: float = SPEED_MIN, hi: float = SPEED_MAX) -> Column:
    """The measured speed when it lies within [lo, hi], both ends inclusive; else null."""
    return F.when(speed.between(lo, hi) & ~F.isnan(speed), speed)


def _rule_conditions(code: Column, desc: Column, ff: Column):
    for label, words, status, share in ESTIMATE_RULES:
        text_hit = None
        for w in words:
            hit = F.coalesce(desc.contains(w), F.lit(False))
            text_hit = hit if text_hit is None else (text_hit | hit)
        code_hit = F.coalesce(code == status, F.lit(False))
        if status == 1:
            code_hit = code_hit | code.isNull()  # an unknown code reads as free flow
        yield label, ff.isNotNull() & (text_hit | code_hit), ff * F.lit(share)


def final_speed_and_source(raw: Column, section_status: Column, overall_status: Column,
                           desc: Column, ff: Column) -> tuple[Column, Column]:
    """``(final_speed, speed_source)`` by the first matching rule; both null when none holds."""
    code = F.coalesce(section_status, overall_status)
    speed = F.when(raw.isNotNull(), raw)
    source = F.when(raw.isNotNull(), F.lit("api"))
    for label, cond, value in _rule_conditions(code, desc, ff):
        speed = speed.when(cond, value)
        source = source.when(cond, F.lit(label))
    return speed, source
