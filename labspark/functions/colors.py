"""Colour ramps and linear scales as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-stop yellow-orange-red ramp (ColorBrewer YlOrRd, 4 classes), low to high.
YL_OR_RD_4 = ["#ffffb2", "#fecc5c", "#fd8d3c", "#e31a1c"]


def _rgb(hex_color: str) -> tuple[int, int, int]:
    h = hex_color.lstrip("#")
    return int(h[0:2], 16), int(h[2:4], 16), int(h[4:6], 16)


def color_ramp(t, stops: Sequence[str] = YL_OR_RD_4) -> Column:
    """'#rrggbb' for ``t`` in [0, 1] on a piecewise-linear ramp through ``stops``.

    Stops sit evenly at t = 0, 1/(n-1), ..., 1. Each channel is interpolated between
    the two neighbouring stops and rounded half up. NULL ``t`` gives NULL.
    """
    t = F.col(t) if isinstance(t, str) else t
    rgb = [_rgb(s) for s in stops]
    n = len(rgb)
    scaled = t * F.lit(float(n - 1))
    k = F.least(F.floor(scaled), F.lit(n - 2)).cast("int")
    u = scaled - k
    chans = []
    for ch in range(3):
        vals = F.array(*[F.lit(float(c[ch])) for c in rgb])
        lo = F.element_at(vals, k + 1)
        hi = F.element_at(vals, k + 2)
        chans.append(F.floor(lo + (hi - lo) * u + F.lit(0.5)).cast("int"))
    return F.when(t.isNotNull(), F.format_string("#%02x%02x%02x", *chans))


def sql_color_ramp(t: str, stops: Sequence[str] = YL_OR_RD_4) -> str:
    """DuckDB form of :func:`color_ramp`, for reference SQL."""
    rgb = [_rgb(s) for s in stops]
    n = len(rgb)
    k = f"least(floor(({t}) * {float(n - 1)}), {n - 2})"
    u = f"(({t}) * {float(n - 1)} - {k})"
    parts = []
    for ch in range(3):
        arr = "[" + ", ".join(f"{float(c[ch])}" for c in rgb) + "]"
        lo = f"{arr}[CAST({k} AS INTEGER) + 1]"
        hi = f"{arr}[CAST({k} AS INTEGER) + 2]"
        parts.append(f"CAST(floor({lo} + ({hi} - {lo}) * {u} + 0.5) AS INTEGER)")
    return f"CASE WHEN ({t}) IS NOT NULL THEN printf('#%02x%02x%02x', {', '.join(parts)}) END"
