"""Scalar helpers: missing values, pattern search, exact percentages, ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def given(value) -> bool:
    """A filter argument counts only when it is neither None nor empty."""
    return value is not None and value != "" and value != [] and value != ()


def blank_to_null(col: Column | str) -> Column:
    """Empty text counts as missing, as request bodies treat it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def _plain_backslashes(text: str) -> str:
    """A search text in which a backslash stands for itself, not for an escape."""
    return text.replace("\\", "\\\\")


def contains_pattern(col: Column | str, text: str) -> Column:
    """Case-insensitive containment where % and _ in ``text`` are wildcards."""
    c = F.col(col) if isinstance(col, str) else col
    return c.ilike(f"%{_plain_backslashes(text)}%")


def lower_contains_pattern(col: Column | str, text: str) -> Column:
    """lower(col) LIKE lower('%text%'), with % and _ as wildcards."""
    c = F.col(col) if isinstance(col, str) else col
    return F.like(F.lower(c), F.lower(F.lit(f"%{_plain_backslashes(text)}%")))


def pct_half_up(numerator: str, denominator: str) -> Column:
    """100 * n / d rounded half up to two places, exactly; null when d is 0.

    Integer arithmetic avoids doubles landing on the wrong side of a half:
    floor((20000 n + d) / 2d) is the rounded value in hundredths.
    """
    n, d = f"`{numerator}`", f"`{denominator}`"
    return F.expr(
        f"CASE WHEN {d} = 0 THEN NULL "
        f"ELSE CAST((20000 * {n} + {d}) DIV (2 * {d}) AS DOUBLE) / 100 END"
    )


def pct(numerator: Column, denominator: Column, empty: float | None = 0.0) -> Column:
    """Unrounded 100 * n / d in doubles; ``empty`` when d is 0."""
    return F.when(denominator == 0, F.lit(empty).cast("double")).otherwise(
        F.lit(100.0) * numerator.cast("double") / denominator.cast("double")
    )


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (a null condition is 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def new_id(*parts: Column | str) -> Column:
    """A UUID-shaped id that is a hash of its inputs, so retries agree."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.sha2(F.concat_ws("\u0001", *[c.cast("string") for c in cols]), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )
