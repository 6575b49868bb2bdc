"""Left and inner joins against a lookup table, with an optional further condition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def lookup_join(big: DataFrame, small: DataFrame, on: list[str] | tuple[str, ...],
                how: str = "left", condition: Column | None = None) -> DataFrame:
    """Join ``big`` to ``small`` on equal ``on`` columns (plus an optional condition).

    The planner and adaptive execution choose the strategy from sizes in bytes.
    A left join keeps every row of ``big`` even when ``condition`` rejects all
    candidates.
    """
    if condition is None:
        return big.join(small, list(on), how)
    # Equal-key join with a residual condition: rename the right keys so
    # both sides stay addressable, then drop the copies.
    renamed = small
    for k in on:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in on:
        eq = big[k] == renamed[f"_r_{k}"]
        cond = eq if cond is None else cond & eq
    joined = big.join(renamed, cond & condition, how)
    return joined.drop(*[f"_r_{k}" for k in on])
