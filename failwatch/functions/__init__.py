"""Column expressions and small DataFrame helpers shared by the operators."""

from failwatch.functions.numeric import pct, round_half_away, safe_div
from failwatch.functions.frames import join_null_safe
from failwatch.functions.stats import exact_median

__all__ = ["pct", "round_half_away", "safe_div", "join_null_safe", "exact_median"]
