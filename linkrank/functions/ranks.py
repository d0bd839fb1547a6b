"""Column expressions for rank arithmetic, report keys and report text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DAMPING = 0.85
# Ranks are truncated to this many steps per unit before ordering and printing.
KEY_SCALE = 100000
# Guard added before truncation so that sums that differ from the exact decimal
# by floating-point noise (about 1e-15) still truncate to the same key.
KEY_GUARD = 1e-6


def rank_key(rank: Column) -> Column:
    """Rank truncated to five decimals, as a whole number: floor(rank * 1e5 + 1e-6)."""
    return F.floor(rank * F.lit(float(KEY_SCALE)) + F.lit(KEY_GUARD)).cast("bigint")


def rank_text(key: Column) -> Column:
    """Report text of a rank key: truncated to five decimals, then rounded half up
    to four, right-aligned in twelve characters; always a '.' as decimal point."""
    rounded = (key + F.lit(5)) / F.lit(10)
    tenths = F.floor(rounded).cast("bigint")
    whole = F.floor(tenths / F.lit(10000)).cast("bigint")
    frac = F.pmod(tenths, F.lit(10000))
    return F.format_string("%7d.%04d", whole, frac)


def damped(total: Column, damping: Column, own_share: Column | None = None) -> Column:
    """Next rank of a node from the sum of contributions it receives.

    ``own_share`` is how much of ``1 - damping`` the node gets by itself, all of it by default.
    """
    own = F.lit(1.0) - damping
    return (own if own_share is None else own * own_share) + damping * F.coalesce(total, F.lit(0.0))


def as_damping(damping) -> Column:
    """A damping factor given as a number or as a column."""
    return damping if isinstance(damping, Column) else F.lit(float(damping))
