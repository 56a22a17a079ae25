"""Column expressions shared by the jobs."""

from reelflow.functions.time import local_date, week_start, seconds_between
from reelflow.functions.text import (
    nfkc,
    strip_space,
    squash_space,
    hashtags,
    parse_count,
    ip_region,
)

__all__ = [
    "local_date", "week_start", "seconds_between", "nfkc", "strip_space", "squash_space",
    "hashtags", "parse_count", "ip_region",
]
