"""Column expressions used inside the jobs: CPE names, version order, feed times, match lists."""

from vulnforge.functions.cpe import cpe_struct, split_cpe
from vulnforge.functions.times import parse_feed_time
from vulnforge.functions.versions import version_key

__all__ = ["cpe_struct", "split_cpe", "parse_feed_time", "version_key"]
