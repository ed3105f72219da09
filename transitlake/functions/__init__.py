"""Column expressions used by the operators; each maps Columns to a Column."""

from transitlake.functions.dates import clean_day, month_start
from transitlake.functions.files import feed_of, kind_of, period_end, period_of
from transitlake.functions.keys import alias_origin, coalesce_aliases, rail_key
from transitlake.functions.numbers import (
    clean_count,
    clean_numeric_id,
    clean_share,
    lenient_int,
    read_decimal,
    strip_number_spaces,
)
from transitlake.functions.text import canonical_fare, is_blank, is_known_fare, trim_spaces, upper_trimmed

__all__ = [
    "alias_origin", "canonical_fare", "clean_count", "clean_day", "clean_numeric_id", "clean_share",
    "coalesce_aliases", "feed_of", "is_blank", "is_known_fare", "kind_of", "lenient_int", "month_start",
    "period_end", "period_of", "rail_key", "read_decimal", "strip_number_spaces", "trim_spaces",
    "upper_trimmed",
]
