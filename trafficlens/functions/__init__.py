"""Column-level helpers.  Each takes and returns a ``Column`` and runs in the JVM."""

from trafficlens.functions.ip import host_bits_clear, prefix_key, with_ip_columns
from trafficlens.functions.text import (
    extract_page_name,
    first_forwarded_addr,
    is_page_path,
)
from trafficlens.functions.time import (
    day_start,
    format_slot_label,
    hour_start,
    iso_weekday,
    parse_log_time,
    six_hour_start,
    time_of_day_slot,
    to_local_time,
    weekday_label,
)
from trafficlens.functions.validate import (
    is_valid_date_text,
    is_valid_regex,
    is_known_zone,
    parse_date_text,
)

__all__ = [
    "day_start",
    "extract_page_name",
    "first_forwarded_addr",
    "format_slot_label",
    "hour_start",
    "is_known_zone",
    "is_page_path",
    "is_valid_date_text",
    "is_valid_regex",
    "iso_weekday",
    "parse_date_text",
    "parse_log_time",
    "host_bits_clear",
    "prefix_key",
    "six_hour_start",
    "time_of_day_slot",
    "to_local_time",
    "weekday_label",
    "with_ip_columns",
]
