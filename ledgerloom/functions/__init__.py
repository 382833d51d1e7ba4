"""Column expressions shared by the jobs: parsing, labels and lineage keys."""

from ledgerloom.functions.parsing import (
    parse_decimal,
    parse_nano_text_timestamp,
    strip_unicode_space,
    utc_date,
)
from ledgerloom.functions.labels import compact_label
from ledgerloom.functions.lineage import child_row_id, root_row_id

__all__ = [
    "parse_decimal",
    "parse_nano_text_timestamp",
    "strip_unicode_space",
    "utc_date",
    "compact_label",
    "child_row_id",
    "root_row_id",
]
