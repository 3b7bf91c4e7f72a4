"""Sources: table readers, landed API pages and staged batch files."""

from quotelake.sources.landing import published_files, route_file_names
from quotelake.sources.payloads import (
    check_pages,
    field_profile,
    normalize_pages,
    page_verdicts,
    rejected_pages,
)
from quotelake.sources.tables import (
    read_bronze,
    read_landing_files,
    read_payloads,
    read_silver,
    read_table,
    table_path,
)

__all__ = [
    "check_pages",
    "field_profile",
    "normalize_pages",
    "page_verdicts",
    "published_files",
    "read_bronze",
    "read_landing_files",
    "read_payloads",
    "read_silver",
    "read_table",
    "rejected_pages",
    "route_file_names",
    "table_path",
]
