"""SQL expressions for validating and parsing ticket API responses.

The expressions apply to rows with ``http_status`` and ``body``. Status 200 does not guarantee a
valid body: proxies can return HTML, and dropped connections can truncate the response.
"""

from ticketmill.functions import json_text
from ticketmill.functions.missing import is_valid_id
from ticketmill.functions.quoting import Sql

# Default number of ids per listing request; jobs can override it.
PAGE_SIZE = 20

IS_DOCUMENT = f"(http_status <=> 200 AND {json_text.is_object('body')})"

# A page's elements as JSON text, so that one malformed element cannot invalidate the others. Strings
# are prefixed so that only real objects parse as objects. Null if the response is not a page.
PAGE_ENTRIES = f"""CASE WHEN http_status = 200 AND {json_text.is_array("body")}
    THEN {json_text.parse(json_text.prefix_strings("body"), "array<string>")} END"""


def extract_ticket_ids(entries: Sql) -> Sql:
    """Extract the valid ticket ids from a page's entries, preserving duplicates."""
    ids = f"transform({entries}, entry -> {json_text.parse('entry', 'sid bigint')}.sid)"
    return f"filter({ids}, listed -> {is_valid_id('listed')})"
