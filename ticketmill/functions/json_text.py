"""Strict parsing of JSON strings.

On its own, ``from_json`` accepts single quotes, ignores trailing content after the first value and
returns partial results for truncated documents. These functions treat all of that as invalid JSON.
"""

from ticketmill.functions.quoting import Sql, literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_STRING_MAP_TYPE = "map<string, string>"
_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'


def is_object(text: Sql) -> Sql:
    """Check whether ``text`` is exactly one complete JSON object. Never returns null."""
    return _is_complete_json(text, opening=r"\{")


def is_array(text: Sql) -> Sql:
    """Check whether ``text`` is exactly one complete JSON array. Never returns null."""
    return _is_complete_json(text, opening=r"\[")


def parse(text: Sql, data_type: str) -> Sql:
    """Parse already validated JSON as ``data_type``. Fields of the wrong type become null."""
    return f"from_json({text}, {literal(data_type)}, {_STRICT_JSON_OPTIONS})"


def parse_or_null(text: Sql, data_type: str) -> Sql:
    """Parse JSON as a struct or array; return null unless it is one complete value of that type."""
    is_expected_type = is_array if data_type.lower().startswith("array") else is_object
    return f"CASE WHEN {is_expected_type(text)} THEN {parse(text, data_type)} END"


def prefix_strings(text: Sql) -> Sql:
    """Prefix every string in the JSON, including keys, with ``s``.

    Without the prefix, parsing values as strings makes ``"1"`` indistinguishable from ``1``, and an
    object indistinguishable from a string containing its JSON.
    """
    return f"""regexp_replace({text}, {literal(_STRING_TOKEN)}, '"s$1')"""


def shape(text: Sql) -> Sql:
    """Return a compact schema signature encoding an object's keys, their order and value types."""
    # After prefixing, a value's first character identifies its type. All numbers map to 9.
    type_code = "greatest(left(coalesce(value, 'null'), 1), '9')"
    members = parse(prefix_strings(text), _STRING_MAP_TYPE)
    return f"to_json(transform_values({members}, (key, value) -> {type_code}))"


def member_types(signature: Sql) -> Sql:
    """Decode a ``shape`` into each member's ``name`` and JSON ``type``, keeping duplicate keys."""
    json_type = """CASE member.value WHEN 's' THEN 'string' WHEN '9' THEN 'number'
        WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null' ELSE 'boolean' END"""
    return f"""transform(map_entries({parse(signature, _STRING_MAP_TYPE)}),
        member -> named_struct('name', substr(member.key, 2), 'type', {json_type}))"""


def _is_complete_json(text: Sql, opening: str) -> Sql:
    # Wrap the input in an object, followed by a sentinel field holding the input's hash. The parser
    # reaches the sentinel only if the input is exactly one valid JSON value.
    wrapped = f"""concat('{{"value":', {text}, ',"seal":', xxhash64({text}), '}}')"""
    start_pattern = literal(rf"^\s*+{opening}")
    sentinel = f"{parse(wrapped, 'seal bigint')}.seal"
    return f"CASE WHEN {text} RLIKE {start_pattern} THEN {sentinel} <=> xxhash64({text}) ELSE false END"
