"""Parse JSON values of unknown type with Spark's built-in JSON parser.

With a string schema the parser accepts any JSON value, so one unexpected member never affects its siblings. The
drawback is that ``"7"`` and ``7``, or an object and a string containing one, are indistinguishable.
``add_type_markers`` therefore inserts a space after every double quote before parsing: it is ignored between
tokens, and becomes the first character inside a string. The parsed result is called a *node*:

=====================  ===================================================================
JSON null or missing   SQL null
string                 a space followed by the content
number, boolean        its text; numbers get a ``#`` prefix after ``protect_numbers``
object, array          its compact, still type-marked text, which can be parsed further
=====================  ===================================================================

Other modules treat nodes as opaque and convert them with ``as_text``, ``as_json``, ``as_double`` or ``as_integer``.
Spark's variant type would also preserve types, but it sorts keys and normalizes ``28.0`` to ``28``, and a loader
must store values exactly as they were sent.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Hard limits of Spark's JSON parser: nesting depth, key length and string length.
MAX_DEPTH = 1_000
MAX_NAME_CHARS = 50_000
MAX_STRING_CHARS = 20_000_000

STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_TOKEN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
# Don't match a number followed by a colon: quoting it would turn it into a valid key.
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{STRING_TOKEN})*+)({_NUMBER_TOKEN})(?!\s*+:)'
# Spark's parser rejects numbers with more than 1,000 digits.
_LONG_NUMBER = r"[-+.\deE]{900}"
_UP_TO_NEXT_LONG_NUMBER = rf'\G((?:[^"\d-]++|{STRING_TOKEN}|(?!{_LONG_NUMBER})[-+.\deE]++)*+)({_NUMBER_TOKEN})(?!\s*+:)'
_UP_TO_NEXT_BRACKET = rf'\G(?:[^"\[\]{{}}]++|{STRING_TOKEN})*+(.)'
_UNICODE_ESCAPED_QUOTE = r"(?<!\\)((?:\\\\)*+)\\u0022"
_QUOTE_OR_OTHER_ESCAPE = r'"|\\(?!u005C|uD[89AB]..\\uD[C-F]|(?<=\\uD[89AB]..\\)uD[C-F])'


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def add_type_markers(text: Column) -> Column:
    """Add type markers to JSON text so it can be parsed into nodes. Does not change whether the JSON is valid."""
    normalized = F.when(
        text.contains("\\u0022"),
        F.regexp_replace(text, _UNICODE_ESCAPED_QUOTE, r'$1\\"'),
    )
    return F.replace(normalized.otherwise(text), F.lit('"'), F.lit('" '))


def protect_numbers(marked: Column) -> Column:
    """Quote the numbers in type-marked JSON so the parser can't reformat or truncate them."""
    return F.regexp_replace(marked, _UP_TO_NEXT_NUMBER, '$1"#$2"')


def protect_long_numbers(marked: Column) -> Column:
    """Like ``protect_numbers``, but only for numbers the parser would reject as too long."""
    return F.regexp_replace(marked, _UP_TO_NEXT_LONG_NUMBER, '$1"#$2"')


def remove_spaces(text: Column) -> Column:
    """Remove spaces so that marked and unmarked text compare equal in ``may_have_reformatted_number``."""
    return F.replace(text, F.lit(" "))


def may_have_reformatted_number(node: Column, source: Column) -> Column:
    """Check whether parsing may have changed a number in ``node``. ``source`` is the input after ``remove_spaces``."""
    return F.when(is_container(node), ~source.contains(remove_spaces(node))).when(
        ~is_string(node), ~node.rlike(r"\A(?:-?[1-9]\d*|true|false)\z")
    )


def name_node(name: str) -> str:
    """Return ``name`` with its type marker, as it appears in the keys of ``members``."""
    return " " + name


def is_object(node: Column) -> Column:
    return node.startswith("{")


def is_array(node: Column) -> Column:
    return node.startswith("[")


def is_container(node: Column) -> Column:
    return is_object(node) | is_array(node)


def is_string(node: Column) -> Column:
    return node.startswith(" ")


def starts_with_key(node: Column, name: str) -> Column:
    """Check whether ``node`` is an object whose first key is ``name``, without parsing the rest."""
    return node.startswith(f'{{"{name_node(name)}":')


def kind(node: Column) -> Column:
    """Return the JSON type: ``null``, ``string``, ``object``, ``array``, ``boolean`` or ``number``."""
    return (
        F.when(node.isNull(), "null")
        .when(is_string(node), "string")
        .when(is_object(node), "object")
        .when(is_array(node), "array")
        .when(node.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def depth(node: Column) -> Column:
    """Return the maximum nesting depth of objects and arrays, or 0 for a scalar or null."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        level = acc["level"] + F.when(is_container(bracket), 1).otherwise(-1)
        return F.struct(
            level.alias("level"), F.greatest(level, acc["deepest"]).alias("deepest")
        )

    brackets = F.regexp_extract_all(node, F.lit(_UP_TO_NEXT_BRACKET), 1)
    return F.coalesce(
        F.aggregate(brackets, F.expr("struct(0 AS level, 0 AS deepest)"), update_depth)[
            "deepest"
        ],
        F.lit(0),
    )


def exceeds_reader_limits(text: Column) -> Column:
    """Check whether unmarked text, even if valid JSON, exceeds Spark's depth, key length or string length limit."""
    tokens = F.regexp_extract_all(
        add_type_markers(text), F.lit(rf'\G[^"]*+({STRING_TOKEN}(?:\s*+:)?)'), 1
    )

    def is_too_long(token: Column) -> Column:
        return F.length(token) > F.when(token.endswith(":"), MAX_NAME_CHARS).otherwise(
            MAX_STRING_CHARS
        )

    return (F.length(text) >= MAX_DEPTH) & (
        (depth(text) >= MAX_DEPTH) | F.exists(tokens, is_too_long)
    )


def has_duplicate_keys(read_members: Column) -> Column:
    """Check whether a parsed map has duplicate keys, which Spark's JSON parser does not remove."""
    keys = F.map_keys(read_members)
    return F.size(F.array_distinct(keys)) < F.size(keys)


def _deduplicate_keys(read_members: Column) -> Column:
    """Sort the entries by key and position, keep the last entry per key, then restore the original order."""

    def add_position(entry: Column, position: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"),
            position.alias("place"),
            entry["value"].alias("value"),
        )

    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: ~entry["key"].eqNullSafe(
                F.get(entries, index + 1)["key"]
            ),
        )

    def select_fields(entries: Column, *names: str) -> Column:
        return F.transform(
            entries,
            lambda entry: F.struct(*[entry[name].alias(name) for name in names]),
        )

    unique_entries = let(
        F.sort_array(F.transform(F.map_entries(read_members), add_position)),
        keep_last_per_key,
    )
    ordered = select_fields(
        F.sort_array(select_fields(unique_entries, "place", "key", "value")),
        "key",
        "value",
    )
    return F.when(
        has_duplicate_keys(read_members), F.map_from_entries(ordered)
    ).otherwise(read_members)


def members(node: Column) -> Column:
    """Return a map of key nodes to value nodes, or null for a non-object. Duplicate keys keep their last value."""
    return F.when(
        is_object(node),
        let(F.from_json(node, "map<string, string>", STRICT_JSON), _deduplicate_keys),
    )


def elements(node: Column) -> Column:
    """Return an array of element nodes, or null if ``node`` is not an array."""
    return F.when(is_array(node), F.from_json(node, "array<string>", STRICT_JSON))


def is_single_json_value(text: Column) -> Column:
    """Check whether unmarked text is exactly one JSON value that can't close or extend an enclosing container."""
    array_json = F.concat(
        F.lit("["), protect_numbers(add_type_markers(text)), F.lit(",0]")
    )
    return F.array_size(elements(array_json)).eqNullSafe(2)


def _strip_type_markers(marked: Column) -> Column:
    return F.replace(marked, F.lit('" '), F.lit('"'))


def _decode_string(quoted: Column) -> Column:
    return F.get_json_object(quoted, "$")


def _unescape_surrogates(text: Column) -> Column:
    """Undo the parser's escaping of characters above U+FFFF by re-escaping everything else and then decoding."""
    backslashes_encoded = F.replace(text, F.lit("\\\\"), F.lit("\\u005C\\u005C"))
    escaped = F.regexp_replace(backslashes_encoded, _QUOTE_OR_OTHER_ESCAPE, r"\\$0")
    return _decode_string(F.format_string('"%s"', escaped))


def _number_text(node: Column) -> Column:
    return F.ltrim(node, F.lit("#"))


def _to_json_text(node: Column) -> Column:
    """Return the JSON text of a non-string node."""
    restored = _unescape_surrogates(
        _strip_type_markers(F.regexp_replace(node, '"#([^"]*)"', "$1"))
    )
    return F.when(node.contains('"#') | node.contains("\\uD"), restored).otherwise(
        _strip_type_markers(_number_text(node))
    )


def content(node: Column) -> Column:
    """Return the content of a string or key node, or null for other types."""
    return F.when(is_string(node), _strip_type_markers(F.substr(node, F.lit(2))))


def quote(text: Column) -> Column:
    """Encode text as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def unquote(text: Column) -> Column:
    """Decode an unmarked JSON string literal, returning null for any other text."""
    return F.when(
        text.rlike(r'\A"[^"\\\x00-\x1f]*+"\z'), F.btrim(text, F.lit('"'))
    ).when(text.rlike(rf"\A\s*{STRING_TOKEN}\s*\z"), _decode_string(text))


def as_text(node: Column) -> Column:
    """Return the content of a string, null for JSON null, or the JSON text of any other value."""
    return F.coalesce(content(node), _to_json_text(node))


def as_json(node: Column) -> Column:
    """Serialize a node as compact JSON, preserving key order and leaving non-ASCII characters unescaped."""
    return (
        F.when(node.isNull(), "null")
        .when(is_string(node), quote(content(node)))
        .otherwise(_to_json_text(node))
    )


def as_double(node: Column) -> Column:
    """Cast a JSON number to double. Any other value, including a numeric string, becomes null."""
    return F.when(~is_string(node), _number_text(node).try_cast("double"))


def as_integer(node: Column, integer_type: str) -> Column:
    """Cast an integral JSON number, such as ``17.0``, to ``integer_type``. Other values and overflows become null."""
    decimal_value = _number_text(node).try_cast("decimal(38,0)")
    return F.when(as_double(node) % 1 == 0, decimal_value.try_cast(integer_type))
