"""Parse JSON into variants without rejecting valid documents or reformatting numbers.

Variants round or reformat some numbers, limit nesting depth, and disallow duplicate keys. Affected
fragments are preserved *verbatim*: as strings holding their source text between two markers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    split,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
    zeroifnull,
)

from lakeferry.functions.names import let

MARKER = uuid.uuid4().hex[:16]
_HEX_TAG = "x"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER = r"(?:0|-?[1-9][0-9]{0,17})(?![0-9.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_UP_TO_OTHER_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_STRING}|{_PLAIN_INTEGER})*+)({_NUMBER})(?=\s*+[,\]}}])'
)
_KEY_BRACKET_OR_REST = (
    rf'{_STRING}\s*+:|[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING}(?!\s*+:))++'
)

# The default parser rejects 1,000 nesting levels or digits, and strings of 20 million characters.
_MAX_PARSE_DEPTH = 200
_UNLIMITED_PARSER_OPTIONS = {
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
    **dict.fromkeys(["allowSingleQuotes", "allowNonNumericNumbers"], "false"),
}


def parse(text: Column) -> Column:
    """Parse ``text`` as a variant, or null if it is invalid JSON or exceeds the 128 MiB limit.

    For duplicate keys, the last value wins. The fallback parser runs only on valid JSON that the
    default parser rejects.
    """

    def unwrap_if_complete(wrapped: Column) -> Column:
        is_complete = try_variant_get(wrapped, "$[1]", "string") == MARKER
        return when(is_complete, try_variant_get(wrapped, "$[0]", "variant"))

    escaped = _wrap_with_marker(_escape_unsupported_json(text))
    fallback_result = get(
        from_json(escaped, "array<variant>", _UNLIMITED_PARSER_OPTIONS), 0
    )
    default_result = let(try_parse_json(_wrap_with_marker(text)), unwrap_if_complete)
    return coalesce(default_result, when(is_json(text), fallback_result))


def is_json(text: Column) -> Column:
    """Check whether ``text`` is a single valid JSON value, regardless of size or depth."""
    # Only a single complete value is valid as both an object member and an array element.
    # The parser validates it and then skips it.
    probe = concat(lit('{"a":'), text, lit(',"b":['), text, lit(f'],"{MARKER}":true}}'))
    end_marker = from_json(probe, f"`{MARKER}` boolean", _UNLIMITED_PARSER_OPTIONS)[
        MARKER
    ]
    return end_marker.isNotNull()


def to_json_text(value: Column) -> Column:
    """Serialize a variant to JSON, restoring the source text of verbatim values."""
    segments = split(to_json(value), f'"{MARKER}|{MARKER}"')
    restored = transform(
        segments, lambda s, i: when(i % 2 == 0, s).otherwise(_source(s))
    )
    return array_join(restored, "")


def is_verbatim_number(text: Column) -> Column:
    """Check whether a variant's string content encodes a verbatim number."""
    return text.startswith(MARKER) & ~text.startswith(MARKER + _HEX_TAG)


def parse_verbatim(value: Column) -> Column:
    """Parse an object or array that was preserved verbatim because it exceeded the depth limit."""
    return let(_source(replace(value.cast("string"), lit(MARKER))), parse)


def _source(verbatim: Column) -> Column:
    decoded = unhex(regexp_extract(verbatim, "[0-9A-F]+", 0)).cast("string")
    return when(verbatim.startswith(_HEX_TAG), decoded).otherwise(verbatim)


def _wrap_with_marker(text: Column) -> Column:
    """Wrap the value in an array with an end marker, so trailing content can be detected."""
    wrapped = concat(lit("["), text, lit(f',"{MARKER}"]'))
    return regexp_replace(wrapped, _UP_TO_OTHER_NUMBER, f'$1"{MARKER}$2\\{MARKER}"')


def _escape_unsupported_json(text: Column) -> Column:
    """Escape duplicate keys and values nested beyond ``_MAX_PARSE_DEPTH`` as verbatim strings.

    Tokens are scanned in reverse, so the last occurrence of a duplicate key is seen first and kept.
    """

    def make_state(
        depth: Column, position: Column, keys: Column, offsets: Column
    ) -> Column:
        fields = {"depth": depth, "position": position, "keys": keys, "cuts": offsets}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def consume_token(acc: Column, token: Column) -> Column:
        depth, end, keys, offsets = (
            acc[name] for name in ("depth", "position", "keys", "cuts")
        )
        start = end - F.length(token)

        def add_offsets_if(condition: Column, *positions: Column) -> Column:
            return when(condition, concat(array(*positions), offsets)).otherwise(
                offsets
            )

        def consume_key(key: Column) -> Column:
            new_offsets = add_offsets_if(array_contains(keys, key), start, end - 1)
            return make_state(depth, start, array_append(keys, key), new_offsets)

        name = get_json_object(rtrim(token, lit(":")), "$")
        key = struct(depth.alias("depth"), name.alias("name"))
        outer_keys = F.filter(keys, lambda key: key["depth"] < depth)
        enter_state = make_state(
            depth + 1, start, keys, add_offsets_if(depth == _MAX_PARSE_DEPTH, end)
        )
        exit_state = make_state(
            depth - 1,
            start,
            outer_keys,
            add_offsets_if(depth == _MAX_PARSE_DEPTH + 1, start),
        )
        return (
            when(token.isin("]", "}"), enter_state)
            .when(token.isin("[", "{"), exit_state)
            .when(
                token.endswith(":") & (depth <= _MAX_PARSE_DEPTH), let(key, consume_key)
            )
            .otherwise(make_state(depth, start, keys, offsets))
        )

    def rebuild_json(acc: Column) -> Column:
        def render_segment(end: Column, i: Column) -> Column:
            start = zeroifnull(get(acc["cuts"], i - 1))
            source = substr(text, start + 1, end - start)
            verbatim = format_string(
                f'"{MARKER}{_HEX_TAG}%s-%d{MARKER}"', F.hex(source), i
            )
            return when(i % 2 == 0, source).otherwise(verbatim)

        return array_join(transform(acc["cuts"], render_segment), "")

    tokens = reverse(regexp_extract_all(text, lit(_KEY_BRACKET_OR_REST), 0))
    empty_keys = array().cast("array<struct<depth: int, name: string>>")
    length = F.length(text)
    return aggregate(
        tokens,
        make_state(lit(0), length, empty_keys, array(length)),
        consume_token,
        rebuild_json,
    )
