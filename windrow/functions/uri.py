"""Request URI parsing that follows web server conventions.

A URI is truncated at its first ``#``. The path is everything before the first ``?``, including
scheme and host, and the query is everything after it. Parameters are separated by ``&`` or ``;``.
Leading ``=`` signs and empty segments are skipped, and a name without ``=`` has an empty value.
Spark's ``parse_url`` is unsuitable: it rejects URIs with spaces or braces, does not decode, and
does not support ``;`` as a separator.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"
_PARAMETER_PATTERN = "[^&;=][^&;]*"
_SYNTAX_CHARACTERS = frozenset("%+&;=#")


def raw_path(uri: Column) -> Column:
    """Extract the path without decoding it."""
    return F.substring_index(F.substring_index(uri, "?", 1), "#", 1)


def raw_query(uri: Column) -> Column:
    """Extract the query string without decoding it, or return an empty string if absent."""
    return F.substr(F.substring_index(uri, "#", 1), F.length(raw_path(uri)) + 2)


def decode_path(text: Column) -> Column:
    """Decode ``%XX`` escapes as UTF-8, preserving ``+``. Return null if an escape is malformed."""
    return _unescape(text, text, F.replace(text, F.lit("+"), F.lit("%2B")))


def decode_component(text: Column) -> Column:
    """Decode a parameter name or value like :func:`decode_path`, but treat ``+`` as a space."""
    return _unescape(text, F.replace(text, F.lit("+"), F.lit(" ")), text)


def _unescape(text: Column, plain_value: Column, form_encoded: Column) -> Column:
    return F.when(~text.contains("%"), plain_value).when(
        ~text.rlike(_INVALID_ESCAPE_PATTERN), F.try_url_decode(form_encoded)
    )


def parse_parameters(query: Column) -> Column:
    """Parse a raw query string into ``array<struct<name, raw_value>>``, preserving order.

    Names are decoded, and parameters whose names cannot be decoded are dropped.
    """

    def to_parameter(name_value: Column) -> Column:
        value = F.coalesce(F.get(name_value, 1), F.lit(""))
        return F.struct(
            decode_component(name_value[0]).alias("name"), value.alias("raw_value")
        )

    segments = F.regexp_extract_all(query, F.lit(_PARAMETER_PATTERN), 0)
    parameters = F.transform(
        F.transform(segments, lambda segment: F.split(segment, "=", 2)), to_parameter
    )
    return F.filter(parameters, lambda parameter: parameter["name"].isNotNull())


def raw_value_by_column(query: Column, name: Column) -> Column:
    """Extract a value like :func:`raw_value`, but read the parameter name from a column."""
    matches = F.filter(
        parse_parameters(query), lambda parameter: parameter["name"] == name
    )
    return F.get(matches, 0)["raw_value"]


def raw_value(query: Column, name: str) -> Column:
    """Extract a query parameter's first value without decoding it, or return null if absent.

    A single regex matches every encoding of the name, which avoids splitting or decoding other
    parameters. Most queries skip the regex because they start with the name or cannot contain it.
    """
    if not name or "\N{REPLACEMENT CHARACTER}" in name:
        return raw_value_by_column(query, F.lit(name))
    name_pattern = "".join(map(_encoded_char_pattern, name))
    pattern = rf"(?:\A|[&;])=*+{name_pattern}(?:=([^&;]*+)|(?![^&;]))"
    regex_value = F.get(F.regexp_extract_all(query, F.lit(pattern), 1), 0)
    if " " in name or _SYNTAX_CHARACTERS.intersection(name):
        return regex_value
    first_segment = F.substring_index(F.substring_index(query, "&", 1), ";", 1)
    first_value = F.substr(first_segment, F.lit(len(name) + 2))
    may_contain_name = query.contains(name) | query.contains("%")
    return F.when(query.startswith(f"{name}="), first_value).when(
        may_contain_name, regex_value
    )


def _encoded_char_pattern(character: str) -> str:
    """Build a Java regex that matches every encoding of a character in a parameter name."""
    alternatives = [
        "(?i:" + "".join(f"%{byte:02x}" for byte in character.encode()) + ")"
    ]
    if character not in _SYNTAX_CHARACTERS:
        alternatives.append(f"\\x{{{ord(character):x}}}")
    if character == " ":
        alternatives.append(r"\+")
    return f"(?:{'|'.join(alternatives)})"
