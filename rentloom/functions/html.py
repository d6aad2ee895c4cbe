"""Extraction of HTML elements by class name, evaluated entirely in the JVM.

Each page is tokenized once into tags and text nodes. A comment, script or stylesheet is a single token,
so markup inside one, or inside an attribute value, is never mistaken for an element. Attribute values
must be double-quoted, as browsers serialize them.
"""

from __future__ import annotations

import re
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    coalesce,
    conv,
    decode,
    exists,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    str_to_map,
    struct,
    substring,
    transform,
    translate,
    trim,
    try_element_at,
    unhex,
    when,
)

from rentloom.functions.common import let

# Repeated groups use possessive quantifiers to keep Java's regex engine from recursing on long input.
_TOKEN_PATTERN = (
    r"(?s)[^<]+"
    r"|<(?:!--.*?(?:-->|\z)"
    r"|(?i:(script|style)[\s>].*?(?:</\1\s*>|\z))"
    r'|[/A-Za-z][^>"]*(?:"[^"]*"[^>"]*)*+>)?'
)
_ENTITY_PATTERN = r"&(?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);"

# Entity lookup table, serialized for `str_to_map`. Spark scans maps linearly, so the common HTML 4 names come first.
_NAMED_ENTITIES = "\x1e".join(
    f"&{name}\x1f{html5[name]}"
    for name in sorted(html5, key=lambda n: n[:-1] not in name2codepoint)
    if name[-1] == ";"
)

# Browsers interpret code points 128 to 159 as Windows-1252, in which &#146; is an apostrophe.
_WINDOWS_1252 = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(128, 160)
}


def tokenize(html: Column) -> Column:
    """Split a page into tag and text tokens, in document order."""
    return regexp_extract_all(html, lit(_TOKEN_PATTERN), 0)


def find_class_positions(tokens: Column, class_name: str) -> Column:
    """Return the 1-based positions of the start tags whose class list contains ``class_name``."""
    pattern = rf'{_attribute_prefix_pattern("class")}\s*=\s*"(?:[^"]*\s)?{re.escape(class_name)}[\s"]'
    positions = transform(
        tokens,
        lambda tag, i: when(tag.contains(class_name) & tag.rlike(pattern), i + 1),
    )
    return array_compact(positions)


def elements(tokens: Column, class_name: str) -> Column:
    """Return the tokens of each element with the given class. An unclosed element ends at the next match."""

    def slice_all(page: Column, starts: Column) -> Column:
        def slice_to_next_match(start: Column, i: Column) -> Column:
            return F.slice(
                page, start, coalesce(get(starts, i + 1) - start, size(page))
            )

        return transform(transform(starts, slice_to_next_match), _slice_to_end_tag)

    return let(
        tokens,
        lambda page: let(
            find_class_positions(page, class_name),
            lambda starts: slice_all(page, starts),
        ),
    )


def extract_first_attribute(tokens: Column, class_name: str, attribute: str) -> Column:
    """Extract an attribute from the first element with the given class, or null if either is missing."""
    tag = try_element_at(tokens, get(find_class_positions(tokens, class_name), 0))
    values = regexp_extract_all(
        tag, lit(rf'{_attribute_prefix_pattern(attribute)}(?:\s*=\s*"([^"]*)")?'), 1
    )
    return get(transform(values, decode_entities), 0)


def extract_first_text(tokens: Column, class_name: str) -> Column:
    """Extract the visible text of the first element with the given class, stripping tags and normalizing whitespace."""
    element = get(elements(tokens, class_name), 0)
    text_nodes = F.filter(
        element, lambda token: ~token.startswith("<") | (token == "<")
    )
    return trim(
        regexp_replace(
            array_join(transform(text_nodes, decode_entities), ""), r"[ \t\n\f\r]+", " "
        )
    )


def has_disabled_button(tokens: Column, title: str) -> Column:
    """Check whether a button with the given title has the ``disabled`` attribute."""
    title_pattern = rf'{_attribute_prefix_pattern("title")}\s*=\s*"{re.escape(title)}"'
    pattern = rf"\A(?=<(?i:button)\s)(?={title_pattern}){_attribute_prefix_pattern('disabled')}"
    return coalesce(
        exists(tokens, lambda tag: tag.contains(title) & tag.rlike(pattern)), lit(False)
    )


def decode_entities(text: Column) -> Column:
    """Decode named, decimal and hexadecimal character entities in one pass, leaving unknown names unchanged."""
    pieces = regexp_extract_all(text, lit(f"{_ENTITY_PATTERN}|[^&]+|&"), 0)
    return when(
        text.contains("&"), array_join(transform(pieces, _decode_entity), "")
    ).otherwise(text)


def _attribute_prefix_pattern(attribute: str) -> str:
    """Build a regex that matches a start tag through the given attribute name, skipping preceding attributes."""
    name_pattern = rf"(?i:{attribute})(?=[\s=/>])"
    any_attribute_pattern = r'[^\s=>]++(?:\s*=\s*(?:"[^"]*"|[^\s>]*))?'
    return rf"\A<[A-Za-z][^\s/>]*+(?:\s*+(?!{name_pattern}){any_attribute_pattern})*+\s*{name_pattern}"


def _slice_to_end_tag(tokens: Column) -> Column:
    """Truncate ``tokens`` after the first token's matching end tag, tracking the nesting depth of that tag name."""

    def count_element_tokens(tag_name: Column) -> Column:
        def matches_tag(token: Column, prefix: str) -> Column:
            candidate = lower(substring(token, len(prefix) + 1, length(tag_name) + 1))
            return (
                token.startswith(prefix)
                & candidate.startswith(tag_name)
                & candidate.rlike(r"[\s/>]\z")
            )

        def consume_token(acc: Column, token: Column) -> Column:
            depth_delta = (
                when(matches_tag(token, "</"), -1)
                .when(matches_tag(token, "<"), 1)
                .otherwise(0)
            )
            next_acc = struct(
                (acc["depth"] + depth_delta).alias("depth"),
                (acc["length"] + 1).alias("length"),
            )
            return when((acc["depth"] > 0) | (acc["length"] == 0), next_acc).otherwise(
                acc
            )

        return aggregate(
            tokens, struct(lit(0).alias("depth"), lit(0).alias("length")), consume_token
        )["length"]

    return F.slice(
        tokens,
        1,
        let(
            lower(regexp_extract(tokens[0], r"\A<([^\s/>]+)", 1)), count_element_tokens
        ),
    )


def _decode_entity(piece: Column) -> Column:
    digits = regexp_extract(piece, r"\A&#[xX]?0*([0-9A-Fa-f]{1,7});\z", 1)
    code = when(
        piece.rlike(r"\A&#[xX]"), coalesce(conv(digits, 16, 10).try_cast("int"), lit(0))
    ).when(piece.startswith("&#"), coalesce(digits.try_cast("int"), lit(0)))
    named = when(
        piece.startswith("&"),
        str_to_map(lit(_NAMED_ENTITIES), lit("\x1e"), lit("\x1f"))[piece],
    )
    return coalesce(let(code, _code_point_to_char), named, piece)


def _code_point_to_char(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    character = decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32")
    character = translate(
        character, "".join(_WINDOWS_1252), "".join(_WINDOWS_1252.values())
    )
    return when(is_valid, character).when(~is_valid, "\N{REPLACEMENT CHARACTER}")
