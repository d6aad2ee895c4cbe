"""Parsing of free-text UK addresses, such as ``Flat 3, Oak Court, 12 High St, Balham, SW12 9AA``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    create_map,
    lit,
    lower,
    nullif,
    nullifzero,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    upper,
)

# Street name suffixes.
STREET_TYPES = (
    "Avenue Boulevard Broadway Close Crescent Drive Gardens Grove Hill Lane Mews Parade Place Rise Road Row "
    "Square Street Terrace Walk Way"
).split()

# Street name suffixes that are equally common in building and district names.
AMBIGUOUS_STREET_TYPES = "Common Court Green Park Quay Vale Wharf Yard".split()

# Common abbreviations of street and building name suffixes.
ABBREVIATIONS = {
    "av": "Avenue",
    "ave": "Avenue",
    "blvd": "Boulevard",
    "cl": "Close",
    "cres": "Crescent",
    "ct": "Court",
    "dr": "Drive",
    "gdns": "Gardens",
    "gr": "Grove",
    "hse": "House",
    "ln": "Lane",
    "pl": "Place",
    "rd": "Road",
    "sq": "Square",
    "st": "Street",
    "ter": "Terrace",
    "terr": "Terrace",
}

_STREET_WORDS = [
    *STREET_TYPES,
    *(abbr for abbr, word in ABBREVIATIONS.items() if word in STREET_TYPES),
]
_REMARK_PATTERN = rf"(?i)\A((?>.*? (?:{'|'.join(_STREET_WORDS)})\b).*?) - (.*)"
_POSTCODE_PATTERN = (
    r"(?i)(?:\A|[ ,]+)([A-Z]{1,2}[0-9][0-9A-Z]?)(?: ?([0-9][A-Z]{2}))?\z"
)
_FLAT_PATTERN = (
    r"(?i)(?<![^ ,])(?:flat|apartment|apt\.?|unit) ([0-9]+[a-z]?|[a-z][0-9]*)(?![^ ,])"
)
_NUMBER_OR_RANGE_PATTERN = "[0-9]+[A-Za-z]?(?:-[0-9]+[A-Za-z]?)?"
HOUSE_NUMBER_PATTERN = rf"\A({_NUMBER_OR_RANGE_PATTERN}) (?=\S)"


def clean_address(address: Column) -> Column:
    """Collapse whitespace, remove HTML tags, symbols and double quotes, and trim surrounding punctuation."""
    normalized = regexp_replace(
        address, r'(?U)(?:\s|<[^<>]*+>|["\p{So}\p{Cf}\x{FE0F}])++', " "
    )
    return btrim(normalized, lit(" ,."))


def extract_remark(address: Column) -> Column:
    """Extract the marketing text after a dash following the street name in a cleaned address, or null if absent."""
    return blank_to_null(regexp_extract(address, _REMARK_PATTERN, 2))


def strip_remark(address: Column) -> Column:
    """Remove the remark from a cleaned address and replace any remaining dash separators with commas."""
    return replace(
        regexp_replace(address, _REMARK_PATTERN, "$1"), lit(" - "), lit(", ")
    )


def extract_postcode(address: Column) -> Column:
    """Extract the trailing full or outward postcode from a cleaned address in uppercase, or null if absent."""
    outward, inward = (
        regexp_extract(address, _POSTCODE_PATTERN, group) for group in (1, 2)
    )
    return blank_to_null(upper(concat_ws(" ", outward, inward)))


def extract_flat(address: Column) -> Column:
    """Extract the flat number or letter from a cleaned address, or null if absent."""
    return blank_to_null(upper(regexp_extract(address, _FLAT_PATTERN, 1)))


def extract_name_parts(address: Column) -> Column:
    """Split a cleaned address on commas, excluding the flat and postcode."""
    remainder = regexp_replace(
        regexp_replace(address, _POSTCODE_PATTERN, ""), _FLAT_PATTERN, ""
    )
    normalized = regexp_replace(
        remainder, f"(?<![^ ,])({_NUMBER_OR_RANGE_PATTERN}) ?, ?", "$1 "
    )
    return array_remove(split(trim(normalized), " *, *"), "")


def find_street_position(name_parts: Column) -> Column:
    """Return the 1-based position of the street, matching by suffix or house number and defaulting to 1."""

    def find_first_match(pattern: str) -> Column:
        position = array_position(
            transform(name_parts, lambda part: part.rlike(pattern)), True
        )
        return nullifzero(position).cast("int")

    def build_suffix_pattern(suffixes: Iterable[str]) -> str:
        return rf"(?i) (?:{'|'.join(suffixes)})\.?\z"

    return coalesce(
        find_first_match(build_suffix_pattern(_STREET_WORDS)),
        find_first_match(HOUSE_NUMBER_PATTERN),
        find_first_match(build_suffix_pattern(AMBIGUOUS_STREET_TYPES)),
        lit(1),
    )


def expand_abbreviation(name: Column) -> Column:
    """Expand the abbreviated suffix of a street or building name. A leading ``St`` (Saint) is left unchanged."""
    abbreviation_map = create_map(
        *(lit(text) for pair in ABBREVIATIONS.items() for text in pair)
    )
    full_word = abbreviation_map[lower(regexp_extract(name, r" ([A-Za-z]+)\.?\z", 1))]
    return coalesce(concat(regexp_replace(name, r"\S+\z", ""), full_word), name)


def blank_to_null(text: Column) -> Column:
    """Trim the text and return null if the result is empty."""
    return nullif(trim(text), lit(""))
