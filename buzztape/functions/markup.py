"""Parse and escape HTML fragments with native Spark string functions.

Tag and attribute names are case-insensitive. Attribute values may be single-quoted, double-quoted
or unquoted, and may contain '>'. Repeated groups are possessive to avoid a stack overflow on long
pages. Elements may nest to any depth.
"""

from __future__ import annotations

import html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    get,
    lit,
    lpad,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from buzztape.functions.evaluation import let

# Masks the '<' of nested elements during matching. Unicode reserves it for internal use.
_MASK_CHAR = "\ufdd0"

# Matches from the end of a tag's name through its '>', skipping quoted values.
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_ANY_TAG = rf"</?\p{{Alpha}}{_TAG_REST}"
_ATTRIBUTE_VALUE = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""

# Comments, scripts and styles, whose contents could be mistaken for markup.
_NON_CONTENT = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)(?=[\s>]).*?(?:</\1\s*>|\z))"

# Entity names that HTML accepts without a semicolon, longest first.
_BARE_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if name[-1] != ";"), key=len, reverse=True)
)
_ENTITY = rf"&(?:#[0-9]{{1,8}};?|#[xX]\p{{XDigit}}{{1,7}};?|\p{{Alnum}}{{2,31}};|{_BARE_ENTITY_NAMES})"
# In attributes, a name followed by '=' or an alphanumeric, as in '?a=1&copy=2', is not an entity.
_LITERAL_AMPERSAND = (
    rf"&(?=\p{{Alnum}}++(?!;))(?!(?:{_BARE_ENTITY_NAMES})(?![=\p{{Alnum}}]))"
)
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Named entities, plus numeric entities 128 to 159, which browsers decode as Windows-1252.
# The most common come first because Spark map lookups are linear scans.
_ENTITIES = {
    entity: html.unescape(entity)
    for entity in (
        *("&amp;", "&quot;", "&lt;", "&gt;", "&#x27;", "&#39;", "&nbsp;"),
        *(f"&{name}" for name in html5),
        *(f"&#{code}{suffix}" for code in range(128, 160) for suffix in (";", "")),
    )
}


def opening_tag_pattern(tag: str) -> str:
    """Build a regex that matches an opening tag."""
    return rf"<{tag}(?=[\s/>]){_TAG_REST}"


def content(tags: str) -> str:
    """Build a regex that matches up to the next opening or closing tag in `tags` (e.g. 'a|b')."""
    return rf"(?:[^<]++|(?!</?(?:{tags})[\s/>])(?:{_ANY_TAG}|<))*+"


def extract_table_body(page: Column, table_id: str) -> Column:
    """Extract the first tbody of the first table with the given id, or null if there is none."""
    id_pattern = (
        rf"""(?:"(?-i:{table_id})"|'(?-i:{table_id})'|(?-i:{table_id})(?=[\s>]))"""
    )
    table_pattern = rf"(?is){_attribute_prefix_pattern('table', 'id')}\s*+=\s*+{id_pattern}{_TAG_REST}(.*)"
    remainder = extract_first_match(
        regexp_replace(page, _NON_CONTENT, ""), table_pattern
    )
    content_pattern = content("tbody|table")
    return _extract_leading_content(
        remainder,
        rf"{content_pattern}({opening_tag_pattern('tbody')}{content_pattern})",
        "table",
    )


def children(markup: Column, tag: str) -> Column:
    """Extract the inner HTML of each row in a tbody or cell in a row. Closing tags are optional."""
    pattern = lit(rf"(?i){opening_tag_pattern(tag)}({content(tag)})")

    def extract_children(text: Column) -> Column:
        masked_children = regexp_extract_all(_mask_elements(text, "table"), pattern, 1)
        matches = when(
            text.rlike("(?i)<table"), transform(masked_children, _unmask_tags)
        )
        return matches.otherwise(regexp_extract_all(text, pattern, 1))

    return let(markup, extract_children)


def extract_first_element(markup: Column, tag: str) -> Column:
    """Extract the inner HTML of the first `tag` element, or null if there is none."""
    remainder = extract_first_match(markup, rf"(?is){opening_tag_pattern(tag)}(.*)")
    return _extract_leading_content(remainder, f"({content(tag)})", tag)


def extract_first_attribute(markup: Column, tag: str, attribute: str) -> Column:
    """Extract an attribute of the first `tag` element, or null if either is missing."""
    value_pattern = r"""(?:\s*+=\s*+["']?+)?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    value = extract_first_match(
        markup,
        rf"(?i)\A{content(tag)}{_attribute_prefix_pattern(tag, attribute)}{value_pattern}",
    )
    return regexp_replace(value, _LITERAL_AMPERSAND, "&amp;")


def extract_first_match(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match. Unlike regexp_extract, return null if nothing matches."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def plain_text(markup: Column) -> Column:
    """Convert HTML to plain text by stripping tags, decoding entities and trimming whitespace."""
    stripped = when(
        markup.contains("<"), regexp_replace(markup, _ANY_TAG, "")
    ).otherwise(markup)
    fragments = regexp_extract_all(stripped, lit(f"[^&]++|{_ENTITY}|&"), 0)
    decoded = array_join(transform(fragments, _decode_entity), "")
    return btrim(
        when(markup.contains("&"), decoded).otherwise(stripped), lit(_WHITE_SPACE)
    )


def escape_html(value: Column) -> Column:
    """Cast a value to string and escape it for use as element content. Null becomes ''."""
    text = coalesce(value.cast("string"), lit(""))
    for character in "&<>":
        text = replace(text, lit(character), lit(html.escape(character)))
    return text


def _extract_leading_content(remainder: Column, pattern: str, tag: str) -> Column:
    """Extract group 1 of `pattern` at the start of a `tag` element's content, allowing nesting.

    Nested `tag` elements are masked only if the initial match runs into one.
    """
    pattern = rf"(?i)\A{pattern}(?!{opening_tag_pattern(tag)})"

    def extract_content(text: Column) -> Column:
        fallback_match = _unmask_tags(
            extract_first_match(_mask_elements(text, tag), pattern)
        )
        return coalesce(extract_first_match(text, pattern), fallback_match)

    return let(remainder, extract_content)


def _mask_elements(markup: Column, tag: str) -> Column:
    """Mask every `tag` element, at any nesting depth, so that regexes treat it as plain text.

    The markup is split before each such tag. If the closing tag at position i follows j closing
    tags, it follows i - j opening tags, so its depth is i - 2j. This avoids a running count.
    """
    fragment_pattern = (
        rf"(?i)(?:\A<>|<(?=/?{tag}[\s/>])(?:{_TAG_REST})?+){content(tag)}"
    )
    # Prepend an empty tag as a dummy root element, which adds one to every depth.
    fragments = regexp_extract_all(concat(lit("<>"), markup), lit(fragment_pattern), 0)

    def mask_fragments(indexed: Column) -> Column:
        def is_closing(piece: Column) -> Column:
            return piece.text.startswith("</")

        def mask_opening(piece: Column) -> Column:
            text = when(piece.place == 0, substr(piece.text, lit(3)))
            return piece.withField("text", text.otherwise(_mask_tags(piece.text)))

        def mask_closing(piece: Column, closing_index: Column) -> Column:
            depth = piece.place - 2 * closing_index
            with_tag_masked = overlay(piece.text, lit(_MASK_CHAR), 1)
            text = when(depth > 2, _mask_tags(piece.text)).when(
                depth == 2, with_tag_masked
            )
            return piece.withField("text", text.otherwise(piece.text))

        openings = transform(
            F.filter(indexed, lambda piece: ~is_closing(piece)), mask_opening
        )
        closings = transform(F.filter(indexed, is_closing), mask_closing)
        return array_join(sort_array(concat(openings, closings)).text, "")

    indexed = transform(
        fragments, lambda text, i: struct(i.alias("place"), text.alias("text"))
    )
    return let(indexed, mask_fragments)


def _mask_tags(markup: Column) -> Column:
    return replace(markup, lit("<"), lit(_MASK_CHAR))


def _unmask_tags(markup: Column) -> Column:
    return replace(markup, lit(_MASK_CHAR), lit("<"))


def _attribute_prefix_pattern(tag: str, attribute: str) -> str:
    """Build a regex that matches an opening tag through the end of the given attribute name."""
    target_attribute = rf"{attribute}(?=[\s/>=])"
    other_attribute = (
        rf"[\s/]*+(?!{target_attribute})[^\s/>=]++(?:{_ATTRIBUTE_VALUE})?+"
    )
    return rf"<{tag}(?=[\s/>])(?:{other_attribute})*+[\s/]*+{target_attribute}"


def _decode_entity(piece: Column) -> Column:
    """Decode an HTML entity, leaving other text and unknown entities unchanged."""
    entity_map = from_json(lit(json.dumps(_ENTITIES)), "map<string,string>")
    code = coalesce(
        extract_first_match(piece, r"\A&#([0-9]+)"),
        conv(extract_first_match(piece, r"\A&#[xX](\p{XDigit}+)"), 16, 10),
    ).cast("int")
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    code_point = when(is_valid, code).when(code.isNotNull(), 0xFFFD)
    decoded_numeric = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    character = coalesce(try_element_at(entity_map, piece), decoded_numeric, piece)
    return when(piece.startswith("&") & (piece != "&"), character).otherwise(piece)
