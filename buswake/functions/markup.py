"""HTML element and text extraction that runs entirely in the JVM. Markup arguments are SQL expressions."""

import html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import expr

from buswake.functions.planning import let

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+\x27[^\x27]*+\x27|[^>])*+"""
_ANY_TAG = rf"</?[A-Za-z!?]{_ATTRIBUTES}>"
_NON_CONTENT = r"(?is)<!--.*?-->|<(script|style)(?=[\s>]).*?</\1\s*>"

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_REFERENCE_OR_TEXT = "&(?:#[0-9]++|#[xX][0-9a-fA-F]++|[A-Za-z0-9]++);?|&|[^&]++"

# Legacy entities that are valid without a semicolon, longest first.
_LEGACY_ENTITY = f"^&({'|'.join(sorted((name for name in html5 if name[-1] != ';'), key=len, reverse=True))})(.*)"

# HTML remaps some numeric character references below this code point.
_FIRST_REGULAR_CODE_POINT = 160


def strip_non_content(page: str) -> Column:
    """Replace each comment, script and style sheet in a page with an empty tag."""
    return expr(f"regexp_replace({page}, r'{_NON_CONTENT}', '<!>')")


def elements(markup: str, tag: str) -> Column:
    """Extract the inner HTML of every ``tag`` element in document order, regardless of case, attributes or depth.

    An unclosed element ends at the next tag with the same name.
    """
    opening = rf"<{tag}(?=[\s/>]){_ATTRIBUTES}>"
    closing = rf"</{tag}[\s/>]"
    content = rf"(?:[^<]++|<(?!/?{tag}[\s/>]))*+"
    segments = (
        f"regexp_extract_all({markup}, r'(?i)(?:{opening}|{closing}){content}', 0)"
    )
    inner_html = f"regexp_replace(array_join(slice(pieces, span.place + 1, span.length), ''), r'(?i)^{opening}', '')"
    # Elements with the same name can only be nested if two of their closing tags are consecutive.
    return expr(f"""IF({markup} RLIKE r'(?i){closing}{content}{closing}',
               {let("pieces", segments, f"transform({_element_spans()}, span -> {inner_html})")},
               regexp_extract_all({markup}, r'(?i){opening}({content})', 1))""")


def _element_spans() -> str:
    """Build SQL for each element's start index (``place``) and ``length`` in the ``pieces`` array.

    Each entry in ``pieces`` begins with a tag. A tag's depth is derived from its index among all tags and its
    rank among opening or closing tags. Sorting by depth and index puts each opening tag directly before its
    matching closing tag.
    """

    def build_tags_sql(is_opening: bool, depth: str) -> str:
        indices = f"array_compact(transform(pieces, (piece, n) -> IF(startswith(piece, '</') = {is_opening}, NULL, n)))"
        return f"transform({indices}, (place, rank) -> struct({depth} AS depth, place AS place, {is_opening} AS opens))"

    sorted_tags = f"sort_array(concat({build_tags_sql(True, '2 * rank - place')}, {build_tags_sql(False, 'place - 2 * rank - 1')}))"
    length = (
        "IF(get(tags, n + 1).depth = tag.depth, get(tags, n + 1).place - tag.place, 1)"
    )
    spans = f"transform(tags, (tag, n) -> IF(tag.opens, struct(tag.place AS place, {length} AS length), NULL))"
    return let("tags", sorted_tags, f"sort_array(array_compact({spans}))")


def texts(fragments: str, strip_pieces: bool) -> Column:
    """Extract the text of each HTML fragment in an array by removing tags and decoding entities.

    If ``strip_pieces`` is true, Unicode whitespace is trimmed from each text node before concatenation.
    """
    decoded = f"transform(regexp_extract_all(piece, '{_REFERENCE_OR_TEXT}', 0), token -> {_decode_token()})"
    text = f"IF(contains(piece, '&'), array_join({decoded}, ''), piece)"
    text = f"btrim({text}, '{_WHITE_SPACE}')" if strip_pieces else text
    text_nodes = f"transform(split(fragment, r'{_ANY_TAG}'), piece -> {text})"
    return expr(f"transform({fragments}, fragment -> array_join({text_nodes}, ''))")


def _decode_token() -> str:
    """Build SQL that decodes a character reference in ``token``, leaving other text and unknown entities unchanged."""
    legacy_name, suffix = (
        f"regexp_extract(token, '{_LEGACY_ENTITY}', {group})" for group in (1, 2)
    )
    named_sql = f"coalesce(entities[substr(token, 2)], concat(entities[{legacy_name}], {suffix}), token)"
    digits = "regexp_extract(token, '^&#[xX]?0*([0-9a-fA-F]{1,9})', 1)"
    char_lookup = [
        html.unescape(f"&#{code};") for code in range(_FIRST_REGULAR_CODE_POINT)
    ]
    character = f"""CASE WHEN code < {_FIRST_REGULAR_CODE_POINT} THEN {_literal(char_lookup, "array<string>")}[int(code)]
                         WHEN code BETWEEN {0xD800} AND {0xDFFF} OR code > {0x10FFFF} THEN '\N{REPLACEMENT CHARACTER}'
                         WHEN code BETWEEN {0xFDD0} AND {0xFDEF} OR code % {0x10000} >= {0xFFFE} THEN ''
                         ELSE decode(unhex(lpad(hex(code), 8, '0')), 'UTF-32') END"""
    numeric_sql = let(
        "code",
        f"bigint(conv({digits}, IF(token RLIKE '^&#[xX]', 16, 10), 10))",
        character,
    )
    return f"""CASE WHEN token LIKE '&#%' THEN {numeric_sql}
                    WHEN token LIKE '&%' THEN {let("entities", _literal(html5, "map<string, string>"), named_sql)}
                    ELSE token END"""


def _literal(value: object, dtype: str) -> str:
    """Encode a large constant as a single SQL expression, which is far cheaper to plan than one per element."""
    text = json.dumps(value).replace("'", r"\u0027")
    return f"from_json(r'{text}', '{dtype}')"
