"""Column expressions for parsing HTML. Elements are expected to be closed and not nested within the same tag."""

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetfolio.functions.arrays import let
from fleetfolio.functions.text import ascii_lower

# Every pattern starts with a literal angle bracket and advances from one bracket to the next without
# backtracking, which keeps the scan linear and is faster than a lazy wildcard.
_TEXT = "(?>[^<]*)"
_NAME_END = r"(?=[\s/>])"
_TAG_END = r"""(?>>|(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>)"""
_HIDDEN_CONTENT = rf"(?>!--.*?(?:-->|\z)|s(?:cript{_NAME_END}.*?(?:</script\s*>|\z)|tyle{_NAME_END}.*?(?:</style\s*>|\z)))"
_ENTITY = r"&(?:#\d{1,7}|#[xX]\p{XDigit}{1,6}|\p{Alnum}{2,31});"

# HTML5 named entities, each followed by its decoded value. Lookups scan backwards, so the most common are listed last.
_ENTITY_NAMES = [*html.entities.html5, "deg;", "nbsp;", "quot;", "gt;", "lt;", "amp;"]
_ENTITY_LOOKUP = "".join(
    f" &{name}{html.entities.html5[name]}"
    for name in _ENTITY_NAMES
    if name.endswith(";")
)


def is_complete_html(source: Column) -> Column:
    """Check whether the source ends in ``</html>``, ignoring trailing whitespace. Only the last tag is scanned."""
    return source.contains("<") & F.substring_index(source, "<", -1).rlike(
        r"\A/html>\s*\z"
    )


def blocks(source: Column, tag_names: str, marker_tag: str) -> Column:
    """Extract the elements matching the ``|``-separated ``tag_names`` and each ``marker_tag`` start tag in one pass.

    Comments, scripts and styles are also returned as whole blocks, so markup inside them is not matched.
    """
    pattern = f"(?is)<(?:{_element(tag_names)}|{marker_tag}{_NAME_END}{_TAG_END}|{_HIDDEN_CONTENT})"
    return F.regexp_extract_all(source, F.lit(pattern), 0)


def tag_name(element: Column) -> Column:
    """Return the lowercase name of the element's start tag."""
    return ascii_lower(F.regexp_extract(element.substr(2, 16), r"\w*", 0))


def inner_html(source: Column, tag_names: str) -> Column:
    """Extract the inner HTML of each element matching ``tag_names``."""
    return F.regexp_extract_all(source, F.lit(f"(?is)<{_element(tag_names)}"), 2)


def first_inner_html(source: Column, tag_names: str) -> Column:
    """Return the inner HTML of the first match without scanning further, or an empty string if there is none."""
    return F.regexp_extract(source, f"(?is)<{_element(tag_names)}", 2)


def two_cell_rows(source: Column) -> Column:
    """Extract the HTML of each table row that has exactly two cells."""
    between_cells = f"{_TEXT}(?:<(?!(?:t[dhr]|/tr){_NAME_END}){_TEXT})*+"
    pattern = (
        rf"(?is)<tr{_NAME_END}{between_cells}(?:<t[dh]{between_cells}){{2}}</tr\s*>"
    )
    return F.regexp_extract_all(source, F.lit(pattern), 0)


def row_cells(row: Column) -> Column:
    """Extract the plain text of each cell in a table row."""
    return F.transform(inner_html(row, "t[dh]"), plain_text)


def without_hidden(source: Column) -> Column:
    """Remove comments, scripts and styles."""
    may_have_hidden = (
        source.contains("<!") | source.contains("<s") | source.contains("<S")
    )
    return F.when(
        may_have_hidden, F.regexp_replace(source, f"(?is)<{_HIDDEN_CONTENT}", "")
    ).otherwise(source)


def strip_tags(source: Column, replacement: str = "") -> Column:
    """Strip all markup without decoding entities."""
    return F.regexp_replace(
        source, f"(?is)<(?:{_HIDDEN_CONTENT}|[/!?]?[a-z]++{_TAG_END})", replacement
    )


def plain_text(source: Column) -> Column:
    """Extract the visible text: strip tags, decode entities and collapse ASCII whitespace."""
    text = F.when(source.contains("<"), strip_tags(source)).otherwise(source)
    decoded = F.when(source.contains("&"), decode_entities(text)).otherwise(text)
    return F.trim(F.regexp_replace(decoded, r"\s(?:\s+|(?<! ))", " "))


def decode_entities(text: Column) -> Column:
    """Decode each named and numeric entity once. Unknown names are left unchanged."""

    def decode(token: Column) -> Column:
        decimal = F.regexp_extract(token, r"\A&#(\d{1,7});\z", 1).try_cast("int")
        hexadecimal = F.conv(
            F.regexp_extract(token, r"\A&#[xX](\p{XDigit}{1,6});\z", 1), 16, 10
        ).cast("int")
        entity = F.when(
            token.startswith("&#"), _decode_code_point(F.coalesce(hexadecimal, decimal))
        )
        return F.coalesce(
            entity.when(
                token.startswith("&") & token.endswith(";"), _decode_named_entity(token)
            ),
            token,
        )

    tokens = F.regexp_extract_all(text, F.lit(f"[^&]+|{_ENTITY}|&"), 0)
    return F.array_join(F.transform(tokens, decode), "")


def _element(tag_names: str) -> str:
    """Build a regex for an element after its opening ``<``. Group 1 is the tag name and group 2 the inner HTML.

    An unclosed element ends at the next start tag of the same name, so malformed markup
    cannot make the scan quadratic.
    """
    content_pattern = rf"{_TEXT}(?:<(?:{_HIDDEN_CONTENT}|(?!/?\1{_NAME_END})){_TEXT})*+"
    return rf"({tag_names}){_NAME_END}{_TAG_END}({content_pattern})(?:</\1\s*>|(?=<\1))"


def _decode_named_entity(entity: Column) -> Column:
    """Decode a named entity, returning null if it is unknown."""
    suffix = F.call_function(
        "substring_index", F.lit(_ENTITY_LOOKUP), entity, F.lit(-1)
    )
    return let(
        F.substring_index(suffix, " ", 1),
        lambda decoded: F.when(decoded != "", decoded),
    )


def _decode_code_point(code_point: Column) -> Column:
    """Convert a code point to its character, or to the Unicode replacement character if it is invalid."""
    is_invalid = (
        (code_point == 0) | code_point.between(0xD800, 0xDFFF) | (code_point > 0x10FFFF)
    )
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0")))
    return F.when(is_invalid, "\N{REPLACEMENT CHARACTER}").otherwise(
        F.decode(utf32, "UTF-32")
    )
