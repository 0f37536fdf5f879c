"""Parse a flat key/value table from an HTML page.

The patterns use possessive quantifiers to avoid stack overflows and backtracking on long pages.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML entities to decode. The ampersand comes last to prevent double decoding.
ENTITIES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", " "),
    ("&amp;", "&"),
)

# Matches the rest of a tag after its name. Quoted attribute values may contain angle brackets.
_TAG_REST = r"""(?:(?>[^<>=]+)|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_ANY_TAG = rf"<[A-Za-z/!?]{_TAG_REST}"

# Matches a comment, a script or a style sheet, or else captures the markup up to the next one.
_RAW_TEXT_NAME = r"(?:script|style)(?=[\s/>])"
_HIDDEN_CONTENT_OR_MARKUP = (
    rf"(?is)<!--(?:-?>|.*?(?:-->|\z))|<({_RAW_TEXT_NAME}).*?(?:</\1\s*>|\z)"
    rf"|((?:(?>[^<]+)|<(?!{_RAW_TEXT_NAME})[a-z/]{_TAG_REST})++)"
)


def _opening_tag_pattern(name: str) -> str:
    return rf"<{name}(?=[\s/>]){_TAG_REST}"


def _tag_content_pattern(name: str) -> str:
    """Build a pattern that captures all text up to the next opening or closing ``name`` tag."""
    return rf"((?:(?>[^<]+)|<(?!/?{name}[\s/>]))*+)"


_FIRST_TABLE = rf"(?i)\A(?:(?>[^<]+)|<(?!table[\s/>]))*+{_opening_tag_pattern('table')}{_tag_content_pattern('table')}</table\s*>"
_ROW = f"(?i){_opening_tag_pattern('tr')}{_tag_content_pattern('tr')}"
_CELL = f"(?i){_opening_tag_pattern('t[dh]')}{_tag_content_pattern('t[dh]')}"


def extract_first_table(html: Column) -> Column:
    """Extract a page's first table as an array of rows, each an array of cell markup.

    Returns an empty array if there is no table, or if the first one is truncated or contains a
    nested table. Comments, scripts and style sheets are ignored.
    """
    markup = F.regexp_replace(html, _HIDDEN_CONTENT_OR_MARKUP, "$2")
    rows = F.regexp_extract_all(F.regexp_extract(markup, _FIRST_TABLE, 1), F.lit(_ROW))
    return F.transform(rows, lambda row: F.regexp_extract_all(row, F.lit(_CELL)))


def extract_cell_text(markup: Column) -> Column:
    """Extract a cell's text by stripping tags, decoding entities and collapsing whitespace."""
    text = F.regexp_replace(markup, _ANY_TAG, "")
    for entity, character in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def extract_key_value_rows(html: Column) -> Column:
    """Extract the first table's rows as ``(key, markup)`` structs; rows without exactly two cells are null."""

    def to_key_value(cells: Column) -> Column:
        return F.when(
            F.size(cells) == 2,
            F.struct(
                extract_cell_text(cells[0]).alias("key"), cells[1].alias("markup")
            ),
        )

    return F.transform(extract_first_table(html), to_key_value)


def get_last_value(pairs: Column, key: str) -> Column:
    """Return the text of the last :func:`extract_key_value_rows` entry with ``key``, or null if absent."""
    return extract_cell_text(
        F.try_element_at(F.filter(pairs, lambda pair: pair["key"] == key), F.lit(-1))[
            "markup"
        ]
    )
