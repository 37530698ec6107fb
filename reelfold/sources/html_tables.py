"""Find one table in each saved web page and extract its cell text.

Only table tags matter, so pages are scanned with a single regex instead of being parsed into a DOM.
This is several times faster than `html.parser`, which the tests use as a reference.
"""

import re
from dataclasses import dataclass, field
from functools import partial
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from reelfold.functions.text import WHITESPACE_CHARS
from reelfold.schemas import TEXT, record
from reelfold.sources.payloads import decode_rows

# Matches the attributes after a tag name. A quoted attribute value may contain ">".
_ATTRIBUTES = r"""(?: [^>=]++ | = \s*+ (?: "[^"]*+" | '[^']*+' )?+ )*+"""

# Matches one markup token and the text after it, including markup truncated at the end of the page.
_MARKUP = re.compile(
    rf"""<(?:
        (?P<tag> /? (?: td | th | tr | caption | table ) ) (?=[\s/>]) (?P<attributes> {_ATTRIBUTES})
      | (?P<code> script | style ) (?=[\s/>]) .*? (?: </ (?P=code) (?=[\s/>]) [^>]*+ | \Z )
      | /? [a-z] {_ATTRIBUTES}
      | ! (?=--) .*? (?: --!? (?=>) | \Z )
      | [!?/] [^>]*+
    ) >? (?P<text> (?: [^<]++ | < (?![a-z!?/]) )*+ )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


def with_table_rows(pages: DataFrame, css_class: str, caption: str) -> DataFrame:
    """Replace `html` with `table_rows`, the cell text of each row in the first matching table.

    A table matches if it has the class `css_class` and its caption contains `caption`. Rows of
    nested tables are included. `table_rows` is null if no table on the page matches.
    """
    passthrough_cols = [name for name in pages.columns if name != "html"]
    decoded_schema = record(table_rows=ArrayType(ArrayType(TEXT)))
    return decode_rows(
        pages,
        partial(_find_rows, css_class, caption),
        ["html"],
        passthrough_cols,
        decoded_schema,
    )


@dataclass
class _TableState:
    """Parser state for one table.

    The open cell or caption starts at text node index `first_run` and is appended to `target`.
    """

    attributes: str
    captions: list[str] = field(default_factory=list)
    rows: list[list[str]] = field(default_factory=list)
    open_row: list[str] | None = None
    target: list[str] | None = None
    first_run: int = 0

    def end_cell(self, text_nodes: list[str]) -> None:
        if self.target is not None:
            self.target.append(" ".join(text_nodes[self.first_run :]))
            self.target = None

    def classes(self) -> list[str]:
        for name, *value in _ATTRIBUTE.findall(self.attributes):
            if name.lower() == "class":
                return unescape("".join(value)).split()
        return []


def _parse_tables(html: str) -> list[_TableState]:
    """Parse all tables in document order. Any structural tag of a table closes its open cell."""
    tables, open_tables, text_nodes = [], [], []
    for tag, attributes, _, text in _MARKUP.findall(html):
        tag = tag.lower()
        if tag == "table":
            tables.append(_TableState(attributes))
            open_tables.append(tables[-1])
        elif tag and open_tables:
            table = open_tables[-1]
            table.end_cell(text_nodes)
            if tag in ("td", "th"):
                table.target, table.first_run = table.open_row, len(text_nodes)
            elif tag == "caption":
                table.target, table.first_run = table.captions, len(text_nodes)
            elif tag == "tr":
                table.open_row = []
                for enclosing in open_tables:
                    enclosing.rows.append(table.open_row)
            elif tag == "/tr":
                table.open_row = None
            elif tag == "/table":
                open_tables.pop()
        if (
            text
            and open_tables
            and (text_node := unescape(text).strip(WHITESPACE_CHARS))
        ):
            text_nodes.append(text_node)
    for table in open_tables:
        table.end_cell(text_nodes)
    return tables


def _find_rows(css_class: str, caption: str, html: str) -> list[tuple]:
    for table in _parse_tables(html):
        if (
            any(caption in text for text in table.captions)
            and css_class in table.classes()
        ):
            return [(table.rows,)]
    return [(None,)]
