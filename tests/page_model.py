"""Reference table extractor built on the standard library's HTML parser, to test the page scanner."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

from reelfold.functions.text import WHITESPACE_CHARS

TABLE_TAGS = ("table", "caption", "tr", "th", "td")


@dataclass
class Element:
    tag: str
    classes: list[str]
    texts: list[str] = field(default_factory=list)
    children: list["Element"] = field(default_factory=list)

    def child_texts(self, *tags: str) -> list[str]:
        return [" ".join(child.texts) for child in self.children if child.tag in tags]

    def descendants(self, tag: str) -> list["Element"]:
        matches = []
        for child in self.children:
            matches += ([child] if child.tag == tag else []) + child.descendants(tag)
        return matches


class TableTree(HTMLParser):
    """Build a tree of a page's table elements. Assumes that all table tags are closed."""

    def __init__(self):
        super().__init__()
        self.open = [Element("page", [])]
        self.run = ""

    def handle_data(self, data):
        self.run += data

    def handle_comment(self, data):
        self.end_run()

    handle_pi = handle_comment

    def handle_starttag(self, tag, attrs):
        self.end_run()
        if tag in TABLE_TAGS:
            element = Element(tag, (dict(attrs).get("class") or "").split())
            self.open[-1].children.append(element)
            self.open.append(element)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.run = ""
        self.end_run()
        if tag in TABLE_TAGS:
            self.open.pop()

    def end_run(self):
        text, self.run = self.run.strip(WHITESPACE_CHARS), ""
        for element in self.open if text else ():
            element.texts.append(text)


def table_rows(html: str, css_class: str, caption: str) -> list[list[str]] | None:
    tree = TableTree()
    tree.feed(html)
    for table in tree.open[0].descendants("table"):
        if css_class in table.classes and any(
            caption in text for text in table.child_texts("caption")
        ):
            return [row.child_texts("th", "td") for row in table.descendants("tr")]
    return None
