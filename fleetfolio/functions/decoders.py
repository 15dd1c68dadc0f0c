"""Decoders that convert a single binary document to the HTML layout the parser expects."""

import html
import io
import zipfile
from collections.abc import Callable
from xml.etree import ElementTree

Decoder = Callable[[bytes], str]

_WORD_NAMESPACE = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


def docx_to_html(content: bytes) -> str:
    """Convert a Word file's headings, paragraphs and tables to HTML, splitting pages at explicit page breaks."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        body = ElementTree.fromstring(archive.read("word/document.xml")).find(
            f"{_WORD_NAMESPACE}body"
        )
    pages = [""]
    for block in body:
        if block.tag == f"{_WORD_NAMESPACE}tbl":
            rows = [
                "".join(
                    _wrap_in_tag("td", _extract_escaped_text(cell))
                    for cell in row.findall(f"{_WORD_NAMESPACE}tc")
                )
                for row in block.findall(f"{_WORD_NAMESPACE}tr")
            ]
            pages[-1] += _wrap_in_tag(
                "table", "".join(_wrap_in_tag("tr", row) for row in rows)
            )
        elif text := _extract_escaped_text(block):
            pages[-1] += _wrap_in_tag(_paragraph_tag(block), text)
        if (
            block.find(f".//{_WORD_NAMESPACE}br[@{_WORD_NAMESPACE}type='page']")
            is not None
        ):
            pages.append("")
    return _document(pages)


def _paragraph_tag(paragraph: ElementTree.Element) -> str:
    style = paragraph.find(f"{_WORD_NAMESPACE}pPr/{_WORD_NAMESPACE}pStyle")
    style_name = "" if style is None else style.get(f"{_WORD_NAMESPACE}val", "")
    return (
        "h1"
        if style_name == "Title"
        else "h2" if style_name.startswith("Heading") else "p"
    )


def _extract_escaped_text(node: ElementTree.Element) -> str:
    paragraphs = (
        "".join(run.text or "" for run in para.iter(f"{_WORD_NAMESPACE}t"))
        for para in node.iter(f"{_WORD_NAMESPACE}p")
    )
    return html.escape(" ".join(paragraphs).strip())


def _wrap_in_tag(tag: str, inner_html: str) -> str:
    return f"<{tag}>{inner_html}</{tag}>"


def _document(pages: list[str]) -> str:
    return _wrap_in_tag(
        "html", "".join(_wrap_in_tag("section", page) for page in pages)
    )
