"""One forward scan over HTML: texts and tags in order, in time proportional to the page, however broken it is."""

from __future__ import annotations

import re
from collections.abc import Iterator

TAG_NAME = re.compile(r"/?[a-zA-Z][^\s/>]*")
VALUE_OR_END = re.compile(r"""=\s*(["'])|>""")
# Elements whose content is text up to their closing tag, whatever it looks like.
RAW = ("script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp")
RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in RAW}


def tag_end(page: str, at: int) -> int:
    """Where the ``>`` of a tag stands that is not part of a quoted value; the page's end if there is none."""
    while found := VALUE_OR_END.search(page, at):
        if found[0] == ">":
            return found.start()
        close = page.find(found[1], found.end())
        if close < 0:  # a value that is never closed ends with the tag
            end = page.find(">", found.end())
            return end if end >= 0 else len(page)
        at = close + 1
    return len(page)


def events(page: str) -> Iterator[tuple[str, str, str]]:
    """``("text", text, "")``, ``("open", name, attributes)`` and ``("close", name, "")``; names in lower case.

    Texts are as they stand in the page, with character references.  Comments and declarations are left out.
    What follows an unclosed comment, tag, script or style belongs to it, as in a browser.
    """
    at = 0
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            yield "text", page[at:], ""
            return
        if start > at:
            yield "text", page[at:start], ""
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
        elif name := TAG_NAME.match(page, start + 1):
            end, tag = tag_end(page, name.end()), name[0].lower()
            at = end + 1
            if tag[0] == "/":
                yield "close", tag[1:], ""
                continue
            yield "open", tag, page[name.end():end]
            if tag in RAW_END:
                close = RAW_END[tag].search(page, at)
                yield "text", page[at:close.start() if close else len(page)], ""
                at = close.start() if close else len(page)
        elif page.startswith(("<!", "<?", "</"), start):
            end = page.find(">", start)
            at = end + 1 if end >= 0 else len(page)
        else:
            yield "text", "<", ""
            at = start + 1
