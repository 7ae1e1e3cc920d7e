"""Extract the title, visible text and links from a fetched HTML page."""

import re
from html import unescape

# Inline tags do not break the line. Any other tag starts a new one.
INLINE_TAGS = (
    "a|abbr|b|cite|code|em|font|i|mark|q|s|small|span|strong|sub|sup|time|u|wbr"
)

# Quoted attributes may contain ">". As in a browser, an unclosed comment or script hides the rest
# of the page.
TAG_REST = r"""(?:=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|[^<>=]++|=)*+>"""
HIDDEN_CONTENT = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template)\b.*?(?:</\1\s*>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
TITLE = re.compile(rf"<title\b{TAG_REST}([^<]*)", re.IGNORECASE)
LINK = re.compile(
    r"""<a\s(?:[^<>]*?\s)?href\s*=\s*(?:"([^"<]*)"|'([^'<]*)'|([^\s<>]+))""",
    re.IGNORECASE,
)
INLINE_TAG = re.compile(rf"</?(?:{INLINE_TAGS})(?=[\s/>]){TAG_REST}", re.IGNORECASE)
TAG = re.compile(rf"<[A-Za-z/!?]{TAG_REST}")


def parse_html(html: str) -> dict:
    """Return the page's `title`, `text` (one line per block) and `links` (unresolved hrefs)."""
    visible_html = HIDDEN_CONTENT.sub("", html)
    title_match = TITLE.search(visible_html)
    blocks = TAG.split(INLINE_TAG.sub("", visible_html))
    return {
        "title": _to_single_line(title_match[1]) if title_match else None,
        "text": "\n".join(filter(None, map(_to_single_line, filter(None, blocks)))),
        "links": [
            unescape("".join(href_groups)) for href_groups in LINK.findall(visible_html)
        ],
    }


def _to_single_line(markup: str) -> str:
    return " ".join(unescape(markup).split())
