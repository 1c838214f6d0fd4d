"""Extract the title, links and visible text from HTML. All regexes run in linear time, even on malformed markup."""

import html
import re
from typing import NamedTuple

from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Elements that start a new line of text.
_BLOCK_TAG_NAMES = (
    "address|article|aside|blockquote|body|br|caption|dd|details|div|dl|dt|fieldset|figcaption|figure|footer|form"
    "|h[1-6]|header|hr|li|main|nav|ol|option|p|pre|section|summary|table|td|th|title|tr|ul"
)
_REST_OF_TAG = r"""(?:[^<>"']++|"[^<"]*+"|'[^<']*+'|["'])*+>"""

_HIDDEN_CONTENT = re.compile(
    r"(?is)<(?:!--.*?(?:-->|\Z)|(script|style|template)(?![\w-]).*?(?:</\1\s*>|\Z))"
)
_TITLE = re.compile(r"<title(?![\w-])[^<>]*>([^<]*)", re.IGNORECASE)
_LINK = re.compile(
    r"""<a\s(?:[^<>]*?\s)?href\s*=\s*(?:"([^<"]*)"|'([^<']*)'|([^\s<>]+))""",
    re.IGNORECASE,
)
_BLOCK_TAG = re.compile(
    rf"</?(?:{_BLOCK_TAG_NAMES})(?![\w-]){_REST_OF_TAG}", re.IGNORECASE
)
_TAG = re.compile(rf"<[A-Za-z/!?]{_REST_OF_TAG}")


class Page(NamedTuple):
    title: str | None
    links: list[str]
    text: str


def parse_page(markup: str) -> Page:
    """Parse HTML into one line of text per block, dropping scripts, styles and comments. Links are not resolved."""
    markup = _HIDDEN_CONTENT.sub("", markup.replace("\0", ""))
    title_match = _TITLE.search(markup)
    blocks = html.unescape(_TAG.sub("", _BLOCK_TAG.sub("\0", markup))).split("\0")
    return Page(
        title=" ".join(html.unescape(title_match[1]).split()) if title_match else None,
        links=[
            html.unescape("".join(href_groups)) for href_groups in _LINK.findall(markup)
        ],
        text="\n".join(" ".join(words) for block in blocks if (words := block.split())),
    )
