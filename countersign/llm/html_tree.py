"""A lenient HTML parser that produces a flat list of elements and the text runs they contain."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search for them).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | (?P<closing>/)? (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes> (?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+ ) (?: > | \Z )
           | [!?/] [^>]*+ (?: > | \Z ) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Python rejects integer strings with thousands of digits. No valid code point has more than seven digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``parent`` and ``block`` are the indexes of its parent and nearest ``BLOCK_TAGS`` element."""

    tag: str
    attributes: dict[str, str]
    parent: int
    block: int
    in_link: bool = False
    in_code: bool = False


class Tree:
    """A parsed HTML document.

    ``elements`` holds a root followed by the elements in document order. ``runs`` holds
    (element index, text block index, text) tuples.

    A single ``<br>`` is treated as whitespace, and two in a row start a new block. Parsing is iterative, so
    there is no limit on nesting depth.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", {}, 0, 0)]
        self.runs: list[tuple[int, int, str]] = []
        self._open = [0]
        self._open_by_tag = defaultdict(list)
        self._text_block = 0
        self._after_break = False
        position = 0
        while markup := _MARKUP.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if markup["closing"] and tag != "br":
                self._end(tag)
            elif tag not in _RAW_END:
                self._start(tag, markup["attributes"])
            elif not _is_self_closing(markup["attributes"]):
                position = _RAW_END[tag].search(html, position).start()
        self._text(html[position:])

    def _text(self, text: str) -> None:
        if text:
            decoded = (
                unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.runs.append((self._open[-1], self._text_block, decoded))
            self._after_break &= text.isspace()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._text_block += self._after_break
            self._after_break = True
            self._text(" ")
        if tag in BLOCK_TAGS:
            self._text_block += 1
            self._close(self._innermost(("p",)))
        if tag in IMPLIED_END_TAGS:
            close_idx, scope_idx = map(self._innermost, IMPLIED_END_TAGS[tag])
            if close_idx > scope_idx:
                self._close(close_idx)
        if tag in VOID_TAGS or (tag != "a" and _is_self_closing(attributes)):
            return
        parsed_attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        idx = len(self.elements)
        parent = self.elements[self._open[-1]]
        in_link = parent.in_link or (tag == "a" and "href" in parsed_attrs)
        block = idx if tag in BLOCK_TAGS else parent.block
        in_code = parent.in_code or tag in ("code", "pre")
        self.elements.append(
            Element(tag, parsed_attrs, self._open[-1], block, in_link, in_code)
        )
        self._open.append(idx)
        self._open_by_tag[tag].append(idx)

    def _end(self, tag: str) -> None:
        self._text_block += tag in BLOCK_TAGS
        self._close(self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,)))

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        """Return the index of the innermost open element with one of these tags, or 0 if there is none."""
        return max(
            [self._open_by_tag[tag][-1] for tag in tags if self._open_by_tag[tag]],
            default=0,
        )

    def _close(self, idx: int) -> None:
        while idx and self._open[-1] >= idx:
            self._open_by_tag[self.elements[self._open.pop()].tag].pop()


def _is_self_closing(attributes: str) -> bool:
    """Return whether a start tag ends in a slash that is not part of an unquoted attribute value, such as a URL."""
    return attributes.endswith("/") and not any(
        match[4] and match.end() == len(attributes)
        for match in _ATTRIBUTE.finditer(attributes)
    )
