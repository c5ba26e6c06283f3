"""Extract the main text of web pages by scoring their DOM trees.

Elements marked as boilerplate are removed first. Each remaining paragraph is scored by length and comma count,
and its score propagates to its ancestors with a weight that decays at each level. Container scores are
discounted by link density. The top-scoring container is kept, along with siblings that score close enough.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from countersign.llm.html_tree import HEADING_TAGS, Element, Tree
from countersign.llm.tasks import utf8_column, with_text_results

# Tags, ARIA roles and class/id keywords used to classify elements.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond responses".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert alert announcement aside banner breadcrumb consent cookie copyright
    disclaimer foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related share sharing side sidebar signup social sponsor subscribe
    toolbar topbar widget""".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}

# Fraction of a paragraph's score added to each ancestor, nearest first.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 4, 1 / 8, 1 / 16)
# Score bonus for being inside an element with a content hint. Paragraphs that are direct children of
# such an element, or siblings of a title, are also counted twice.
CONTENT_BONUS = 25
# Sibling thresholds: a fraction of the best container's score, and a minimum score if the tag or class differs.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
SHORT_PARAGRAPH, LONG_PARAGRAPH = 25, 80
# Link density thresholds above which a sibling is not considered prose and a list is considered a menu.
PROSE_LINKS, MENU_LINKS = 0.33, 0.7

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
# On a content element, a class such as "comments-open" describes the state of another element.
_STATE_CLASS = re.compile(
    r"(?<!\S)\S+[-_](?:allowed|closed|disabled|enabled|off|on|open)(?!\S)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# These keywords also match as substrings, as in "sitefooter".
_BOILERPLATE_STEM = re.compile(
    "advert|banner|breadcrumb|comment(?!ar)|cookie|footer|menu|sidebar|sponsor"
)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add or replace ``text`` by applying ``html_to_main_text`` to each full page. Null HTML yields empty text."""
    return with_text_results(
        pages,
        [utf8_column(html_col)],
        "text string",
        lambda htmls, _: [
            [html_to_main_text(html.decode("utf-8-sig", "replace")) for html in htmls]
        ],
    )


def html_to_main_text(html: str) -> str:
    """Return the article's blocks in document order, one per line, with entities decoded and whitespace collapsed.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed.
    Malformed markup is parsed on a best-effort basis. Returns an empty string if the page has no article.
    """
    tree = Tree(html)
    blocks = _extract_blocks(tree, _flag_boilerplate(tree))
    keep_mask = _ElementScores(tree.elements, blocks).kept_elements() if blocks else []
    return "\n".join(block.text for block in blocks if keep_mask[block.element])


@dataclass(slots=True)
class _Block:
    element: int
    text: str
    linked: int

    @property
    def points(self) -> float:
        commas = sum(map(self.text.count, ",，、،"))
        return (
            min(len(self.text) / SHORT_PARAGRAPH, 1)
            + commas
            + min(len(self.text) / 100, 3)
        )


@lru_cache(maxsize=4096)
def _extract_relevant_words(names: str, is_content: bool) -> frozenset[str]:
    non_state_words = _split_names(_STATE_CLASS.sub("", names))
    return (
        non_state_words
        if is_content or non_state_words & CONTENT_WORDS
        else _split_names(names)
    )


def _split_names(names: str) -> frozenset[str]:
    names = _MODIFIER_CLASS.sub("", names)
    return frozenset(
        [
            *map(str.lower, _NAME_WORD.findall(names)),
            *_BOILERPLATE_STEM.findall(names.lower()),
        ]
    )


def _get_class_and_id_words(element: Element) -> frozenset[str]:
    """Return the words in an element's class and id. Skip heading ids and code markup, which are not layout hints."""
    if not element.attributes or element.in_code:
        return frozenset()
    identifier = "" if element.tag in HEADING_TAGS else element.attributes.get("id", "")
    words = _extract_relevant_words(
        f"{element.attributes.get('class', '')} {identifier}",
        element.tag in ("article", "main"),
    )
    # Do not treat a table header as a page header.
    return words - {"header"} if element.tag in ("th", "thead", "tr") else words


def _get_roles(element: Element) -> list[str]:
    return element.attributes.get("role", "").lower().split()


def _has_content_hint(element: Element) -> bool:
    has_keyword = element.tag not in PARAGRAPH_TAGS and not CONTENT_WORDS.isdisjoint(
        _get_class_and_id_words(element)
    )
    return (
        has_keyword
        or element.tag in ("article", "main")
        or "main" in _get_roles(element)
    )


def _is_definite_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return element.tag in BOILERPLATE_TAGS or bool(
        attributes
        and (
            not BOILERPLATE_ROLES.isdisjoint(_get_roles(element))
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
            or COMMENT_WORDS & _get_class_and_id_words(element)
        )
    )


def _is_likely_boilerplate(element: Element) -> bool:
    return element.tag in ("form", "header") or not BOILERPLATE_WORDS.isdisjoint(
        _get_class_and_id_words(element)
    )


def _propagate_flags(elements: list[Element], flags: list[bool]) -> list[bool]:
    """Propagate each set flag to the element's descendants, in place."""
    for idx, element in enumerate(elements):
        flags[idx] = flags[idx] or flags[element.parent]
    return flags


def _sum_subtrees(
    elements: list[Element], values: list[tuple[int, float]]
) -> list[float]:
    """Sum the (element index, value) pairs over each element and its descendants."""
    totals = [0] * len(elements)
    for idx, value in values:
        totals[idx] += value
    for idx in range(len(elements) - 1, 0, -1):
        totals[elements[idx].parent] += totals[idx]
    return totals


def _flag_boilerplate(tree: Tree) -> list[bool]:
    """Return a mask of the elements to drop as boilerplate.

    Some sites wrap the whole page in a form or a "sidebar layout". If no content would otherwise remain, a
    likely boilerplate element is kept when it contains a title or content element and most of the text.
    """
    elements = tree.elements
    definite = _propagate_flags(elements, list(map(_is_definite_boilerplate, elements)))
    likely = list(map(_is_likely_boilerplate, elements))
    dropped = _propagate_flags(elements, [a or b for a, b in zip(definite, likely)])
    content_indexes = [
        i
        for i, e in enumerate(elements)
        if not definite[i] and (e.tag == "h1" or _has_content_hint(e))
    ]
    if content_indexes and all(dropped[idx] for idx in content_indexes):
        sizes = _sum_subtrees(
            elements,
            [(i, len(text.strip())) for i, _, text in tree.runs if not definite[i]],
        )
        content_counts = _sum_subtrees(
            elements, [(idx, not likely[idx]) for idx in content_indexes]
        )
        is_wrapper = [
            e.tag != "header" and content_counts[i] and 2 * sizes[i] > sizes[0]
            for i, e in enumerate(elements)
        ]
        dropped = _propagate_flags(
            elements,
            [a or (b and not c) for a, b, c in zip(definite, likely, is_wrapper)],
        )
    titles = [
        e.tag in HEADING_TAGS and _is_article_header(elements, e.parent, dropped)
        for e in elements
    ]
    return [
        drop if not title else is_definite
        for drop, title, is_definite in zip(
            dropped, _propagate_flags(elements, titles), definite
        )
    ]


def _is_article_header(elements: list[Element], idx: int, dropped: list[bool]) -> bool:
    """Return whether an element is an article-level header, whose headings form the title."""
    header = elements[idx]
    words = _get_class_and_id_words(elements[idx])
    if dropped[header.parent] or (header.tag != "header" and "header" not in words):
        return False
    return elements[header.parent].tag == "article" or not words.isdisjoint(
        CONTENT_WORDS - {"main"}
    )


def _extract_blocks(tree: Tree, dropped: list[bool]) -> list[_Block]:
    blocks = []
    for _, group in groupby(
        (run for run in tree.runs if not dropped[run[0]]), itemgetter(1)
    ):
        runs = [(tree.elements[idx], text) for idx, _, text in group]
        if text := " ".join("".join(text for _, text in runs).split()):
            link_chars = sum(
                len(" ".join(text.split())) for element, text in runs if element.in_link
            )
            blocks.append(_Block(runs[0][0].block, text, link_chars))
    return blocks


class _ElementScores:
    """Content scores for a page's elements, aggregated from its text blocks."""

    def __init__(self, elements: list[Element], blocks: list[_Block]):
        self.elements = elements
        self.sizes = _sum_subtrees(
            elements, [(block.element, len(block.text)) for block in blocks]
        )
        link_chars = _sum_subtrees(
            elements, [(block.element, block.linked) for block in blocks]
        )
        self.link_density = [
            chars / size if size else 0 for chars, size in zip(link_chars, self.sizes)
        ]
        self.points: dict[int, float] = defaultdict(float)
        self.own_points: dict[int, float] = defaultdict(float)
        self.titled = {
            elements[b.element].parent
            for b in blocks
            if elements[b.element].tag == "h1"
        } - {0}
        self.prose = _sum_subtrees(
            elements,
            [(b.element, elements[b.element].tag not in HEADING_TAGS) for b in blocks],
        )
        for block in blocks:
            idx, block_score = block.element, block.points
            if elements[idx].tag in PARAGRAPH_TAGS:
                idx = elements[idx].parent
            self.own_points[idx] += block_score
            for weight in ANCESTOR_WEIGHTS:
                self.points[idx] += weight * block_score * (1 - self.link_density[idx])
                if idx == 0:
                    break
                idx = elements[idx].parent

    def kept_elements(self) -> list[bool]:
        """Return a mask of the elements in the best container or a qualifying sibling, excluding link lists."""
        best = self._best_container()
        parent = self.elements[best].parent
        is_standalone = self.elements[best].tag in ("article", "main")
        selected = [
            idx == best
            or (
                idx > 0
                and element.parent == parent
                and self._belongs(idx, best, is_standalone)
            )
            for idx, element in enumerate(self.elements)
        ]
        keep_mask = _propagate_flags(self.elements, selected)
        is_menu = [
            keep_mask[idx]
            and element.block == idx
            and element.tag in ("body", "div", "table", "ul", "ol")
            for idx, element in enumerate(self.elements)
        ]
        is_menu = _propagate_flags(
            self.elements,
            [a and b > MENU_LINKS for a, b in zip(is_menu, self.link_density)],
        )
        return [a and not b for a, b in zip(keep_mask, is_menu)]

    def _best_container(self) -> int:
        """Return the index of the top-scoring element, expanded to the full article if it is only part of one."""
        has_hint = list(map(_has_content_hint, self.elements))
        in_content = _propagate_flags(self.elements, has_hint.copy())

        def score(idx: int) -> float:
            paragraph_bonus = (
                self.own_points[idx] if has_hint[idx] or idx in self.titled else 0
            )
            content_bonus = (
                CONTENT_BONUS * in_content[idx] * (1 - self.link_density[idx])
            )
            return self.points[idx] + paragraph_bonus + content_bonus

        path_to_root = [
            max(self.points, key=lambda idx: (self.prose[idx] > 0, score(idx)))
        ]
        while path_to_root[-1]:
            path_to_root.append(self.elements[path_to_root[-1]].parent)
        for idx in path_to_root:
            if self.elements[idx].tag == "article":
                return idx
        for idx, parent in zip(path_to_root, path_to_root[1:]):
            tag = self.elements[idx].tag
            if tag == "main" or (
                tag in ("div", "section", "td") and self.sizes[parent] > self.sizes[idx]
            ):
                return idx
        return 0

    def _belongs(self, idx: int, best: int, is_standalone: bool) -> bool:
        """Return whether a sibling of the best container is part of the same article."""
        sibling = self.elements[idx]
        container = self.elements[best]
        if self.link_density[idx] > PROSE_LINKS:
            return False
        similar = sibling.tag == container.tag and sibling.attributes.get(
            "class"
        ) == container.attributes.get("class")
        meets_threshold = self.own_points[idx] >= max(
            SIBLING_SHARE * self.points[best], 0 if similar else SIBLING_POINTS
        )
        if is_standalone:
            return similar and meets_threshold
        if sibling.tag in HEADING_TAGS and idx < best:
            return True
        is_text_container = sibling.tag in ("div", "section") and self.prose[idx]
        if _has_content_hint(self.elements[sibling.parent]) and (
            similar or not is_text_container
        ):
            return True
        if sibling.tag in PARAGRAPH_TAGS:
            return self.sizes[idx] >= LONG_PARAGRAPH
        if _has_content_hint(container) and not _has_content_hint(sibling):
            return False
        return meets_threshold or (
            similar and (sibling.tag == "section" or "class" in sibling.attributes)
        )
