"""Parse web pages into flattened DOM trees of block elements and text runs."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

# The tag categories that the model distinguishes.
TAG_KINDS = {
    "paragraph": ("p",),
    "title": ("h1",),
    "heading": ("h2", "h3", "h4", "h5", "h6"),
    "list": ("ul", "ol", "dl", "li", "dt", "dd"),
    "table": ("table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"),
    "inset": ("blockquote", "pre", "figure", "figcaption"),
    "article": ("article",),
    "main": ("main",),
    "header": ("header", "hgroup"),
    "margin": ("nav", "menu", "aside", "footer", "dialog"),
    "form": ("form", "fieldset", "legend"),
}
# Keywords in class, id and role attributes, grouped by the type of content they indicate.
ATTRIBUTE_CUES = {
    "content_cue": (
        "article",
        "body",
        "content",
        "entry",
        "main",
        "post",
        "prose",
        "story",
        "text",
    ),
    "header_cue": ("head", "header", "logo", "masthead", "top", "topbar"),
    "side_cue": (
        "aside",
        "rail",
        "secondary",
        "side",
        "sidebar",
        "complementary",
        "widget",
    ),
    "menu_cue": (
        "breadcrumb",
        "breadcrumbs",
        "contentinfo",
        "copyright",
        "foot",
        "footer",
        "legal",
        "links",
        "menu",
        "nav",
        "navbar",
        "navigation",
        "pager",
        "pagination",
        "tags",
        "toolbar",
    ),
    "notice_cue": (
        "alert",
        "consent",
        "cookie",
        "cookies",
        "dialog",
        "disclaimer",
        "gdpr",
        "login",
        "modal",
        "newsletter",
        "notice",
        "paywall",
        "popup",
        "search",
        "signup",
        "subscribe",
    ),
    "advert_cue": (
        "ad",
        "ads",
        "advert",
        "advertisement",
        "advertising",
        "banner",
        "promo",
        "recommended",
        "related",
        "share",
        "sharing",
        "social",
        "sponsor",
        "sponsored",
        "teaser",
    ),
    "comment_cue": (
        "comment",
        "comments",
        "discussion",
        "replies",
        "reply",
        "respond",
        "responses",
    ),
}
NODE_FLAGS = {name: 1 << bit for bit, name in enumerate([*TAG_KINDS, *ATTRIBUTE_CUES])}

_TAG_FLAGS = {tag: NODE_FLAGS[kind] for kind, tags in TAG_KINDS.items() for tag in tags}
_CUE_FLAGS = {
    word: NODE_FLAGS[cue] for cue, words in ATTRIBUTE_CUES.items() for word in words
}
_BLOCK_TAGS = {*_TAG_FLAGS, "address", "center", "details", "div", "section", "summary"}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}
_IGNORED_TAGS = {
    "audio",
    "button",
    "canvas",
    "iframe",
    "noscript",
    "object",
    "script",
    "select",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
    "video",
}
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A cue may have a position prefix or a container suffix, as in "sitefooter" or "cookiebar".
_CUE_PATTERN = re.compile(
    "(?:bottom|left|main|page|right|site|sub|top)??"
    f"({'|'.join(sorted(_CUE_FLAGS, key=len, reverse=True))})"
    "(?:area|bar|block|box|container|list|panel|section|slot|wrap|wrapper)?"
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class _Node:
    parent: int
    depth: int
    marks: int
    inherited: int
    end: int = 0
    tags: int = 0
    link_chars: int = 0
    text: str = ""


def _node_flags(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    flags = _TAG_FLAGS.get(tag, 0)
    for name, value in attributes:
        if value and name in ("class", "id", "role", "itemprop"):
            for word in _ATTRIBUTE_WORD_PATTERN.findall(value):
                if cue := _CUE_PATTERN.fullmatch(word.lower()):
                    flags |= _CUE_FLAGS[cue[1]]
    return flags


def _is_hidden(attributes: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden"
        or (name == "style" and value and _HIDDEN_STYLE_PATTERN.search(value))
        for name, value in attributes
    )


class _PageParser(HTMLParser):
    """Appends one page's nodes to a list, tolerating unclosed and unmatched tags as browsers do."""

    def __init__(self, nodes: list[_Node]):
        super().__init__()
        self._nodes = nodes
        self._open = [("", len(nodes), False)]
        self._open_counts = Counter()
        self._run = []
        self._run_tags = 0
        self._run_links = 0
        self._link_depth = None
        nodes.append(_Node(parent=-1, depth=0, marks=0, inherited=0))

    def read(self, page: str) -> None:
        """Parse a page.

        Marked sections and oversized numeric character references are sanitized first, because
        they would make the parser raise.
        """
        self.feed(
            _OVERSIZED_CHARREF_PATTERN.sub("&#xFFFD;", page).replace("<![", "<! [")
        )
        self.close()
        self._end_run()
        while self._open:
            self._pop()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._pop()
            node_idx = self._add(_node_flags(tag, attributes), tags=1)
            self._push(tag, node_idx, bool(attributes) and _is_hidden(attributes))
        elif tag in _IGNORED_TAGS or (
            attributes and tag not in _VOID_TAGS and _is_hidden(attributes)
        ):
            self._push(tag, self._open[-1][1], tag not in ("html", "body"))
        elif self._open_counts[tag] and self._open[-1][2]:
            # Track the nested element so its end tag does not close the enclosing hidden element.
            self._push(tag, self._open[-1][1], True)
        elif tag == "hr":
            self._end_run()
        else:
            self._run_tags += 1
            if tag == "br":
                self._run.append(" ")
            elif tag == "a" and any(name == "href" for name, _ in attributes):
                self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        if tag in _BLOCK_TAGS:
            self._end_run()
        if self._open_counts[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._run.append(data)
            if self._link_depth:
                self._run_links += len(data)

    def _add(self, flags: int, **fields) -> int:
        node_idx = len(self._nodes)
        parent_idx = self._open[-1][1]
        parent = self._nodes[parent_idx]
        inherited = parent.inherited | parent.marks
        self._nodes.append(
            _Node(
                parent_idx, parent.depth + 1, flags, inherited, node_idx + 1, **fields
            )
        )
        return node_idx

    def _push(self, tag: str, node_idx: int, hidden: bool) -> None:
        self._open.append((tag, node_idx, hidden or self._open[-1][2]))
        self._open_counts[tag] += 1

    def _pop(self) -> str:
        tag, node_idx, _ = self._open.pop()
        self._open_counts[tag] -= 1
        self._nodes[node_idx].end = len(self._nodes)
        if self._link_depth and self._link_depth > len(self._open):
            self._link_depth = None
        return tag

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self._add(
                0,
                tags=self._run_tags,
                link_chars=min(self._run_links, len(text)),
                text=text,
            )
        self._run, self._run_tags, self._run_links = [], 0, 0


class DomForest:
    """The DOM nodes of a batch of pages in document order, stored as one array per property.

    A node's subtree spans from its own index to its exclusive ``end``. Leaves with ``text`` are the
    text runs between block boundaries. ``marks`` is the node's ``NODE_FLAGS`` bitmask, and
    ``inherited`` is the combined bitmask of its ancestors. Each page's root has parent -1.
    """

    def __init__(self, pages: Iterable[str]):
        nodes = []
        for page in pages:
            _PageParser(nodes).read(page)
        self.text = [node.text for node in nodes]
        self.chars = np.fromiter(map(len, self.text), np.int64)
        self.parent = np.array([node.parent for node in nodes], np.int64)
        self.end = np.array([node.end for node in nodes], np.int64)
        self.depth = np.array([node.depth for node in nodes], np.int64)
        self.marks = np.array([node.marks for node in nodes], np.int64)
        self.inherited = np.array([node.inherited for node in nodes], np.int64)
        self.tags = np.array([node.tags for node in nodes], np.int64)
        self.link_chars = np.array([node.link_chars for node in nodes], np.int64)
        self.roots = np.flatnonzero(self.parent < 0)
        self.page = np.cumsum(self.parent < 0) - 1

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def page_texts(self, mask: np.ndarray) -> list[str]:
        """Return the text runs selected by ``mask`` for each page, joined by newlines."""
        lines = [[] for _ in self.roots]
        for node in np.flatnonzero(mask & (self.chars > 0)).tolist():
            lines[self.page[node]].append(self.text[node])
        return ["\n".join(page) for page in lines]
