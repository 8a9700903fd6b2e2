"""Parses HTML, including malformed HTML, into a tree of layout elements and a list of text blocks.

Plain paragraphs, headings and list items are not nodes: their text belongs to the enclosing
element. A node's key is a hash of its path from the site root, so nodes with the same key on
different pages map to the same node of the site style tree.
"""

import html
import re
from collections import defaultdict
from typing import NamedTuple

import xxhash

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Text flow elements, layout elements, and void elements (which have no end tag).
_FLOW_TAGS = HEADINGS | set(
    "address blockquote caption dd dt figcaption hr legend li p pre summary tbody tfoot th "
    "thead".split()
)
_LAYOUT_TAGS = set(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main "
    "menu nav ol section table td tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}

# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Markup hints used to classify elements: tags, roles, and keywords in class names and ids.
_IGNORED_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog discussion disqus foot footer gdpr header masthead menu menubar modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_MAIN_CONTENT_NAMES = {"article", "articlebody", "main"}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe)(?![^\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
      | (/?[a-z](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_TAG_NAME = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DIGITS = re.compile(r"[0-9]+")
_NUMERIC_SUFFIX = re.compile(r"(?<=[-_])[0-9]+\b")

# Unlabeled siblings are keyed by position up to this limit; later ones share a key as repeats.
_MAX_POSITIONS = 8


class Tag(NamedTuple):
    """A start or end tag. ``label`` is its class and id with numeric suffixes removed."""

    name: str
    closes: bool
    empty: bool
    link: bool
    label: str
    unseen: bool
    side: bool
    main: bool


class Node:
    """A layout element. ``number`` is its index in document order (parents before children)."""

    __slots__ = ("number", "key", "tag", "parent", "children", "blocks", "unnamed")

    def __init__(self, number: int, key: int, tag: Tag, parent: "Node | None"):
        self.number = number
        self.key = key
        self.tag = tag
        self.parent = parent
        self.children: list[Node] = []
        self.blocks: list[Block] = []
        self.unnamed: dict[str, int] = {}


class Block(NamedTuple):
    """Text between two block boundaries. ``key`` hashes the digit-stripped text and node key."""

    text: str
    key: int
    node: Node
    element: str
    link_chars: int


def hash_key(text: str, parent_key: int = 0) -> int:
    """Return a non-negative 63-bit hash of ``text``, seeded with ``parent_key``."""
    return xxhash.xxh3_64_intdigest(text, parent_key) >> 1


class Page:
    """The ``nodes`` and ``blocks`` of a parsed page. ``tag_cache`` reuses tags across pages."""

    def __init__(self, site: str, source: str, tag_cache: dict[str, Tag]):
        root = Node(0, hash_key(site), _parse_tag("body"), None)
        self.nodes, self.blocks = [root], []
        # Stack of open elements: (name, node, depth of innermost block, is_hidden, in_link).
        self._open = [("body", root, 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars, self._after_break = 0, False

        parts = _MARKUP.split(source)
        self._text(parts[0])
        for markup, text in zip(parts[2::3], parts[3::3], strict=True):
            if markup:
                tag = tag_cache.get(markup) or tag_cache.setdefault(
                    markup, _parse_tag(markup)
                )
                if tag.name not in _DOCUMENT_TAGS:
                    (self._end if tag.closes else self._start)(tag)
            if text:
                self._text(text)
        self._end_block()

    def _text(self, text: str) -> None:
        _, _, _, is_hidden, in_link = self._open[-1]
        if not is_hidden:
            self._pieces.append(text := html.unescape(text))
            self._link_chars += in_link and len(text.strip())
            self._after_break &= text.isspace()

    def _start(self, tag: Tag) -> None:
        name = tag.name
        is_block = name in _FLOW_TAGS or name in _LAYOUT_TAGS
        if is_block or (name == "br" and self._after_break):
            self._end_block()
        elif name == "br":
            self._pieces.append(" ")
            self._after_break = True
        if name == "a":
            self._end(tag)
        while is_block:
            depth = self._open[-1][2]
            enclosing = self._open[depth][0]
            if (
                enclosing != "p"
                and enclosing not in HEADINGS
                and enclosing not in _IMPLIED_END_TAGS.get(name, ())
            ):
                break
            self._close_from(depth)
        if tag.empty:
            return

        _, node, depth, is_hidden, in_link = self._open[-1]
        # Inside <pre>, class names such as "comment" are syntax highlighting, not boilerplate.
        is_inline_boilerplate = tag.side and not is_block and not self._depths["pre"]
        is_hidden = is_hidden or tag.unseen or is_inline_boilerplate
        if not is_hidden and (
            name in _LAYOUT_TAGS or (is_block and (tag.label or tag.side))
        ):
            node = self._add_node(tag, node)
        depth = len(self._open) if is_block else depth
        self._depths[name].append(len(self._open))
        self._open.append((name, node, depth, is_hidden, in_link or tag.link))

    def _end(self, tag: Tag) -> None:
        is_block = tag.name in _FLOW_TAGS or tag.name in _LAYOUT_TAGS
        if is_block:
            self._end_block()
        depths = self._depths[tag.name]
        # An inline end tag never closes a block element.
        if depths and (is_block or depths[-1] > self._open[-1][2]):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()

    def _add_node(self, tag: Tag, parent: Node) -> Node:
        path_segment = f"{tag.name}.{tag.label}"
        if not tag.label:
            parent.unnamed[path_segment] = position = (
                parent.unnamed.get(path_segment, 0) + 1
            )
            path_segment += str(min(position, _MAX_POSITIONS))
        node = Node(len(self.nodes), hash_key(path_segment, parent.key), tag, parent)
        parent.children.append(node)
        self.nodes.append(node)
        return node

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                _, node, depth, _, _ = self._open[-1]
                key = hash_key(">" + _DIGITS.sub("", text), node.key)
                self.blocks.append(
                    Block(text, key, node, self._open[depth][0], self._link_chars)
                )
                node.blocks.append(self.blocks[-1])
            self._pieces, self._link_chars, self._after_break = [], 0, False


def _parse_tag(markup: str) -> Tag:
    name_match = _TAG_NAME.match(markup)
    name = name_match[1].lower()
    attribute_matches = _ATTRIBUTE.findall(markup, name_match.end())
    attributes = {key.lower(): "".join(value) for key, *value in attribute_matches}
    class_and_id = " ".join(
        [*attributes.get("class", "").split(), *attributes.get("id", "").split()]
    )
    role = attributes.get("role", "").lower()
    # Ignore a heading's class and id: the id tends to repeat its text, as in "related-work".
    keywords = {
        role,
        *map(str.lower, _NAME_WORD.findall("" if name in HEADINGS else class_and_id)),
    }
    return Tag(
        name=name,
        closes=markup.startswith("/"),
        empty=name in _VOID_TAGS
        or (markup.endswith("/") and name not in {"a", *_FLOW_TAGS, *_LAYOUT_TAGS}),
        link=name == "a" and "href" in attributes,
        label=_NUMERIC_SUFFIX.sub("", class_and_id),
        unseen=name in _IGNORED_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", ""))),
        side=name in _BOILERPLATE_TAGS
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS),
        main=not _MAIN_CONTENT_NAMES.isdisjoint(
            (name, role, attributes.get("itemprop", "").lower())
        ),
    )
