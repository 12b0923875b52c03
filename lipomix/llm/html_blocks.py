"""Parse an HTML page into text blocks and a tree of containers scored as main content."""

import html
import re
import zlib
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

# Maximum number of segments in a container's path: its nearest ancestors and itself.
MAX_PATH_DEPTH = 6
# Fraction of a container's text weight that propagates to its parent.
SCORE_PROPAGATION_FACTOR = 0.5
# Score multipliers for an <article> tag, a name such as "content", and a directly contained <h1>.
ARTICLE_BONUS = 3.0
NAME_BONUS = 1.5
HEADLINE_BONUS = 2.5
# A container with a higher fraction of link text is treated as a menu.
MAX_LINK_DENSITY = 0.7

# HTML elements grouped by their role in the page layout.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article center div dl main ol section table td ul".split()
)
_TEXT_TAGS = (
    "address blockquote caption dd details dt figcaption figure li p pre summary th tr"
)
_BLOCK_TAGS = _CONTAINER_TAGS | _HEADING_TAGS | set(_TEXT_TAGS.split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_TEXTLESS_TAGS = set("audio button canvas object select svg template video".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tokens in class, id and role attributes that indicate main content or boilerplate.
_CONTENT_WORDS = set("article body content entry main post story text".split())
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion foot
    footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# Prefixes of classes that describe a state or topic (e.g. "has-sidebar"), not the element's role.
_MODIFIER_PREFIXES = ("has-", "is-", "no-", "with-", "tag-", "category-")

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (iframe|noscript|script|style|textarea|title)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Skip letters after a digit, or before digits and more letters: they belong to generated names.
_NAME_TOKEN_PATTERN = re.compile(
    r"(?:(?<![a-zA-Z\d])[a-z]|(?<!\d)[A-Z])(?:[a-z]++|[A-Z]++)(?!\d++[a-z])"
)
# Classes such as "post-1234" vary between pages, so they are excluded from paths.
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d+$")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Container:
    """An element that contains text blocks. Its metrics exclude nested boilerplate."""

    parent: "Container | None"
    tag: str = ""
    steps: tuple[str, ...] = ()
    names: Collection[str] = ()
    furniture: bool = False
    bonus: float = 1.0
    chars: int = 0
    link_chars: int = 0
    weight: float = 0.0
    checksum: int = 0

    @property
    def path(self) -> str:
        return ">".join(self.steps)

    @property
    def score(self) -> float:
        return self.weight * self.bonus


class Block(NamedTuple):
    owner: Container
    tag: str
    text: str
    link_chars: int


class Page:
    """A page's text ``blocks`` and candidate main content ``containers``, in document order.

    Boilerplate (flagged as ``furniture``) is excluded. It is detected by tag, name tokens, link
    density, or a path in the ``boilerplate_paths`` of the page's host.
    """

    def __init__(self, markup: str, boilerplate_paths: Collection[str] = ()):
        parser = _BlockParser(markup)
        _unflag_content_wrappers(parser.containers, parser.blocks)
        _score_containers(parser.containers, parser.blocks, boilerplate_paths)
        for container in parser.containers[1:]:
            container.furniture |= container.parent.furniture
        self.containers = [
            container for container in parser.containers if not container.furniture
        ]
        self.blocks = [block for block in parser.blocks if not block.owner.furniture]

    def best(self, path: str | None = None) -> Container | None:
        """Return the first container with the highest score, optionally restricted to ``path``."""
        candidates = (
            container for container in self.containers if path in (None, container.path)
        )
        return max(candidates, key=lambda container: container.score, default=None)

    def text(self, content_root: Container) -> str:
        """Return the text of ``content_root`` and any other article sections with the same path.

        If the text has no ``<h1>``, one that directly precedes it is prepended.
        """
        is_multipart = content_root.tag == "section" or not _CONTENT_WORDS.isdisjoint(
            content_root.names
        )
        is_multipart &= content_root.tag != "article"
        included = {content_root}
        for container in self.containers:
            if container.parent in included or (
                is_multipart and container.steps == content_root.steps
            ):
                included.add(container)
        block_indices = [
            i for i, block in enumerate(self.blocks) if block.owner in included
        ]
        if (
            block_indices
            and block_indices[0]
            and self.blocks[block_indices[0] - 1].tag == "h1"
        ):
            if all(self.blocks[i].tag != "h1" for i in block_indices):
                block_indices.insert(0, block_indices[0] - 1)
        return "\n".join(self.blocks[i].text for i in block_indices)


class _Element(NamedTuple):
    tag: str
    block_tag: str
    owner: Container
    muted: bool = False
    linked: bool = False


class _BlockParser:
    """Single-pass HTML parser. Like a browser, it closes unclosed tags and accepts any markup."""

    def __init__(self, markup: str):
        self.containers = [Container(None)]
        self.blocks = []
        self._open = [_Element("", "", self.containers[0])]
        self._n_open = Counter()
        self._pieces, self._link_chars = [], 0
        text, *parts = _MARKUP_PATTERN.split(markup.removeprefix("\ufeff"))
        self._add(text)
        for closing, tag, attributes, text in zip(
            *(parts[i::5] for i in range(1, 5)), strict=True
        ):
            tag = (tag or "").lower()
            if tag in ("br", "hr") and not self._open[-1].muted:
                self._end_block()
            elif closing:
                self._close(tag)
            elif tag not in _VOID_TAGS and tag not in ("", "html", "head", "body"):
                self._start(tag, attributes)
            self._add(text)
        self._end_block()

    def _add(self, text: str) -> None:
        if text and not self._open[-1].muted:
            if "&" in text:
                text = html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text))
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._open[-1].linked else 0

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            tag = self._open[-1].block_tag
            owner = self._open[-1].owner
            # Headings in an article's header are content, so assign them to the article.
            if tag in _HEADING_TAGS and "header" in (owner.tag, *owner.names):
                owner = owner.parent if owner.parent.bonus > 1 else owner
            self.blocks.append(
                Block(owner, tag, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in _BLOCK_TAGS
        while (
            tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ())
            or tag == self._open[-1].tag == "a"
        ):
            self._close(self._open[-1].tag)
        _, block_tag, owner, skip_text, in_link = self._open[-1]
        attrs = _parse_attributes(raw_attrs)
        classes = [
            c
            for c in attrs.get("class", "").split()
            if not c.startswith(_MODIFIER_PREFIXES)
        ]
        # Ignore names inside <pre>, where syntax highlighting uses classes such as "comment".
        names = (
            _extract_name_tokens(classes, attrs)
            if attrs and not self._n_open["pre"]
            else ()
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(
            names
        )
        skip_text |= tag in _TEXTLESS_TAGS or (is_boilerplate and not is_block)
        skip_text |= "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        if is_block and not skip_text:
            self._end_block()
            block_tag = tag
            if tag in _CONTAINER_TAGS or (names and tag not in _HEADING_TAGS):
                stable_classes = sorted(
                    c for c in classes if not _NUMERIC_SUFFIX_PATTERN.search(c)
                )
                path_segments = (
                    *owner.steps[1 - MAX_PATH_DEPTH :],
                    ".".join([tag, *stable_classes]),
                )
                owner = Container(
                    owner,
                    tag,
                    path_segments,
                    names,
                    is_boilerplate,
                    _content_bonus(tag, names),
                )
                self.containers.append(owner)
        is_link = tag == "a" and "href" in attrs
        if is_block or is_link or (skip_text and not raw_attrs.endswith("/")):
            self._open.append(
                _Element(tag, block_tag, owner, skip_text, in_link or is_link)
            )
            self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._n_open[tag]:
            self._end_block()
        while self._n_open[tag]:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS and not element.muted:
                self._end_block()
            self._n_open[self._open.pop().tag] -= 1
            if element.tag == tag:
                return


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }


def _extract_name_tokens(classes: list[str], attrs: dict[str, str]) -> set[str]:
    name_text = " ".join([*classes, attrs.get("id", ""), attrs.get("role", "")])
    return {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name_text)}


def _content_bonus(tag: str, names: Collection[str]) -> float:
    if tag == "article":
        return ARTICLE_BONUS
    return NAME_BONUS if tag == "main" or not _CONTENT_WORDS.isdisjoint(names) else 1.0


def _unflag_content_wrappers(containers: list[Container], blocks: list[Block]) -> None:
    """Clear the boilerplate flag on content wrappers, regardless of their tag or names.

    A wrapper holds an ``<h1>`` or ``<main>`` and most of the page's non-link text.
    """
    non_link_chars = Counter()
    candidates = {container for container in containers if container.tag == "main"}
    for block in blocks:
        if block.tag == "h1":
            candidates.add(block.owner)
        else:
            non_link_chars[block.owner] += len(block.text) - block.link_chars
    total_chars = non_link_chars.total()
    for container in reversed(containers[1:]):
        non_link_chars[container.parent] += non_link_chars[container]
        if container in candidates:
            candidates.add(container.parent)
            container.furniture &= 2 * non_link_chars[container] <= total_chars


def _score_containers(
    containers: list[Container], blocks: list[Block], boilerplate_paths: Collection[str]
) -> None:
    for owner, _, text, link_chars in blocks:
        owner.chars += len(text)
        owner.link_chars += link_chars
        owner.weight += len(text) - link_chars
        owner.checksum += zlib.crc32(text.encode())
    for owner in {
        block.owner for block in blocks if block.tag == "h1" and block.owner.parent
    }:
        owner.bonus *= HEADLINE_BONUS
    for container in reversed(containers[1:]):
        is_menu = (
            container.bonus == 1
            and container.link_chars > MAX_LINK_DENSITY * container.chars
        )
        is_menu &= container.tag in _CONTAINER_TAGS
        container.furniture |= is_menu or container.path in boilerplate_paths
        if not container.furniture:
            container.parent.chars += container.chars
            container.parent.link_chars += container.link_chars
            container.parent.checksum += container.checksum
            # Lists, tables and paragraphs are part of the surrounding text, not separate sections.
            is_section = container.tag in _CONTAINER_TAGS and container.tag not in (
                "dl",
                "ol",
                "table",
                "ul",
            )
            container.parent.weight += container.weight * (
                SCORE_PROPAGATION_FACTOR if is_section else 1
            )
            container.bonus = container.bonus if is_section else 1.0
