"""Split HTML into blocks of visible text, each with its structural context. Tolerates malformed markup."""

import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")

SENTENCE_ENDS = ".!?。"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object option select svg video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, roles and class name keywords that mark peripheral content, such as navigation and comments.
_ASIDE_TAGS = frozenset("aside dialog footer menu nav".split())
_ASIDE_NAMES = frozenset(
    """alert alertdialog breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies dialog
    disqus navigation recommended related replies reply""".split()
)
# These may also wrap a whole page, as in <div class="sidebar-layout">, so a nested article still counts as content.
_BOILERPLATE_TAGS = frozenset({"form", "header"})
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner consent copyright footer header masthead menu modal nav navbar
    newsletter notice pager pagination popup promo search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# Generic container keywords, and prefixes that mark a name as a topic or a state.
_CONTAINER_NAMES = _CONTENT_NAMES | frozenset(
    """area articles bar block body bottom box buttons col column container form inner item items left links list
    outer panel posts right section slot stories thread title top unit wrap wrapper""".split()
)
_QUALIFIERS = frozenset(
    "cat category format has is no tag topic type with without".split()
)


class Zone(IntEnum):
    """The page region of a block, inferred from its enclosing markup."""

    ASIDE = 0
    FRAME = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    """A block of visible text. ``suspect`` means an enclosing element's name has an ambiguous boilerplate keyword.

    ``container`` is the id of the element that marks the block as content, or 0 if there is none. ``parent`` and
    ``grandparent`` are the ids of the block-level ancestors of the element that contains the text.
    """

    text: str
    link_share: float
    tag: str
    zone: Zone
    suspect: bool
    container: int
    parent: int
    grandparent: int


class _Element(NamedTuple):
    """An open element. ``header_of`` is set inside an article header, where only headings count as content."""

    tag: str = ""
    block_tag: str = ""
    zone: Zone = Zone.UNMARKED
    suspect: bool = False
    container: int = 0
    lineage: tuple[int, int, int] = (0, 0, 0)
    in_link: bool = False
    unseen: bool = False
    header_of: Zone | None = None
    is_block: bool = False


def parse_blocks(page: str) -> list[Block]:
    """Return the text blocks in document order, with character references decoded and whitespace collapsed.

    An inline element with a boilerplate name becomes a separate block if it appears between sentences.
    Inside a sentence or code, it is treated as ordinary text.
    """
    blocks: list[Block] = []
    stack, open_tags = [_Element()], Counter()
    fragments: list[tuple[str, _Element]] = []
    in_sentence = False

    def flush_block() -> None:
        nonlocal in_sentence
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            link_chars = sum(
                len(fragment.strip())
                for fragment, element in fragments
                if element.in_link
            )
            dominant = max(fragments, key=lambda entry: len(entry[0].strip()))[1]
            context = (
                dominant.block_tag,
                dominant.zone,
                dominant.suspect,
                dominant.container,
                *dominant.lineage[1:],
            )
            blocks.append(Block(text, min(1.0, link_chars / len(text)), *context))
        fragments.clear()
        in_sentence = False

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed = stack.pop()
            open_tags[closed.tag] -= 1
            if closed.is_block and fragments:
                flush_block()
            if closed.tag == tag:
                return

    def add_text(text: str) -> None:
        nonlocal in_sentence
        if text and not stack[-1].unseen:
            fragments.append((html.unescape(text), stack[-1]))
            if stripped := fragments[-1][0].rstrip():
                in_sentence = stripped[-1] not in SENTENCE_ENDS

    position = 0
    for element_id, token in enumerate(_TOKEN.finditer(page), 1):
        add_text(page[position : token.start()])
        position, tag = token.end(), (token[3] or "").lower()
        if tag in _BLOCK_TAGS:
            flush_block()
        elif tag == "br":
            add_text(" ")
        if token[2]:
            close_tag(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (token[4].endswith("/") and tag in _IGNORED_TAGS)
        ):
            if tag in _BLOCK_TAGS:
                close_tag("p")
            if tag == "a" or tag in _IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag:
                close_tag(tag)
            continues_text = tag not in _BLOCK_TAGS and (
                in_sentence or open_tags["pre"] + open_tags["code"] > 0
            )
            stack.append(
                _open_element(stack[-1], tag, token[4], element_id, continues_text)
            )
            open_tags[tag] += 1
            if stack[-1].is_block and fragments:
                flush_block()
    add_text(page[position:])
    flush_block()
    return blocks


def _open_element(
    parent: _Element,
    tag: str,
    attribute_text: str,
    element_id: int,
    continues_text: bool,
) -> _Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }
    style = attributes.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
    )
    names, is_suspect = (
        (set(), False)
        if continues_text or not attributes or tag in ("html", "body")
        else _parse_element_names(attributes)
    )

    heading_zone = parent.header_of
    if (
        parent.zone == Zone.ASIDE
        and tag != "main"
        or tag in _ASIDE_TAGS
        or names & _ASIDE_NAMES
    ):
        zone = Zone.ASIDE
    elif tag in ("article", "main") and not (
        names & _BOILERPLATE_NAMES and parent.zone >= Zone.MAIN
    ):
        zone = (
            Zone.ARTICLE
            if tag == "article" or parent.zone == Zone.ARTICLE
            else Zone.MAIN
        )
    elif tag in HEADINGS and (parent.header_of or "header" in names):
        zone = parent.header_of or parent.zone
    elif tag in _BOILERPLATE_TAGS or names & _BOILERPLATE_NAMES:
        zone = Zone.FRAME
        if parent.zone >= Zone.MAIN and (tag == "header" or "header" in names):
            heading_zone = parent.zone
    elif names & _CONTENT_NAMES and (parent.zone == Zone.UNMARKED or "main" in names):
        zone = max(Zone.MAIN, parent.zone)
    else:
        zone = parent.zone

    is_block = tag in _BLOCK_TAGS or zone <= Zone.FRAME < parent.zone
    starts_content = zone > max(parent.zone, Zone.UNMARKED) and tag not in HEADINGS
    return _Element(
        tag,
        tag if is_block else parent.block_tag,
        zone,
        not starts_content and (parent.suspect or is_suspect and is_block),
        element_id if starts_content else parent.container,
        (element_id, *parent.lineage[:2]) if is_block else parent.lineage,
        parent.in_link or tag == "a" and "href" in attributes,
        parent.unseen or is_hidden or tag in _IGNORED_TAGS,
        heading_zone,
        is_block,
    )


def _parse_element_names(attributes: dict[str, str]) -> tuple[set[str], bool]:
    """Return the keywords that classify an element, and whether any other name contains a boilerplate keyword.

    A name is classified by its last non-container word: ``comment-list`` is a comment section and ``google-ad``
    an ad, but ``related-work``, ``comments-open`` and ``tag-cookies`` are only flagged as suspect.
    """
    names, is_suspect = set(), False
    for name in " ".join(
        attributes.get(attribute, "")
        for attribute in ("class", "id", "role", "itemprop")
    ).split():
        words = [word.lower() for word in _NAME_PART.findall(name)]
        boilerplate_words = [
            word for word in words if word in _ASIDE_NAMES or word in _BOILERPLATE_NAMES
        ]
        specific_words = [word for word in words if word not in _CONTAINER_NAMES]
        if (
            words
            and words[0] not in _QUALIFIERS
            and (not boilerplate_words or specific_words[-1] in boilerplate_words)
        ):
            names.update(words)
        else:
            is_suspect |= bool(boilerplate_words)
    return names, is_suspect
