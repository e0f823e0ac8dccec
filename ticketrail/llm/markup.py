"""A lenient HTML parser that tokenizes a page into tags and text nodes in linear time."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML elements grouped by parsing behaviour.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_BLOCK_TAGS = set(
    "address article blockquote caption center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 header li "
    "main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# All other elements share one kind, so custom tags cannot grow the vocabulary beyond a few hundred token kinds.
_TAG_KINDS = {name: name for name in _VOID_TAGS | _INLINE_TAGS | _BLOCK_TAGS}
_CLOSED_BY = {
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr"}),
}

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sharing sidebar social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Keywords that identify the article and its container on pages without landmark elements.
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
_HINT_ATTRIBUTES = {"class", "id", "role"}
LABEL_ATTRIBUTE = "data-main-text"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<({'|'.join(_RAW_TEXT_TAGS)})(?![^\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS = re.compile(r"(?:^|[-_])(?:has|with|no|without|tag|category)[-_]")
_LONG_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Token(NamedTuple):
    """A tag, whose ``text`` is a space at a block boundary, or a text node with its word count in ``words``.

    ``kind`` is the tag, or the enclosing element for a text node. ``zone`` is ``in`` or ``out`` of the page's
    article landmark, or empty if there is none. ``is_content`` is the training label, or None on unlabelled pages.
    """

    kind: str
    zone: str
    text: str
    words: int
    is_content: bool | None


@dataclass(eq=False)
class _Element:
    """An HTML element. The ``words`` and ``titles`` counts exclude descendants; ``is_furniture`` flags boilerplate."""

    name: str
    parent: "_Element | None" = None
    holder: str = "body"
    is_landmark: bool = False
    is_named_content: bool = False
    is_furniture: bool = False
    is_labelled: bool = False
    in_story: bool = False
    in_code: bool = False
    in_article: bool = False
    titles: int = 0
    words: int = 0


def tokenize_page(html: str) -> list[Token]:
    """Tokenize a page, dropping scripts, styles and comments and keeping only the outer tags of boilerplate."""
    elements = [_Element("body")]
    fragments = list(_parse_fragments(html, elements))
    has_article = _classify_elements(elements)
    has_labels = any(element.is_labelled for element in elements)
    # A landmark with less than half of the prose may be a teaser, which would mislabel the real article as non-content.
    prose = (
        (element, words)
        for element, kind, _, words in fragments
        if kind != "a" and not element.is_furniture
    )
    infer_labels = (
        has_article
        and sum(words if element.in_article else -words for element, words in prose)
        >= 0
    )
    tokens = []
    for element, kind, text, words in fragments:
        if element.is_furniture:
            if element.parent.is_furniture or not kind.startswith("<"):
                continue
            kind = "<furniture>"
        zone = ("in" if element.in_article else "out") if has_article else ""
        label = (
            element.is_labelled
            if has_labels
            else element.in_article if infer_labels else None
        )
        tokens.append(Token(kind, zone, text, words, label))
    return tokens


def _parse_fragments(
    html: str, elements: list[_Element]
) -> Iterator[tuple[_Element, str, str, int]]:
    """Yield the element, kind, text and word count of each fragment, appending new elements to ``elements``."""
    stack = elements[:1]
    open_counts = defaultdict(int)
    offset = 0

    def emit_tag(element: _Element, slash: str) -> tuple:
        return (
            element,
            f"<{slash}{_TAG_KINDS.get(element.name, 'other')}>",
            "" if element.name in _INLINE_TAGS else " ",
            0,
        )

    def close_element() -> tuple:
        open_counts[stack[-1].name] -= 1
        return emit_tag(stack.pop(), "/")

    def emit_text(raw: str) -> tuple:
        text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        words = len(text.split())
        stack[-1].words += words
        return stack[-1], stack[-1].holder, text, words

    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            yield emit_text(html[offset : match.start()])
        offset = match.end()
        _, closing, name, attributes = match.groups()
        name = (name or "").lower()
        if name in ("", "html", "head", "body"):
            continue
        if closing and open_counts[name]:
            while stack[-1].name != name:
                yield close_element()
            yield close_element()
        elif closing:
            yield emit_text("" if name in _INLINE_TAGS else " ")
        else:
            ends_paragraph = (
                name not in _INLINE_TAGS
                and name not in _VOID_TAGS
                and name not in ("button", "select", "svg")
            )
            while (ends_paragraph and open_counts["p"]) or name in _CLOSED_BY.get(
                stack[-1].name, ()
            ):
                yield close_element()
            elements.append(_open_element(name, attributes, stack[-1]))
            yield emit_tag(elements[-1], "")
            if (
                name not in _VOID_TAGS
                and not attributes.endswith((" /", '"/', "'/"))
                and attributes != "/"
            ):
                stack.append(elements[-1])
                open_counts[name] += 1
    if offset < len(html):
        yield emit_text(html[offset:])


def _open_element(name: str, raw_attributes: str, parent: _Element) -> _Element:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE.findall(raw_attributes)
    }
    # Ignore hints on headings, whose ids repeat their text, and in code blocks, whose classes are syntax highlighting.
    has_hints = not _HINT_ATTRIBUTES.isdisjoint(attributes)
    hints = (
        _extract_hints(attributes)
        if has_hints and not parent.in_code and not re.fullmatch("h[1-6]", name)
        else set()
    )
    boilerplate_hints = (hints & _BOILERPLATE_WORDS) | ({name} & _BOILERPLATE_TAGS)
    if parent.in_story:
        # A header inside an article contains its title, so it is not boilerplate.
        boilerplate_hints.discard("header")
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    is_landmark = name in ("article", "main") or attributes.get("role") == "main"
    return _Element(
        name,
        parent,
        holder=(
            parent.holder
            if name in _INLINE_TAGS and name != "a"
            else _TAG_KINDS.get(name, "other")
        ),
        is_landmark=is_landmark,
        is_named_content=bool(hints & _CONTENT_WORDS),
        is_furniture=bool(boilerplate_hints) or is_hidden,
        is_labelled=parent.is_labelled or LABEL_ATTRIBUTE in attributes,
        in_story=parent.in_story or is_landmark or bool(hints & _ARTICLE_WORDS),
        in_code=parent.in_code or name in ("pre", "code"),
        titles=name in ("h1", "main"),
    )


def _extract_hints(attributes: dict[str, str]) -> set[str]:
    names = " ".join(attributes.get(key, "") for key in _HINT_ATTRIBUTES).split()
    hint_text = " ".join(name for name in names if not _STATE_CLASS.search(name))
    return {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", hint_text)}


def _classify_elements(elements: Sequence[_Element]) -> bool:
    """Flag boilerplate and article elements in place, and return whether the page has an article landmark."""
    root, *descendants = elements
    words, titles = _count_words_and_titles(elements, with_furniture=True)
    for element in descendants:
        # A form or div that contains every title and most of the words is a page wrapper, not boilerplate.
        is_wrapper = (
            0 < titles[element] == titles[root] and 2 * words[element] > words[root]
        )
        is_wrapper &= element.name in ("form", "div")
        element.is_furniture = element.parent.is_furniture or (
            element.is_furniture and not is_wrapper
        )

    words, titles = _count_words_and_titles(elements, with_furniture=False)
    candidates = [
        element
        for element in descendants
        if words[element] and not element.is_furniture
    ]
    landmarks = [element for element in candidates if element.is_landmark] or [
        element
        for element in candidates
        if element.is_named_content
        and 0 < titles[element] == titles[root]
        and 2 * words[element] > words[root]
    ]
    if not landmarks:
        return False
    max_words = max(words[element] for element in landmarks)

    def score_landmark(element: _Element) -> tuple:
        # An <article> is more specific than its enclosing <main>, so prefer it unless it is only a teaser.
        has_title = titles[element] > 0
        return (
            element.name == "article"
            and (has_title or 2 * words[element] >= max_words),
            has_title,
            words[element],
        )

    article = max(landmarks, key=score_landmark)
    for element in descendants:
        element.in_article = element is article or element.parent.in_article
    return True


def _count_words_and_titles(
    elements: Sequence[_Element], with_furniture: bool
) -> tuple[dict[_Element, int], dict[_Element, int]]:
    """Return the word and title counts of each element, including its descendants."""
    words = {element: element.words for element in elements}
    titles = {element: element.titles for element in elements}
    for element in elements[:0:-1]:
        if with_furniture or not element.is_furniture:
            words[element.parent] += words[element]
            titles[element.parent] += titles[element]
    return words, titles
