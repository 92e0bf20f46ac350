"""HTML tokenization into a flat sequence of tags and text, with context inherited from ancestors.

Tags and attribute values are only used to assign tokens to zones. The extractor's weights
determine how each zone is scored.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Page zones inferred from markup. FURNITURE is boilerplate, HINTED is possible boilerplate inside
# an article, and BESIDE is unmarked text on a page that has a marked article.
ARTICLE, FURNITURE, HINTED, UNMARKED, BESIDE = (
    "article furniture hinted unmarked beside".split()
)

# HTML element categories.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select textarea".split()
)

# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords used in class, id and role attributes. The generic ones also occur in headlines.
GENERIC_BOILERPLATE_NAMES = set(
    "alert banner consent copyright dialog menu modal notice related share sharing social".split()
)
WRAPPER_NAMES = {"sidebar", "widget"}
BOILERPLATE_NAMES = (
    GENERIC_BOILERPLATE_NAMES
    | WRAPPER_NAMES
    | set(
        "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary "
        "contentinfo cookie cookies disqus footer gdpr header masthead nav navbar navigation "
        "newsletter pager pagination popup promo replies reply respond signup sponsor sponsored "
        "subscribe toolbar topbar".split()
    )
)
ARTICLE_NAMES = set("article content entry main post story".split())
LAYOUT_NAMES = ARTICLE_NAMES | set(
    "area articles bar block body bottom box button buttons container icons item items left link "
    "links list media news page panel posts reader right section site stories text thread tools "
    "top user wrap wrapper".split()
)

# Modifier classes such as ``has-sidebar`` or ``tag-social`` do not identify an element's role.
DESCRIPTIVE_CLASS = re.compile(r"\S*\b(?:has|with|without|no|tag|category)[-_]\S*")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Score multiplier for finding the content container. Applied to text under a headline, and again
# to text marked as content outside any boilerplate.
CONTENT_FACTOR = 10


@dataclass(eq=False)
class Mark:
    """An element classified by its tag or attributes, with the length of its own plain text.

    ``box`` is the index of the outermost enclosing element in the same ``zone``.
    """

    tag: str = ""
    claim: str | None = None
    is_content: bool = False
    may_wrap: bool = False
    parent: "Mark | None" = None
    letters: int = 0
    has_headline: bool = False
    zone: str = UNMARKED
    box: int = 0
    in_article_tag: bool = False


class Context(NamedTuple):
    """An element's tag and inherited state: mark, nearest block, and link and hidden flags."""

    tag: str = ""
    mark: Mark | None = None
    block: str = "body"
    linked: bool = False
    unseen: bool = False


class Token(NamedTuple):
    """A text node with HTML entities decoded, or a start or end tag if ``text`` is None."""

    context: Context
    text: str | None = None


def tokenize(html: str) -> list[Token]:
    """Return the visible tokens of a page. Unclosed elements are closed with their ancestors."""
    parser = _HTMLTokenizer()
    # Treat marked sections as comments, as browsers do; HTMLParser raises on unknown ones.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    _assign_zones(parser.marks)
    return parser.tokens


def get_token_zones(tokens: list[Token]) -> list[str]:
    """Return each token's zone. An ``<article>`` takes priority over enclosing content elements."""
    zones = [token.context.mark.zone for token in tokens]
    content = [
        i for i, zone in enumerate(zones) if zone == ARTICLE and has_words(tokens[i])
    ]
    if not content:
        return zones
    in_article = [i for i in content if tokens[i].context.mark.in_article_tag]
    headlines = [i for i in content if tokens[i].context.block == "h1"]
    start, stop = 0, len(tokens)
    if in_article and not (headlines and headlines[0] > in_article[-1]):
        outside = [
            i for i, token in enumerate(tokens) if not token.context.mark.in_article_tag
        ]
        stop = next((i for i in outside if i > in_article[-1]), stop)
        if headlines and headlines[0] >= in_article[0]:
            start = max((i + 1 for i in outside if i < in_article[0]), default=0)
    inner_map = {UNMARKED: BESIDE}
    outer_map = {UNMARKED: BESIDE, ARTICLE: BESIDE, HINTED: FURNITURE}
    return [
        (inner_map if start <= i < stop else outer_map).get(z, z)
        for i, z in enumerate(zones)
    ]


def has_words(token: Token) -> bool:
    """Return whether the token contains non-whitespace text."""
    return bool(token.text) and not token.text.isspace()


def text_blocks(tokens: list[Token]) -> list[tuple[range, str]]:
    """Return the token range and text of each non-empty block."""
    blocks, parts, start = [], [], 0
    for i, (context, text) in enumerate([*tokens, Token(Context("body"))]):
        if text is None and context.tag in BLOCK_TAGS:
            if block := " ".join("".join(parts).split()):
                blocks.append((range(start, i), block))
            parts, start = [], i + 1
        elif text:
            parts.append(text)
    return blocks


class _HTMLTokenizer(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.tokens: list[Token] = []
        self.marks = [Mark()]
        self._open = [Context(mark=self.marks[0])]
        self._open_tags: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        to_close = (
            IMPLIED_END_TAGS.get(tag, set()) | {"p"}
            if tag in BLOCK_TAGS and tag != "br"
            else ()
        )
        while self._open[-1].block in to_close:
            self.handle_endtag(self._open[-1].block)
        parent, attributes = self._open[-1], dict(attrs)
        hidden = "hidden" in attributes or HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        if mark := _classify_element(tag, attributes, parent.mark):
            self.marks.append(mark)
        context = Context(
            tag,
            mark or parent.mark,
            tag if tag in BLOCK_TAGS else parent.block,
            parent.linked or tag == "a",
            parent.unseen or tag in INVISIBLE_TAGS or bool(hidden),
        )
        self._emit_tag(context)
        if tag not in VOID_TAGS:
            self._open.append(context)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            context = self._open.pop()
            self._open_tags[context.tag] -= 1
            self._emit_tag(context)

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if not context.unseen:
            self.tokens.append(Token(context, data))
            if context.block == "h1":
                context.mark.has_headline = True
            elif not context.linked:
                context.mark.letters += len(data.strip())

    def _emit_tag(self, context: Context) -> None:
        parent_mark = self._open[-1].mark
        if context.mark is not parent_mark and context.mark.claim == ARTICLE:
            # Score an article's boundary tags in the parent zone to penalize spans that leave it.
            context = context._replace(mark=parent_mark)
        if not context.unseen:
            self.tokens.append(Token(context))


def _classify_element(
    tag: str, attributes: dict[str, str | None], parent: Mark
) -> Mark | None:
    is_content = tag in ("article", "main")
    candidate_zones = set()
    may_wrap = True
    # A header inside an article contains the headline, so it is not boilerplate.
    ignored_names = {"header"} if parent.is_content else set()
    if tag in BOILERPLATE_TAGS and tag not in ignored_names:
        candidate_zones = {FURNITURE}
        may_wrap = tag == "form"
    attr_text = " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    )
    if attr_text and tag not in ("html", "body", "main"):
        names = DESCRIPTIVE_CLASS.sub("", attr_text).split()
        is_prose = tag not in ("div", "ul", "ol") or "section" in names
        for name in names:
            parts = {part.lower() for part in NAME_PART.findall(name)} - ignored_names
            matched = parts & BOILERPLATE_NAMES
            unknown = parts - BOILERPLATE_NAMES - LAYOUT_NAMES
            if not matched:
                is_content |= bool(parts & ARTICLE_NAMES)
            elif not (unknown and is_prose and matched <= GENERIC_BOILERPLATE_NAMES):
                candidate_zones.add(FURNITURE)
                may_wrap &= bool(unknown) or matched <= WRAPPER_NAMES
            elif tag in BLOCK_TAGS:
                candidate_zones.add(HINTED)
    if not candidate_zones and not is_content:
        return None
    initial_zone = (
        FURNITURE if FURNITURE in candidate_zones else ARTICLE if is_content else HINTED
    )
    return Mark(tag, initial_zone, is_content, may_wrap, parent)


def _assign_zones(marks: list[Mark]) -> None:
    """Assign a zone to each mark in place. The first mark is the document root."""
    wrapper = _find_content_container(marks)
    while wrapper:
        if wrapper.claim == FURNITURE:
            wrapper.claim = ARTICLE if wrapper.is_content else None
        wrapper = wrapper.parent
    for i, mark in enumerate(marks[1:], 1):
        in_boilerplate = mark.parent.zone == FURNITURE and mark.tag != "main"
        non_article_hint = mark.claim == HINTED and mark.parent.zone == UNMARKED
        mark.zone = (
            FURNITURE
            if in_boilerplate or non_article_hint
            else mark.claim or mark.parent.zone
        )
        mark.box = mark.parent.box if mark.zone == mark.parent.zone else i
        mark.in_article_tag = mark.tag == "article" or mark.parent.in_article_tag


def _find_content_container(marks: list[Mark]) -> Mark:
    """Return the boilerplate element that outscores the rest of the page as content, or the root.

    Some sites wrap the entire page in a form, or in a container named after its sidebar.
    """
    root = marks[0]
    containers = {None: root}
    in_content = set()
    with_headline = set()
    total_chars, content_chars = Counter(), Counter()
    for mark in marks:
        container = root if mark.tag == "main" else containers[mark.parent]
        if container and mark.claim == FURNITURE:
            container = mark if mark.may_wrap else None
        containers[mark] = container
        total_chars[container] += mark.letters
        if mark.is_content or mark.parent in in_content and container is not mark:
            in_content.add(mark)
            content_chars[container] += mark.letters
        if mark.has_headline:
            with_headline.add(container)

    def score_container(container: Mark) -> int:
        factor = CONTENT_FACTOR if container in with_headline else 1
        if container is root:
            return factor * (total_chars[root] + CONTENT_FACTOR * content_chars[root])
        return factor * content_chars[container] or total_chars[container] * (
            container in with_headline
        )

    return max(filter(None, total_chars), key=score_container)
