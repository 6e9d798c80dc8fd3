"""Tokenize arbitrary HTML into a balanced stream of block-level tags and text blocks."""

import functools
import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

OPEN, CLOSE, TEXT, LINKS = "open", "close", "#text", "#links"

# Deeper elements still end a text block, but only those that classify its content are emitted:
# boilerplate, articles, paragraphs and headings.
MAX_DEPTH = 64

# Wrappers are traversed recursively, so beyond this depth such elements are flattened to siblings.
MAX_SEMANTIC_TAG_DEPTH = MAX_DEPTH + 16

# A block with more than this fraction of its characters in links is classified as LINKS.
LINK_DENSITY_THRESHOLD = 0.7

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)

# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_LEAF_TAGS = HEADINGS | {"p"}
_TAGS_CLOSED_BY = {
    tag: {*_LEAF_TAGS, *_IMPLIED_END_TAGS.get(tag, ())} for tag in _BLOCK_TAGS
}
_SEMANTIC_TAGS = _LEAF_TAGS | {"article", "main"}

# Tags, and keywords in a class, id or role, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer footer header hidden "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)

# Text in inline elements labeled with these keywords is dropped. Other keywords, such as "comment",
# are not used here because they also mark up an article's own prose and code.
_FILTERABLE_INLINE_TAGS = frozenset("a ins small span".split())
_EXCLUDED_KEYWORDS = frozenset("ad ads advert advertisement hidden sponsored".split())
_ATTRIBUTE_PREFILTER = re.compile(r"(?:class|id|role|style)\s*=|hidden", re.IGNORECASE)

# Classes that describe an element's contents or topic, not its role: "with-sidebar", "tag-cookies".
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:has|with|without|no|overflow|category|tag)[-_A-Z]\S*"
)

# Matches comments, elements whose content is never rendered as text, tags, and declarations.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(script|style|title|textarea|noscript|template|iframe|svg|video|audio|canvas|datalist)
        (?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class _OpenElements:
    """A stack of all open elements that emits OPEN and CLOSE tokens, subject to depth limits."""

    def __init__(self):
        self.tags, self.counts = [], defaultdict(int)
        self._are_shown, self._labels = [], []

    def open(self, tag: str, label: str) -> Iterator[tuple[str, str]]:
        should_emit = (
            len(self.tags) < MAX_DEPTH or tag in _SEMANTIC_TAGS or is_furniture(label)
        )
        self.tags.append(tag)
        self.counts[tag] += 1
        self._are_shown.append(should_emit)
        if should_emit:
            if len(self._labels) >= MAX_SEMANTIC_TAG_DEPTH and tag not in _LEAF_TAGS:
                yield CLOSE, ""
            self._labels.append(label)
            yield OPEN, label

    def close(self) -> Iterator[tuple[str, str]]:
        tag = self.tags.pop()
        self.counts[tag] -= 1
        if self._are_shown.pop():
            self._labels.pop()
            yield CLOSE, ""
            if len(self._labels) >= MAX_SEMANTIC_TAG_DEPTH and tag not in _LEAF_TAGS:
                yield OPEN, self._labels[-1]


def tokenize(html: str) -> Iterator[tuple[str, str]]:
    """Yield (OPEN, label), (CLOSE, "") and (TEXT or LINKS, block) tokens.

    Within each block, inline tags are stripped, character references are decoded and whitespace is
    collapsed. Inline ads, form labels and hidden text are skipped, at most to the end of their
    block. Missing end tags are inserted, and unmatched end tags only end the current block.
    """
    parts = _MARKUP.split(html)
    elements = _OpenElements()
    fragments = [parts[0]]
    link_chars = 0
    in_link = False
    skip_stack = []
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        tag = tag and tag.lower()
        if tag in _BLOCK_TAGS or tag == "hr":
            skip_stack = []
            if fragments:
                yield from _emit_block_token(fragments, link_chars)
                fragments, link_chars = [], 0
            if slash and elements.counts[tag]:
                while elements.tags[-1] != tag:
                    yield from elements.close()
                yield from elements.close()
                in_link = False
            elif not slash and tag != "hr":
                while elements.tags and elements.tags[-1] in _TAGS_CLOSED_BY[tag]:
                    yield from elements.close()
                yield from elements.open(
                    tag, _build_label(tag, attributes) if attributes else tag
                )
        elif skip_stack and tag == skip_stack[0]:
            if slash:
                skip_stack.pop()
            else:
                skip_stack.append(tag)
        elif not (slash or skip_stack) and _is_excluded_element(tag, attributes):
            skip_stack = [tag]
        elif tag == "a":
            in_link = not slash and "href" in attributes.lower()
        elif tag == "br":
            fragments.append(" ")
        if text and not skip_stack:
            fragments.append(text)
            if in_link:
                link_chars += len(text.strip())
    yield from _emit_block_token(fragments, link_chars)
    while elements.tags:
        yield from elements.close()


@functools.lru_cache(maxsize=4096)
def is_furniture(label: str) -> bool:
    tag, *keywords = label.split(".")
    return tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)


def _emit_block_token(
    fragments: list[str], link_chars: int
) -> Iterator[tuple[str, str]]:
    text = "".join(fragments)
    if "&#" in text:
        # Truncate numeric references, since Python rejects integers with thousands of digits.
        fragments = [
            _OVERLONG_REFERENCE.sub(r"&#\1", fragment) for fragment in fragments
        ]
    if text := " ".join(
        ("".join(map(unescape, fragments)) if "&" in text else text).split()
    ):
        # Ignore separators such as pipes and commas so that menus are not classified as prose.
        is_links = link_chars and link_chars > LINK_DENSITY_THRESHOLD * len(
            re.sub(r"\W{2,}", "", text)
        )
        yield LINKS if is_links else TEXT, text


def _is_excluded_element(tag: str | None, attributes: str | None) -> bool:
    if (
        tag in _FILTERABLE_INLINE_TAGS
        and _ATTRIBUTE_PREFILTER.search(attributes)
        and attributes[-1] != "/"
    ):
        return not _EXCLUDED_KEYWORDS.isdisjoint(
            _build_label(tag, attributes).split(".")
        )
    return tag == "label"


@functools.lru_cache(maxsize=1024)
def _build_label(tag: str, attributes: str) -> str:
    """Build a dot-separated label from the tag and the keywords that describe its purpose.

    Digits are omitted because they vary, and heading ids because they usually repeat the text.
    """
    keywords = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "role") or (name == "id" and tag not in HEADINGS):
            cleaned = _MODIFIER_CLASS.sub("", value)
            keywords.update(
                word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", cleaned)
            )
        elif name == "hidden" or (
            name == "style" and re.search(r"display\s*:\s*none", value)
        ):
            keywords.add("hidden")
    return ".".join([tag, *sorted(keywords)])
