"""Split HTML pages into leaf text blocks and extract features from their ancestors and text."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np

# HTML elements grouped by role.
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNSEEN = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_FURNITURE = set(
    "aside button dialog footer form header menu nav select textarea".split()
)
_CONTAINERS = set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure hgroup hr legend li main ol p pre section summary table td th tr ul".split()
)
_BLOCKS = _HEADINGS | _FURNITURE | _CONTAINERS
# Maps a start tag to the elements with optional end tags that it implicitly closes.
_ENDED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in class, id and role attributes that indicate boilerplate or main content.
_FURNITURE_NAMES = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion disqus foot footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_CONTENT_NAMES = set("article content entry main post story".split())
# Modifier classes such as has-sidebar or tag-social do not describe the element's own role.
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)

# As in a browser, unterminated markup extends to the end of the page. A regex branch therefore
# cannot fail once entered, which guarantees linear-time parsing.
_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (?P<raw>script|style|textarea|title)(?=[\s>])(?![^<>]*/>).*?(?:</(?P=raw)\b[^>]*>?|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?|))*)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*(?:=\s*("[^"]*"?|'[^']*'?|\S*))?""")
# Truncate numeric character references: Python rejects integers with thousands of digits, and
# eight digits are already outside the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")

TAGS = sorted(_BLOCKS - {"body", "hr"})
_TAG_BITS = {tag: 1 << bit for bit, tag in enumerate(TAGS)}
_WORD_STEPS = (1, 3, 7, 15, 31, 63)
FEATURES = (
    *TAGS,
    *("furniture", "in_landmark", "outside_landmark"),
    *(f"over_{n}_words" for n in _WORD_STEPS),
    *(
        "some_links",
        "all_links",
        "link_item",
        "sentence_end",
        "copyright",
        "near_longest",
        "bias",
    ),
)
COLUMN = {name: column for column, name in enumerate(FEATURES)}


class ElementContext(NamedTuple):
    """Context that text inherits from its enclosing element and that element's ancestors.

    ``landmark`` is 2 inside an article and 1 inside any other element marked as main content.
    ``furniture`` counts the enclosing boilerplate elements, such as menus, sidebars and forms.
    """

    tag: str = ""
    block_tag: str = ""
    tag_bits: int = 0
    landmark: int = 0
    furniture: int = 0
    link: bool = False
    unseen: bool = False


class TextBlock(NamedTuple):
    """Text between block boundaries, with whitespace collapsed and character references decoded."""

    text: str
    link_share: float
    context: ElementContext


class _BlockParser:
    def __init__(self):
        self.blocks: list[TextBlock] = []
        self._stack = [ElementContext()]
        self._open = Counter()
        self._parts = []
        self._linked = 0
        self._owner = None

    def start_tag(self, tag: str, attrs: dict[str, str]) -> None:
        """Open an element after closing any elements that its start tag implicitly ends."""
        if tag in _BLOCKS and not (
            self._stack[-1].unseen and self._stack[-1].tag != "p"
        ):
            self.end_block()
            self._close("p")
            while self._stack[-1].block_tag in _ENDED_BY.get(tag, ()):
                self._close(self._stack[-1].block_tag)
        if tag == "br":
            self._parts.append(" ")
        elif tag not in _VOID:
            child = _build_child_context(self._stack[-1], tag, attrs)
            if child.furniture != self._stack[-1].furniture:
                self.end_block()
            self._stack.append(child)
            self._open[tag] += 1

    def end_tag(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its descendants."""
        current = self._stack[-1]
        self._close(tag)
        if (
            tag in _BLOCKS
            and not current.unseen
            or current.furniture != self._stack[-1].furniture
        ):
            self.end_block()

    def text(self, data: str) -> None:
        """Buffer the visible text between two tags."""
        context = self._stack[-1]
        if data and not context.unseen:
            data = unescape(
                _OVERLONG_REFERENCE.sub(r"\1", data) if "&#" in data else data
            )
            self._parts.append(data)
            if context.link:
                self._linked += len(data.strip())
            if self._owner is None and not data.isspace():
                self._owner = context

    def end_block(self) -> None:
        """Flush the buffered text into a block."""
        if self._owner is not None and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(TextBlock(text, self._linked / len(text), self._owner))
        self._parts, self._linked, self._owner = [], 0, None

    def _close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            self._open[self._stack.pop().tag] -= 1


def _build_child_context(
    parent: ElementContext, tag: str, attrs: dict[str, str]
) -> ElementContext:
    names = set()
    is_hidden = parent.unseen or tag in _UNSEEN
    if attrs and tag not in ("html", "body"):
        is_hidden |= "hidden" in attrs or bool(
            _NOT_DISPLAYED.search(attrs.get("style", ""))
        )
        # Ignore classes on inline elements within running text, as they only affect styling.
        if tag in _BLOCKS or parent.block_tag not in ("p", "pre", "li", *_HEADINGS):
            attr_text = " ".join(
                attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
            )
            names = set(
                map(str.lower, _NAME_PART.findall(_MODIFIER.sub("", attr_text)))
            )
    boilerplate_depth = parent.furniture + (
        tag in _FURNITURE or not names.isdisjoint(_FURNITURE_NAMES)
    )
    is_headline = tag == "h1" and parent.landmark == 2 and parent.block_tag == "header"
    is_main = tag == "main" or not (
        boilerplate_depth or names.isdisjoint(_CONTENT_NAMES)
    )
    return ElementContext(
        tag,
        tag if tag in _BLOCKS else parent.block_tag,
        parent.tag_bits | _TAG_BITS.get(tag, 0),
        2 if tag == "article" else max(parent.landmark, is_main),
        0 if tag == "main" else boilerplate_depth - is_headline,
        parent.link or tag == "a",
        is_hidden,
    )


def split_blocks(html: str | None) -> list[TextBlock]:
    """Return the visible, non-empty leaf blocks in document order."""
    parser = _BlockParser()
    html = (html or "").lstrip("\ufeff")
    position = 0
    for markup in _MARKUP.finditer(html):
        parser.text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attrs = markup.groups()
        if tag and not closing:
            pairs = _ATTRIBUTE.findall(attrs)
            parser.start_tag(
                tag.lower(), {key.lower(): value.strip("\"'") for key, value in pairs}
            )
        if tag and (closing or attrs[-2:] in ("/", " /", '"/', "'/")):
            parser.end_tag(tag.lower())
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks


def extract_block_features(pages: list[list[TextBlock]]) -> np.ndarray:
    """Return a boolean matrix with one row per block and one column per entry in ``FEATURES``."""
    rows = []
    for blocks in pages:
        wrapper_depth = _find_boilerplate_wrappers([block.context for block in blocks])
        candidates = (
            c
            for _, link_density, c in blocks
            if c.furniture <= wrapper_depth and link_density < 1
        )
        landmark = max((context.landmark for context in candidates), default=0)
        max_length = max((len(block.text) for block in blocks), default=0)
        rows += [
            (
                context.tag_bits,
                text.count(" ") + 1,
                context.furniture != wrapper_depth,
                0 < landmark <= context.landmark and context.furniture == wrapper_depth,
                context.landmark < landmark,
                link_density > 0.3,
                link_density > 0.8,
                link_density > 0.8 and context.block_tag == "li",
                text[-1] in ".!?…。",
                "©" in text,
                3 * len(text) > max_length,
                True,
            )
            for text, link_density, context in blocks
        ]
    if not rows:
        return np.zeros((0, len(FEATURES)), bool)
    tag_bits, n_words, structure, rest = np.split(
        np.array(rows, np.int64), [1, 2, 5], axis=1
    )
    tags = tag_bits >> np.arange(len(TAGS)) & 1
    return np.hstack([tags > 0, structure > 0, n_words > _WORD_STEPS, rest > 0])


def _find_boilerplate_wrappers(contexts: list[ElementContext]) -> int:
    """Return the main content's boilerplate depth if every block is inside boilerplate, else 0.

    This handles pages that are wrapped entirely in an element such as a form.
    """
    if not all(context.furniture for context in contexts):
        return 0
    return min(
        (context.furniture for context in contexts if context.landmark), default=0
    )


def is_marked_as_main(features: np.ndarray) -> np.ndarray:
    """Return a mask of the blocks that the page's markup identifies as main content."""
    return features[:, COLUMN["in_landmark"]] & ~features[:, COLUMN["link_item"]]


def augment_markup(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly perturb a labelled page's markup features to avoid overfitting to any single one."""
    features = features.copy()
    main_indices = np.flatnonzero(labels)
    if rng.random() < 0.5:
        # Simulate the same main content marked up with different tags.
        features[main_indices, COLUMN["p"]] = False
        choices = (
            "",
            "div",
            "section div",
            "ul li",
            "table tr td",
            "blockquote p",
            "pre",
            "h2",
        )
        for block_idx, choice in zip(
            main_indices, rng.choice(choices, len(main_indices))
        ):
            features[block_idx, [COLUMN[tag] for tag in choice.split()]] = True
    if rng.random() < 0.4:
        landmark_features = ("article", "main", "in_landmark", "outside_landmark")
        features[:, COLUMN["div"]] |= features[:, COLUMN["in_landmark"]]
        features[:, [COLUMN[name] for name in landmark_features]] = False
    if len(main_indices) and rng.random() < 0.2:
        # Simulate a print view, which contains only the main content.
        features = features[main_indices]
        labels = labels[main_indices]
    elif rng.random() < 0.5:
        features[:, COLUMN["div"]] |= features[:, COLUMN["furniture"]]
        features[:, [COLUMN[name] for name in ("furniture", *_FURNITURE)]] = False
    elif len(main_indices):
        # Insert hard negatives, since reader comments and teasers resemble the main content.
        negatives = features[rng.choice(main_indices, 3)]
        negatives[:, COLUMN["furniture"]], negatives[:, COLUMN["in_landmark"]] = (
            True,
            False,
        )
        positions = [rng.choice(main_indices) + 1] * len(negatives)
        features = np.insert(features, positions, negatives, axis=0)
        labels = np.insert(labels, positions, False)
    return features, labels
