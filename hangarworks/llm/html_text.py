"""Main text extraction from HTML using composite text density (Sun, Song and Liao, 2011)."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import compress
from string import digits

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML tags grouped by their role in text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"", *"p pre blockquote ul ol dl hgroup header".split()}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby
    s samp small span strike strong sub sup time tt u var""".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate an advert or other boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog discussion foot footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup recommended related replies reply
    respond share sharing sidebar signup social subscribe toolbar topbar""".split()
)
# Headings of comment, teaser and advert sections, in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader )?comments|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|\d+ (?:comment|responses?|reply|replies)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|advertisement|anzeige|publicité|publicidad",
    re.IGNORECASE,
)
_ARTICLE_WORDS = frozenset("article entry main post story".split())
# Modifier classes such as has-sidebar describe an element's state rather than its role.
_MODIFIER_CLASS = re.compile(
    r"(?:^|\s)(?:has|no|with|without|tag|category|format)[-_]\S*|[-_](?:with|no)[-_]\S*"
    r"|(?:comments|sidebar|sharing|ads)[-_](?:open|closed|enabled|disabled|allowed)\b"
)
_ATTRIBUTE_TOKEN = re.compile(r"(?<![A-Z\d])[A-Z]?[a-z][a-z\d]*|[A-Z\d][A-Za-z\d]*")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def main_text(html: Column | str) -> Column:
    """Extract article text, removing menus, notices, adverts, forms, scripts, comments and markup.

    Character references are decoded, whitespace within a block (including non-breaking spaces and
    `<br>`) is collapsed to one space, and blocks are joined in document order by a blank line.

    Returns an empty string for null or empty pages and pages with no article. Malformed markup is
    parsed leniently, with no limit on length or depth. Density ties resolve to the first subtree.
    Rows are processed independently without a shuffle, so duplicate rows, other columns and empty
    tables need no special handling.
    """

    @F.arrow_udf("string")
    def extract_all(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py() or "") for page in pages),
            pa.string(),
            size=len(pages),
        )

    return extract_all(F.make_valid_utf8(html))


def extract_main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    nodes = _PageParser(html).nodes
    _compute_densities(nodes)
    candidates = [node for node in nodes if node.chars and not node.is_furniture]
    if not candidates:
        return ""
    path = [max(candidates, key=lambda node: _score_article_candidate(node, nodes[0]))]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    return "\n\n".join(
        _iter_text_blocks(_select_article_nodes(path, threshold), threshold)
    )


@dataclass(eq=False)
class _Node:
    """A block element, or a text node if `tag` is empty. Counts include all descendants."""

    tag: str
    parent: "_Node | None"
    classes: str = ""
    text: str = ""
    children: list["_Node"] = field(default_factory=list)
    is_furniture: bool = False
    is_suspect: bool = False
    in_article: bool = False
    has_title: bool = False
    is_with_title: bool = False
    titled_article: "_Node | None" = None
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


class _PageParser(HTMLParser):
    """Parse a page into `nodes` in document order, flattening inline markup but counting links."""

    def __init__(self, html: str):
        super().__init__()
        self.current = _Node("body", None)
        self.nodes = [self.current]
        self.open, self.open_unseen = Counter(), Counter()
        self.unseen: list[str] = []
        self.pieces: list[str] = []
        self.in_link = False
        self.link_chars = 0
        self.link_tags = 0
        self.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")))
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._end_run()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the standard parser may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if self.current.tag == "p" and tag in _PROSE_TAGS:
            self._end_unseen_inline()
        if self.unseen:
            self.open_unseen[tag] += 1
            if tag == self.unseen[0]:
                self.unseen.append(tag)
        elif tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "br":
                self.pieces.append(" ")
            elif tag == "hr":
                self._end_run()
        elif tag in _NON_TEXT_TAGS or (
            tag in _INLINE_TAGS and _is_hidden_or_advert(attributes)
        ):
            self.unseen.append(tag)
            self.open_unseen.clear()
        elif tag == "a":
            self.in_link = "href" in attributes
            self.link_tags += self.in_link
        elif tag not in _INLINE_TAGS:
            self._open(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen and self.open_unseen[tag]:
            self.open_unseen[tag] -= 1
        elif self.open[tag]:
            self._end_unseen_inline()
        if self.unseen:
            if tag == self.unseen[0]:
                self.unseen.pop()
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "a":
            self.in_link = False
        elif self.open[tag]:
            self._end_run()
            self.in_link = False
            while self._close() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if self.in_link else 0

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_run()
        while self.current.tag == "p" or self.current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        classes = attributes.get("class", "")
        node = self.current = self._add(
            tag, classes=classes, has_title=tag in ("h1", "main")
        )
        tokens = set() if tag in _HEADING_TAGS else _tokenize_attributes(attributes)
        node.in_article = node.parent.in_article or bool(
            {tag, *tokens - {"main"}} & _ARTICLE_WORDS
        )
        is_page_header = "header" in {tag, *tokens} and not node.in_article
        node.is_furniture = tag in _BOILERPLATE_TAGS or _is_hidden(attributes)
        node.is_suspect = (
            tag == "form" or is_page_header or bool(tokens & _BOILERPLATE_WORDS)
        )
        self.open[tag] += 1

    def _close(self) -> str:
        tag, self.current = self.current.tag, self.current.parent
        self.open[tag] -= 1
        return tag

    def _end_unseen_inline(self) -> None:
        """Close an unclosed hidden inline element so that it hides no text beyond its block."""
        if self.unseen and self.unseen[0] in _INLINE_TAGS:
            self.unseen.clear()

    def _end_run(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            text_node = self._add(
                "",
                text=text,
                chars=len(text),
                link_chars=min(self.link_chars, len(text)),
            )
            text_node.tags = text_node.link_tags = self.link_tags
        self.pieces, self.link_chars, self.link_tags = [], 0, 0

    def _add(self, tag: str, **fields) -> _Node:
        node = _Node(tag, self.current, **fields)
        self.current.children.append(node)
        self.nodes.append(node)
        return node


def _tokenize_attributes(attributes: dict[str, str]) -> set[str]:
    values = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    return {
        token.lower().rstrip(digits)
        for token in _ATTRIBUTE_TOKEN.findall(_MODIFIER_CLASS.sub("", values))
    }


def _is_hidden_or_advert(attributes: dict[str, str]) -> bool:
    return _is_hidden(attributes) or bool(
        _tokenize_attributes(attributes) & _ADVERT_WORDS
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _has_boilerplate_heading(node: _Node) -> bool:
    """Return whether a non-article block starts with a heading such as "12 Comments"."""
    if not node.children or node.has_title or node.tag == "article":
        return False
    first = node.children[0]
    text = (
        first.children[0].text if first.tag in _HEADING_TAGS and first.children else ""
    )
    return bool(_BOILERPLATE_HEADING.fullmatch(text))


def _compute_densities(nodes: list[_Node]) -> None:
    """Set each node's density and sum of child densities, treating boilerplate as link text."""
    body, descendants = nodes[0], nodes[1:]
    for node in reversed(descendants):
        node.parent.chars += node.chars
        node.parent.has_title |= node.has_title
    for node in descendants:
        # A form, or a layout container named after its sidebar, may wrap the whole article.
        wraps_page = (
            node.has_title and node.tag != "header" and 2 * node.chars > body.chars
        )
        node.is_furniture |= node.parent.is_furniture or (
            node.is_suspect and not wraps_page
        )
        node.is_furniture |= _has_boilerplate_heading(node)
        has_h1_child = any(child.tag == "h1" for child in node.children)
        node.is_with_title = node.parent.is_with_title or has_h1_child
        is_titled_article = node.tag == "article" and node.has_title
        node.titled_article = node if is_titled_article else node.parent.titled_article
    for node in reversed(descendants):
        if node.is_furniture:
            node.link_chars, node.link_tags = node.chars, node.tags
        node.parent.link_chars += node.link_chars
        node.parent.link_tags += node.link_tags
        node.parent.tags += node.tags + bool(node.tag)
    page_link_ratio = max(body.link_chars, 1) / max(body.chars, 1)
    for node in nodes:
        node.density = _composite_density(node, page_link_ratio)
        if node.parent and not node.is_furniture:
            node.parent.density_sum += node.density


def _composite_density(node: _Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled to penalize link characters and link tags."""
    if node.chars == node.link_chars:
        return 0.0
    n_tags = max(node.tags, 1)
    link_weight = node.chars / (node.chars - node.link_chars) * node.link_chars
    base = math.log(link_weight + page_link_ratio * node.chars + math.e)
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.link_tags, 1)
    )
    return node.chars / n_tags * math.log(inverse_link_ratio, base)


def _score_article_candidate(node: _Node, body: _Node) -> float:
    """Score a subtree as the article, boosting nodes in the title's container over long comments.

    A titled `<article>` triples the weight if it has at least a third of the page's non-link text.
    A smaller one may be a teaser, so its weight decreases proportionally, to a minimum of 1.
    Layout containers are penalized because their summed density can exceed a short article's.
    """
    weight = 3 if node.is_with_title else 1
    if article := node.titled_article:
        text_ratio = (article.chars - article.link_chars) / max(
            body.chars - body.link_chars, 1
        )
        weight = max(3 * weight * min(3 * text_ratio, 1), 1)
    return node.density_sum * weight / (3 if _is_layout(node) else 1)


def _is_layout(node: _Node) -> bool:
    """Return whether a non-article block has no direct prose and has a child with a link list."""
    has_prose = any(
        child.tag in _PROSE_TAGS and child.density for child in node.children
    )
    return (
        not has_prose
        and not node.in_article
        and any(map(_has_link_list, node.children))
    )


def _select_article_nodes(path: list[_Node], threshold: float) -> list[_Node]:
    """Return the densest subtree, `path[0]`, and any siblings along `path` that continue it.

    If the subtree is inside an `<article>`, that whole element is selected.
    """
    start_level = next(
        (level for level, node in enumerate(path) if node.tag == "article"), 0
    )
    selected = [path[start_level]]
    for level in range(start_level, len(path) - 1):
        node, parent = path[level], path[level + 1]
        has_title = any(subtree.has_title for subtree in selected)
        at_boundary = (
            has_title or parent.tag == "body" or path[start_level].tag == "article"
        )
        include_prose = node.tag in _PROSE_TAGS or not at_boundary
        index = parent.children.index(node)
        previous = parent.children[index - 1]
        is_site_name = parent.tag == "body" and previous.tag != "h1"
        is_title_candidate = previous.has_title and previous.tag != "article"
        is_title = is_title_candidate and not (
            previous.link_chars or has_title or is_site_name
        )
        mask = [
            (sibling.tag in _PROSE_TAGS and include_prose)
            or (i == index - 1 and is_title)
            or (
                i != index
                and sibling.density >= threshold
                and _is_continuation(sibling, path[: level + 1])
            )
            for i, sibling in enumerate(parent.children)
        ]
        before = compress(parent.children[:index], mask)
        after = parent.children[index + 1 :]
        selected = [*before, *selected, *compress(after, mask[index + 1 :])]
    return selected


def _is_continuation(sibling: _Node, path: list[_Node]) -> bool:
    """Return whether `sibling` repeats the tags and classes along `path` to the densest subtree.

    Generic markup without classes is a weak signal, so such a match must also have at least half
    the density sum and no link list, which would suggest a sidebar or footer.
    """
    candidates = [sibling]
    for step in reversed(path):
        matches = [
            node
            for node in candidates
            if (node.tag, node.classes) == (step.tag, step.classes)
        ]
        candidates = [child for node in matches for child in node.children]
    is_distinctive = any(step.classes or step.tag in ("section", "li") for step in path)
    content_tags = {child.tag for child in path[0].children if child.density}
    return any(
        (
            is_distinctive
            or (
                2 * node.density_sum >= path[0].density_sum and not _has_link_list(node)
            )
        )
        and any(
            child.tag in content_tags and child.tag != "div" for child in node.children
        )
        for node in matches
    )


def _iter_text_blocks(roots: list[_Node], threshold: float) -> Iterator[str]:
    """Yield the text under `roots`, skipping boilerplate and link lists at or below `threshold`."""
    stack = roots[::-1]
    while stack:
        node = stack.pop()
        if not node.is_furniture and not (
            node.density <= threshold and _is_link_list(node)
        ):
            if node.text:
                yield node.text
            stack.extend(reversed(node.children))


def _has_link_list(node: _Node) -> bool:
    return any(child.link_tags > 1 and _is_link_list(child) for child in node.children)


def _is_link_list(node: _Node) -> bool:
    """Return whether a block is mostly link text, excluding titles and paragraphs of prose."""
    if (
        node.tag in _HEADING_TAGS
        or node.has_title
        or (node.tag == "p" and node.density > 0)
    ):
        return False
    content = [child for child in node.children if not child.is_furniture]
    return sum(2 * child.link_chars - child.chars for child in content) > 0
