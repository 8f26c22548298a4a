"""Extract the main article from a web page by scoring its DOM tree.

1. Remove boilerplate: menus, adverts and similar elements identified by tag, role, class or ID.
2. Score each remaining paragraph by length and comma count, and propagate its points to ancestor
   containers with weights that decay with distance.
3. Score each container by its points, with a bonus if it is labelled as content or contains the
   headline, discounted by its link density.
4. Keep the highest-scoring container and any siblings that continue the article.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from enum import Enum
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, length

from crestcast.llm.frames import apply_text_udf, unwrap_columns, wrap_columns
from crestcast.llm.markup import BLOCKS, CONTAINERS, HEADINGS, ROOT, Element, Page

# Tags, ARIA roles and class/ID keywords used to classify page elements.
_IGNORED_TAGS = frozenset(
    "aside audio button canvas datalist dialog label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search "
    "toolbar".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense adv advert advertisement advertising adverts promo promoted "
    "promotion sponsor sponsored sponsors".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    "alert aside banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies "
    "copyright crumbs disclaimer discussion foot footer gdpr header legal login logo masthead menu "
    "modal nav navbar navigation newsletter notice notices notification overlay pager pagination "
    "popup rail recommended related replies reply respond search share sharing side sidebar signup "
    "social subscribe toolbar topbar trending widget widgets".split()
)
_CONTENT_WORDS = frozenset(
    "article blog body content entry main post prose story text".split()
)
_QUALIFIERS = frozenset(
    "category closed disabled enabled has is layout no open tag with without".split()
)

# Templates also use these names for the wrapper that holds the article next to a sidebar.
_SIDEBAR_WORDS = frozenset("rail side sidebar widget widgets".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_PART = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMAS = ",،、，"
_SENTENCE_ENDS = tuple(".!?。！？")

# Fraction of a paragraph's points propagated to each ancestor container, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CHARS_PER_POINT = 100
_SHORT_CHARS = 40
_PARAGRAPH_CHARS = 80
_LABEL_POINTS = 25
_HEADLINE_FACTOR = 1.5
_THREAD_FACTOR = 0.1
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.7


class _ExtractionMode(Enum):
    """Which parts of an element's text are eligible for extraction."""

    ALL, HEADINGS, NOTHING = range(3)


class _Paragraph(NamedTuple):
    block: int
    text: str
    link_chars: int
    n_links: int


def extract_articles(pages_df: DataFrame) -> DataFrame:
    """Extract the article from ``html``, adding ``paragraphs``, ``text`` and ``n_chars`` columns.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed; the article's own headings are kept. Character references are decoded, Unicode
    whitespace is collapsed to single spaces, and paragraphs are joined by a space in page order.

    Null, empty and boilerplate-only pages produce empty text. Malformed markup is parsed on a
    best-effort basis, and invalid UTF-8 bytes become the replacement character. Score ties go to
    the first container. Duplicate rows get the same result, and empty input produces no rows. No
    shuffle is needed. Pages of any size are parsed in full, using about 1 KB per element.
    """

    def extract_batch(html_batch: list[bytes]) -> list[list[list[str]]]:
        return [
            [
                extract_article_paragraphs(html.decode("utf-8-sig", "replace"))
                for html in html_batch
            ]
        ]

    wrapped_df = wrap_columns(pages_df, col("html").alias("text"))
    wrapped_df = wrapped_df.select(
        "doc",
        apply_text_udf(extract_batch, "paragraphs array<string>").alias("article"),
    )
    paragraphs = col("article.paragraphs")
    text = array_join(paragraphs, " ")
    return unwrap_columns(
        wrapped_df, paragraphs=paragraphs, text=text, n_chars=length(text).cast("long")
    )


def extract_article_paragraphs(html: str) -> list[str]:
    """Extract the article paragraphs from a single HTML page."""
    page = Page(html)
    labels = [_extract_labels(element) for element in page.elements]
    paragraphs = list(
        _iter_paragraphs(page, _assign_extraction_modes(page.elements, labels))
    )
    return _ScoredTree(page, labels, paragraphs).article() if paragraphs else []


def _extract_labels(element: Element) -> set[str]:
    """Tokenize an element's class names and ID, skipping modifiers such as ``has-sidebar``."""
    if not element.attributes:
        return set()
    label_attrs = ("class",) if element.tag in HEADINGS else ("class", "id")
    names = " ".join(element.attributes.get(attr, "") for attr in label_attrs).split()
    tokenized = (_NAME_WORD.findall(_GENERATED_PART.sub("", name)) for name in names)
    lowercased = ({word.lower() for word in words} for words in tokenized)
    return set().union(
        *(words for words in lowercased if words.isdisjoint(_QUALIFIERS))
    )


def _has_content_labels(labels: set[str]) -> bool:
    return bool(labels) and labels <= _CONTENT_WORDS


def _is_main(element: Element) -> bool:
    return "main" in (element.tag, element.attributes.get("role"))


def _is_ignored(element: Element) -> bool:
    attrs = element.attributes
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    is_hidden_by_style = "style" in attrs and bool(
        _INVISIBLE_STYLE.search(attrs["style"])
    )
    return element.tag in _IGNORED_TAGS or is_hidden or is_hidden_by_style


def _find_content_wrappers(
    elements: Sequence[Element], labels: Sequence[set[str]]
) -> set[int]:
    """Return the indices of elements that wrap the main content, regardless of their own labels.

    Includes layout columns that contain both the headline and a container labelled as content.
    """
    main_wrappers = set()
    headline_ancestors = set()
    content_ancestors = set()
    for idx in range(len(elements) - 1, ROOT, -1):
        element = elements[idx]
        has_headline = idx in headline_ancestors and element.tag in ("article", "form")
        if (
            _is_main(element)
            or has_headline
            or (element.tag == "form" and idx in content_ancestors)
        ):
            main_wrappers.add(idx)
        if idx in main_wrappers:
            main_wrappers.add(element.parent)
        if element.tag == "h1" or idx in headline_ancestors:
            headline_ancestors.add(element.parent)
        is_content = element.tag in CONTAINERS and _has_content_labels(labels[idx])
        if is_content or element.tag == "article" or idx in content_ancestors:
            content_ancestors.add(element.parent)
    common_ancestors = headline_ancestors & content_ancestors
    layout_wrappers = {
        i
        for i in common_ancestors
        if _get_boilerplate_markers(elements[i], labels[i]) <= _SIDEBAR_WORDS
    }
    return main_wrappers | layout_wrappers


def _get_boilerplate_markers(element: Element, labels: set[str]) -> set[str]:
    """Return the labels, tag and role that mark an element as boilerplate."""
    matched_labels = labels & (
        _BOILERPLATE_WORDS if element.tag in BLOCKS else _ADVERT_WORDS
    )
    role = element.attributes.get("role")
    return (
        matched_labels
        | ({element.tag} & _BOILERPLATE_TAGS)
        | ({role} & _BOILERPLATE_ROLES)
    )


def _assign_extraction_modes(
    elements: Sequence[Element], labels: Sequence[set[str]]
) -> list[_ExtractionMode]:
    """Assign each element a mode, excluding boilerplate except headings in an article's header."""
    wrappers = _find_content_wrappers(elements, labels)
    modes = [_ExtractionMode.ALL]
    is_in_article = [False]
    for idx, element in enumerate(elements[1:], 1):
        markers = _get_boilerplate_markers(element, labels[idx])
        mode = modes[element.parent]
        if _is_ignored(element):
            mode = _ExtractionMode.NOTHING
        elif markers and idx not in wrappers and mode is not _ExtractionMode.NOTHING:
            is_article_header = markers == {"header"} and is_in_article[element.parent]
            mode = (
                _ExtractionMode.HEADINGS
                if is_article_header
                else _ExtractionMode.NOTHING
            )
        modes.append(mode)
        is_in_article.append(element.tag == "article" or is_in_article[element.parent])
    return modes


def _iter_paragraphs(
    page: Page, modes: Sequence[_ExtractionMode]
) -> Iterator[_Paragraph]:
    elements = page.elements

    def should_extract(idx: int) -> bool:
        if modes[idx] is _ExtractionMode.HEADINGS:
            return elements[elements[idx].block].tag in HEADINGS
        return modes[idx] is _ExtractionMode.ALL

    text_nodes = (node for node in page.pieces if should_extract(node.element))
    for _, line in groupby(text_nodes, attrgetter("line")):
        line_nodes = list(line)
        if text := " ".join("".join(node.text for node in line_nodes).split()):
            link_texts = [
                node.text for node in line_nodes if elements[node.element].is_in_link
            ]
            links = [" ".join(words) for words in map(str.split, link_texts) if words]
            block = elements[line_nodes[0].element].block
            yield _Paragraph(block, text, sum(map(len, links)), len(links))


def _score_paragraph(text: str) -> float:
    """Score a paragraph: one base point (less if short), one per comma, plus a length bonus."""
    n_commas = sum(map(text.count, _COMMAS))
    return min(len(text) / _SHORT_CHARS, 1) + n_commas + len(text) / _CHARS_PER_POINT


class _ScoredTree:
    """A page's DOM tree with per-subtree text statistics and container ``scores``."""

    def __init__(
        self, page: Page, labels: Sequence[set[str]], paragraphs: Sequence[_Paragraph]
    ):
        self.elements = elements = page.elements
        self.labels = labels
        self.paragraphs = paragraphs
        self.title = page.title
        totals = [[0] * len(elements) for _ in range(4)]
        self.chars, self.link_chars, self.n_links, self.n_paragraphs = totals
        self.first = [len(paragraphs)] * len(elements)
        for position, (block, text, link_chars, n_links) in enumerate(paragraphs):
            self.first[block] = min(self.first[block], position)
            for total, increment in zip(totals, (len(text), link_chars, n_links, 1)):
                total[block] += increment
        for idx in range(len(elements) - 1, ROOT, -1):
            if self.chars[idx]:
                parent = elements[idx].parent
                self.first[parent] = min(self.first[parent], self.first[idx])
                for total in totals:
                    total[parent] += total[idx]
        self.filled = [idx for idx in range(1, len(elements)) if self.chars[idx]]
        self.in_thread = self._threads()
        self.points, self.own_points = self._passed_points()
        self.scores = self._scores()

    def article(self) -> list[str]:
        """Return the paragraphs of the best container and related siblings, excluding menus."""
        top_candidate = max(self.scores, key=lambda idx: (self.scores[idx], -idx))
        best_idx = self._widened(top_candidate)
        min_points = max(_SIBLING_POINTS, _SIBLING_SHARE * self.scores[top_candidate])
        selected = {best_idx, *self._continuations(best_idx, min_points)}
        for idx in self.filled:
            if self.elements[idx].parent in selected and not self._is_menu(idx):
                selected.add(idx)
        if self._is_menu(best_idx) and self.elements[best_idx].tag != "article":
            return []
        return [
            paragraph.text
            for paragraph in self.paragraphs
            if paragraph.block in selected
        ]

    def _link_density(self, idx: int) -> float:
        return self.link_chars[idx] / self.chars[idx]

    def _is_title(self, text: str) -> bool:
        return 2 * len(text) > len(self.title) and text in self.title

    def _kind(self, idx: int) -> tuple[int, str, str]:
        element = self.elements[idx]
        return element.parent, element.tag, element.attributes.get("class", "")

    def _threads(self) -> set[int]:
        """Detect unlabelled comment threads: similar siblings that each start with a byline."""

        def is_comment_candidate(idx: int) -> bool:
            block, first_text, *_ = self.paragraphs[self.first[idx]]
            is_label = len(first_text) < _SHORT_CHARS and not first_text.endswith(
                _SENTENCE_ENDS
            )
            is_byline = is_label and self.elements[block].tag not in HEADINGS
            is_item = self.elements[idx].tag in ("article", "div", "li")
            return is_item and is_byline and self.n_paragraphs[idx] > 1

        candidates = list(filter(is_comment_candidate, self.filled))
        signature_counts = Counter(map(self._kind, candidates))
        comment_chars = Counter()
        comments = {idx for idx in candidates if signature_counts[self._kind(idx)] > 1}
        for idx in comments:
            comment_chars[self.elements[idx].parent] += self.chars[idx]
        thread_wrappers = {
            idx
            for idx in comment_chars
            if self.chars[idx] - comment_chars[idx] < _SHORT_CHARS
        }
        for idx in self.filled:
            if self.elements[idx].parent in comments:
                comments.add(idx)
        return comments | thread_wrappers

    def _passed_points(self) -> tuple[Counter, Counter]:
        """Return each container's points from descendant paragraphs and from direct ones only."""
        elements = self.elements
        points = Counter()
        own_points = Counter()
        for paragraph in self.paragraphs:
            container = elements[paragraph.block].container
            paragraph_score = _score_paragraph(paragraph.text)
            if paragraph.block in self.in_thread:
                paragraph_score *= _THREAD_FACTOR
            if elements[paragraph.block].tag not in HEADINGS:
                own_points[container] += paragraph_score
            for weight in _ANCESTOR_WEIGHTS:
                points[container] += weight * paragraph_score
                if container == ROOT:
                    break
                container = elements[elements[container].parent].container
        return points, own_points

    def _scores(self) -> dict[int, float]:
        elements = self.elements
        labels = self.labels
        headline_containers = set()
        title_containers = set()
        for block, text, *_ in self.paragraphs:
            container = elements[block].container
            if elements[block].tag == "h1" and self.own_points[container]:
                headline_containers.add(container)
                if self._is_title(text):
                    title_containers.add(container)

        in_article, in_content = set(), set()
        for idx in (idx for idx in self.filled if idx not in self.in_thread):
            element = elements[idx]
            if element.tag == "article" or element.parent in in_article:
                in_article.add(idx)
            if (
                _is_main(element)
                or labels[idx] & _CONTENT_WORDS
                or element.parent in in_content
            ):
                in_content.add(idx)

        def score_container(idx: int) -> float:
            base_score = self.points[idx] * (
                _HEADLINE_FACTOR if idx in headline_containers else 1
            )
            n_labels = (2 if idx in in_article else idx in in_content) + (
                idx in title_containers
            )
            return (base_score + n_labels * _LABEL_POINTS) * (
                1 - self._link_density(idx)
            )

        return {idx: score_container(idx) for idx in self.points}

    def _widened(self, best_idx: int) -> int:
        """Return the enclosing ``article``, or else the outermost wrapper with the same text."""
        idx = outermost_idx = best_idx
        while idx != ROOT:
            if self.elements[idx].tag == "article":
                return idx
            idx = self.elements[idx].parent
            if self.chars[idx] == self.chars[best_idx]:
                outermost_idx = idx
        return outermost_idx

    def _continuations(self, best_idx: int, min_points: float) -> list[int]:
        """Return the siblings that continue the best container, plus any preceding headings."""
        if best_idx == ROOT:
            return []
        parent = self.elements[best_idx].parent
        siblings = [idx for idx in self.filled if self.elements[idx].parent == parent]
        selected = [
            idx for idx in siblings if self._continues(best_idx, idx, min_points)
        ]
        end_idx = max([best_idx, *selected])
        selected += [
            i for i in siblings if i < end_idx and self.elements[i].tag in HEADINGS
        ]
        return selected + self._boxed_headline(siblings, min([best_idx, *selected]))

    def _boxed_headline(self, siblings: Sequence[int], start_idx: int) -> list[int]:
        """Return the previous sibling if it is just the page title and the text lacks a heading."""
        prev_idx = max((idx for idx in siblings if idx < start_idx), default=start_idx)
        first_paragraph, prev_paragraph = (
            self.paragraphs[self.first[idx]] for idx in (start_idx, prev_idx)
        )
        is_headline = self.elements[
            prev_paragraph.block
        ].tag == "h1" and self._is_title(prev_paragraph.text)
        needs_heading = self.elements[first_paragraph.block].tag not in HEADINGS
        return (
            [prev_idx]
            if needs_heading and is_headline and self.n_paragraphs[prev_idx] == 1
            else []
        )

    def _continues(self, best_idx: int, idx: int, min_points: float) -> bool:
        if self._link_density(idx) > _PROSE_LINK_DENSITY or idx in self.in_thread:
            return False
        _, tag, class_name = signature = self._kind(idx)
        if self.elements[best_idx].tag == "article":
            is_long_enough = self.chars[idx] >= _SIBLING_SHARE * self.chars[best_idx]
            return signature == self._kind(best_idx) and is_long_enough
        if tag not in CONTAINERS:
            first_text = self.paragraphs[self.first[idx]].text
            return self.chars[idx] >= _PARAGRAPH_CHARS or first_text.endswith(
                _SENTENCE_ENDS
            )
        is_series = (
            bool(class_name) or tag == "section" or self.n_paragraphs[best_idx] == 1
        )
        # Count only direct paragraphs, so a list of nested containers (e.g. teasers) adds nothing.
        sibling_score = self.own_points[idx] + _LABEL_POINTS * _has_content_labels(
            self.labels[idx]
        )
        return (
            is_series and signature == self._kind(best_idx)
        ) or sibling_score >= min_points

    def _is_menu(self, idx: int) -> bool:
        is_list = self.elements[idx].tag in ("ol", "ul") or idx in self.scores
        is_link_dense = self._link_density(idx) > _MENU_LINK_DENSITY
        return is_list and is_link_dense and self.n_links[idx] > 1
