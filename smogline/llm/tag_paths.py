"""Extract the main text of web pages using tag-path ratios (Wu et al., 2013 and 2016).

An article's text blocks share a few root-to-leaf tag paths, and tend to be long and heavily punctuated.

1. *Aggregate* text length, punctuation and link text for each path of a page.
2. *Fuse* their ratios into one score per path.
3. *Smooth* the scores over the path tree, so that a headline, a list or a one-word paragraph inherits the score
   of the surrounding prose, while a notice elsewhere on the page does not.
4. *Threshold* at a fraction of the page's maximum score.

Each path segment is a tag with its class. Paths through elements marked as boilerplate, such as `nav` or
`div.comments`, are not scored, since a reader's comment can have the same ratios as the article.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from smogline.llm.html_blocks import HEADING_TAGS, LAYOUT_TAGS, Block, Element, Page

# The fraction of the page's highest smoothed score that a path must reach to be selected.
THRESHOLD = 0.7

# Tags, and keywords in classes, ids and roles, that mark an element as boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_WORDS = {
    "ad",
    "ads",
    "adsbygoogle",
    "advert",
    "advertisement",
    "advertising",
    "alert",
    "banner",
    "breadcrumb",
    "breadcrumbs",
    "comment",
    "commentlist",
    "comments",
    "complementary",
    "consent",
    "contentinfo",
    "cookie",
    "cookies",
    "copyright",
    "dialog",
    "discussion",
    "foot",
    "footer",
    "gdpr",
    "header",
    "login",
    "masthead",
    "menu",
    "modal",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "notice",
    "pagination",
    "popup",
    "promo",
    "recommended",
    "related",
    "replies",
    "reply",
    "share",
    "side",
    "sidebar",
    "signup",
    "social",
    "sponsor",
    "sponsored",
    "subscribe",
    "teaser",
    "toolbar",
    "topbar",
    "widget",
}

_PLAIN_TEXT_TAGS = {"p", "div", "section", *HEADING_TAGS} - {"h1"}
_PUNCTUATION = ".,;:!?…。、，；：！？،؟।"
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar", "tag-social" or "post-header" contain a keyword but do not indicate boilerplate.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|(?:article|entry|post)[-_]+header)|\d+"
)

# The average block length at which a path gets half the full prose weight.
_MIN_PROSE_LENGTH = 40
_MAX_LINK_DENSITY = 0.6
_HEADLINE_BONUS = 4
# The Gaussian kernel's bandwidth, measured in containers between two paths.
_SMOOTHING = 0.5
_SMOOTHING_RADIUS = 2


@dataclass(eq=False, slots=True)
class TagPath:
    """A tag path from the root, with aggregate statistics for the text blocks at that path."""

    tag: str
    # The nearest enclosing container ("box"): an element used for page layout rather than text structure.
    outer: "TagPath | None" = None
    is_box: bool = True
    is_furniture: bool = False
    in_article: bool = False
    has_headline: bool = False
    elements: int = 0
    blocks: int = 0
    length: int = 0
    punctuation: int = 0
    linked: int = 0
    children: dict[tuple, "TagPath"] = field(default_factory=dict)

    @property
    def box(self) -> "TagPath":
        """The container of this path's blocks. Repeated containers with one block each are treated as paragraphs."""
        is_paragraph = self.elements > 1 and self.blocks <= self.elements
        return (
            self if not self.outer or self.is_box and not is_paragraph else self.outer
        )

    @property
    def block_length(self) -> float:
        return self.length / self.blocks

    def fused(self) -> float:
        """Return the fused score: length and punctuation per container, weighted by block length and non-link text."""
        text_score = math.sqrt(self.length * (self.punctuation + 1)) / self.box.elements
        prose_weight = (
            self.block_length
            / (self.block_length + _MIN_PROSE_LENGTH)
            * (1 - self.linked / self.length) ** 2
        )
        return (
            text_score
            * prose_weight
            * (_HEADLINE_BONUS if self.box.has_headline or self.in_article else 1)
        )


def _is_boilerplate(
    element: Element, names: str, in_article: bool, page_size: int
) -> bool:
    markers = (
        BOILERPLATE_WORDS.intersection(
            map(str.lower, _NAME_WORD_PATTERN.findall(names))
        )
        | {element.tag} & BOILERPLATE_TAGS
    )
    if not markers or element.tag == "main" or markers == {"header"} and in_article:
        return False
    may_wrap_page = (
        element.tag in ("div", "form", "section", "article") or not element.closed
    )
    contains_article = (
        "main" in element.holds
        or "h1" in element.holds
        and 2 * element.size > page_size
    )
    return not (may_wrap_page and contains_article)


def build_tag_paths(page: Page) -> dict[Element, TagPath]:
    """Map every element to its tag path and aggregate the page's block statistics by path."""
    body = page.elements[0]
    paths = {body: TagPath(body.tag, elements=1)}
    unnamed = {body}
    for index, element in enumerate(page.elements[1:]):
        parent_path = paths[element.parent]
        names = _IGNORED_NAME_PATTERN.sub("", element.names)
        is_boilerplate = parent_path.is_furniture or _is_boilerplate(
            element, names, parent_path.in_article, body.size
        )
        # When wrappers have no class, id or role, page regions can only be distinguished by position.
        if (
            not names
            and element.parent in unnamed
            and element.tag not in ("article", "main")
        ):
            unnamed.add(element)
        position = (
            index
            if element in unnamed and element.tag in LAYOUT_TAGS and element.holds
            else None
        )
        key = element.tag, names, is_boilerplate, position
        if key not in parent_path.children:
            parent_path.children[key] = TagPath(
                element.tag,
                outer=parent_path if parent_path.is_box else parent_path.outer,
                is_box=element.tag in LAYOUT_TAGS
                or element.tag == "section"
                and element.has_class,
                is_furniture=is_boilerplate,
                in_article=parent_path.in_article or element.tag == "article",
            )
        path = paths[element] = parent_path.children[key]
        path.elements += 1
        path.has_headline |= "h1" in element.holds
    for block in page.blocks:
        path = paths[block.element]
        path.blocks += 1
        path.length += len(block.text)
        path.linked += block.linked
        path.punctuation += (
            0 if path.is_furniture else sum(map(block.text.count, _PUNCTUATION))
        )
    return paths


def _iter_enclosing_containers(container: TagPath) -> Iterator[tuple[TagPath, int]]:
    """Yield the container and its nearby ancestors with their distance. Nesting within an article adds no distance."""
    distance = 0
    while container and distance <= _SMOOTHING_RADIUS:
        yield container, distance
        distance += not (container.outer and container.outer.in_article)
        container = container.outer


def smooth_scores(paths: list[TagPath]) -> dict[TagPath, float]:
    """Return each path's smoothed score, weighting nearby fused scores by a Gaussian of their container distance."""

    def kernel(distance: float) -> float:
        return math.exp(-(distance**2) / (2 * _SMOOTHING**2))

    raw_scores = Counter()
    propagated_scores = Counter()
    for path in paths:
        raw_scores[path.box] += path.fused()
    for container, score in raw_scores.items():
        for ancestor, distance in _iter_enclosing_containers(container):
            propagated_scores[ancestor] += score * kernel(distance)

    # A container nested directly in a text counts as part of it if it has structured content or prose-length blocks.
    prose_length = max(paths, key=TagPath.fused).block_length
    affinities = Counter()
    containers = {path: path if path.is_box else path.outer for path in paths}
    for path, path_container in containers.items():
        similarity = (
            path.block_length / prose_length if path.tag in _PLAIN_TEXT_TAGS else 1
        )
        affinities[path_container] = min(1, max(affinities[path_container], similarity))
    smoothed_scores = {
        path_container: max(
            propagated_scores[container] * kernel(max(distance - discount, 0))
            for distance, (container, _) in enumerate(
                _iter_enclosing_containers(path_container)
            )
        )
        for path_container, discount in affinities.items()
    }
    return {
        path: smoothed_scores[path_container]
        for path, path_container in containers.items()
    }


def extract_main_blocks(html: str, threshold: float = THRESHOLD) -> list[Block]:
    """Return the main content blocks of a page in document order."""
    page = Page(html)
    paths = build_tag_paths(page)
    blocks = [block for block in page.blocks if not paths[block.element].is_furniture]
    if not blocks:
        return []
    scores = smooth_scores(
        list(dict.fromkeys(paths[block.element] for block in blocks))
    )
    min_score = threshold * max(scores.values())
    selected_paths = {
        path
        for path, score in scores.items()
        if score >= min_score > 0
        and (path.linked <= _MAX_LINK_DENSITY * path.length or path.tag == "h1")
    }
    main_blocks = [block for block in blocks if paths[block.element] in selected_paths]
    if main_blocks and main_blocks[0].element.tag not in HEADING_TAGS:
        # The headline is often one container level above the body text.
        nearby_containers = {
            container
            for container, _ in _iter_enclosing_containers(
                paths[main_blocks[0].element].box
            )
            if container.outer
        }
        preceding_blocks = blocks[
            : next(
                index for index, block in enumerate(blocks) if block is main_blocks[0]
            )
        ]
        headlines = [block for block in preceding_blocks if block.element.tag == "h1"]
        if headlines and any(
            container in nearby_containers
            for container, _ in _iter_enclosing_containers(
                paths[headlines[-1].element].box
            )
        ):
            main_blocks.insert(0, headlines[-1])
    return main_blocks


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each row's `page_id` and `url`, the main `text` extracted from its full `html`, and its length `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null, empty and boilerplate-only pages yield an empty text. Regions with tied scores are all kept. Rows are
    processed independently without a shuffle, so null ids and duplicate rows are preserved. Other columns are
    ignored, and empty input gives empty output.
    """

    @arrow_udf("STRING")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        articles = (
            extract_main_blocks(html.as_py() or "", threshold) for html in html_batch
        )
        return pa.array(
            ("\n".join(block.text for block in blocks) for blocks in articles),
            pa.string(),
        )

    extracted = pages.select(
        "page_id",
        "url",
        main_text_udf(make_valid_utf8(pages["html"].cast("string"))).alias("text"),
    )
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")
