"""Main content extraction from web pages using tag-path ratios (based on Wu et al., 2013).

Text blocks with the same tag path from the root have the same role in a page. For each path, total
text length and punctuation count are divided by the number of blocks and by the number of distinct
parent elements. The four ratios are combined into one score, which is smoothed over the path tree
so that a heading or list inherits the score of its sibling paragraphs. Paths that score at least a
given fraction of the page's maximum are selected as main content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.corpus import read_table, repartition_if_small, sanitize_text
from salesmart.llm.html_blocks import Block, Element, parse_page
from salesmart.llm.tasks import map_batches
from salesmart.llm.texts import blocks

THRESHOLD = 0.3

# Tags, and words in a class, role or id attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion footer
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sidebar signup social sponsor sponsored subscribe widget""".split()
)
# Names such as "has-sidebar" or "tag-social", and names on headings, don't indicate boilerplate.
_LAYOUT_PREFIXES = frozenset("category has layout no tag with without".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that divide a page into regions, as opposed to those that only format body text.
_REGION_TAGS = frozenset("article center div form header main section td".split())
# Fraction of a score that smoothing carries across a region boundary, outside and inside an article.
_ACROSS_REGIONS, _WITHIN_ARTICLE = 0.2, 0.9
# Score multipliers for text inside semantic content tags, and in the article containing the title.
_SEMANTIC_TAG_WEIGHTS = {"main": 10, "article": 4}
_TITLED_ARTICLE_WEIGHT = 10_000

_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?…。，、；：！？،؟।]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class _TagPath:
    """A tag path and the aggregate statistics of its blocks.

    ``passage`` is the fraction of a score propagated between this path and its parent.
    """

    parent: _TagPath | None = None
    passage: float = 1
    in_article: bool = False
    emphasis: float = 1
    blocks: int = 0
    holders: set[Element | None] = field(default_factory=set)
    length: float = 0
    linked: float = 0
    punctuation: float = 0
    score: float = 0

    def extended(self, tag: str, is_wrapper: bool) -> _TagPath:
        decay = _WITHIN_ARTICLE if self.in_article else _ACROSS_REGIONS
        tag_weight = (
            _TITLED_ARTICLE_WEIGHT
            if tag == "article" and is_wrapper
            else _SEMANTIC_TAG_WEIGHTS.get(tag, 1)
        )
        return _TagPath(
            self,
            passage=decay if tag in _REGION_TAGS else 1,
            in_article=self.in_article or tag == "article",
            emphasis=min(
                self.emphasis * (1 if self.in_article else tag_weight),
                _TITLED_ARTICLE_WEIGHT,
            ),
        )

    def count(self, block: Block) -> None:
        self.blocks += 1
        self.holders.add(block.element.parent)
        link_density = 0 if block.element.tag == "h1" else block.link_share
        self.linked += len(block.text) * link_density
        self.length += len(block.text) * (1 - link_density)
        self.punctuation += len(_PUNCTUATION_PATTERN.findall(block.text)) * (
            1 - link_density
        )

    def unlinked_share(self) -> float:
        return self.length / (self.length + self.linked)

    def fused_ratios(self) -> float:
        per_block, per_parent = (
            self.length / count * (1 + self.punctuation / count)
            for count in (self.blocks, len(self.holders))
        )
        # An article's paragraphs share a parent, whereas each reader comment has its own.
        return self.emphasis * per_block**0.25 * per_parent**0.75


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the main content blocks joined by spaces in page order, or an empty string if none."""
    elements, page_blocks = parse_page(html)
    path_by_element = _build_tag_paths(elements)
    page_blocks = [block for block in page_blocks if block.element in path_by_element]
    for block in page_blocks:
        path_by_element[block.element].count(block)

    paths = list(dict.fromkeys(path_by_element.values()))
    text_paths = [path for path in paths if path.length]
    for path in text_paths:
        path.score = path.fused_ratios()
    _smooth_scores(paths)

    min_score = threshold * max(path.score for path in paths)
    content_paths = {
        path for path in text_paths if path.score * path.unlinked_share() >= min_score
    }
    return " ".join(
        block.text
        for block in page_blocks
        if path_by_element[block.element] in content_paths
    )


def _build_tag_paths(elements: list[Element]) -> dict[Element, _TagPath]:
    """Map each element outside boilerplate to its tag path, with parents before their children.

    A path segment is a tag plus its class, role and id names. Unnamed regions are distinguished by
    their child tags, or by position if they are direct children of the root.
    """
    root, *descendants = elements
    path_by_element = {root: _TagPath()}
    path_cache = {}
    wrappers = _find_content_wrappers(elements)
    child_tags = defaultdict(set)
    for element in descendants:
        child_tags[element.parent].add(element.tag)
    for element in descendants:
        parent_path = path_by_element.get(element.parent)
        label = element.names
        if (
            parent_path is None
            or element not in wrappers
            and _is_boilerplate(element.tag, element.names)
        ):
            continue
        if not label and element.tag in _REGION_TAGS:
            label = (
                element if element.parent is root else frozenset(child_tags[element])
            )
        path_key = (parent_path, element.tag, label)
        if path_key not in path_cache:
            path_cache[path_key] = parent_path.extended(
                element.tag, element in wrappers
            )
        path_by_element[element] = path_cache[path_key]
    return path_by_element


def _find_content_wrappers(elements: list[Element]) -> set[Element]:
    """Return ``main`` elements, titles and their ancestors, which never count as boilerplate.

    A title is an ``h1`` inside an ``article`` or a ``form``, since some sites wrap pages in a form.
    """
    wrappers, title_containers = set(), set()
    for element in elements:
        if element.tag in ("article", "form") or element.parent in title_containers:
            title_containers.add(element)
        if element.tag == "main" or element.tag == "h1" and element in title_containers:
            while element is not None and element not in wrappers:
                wrappers.add(element)
                element = element.parent
    return wrappers


@lru_cache(maxsize=4096)
def _is_boilerplate(tag: str, names: str) -> bool:
    if tag in _HEADING_TAGS:
        return False
    for name in names.split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if (
            not _BOILERPLATE_WORDS.isdisjoint(words)
            and words[0] not in _LAYOUT_PREFIXES
        ):
            return True
    return tag in _BOILERPLATE_TAGS


def _smooth_scores(paths: list[_TagPath]) -> None:
    """Propagate maximum scores up and then down the path tree, decaying at each region boundary."""
    for path in reversed(paths[1:]):
        path.parent.score = max(path.parent.score, path.score * path.passage)
    for path in paths[1:]:
        path.score = max(path.score, path.parent.score * path.passage)


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the `main_text` of its ``html`` as ``text``.

    There is no limit on page length or nesting depth. Null, empty or textless HTML gives an empty
    ``text``, and sections with tied scores are all kept. Null ids, null URLs and duplicate rows
    are preserved. Other columns are ignored.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, html_docs in blocks(batches, "html"):
            texts = [
                main_text(html.decode("utf-8-sig"), threshold) for html in html_docs
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )
    return map_batches(
        repartition_if_small(pages),
        extract_batches,
        "page_id long, url string, text string",
    )


def query_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
