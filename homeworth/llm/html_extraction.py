"""Extract the main text of web pages using text-to-tag ratios (after Weninger, Hsu and Han, 2010).

A streaming parser splits each page into lines, one per text block, without building a DOM tree.
The text-to-tag ratios of the lines are smoothed with a Gaussian kernel and split into two clusters;
the elements enclosing the lines of the high cluster are the content regions. The article consists
of the region with the most dense text (boosted if it is an article element or follows the title),
its matching siblings and adjacent dense regions. Regions are kept whole, which preserves short
paragraphs, headings and lists.

Link text and text that the markup identifies as boilerplate (menus, footers, adverts and so on) do
not count towards the ratios. On pages without such markup, extraction relies on the ratios alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from homeworth.llm import corpus
from homeworth.llm.arrays import in_slices

SMOOTHING_LINES = 1.0

# Weight multiplier for dense text in an article element, applied again to the region after the title.
_HINT_WEIGHT = 5

# HTML tag categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset("article body center div html main section td".split())
_ROOT_TAGS = frozenset(["", "html", "body"])
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _BOILERPLATE_TAGS,
    _HEADING_TAGS,
    "address blockquote caption dd details dl dt fieldset figcaption figure hr li ol p pre summary "
    "table th tr ul".split(),
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# Modifier classes, such as "has-sidebar", describe what an element has or lacks, not what it is.
_MODIFIER_CLASS_PATTERN = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(
    pages: DataFrame, smoothing: float = SMOOTHING_LINES
) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each input row of ``page_id, url, html``.

    Blocks are separated by a blank line, character references are decoded and whitespace is
    collapsed. ``smoothing`` is the standard deviation of the Gaussian kernel, in lines. HTML that
    is null or has no content yields an empty string. Null ids, null URLs and duplicate rows pass
    through. No shuffle is needed.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    corpus.prepare_workers(pages.sparkSession)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "html"):
            texts = [
                extract_text_from_html(html, smoothing)
                for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = pages.selectExpr(
        "page_id",
        "string(url) AS url",
        "make_valid_utf8(coalesce(string(html), '')) AS html",
    )
    extracted_df = input_df.mapInArrow(
        extract_batches, input_df.withColumnRenamed("html", "text").schema
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def extract_text_from_html(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Extract the main text from a single HTML page."""
    lines = _LineParser.read(html)
    ratios = np.array([line.ratio for line in lines])
    if not ratios.any():
        return ""
    # Use a log scale so that one very long paragraph cannot dominate the high cluster.
    log_ratios = np.log1p(ratios)
    smoothed = _gaussian_smooth(log_ratios, smoothing)
    threshold = _kmeans_threshold(smoothed)
    is_dense = (smoothed >= threshold) & (log_ratios >= threshold)
    is_dense[log_ratios.argmax()] = True
    title_idx = next((idx for idx, line in enumerate(lines) if line.is_title), None)
    dense_lines = list(compress(lines, is_dense))
    regions = _select_article_regions(
        dense_lines, None if title_idx is None else lines[title_idx]
    )

    depth_deltas = np.zeros(len(lines) + 1, int)
    for region in regions:
        depth_deltas[region.first_line] += 1
        depth_deltas[region.end_line] -= 1
    is_content = np.cumsum(depth_deltas)[:-1] > 0
    if regions[0].tag in _ROOT_TAGS:
        is_content &= is_dense | [line.block.box is regions[0] for line in lines]
    is_sparse = smoothed < threshold
    is_boundary = _exclude_isolated_lines(
        [line.is_link or line.block.is_furniture for line in lines], is_sparse
    )
    start, end = _expand_to_adjacent_regions(
        regions[0], lines, is_dense, is_boundary, title_idx
    )
    is_content[start : regions[0].first_line] = is_content[
        regions[0].end_line : end
    ] = True
    # Keep isolated links in the high cluster as content; treat other links as navigation.
    is_content &= ~_exclude_isolated_lines([line.is_link for line in lines], is_sparse)
    if (
        title_idx is not None
        and title_idx < regions[0].first_line
        and regions[0].tag != "article"
    ):
        is_content[title_idx] |= lines[title_idx].block.box in (
            regions[0].outer,
            regions[0].outer.outer,
        )
    content_lines = (
        line for line in compress(lines, is_content) if not line.block.is_furniture
    )
    return "\n\n".join(line.text for line in content_lines)


def _exclude_isolated_lines(mask: list[bool], is_sparse: np.ndarray) -> np.ndarray:
    """Return ``mask`` with high-cluster lines cleared unless an adjacent line is also flagged."""
    padded = np.array([False, *mask, False])
    return padded[1:-1] & (padded[:-2] | padded[2:] | is_sparse)


def _gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def _kmeans_threshold(values: np.ndarray) -> float:
    """Return the threshold between two k-means clusters, with the low centroid fixed at zero."""
    threshold, n_high = values.max() / 2, 0
    while len(high_cluster := values[values >= threshold]) > n_high:
        threshold = high_cluster.mean() / 2
        n_high = len(high_cluster)
    return threshold


def _select_article_regions(
    dense_lines: list[_Line], title: _Line | None
) -> list[_Element]:
    """Return the highest-weighted region of the dense lines, followed by its matching siblings."""
    weights = Counter()
    for line in dense_lines:
        is_article = line.region.tag == "article"
        weights[line.region] += line.n_unlinked_chars * (
            _HINT_WEIGHT if is_article else 1
        )
    if title:
        max_weight = max(weights.values())
        candidates = [
            region for region in weights if weights[region] * _HINT_WEIGHT >= max_weight
        ]
        if title_region := next(
            (r for r in candidates if r.end_line > title.block.end_line), None
        ):
            weights[title_region] *= _HINT_WEIGHT
    main_region = max(weights, key=weights.get)
    siblings = (
        region
        for region in weights
        if region is not main_region and region.kind == main_region.kind
    )
    return [
        main_region,
        *(
            region
            for region in siblings
            if not _is_other_article(region, main_region, title)
        ),
    ]


def _is_other_article(
    region: _Element, main_region: _Element, title: _Line | None
) -> bool:
    return (
        region.tag == main_region.tag == "article"
        and title is not None
        and title.block.box is main_region
    )


def _expand_to_adjacent_regions(
    main_region: _Element,
    lines: list[_Line],
    is_dense: np.ndarray,
    is_boundary: np.ndarray,
    title_idx: int | None,
) -> tuple[int, int]:
    """Return the line range of ``main_region`` and adjacent dense regions, regardless of CSS class.

    Expansion stops at a boundary line, above the title, or at a region that starts with a link,
    as user comments typically do.
    """
    start = main_region.first_line
    end = main_region.end_line
    title = None if title_idx is None else lines[title_idx]
    candidate_indices = np.flatnonzero(is_dense).tolist()
    if title and title.block.box.tag == "article":
        candidate_indices = sorted({*candidate_indices, title_idx})
    for idx in candidate_indices:
        if idx >= end:
            region = lines[idx].region
            is_disjoint = region.first_line >= end
            span_start, span_end = (
                (region.first_line, region.end_line) if is_disjoint else (idx, idx + 1)
            )
            is_unrelated = lines[span_start].is_link or _is_other_article(
                region, main_region, title
            )
            if is_unrelated or is_boundary[end:span_start].any():
                break
            end = span_end
    for idx in reversed(candidate_indices):
        if idx < start:
            region = lines[idx].region
            is_disjoint = region.end_line <= start
            span_start, span_end = (
                (region.first_line, region.end_line) if is_disjoint else (idx, idx + 1)
            )
            is_unrelated = (
                start <= title_idx < end if title else lines[span_start].is_link
            )
            if is_unrelated or is_boundary[span_end:start].any():
                break
            start = span_start
    return start, end


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element and the range of lines it spans.

    ``block`` and ``box`` are the nearest block and container elements, which may be the element
    itself, and ``outer`` is the enclosing container. An article is treated as a single container
    regardless of its contents. ``is_unseen`` flags elements whose text is skipped, and
    ``is_furniture`` flags boilerplate.
    """

    tag: str
    classes: str = ""
    first_line: int = 0
    end_line: int = 0
    is_unseen: bool = False
    is_furniture: bool = False
    is_link: bool = False
    block: _Element | None = None
    box: _Element | None = None
    outer: _Element | None = None

    @property
    def kind(self) -> tuple:
        """Grouping key shared by siblings with the same tag and classes."""
        return self.outer, self.tag, self.classes


@dataclass(slots=True)
class _Line:
    text: str
    n_tags: int
    n_unlinked_chars: int
    block: _Element

    @property
    def ratio(self) -> float:
        return (
            0.0
            if self.block.is_furniture
            else self.n_unlinked_chars / max(self.n_tags, 1)
        )

    @property
    def is_link(self) -> bool:
        return (
            4 * self.n_unlinked_chars < len(self.text)
            and self.block.tag not in _HEADING_TAGS
        )

    @property
    def is_title(self) -> bool:
        return self.block.tag == "h1" and not self.block.is_furniture

    @property
    def region(self) -> _Element:
        """The line's container, or the enclosing one if it is only a single-paragraph wrapper."""
        container = self.block.box
        is_paragraph = (
            container.end_line - container.first_line == 1
            and container.tag not in ("article", "main")
        )
        return (
            container.outer
            if is_paragraph and container.outer.tag not in _ROOT_TAGS
            else container
        )


class _LineParser(HTMLParser):
    """Streaming parser that splits HTML into lines, tracking only the stack of open elements."""

    def __init__(self) -> None:
        super().__init__()
        root = _Element("")
        root.block = root.box = root.outer = root
        self.lines: list[_Line] = []
        self._open, self._n_open = [root], Counter()
        self._parts = []
        self._n_tags = 0
        self._n_unlinked_chars = 0
        self._follows_break = False

    @classmethod
    def read(cls, html: str) -> list[_Line]:
        parser = cls()
        # Browsers treat "<![" as the start of a comment, but some HTMLParser versions raise on it.
        parser.feed(html.replace("<![", "<!-["))
        parser.close()
        parser._end_line()
        for element in parser._open:
            element.end_line = len(parser.lines)
        return parser.lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            if self._open[-1].block.tag == "p":
                self._close("p")
            while self._open[-1].block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].block.tag)
            self._end_line()
        if not self._open[-1].is_unseen and tag not in ("html", "head", "meta", "link"):
            self._n_tags += 1
        if tag == "br":
            self._break()
        elif tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            self._close(tag)
        elif tag == "p" and not self._open[-1].is_unseen:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._parts.append(data)
            self._follows_break &= data.isspace()
            if not element.is_link:
                self._n_unlinked_chars += len(data.strip())

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        in_article = parent.box.tag in ("article", "main")
        # A form or a misleading class may wrap the whole page, so these tags are never boilerplate.
        is_boilerplate = tag not in ("html", "body", "main") and (
            parent.is_furniture or _is_boilerplate(tag, attributes, in_article)
        )
        is_inline_boilerplate = (
            is_boilerplate and not parent.is_furniture and tag not in _BLOCK_TAGS
        )
        is_skipped = (
            parent.is_unseen
            or tag in _NON_TEXT_TAGS
            or is_inline_boilerplate
            or _is_hidden(attributes)
        )
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        element = _Element(
            tag, attributes.get("class") or "", len(self.lines), outer=parent.box
        )
        element.is_unseen, element.is_furniture, element.is_link = (
            is_skipped,
            is_boilerplate,
            is_link,
        )
        is_nested_section = tag == "section" and parent.box.tag not in _ROOT_TAGS
        is_container = (
            tag in _CONTAINER_TAGS
            and parent.box.tag != "article"
            and not is_nested_section
        )
        element.box = element if is_container else parent.box
        element.block = element if tag in _BLOCK_TAGS or is_skipped else parent.block
        return element

    def _break(self) -> None:
        """Treat a single ``<br>`` as whitespace and consecutive ones as a block separator."""
        if self._follows_break:
            self._end_line()
        self._parts.append(" ")
        self._follows_break = True

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS:
                self._end_line()
            self._open.pop()
            self._n_open[element.tag] -= 1
            element.end_line = len(self.lines)
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        block = self._open[-1].block
        if block.is_unseen:
            return
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(_Line(text, self._n_tags, self._n_unlinked_chars, block))
            self._n_tags = 0
        self._parts, self._n_unlinked_chars = [], 0


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> bool:
    """Return whether an element's tag, class, id or role marks it as boilerplate.

    A header inside an article holds the title and is kept; any other header is the site header.
    """
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article):
        return True
    if not attributes:
        return False
    attr_values = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    tokens = {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", attr_values)
        )
    }
    return bool(tokens & _BOILERPLATE_KEYWORDS) or (
        "header" in tokens and not in_article
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
