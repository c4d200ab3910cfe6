"""Extract the main text of web pages by tag ratios, after Weninger, Hsu and Han (2010).

Articles have a high text-to-tag ratio and menus a low one. Each line's ratio is smoothed with its neighbours',
and the smoothed values are clustered into a sparse and a dense class. The dense lines determine the content
region, which is extended over blocks of the same kind to retain a short first or last paragraph. Link text and
text in elements marked as boilerplate (menus, adverts, comments and the like) do not count towards the ratio.
"""

from collections import Counter
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import lengths_to_offsets
from pedalflow.llm.html_lines import Element, Line, parse_lines

SMOOTHING_SIGMA = 1.0
# Tags that provide structure within a text, and so never delimit a content region.
TEXT_STRUCTURE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# General-purpose elements without a class, for which a matching kind does not imply related content.
GENERIC_CONTAINER_KINDS = (("div", None), ("td", None))
# Score multipliers for dense text that is marked up as part of an article, or that follows the headline.
ARTICLE_WEIGHT = 5
HEADLINE_WEIGHT = 4
# A sibling of the same kind continues the region if it exceeds this fraction of the region's dense text.
CONTINUATION_SHARE = 0.2
# A headline belongs to the region if it is at most this many lines before it.
OPENING_LINES = 3
# A line with more than this fraction of its characters in links is treated as navigation.
LINK_SHARE = 0.7


def extract_main_text(pages: DataFrame, sigma: float = SMOOTHING_SIGMA) -> DataFrame:
    """Add each page's main ``text`` and its length ``n_chars``, replacing any columns with those names.

    Rows are processed independently, so duplicates and nulls in other columns pass through. The text is empty
    if ``html`` is null or has no content. Pages are never truncated, ties between regions go to the first,
    and an empty input gives an empty result. ``sigma`` is the Gaussian kernel's standard deviation in lines.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        decoded = (
            raw.as_py().decode(errors="replace")
            for raw in html_batch.fill_null("").cast(pa.binary())
        )
        return pa.array(
            [extract_page_text(html, sigma) for html in decoded], pa.string()
        )

    return pages.withColumn("text", extract("html")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def extract_page_text(html: str, sigma: float = SMOOTHING_SIGMA) -> str:
    """Return a page's content blocks joined by spaces, with HTML entities decoded and whitespace collapsed."""
    lines, elements = parse_lines(html)
    ratios = _compute_tag_ratios(lines, _find_boilerplate(lines, elements))
    if not ratios.any():
        return ""
    # Ratios span orders of magnitude; on a linear scale the longest paragraph would be a cluster of its own.
    log_ratios = np.log1p(ratios)
    smoothed = gaussian_smoothing(log_ratios, sigma)
    is_dense = (ratios > 0) & (
        np.maximum(log_ratios, smoothed) >= find_cluster_threshold(smoothed)
    )
    is_content = _ContentRegionGrower(lines, elements, ratios > 0, is_dense).content()
    return " ".join(line.text for line in compress(lines, is_content))


def gaussian_smoothing(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth with a Gaussian kernel truncated at three standard deviations, padding with the edge values."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values.take(np.arange(-radius, len(values) + radius), mode="clip")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def find_cluster_threshold(values: np.ndarray) -> float:
    """Return the midpoint between the centroids of the best two-cluster split, found by exhaustive search.

    A zero is appended so that a page containing only content still has a sparse cluster to compare against.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    low_counts = np.arange(1, len(sorted_values))
    prefix_sums = np.cumsum(sorted_values)
    low_means = prefix_sums[:-1] / low_counts
    high_means = (prefix_sums[-1] - prefix_sums[:-1]) / low_counts[::-1]
    best_split = np.argmax(
        low_counts * low_counts[::-1] * (high_means - low_means) ** 2
    )
    return (low_means[best_split] + high_means[best_split]) / 2


def _find_boilerplate(lines: list[Line], elements: list[Element]) -> set[Element]:
    """Return boilerplate elements and their descendants, except wrappers of the article and most of the text."""
    char_offsets = lengths_to_offsets([len(line.text) for line in lines])
    article_start = next(
        (element.start for element in elements if element.is_article and element.lines),
        None,
    )
    start_counts = lengths_to_offsets(
        [line.element.tag == "h1" or i == article_start for i, line in enumerate(lines)]
    )

    def is_wrapper(element: Element) -> bool:
        has_content_start = start_counts[element.stop] > start_counts[element.start]
        has_most_text = (
            2 * (char_offsets[element.stop] - char_offsets[element.start])
            > char_offsets[-1]
        )
        return (
            has_content_start
            and has_most_text
            and element.tag not in ("aside", "footer", "header", "nav")
        )

    boilerplate = set()
    for element in elements:
        is_title = (
            element.tag == "h1"
            and element.parent.tag == "header"
            and element.parent.parent.is_article
        )
        ancestor = element.parent.parent if is_title else element.parent
        if ancestor in boilerplate or (
            element.is_furniture and not is_wrapper(element)
        ):
            boilerplate.add(element)
    return boilerplate


def _compute_tag_ratios(lines: list[Line], boilerplate: set[Element]) -> np.ndarray:
    def compute_ratio(line: Line) -> float:
        if line.element in boilerplate or line.link_chars > LINK_SHARE * len(line.text):
            return 0.0
        return (len(line.text) - line.link_chars) / max(line.tags, 1)

    return np.array([compute_ratio(line) for line in lines])


class _ContentRegionGrower:
    """Expands the dense lines of a page into its main content region."""

    def __init__(
        self,
        lines: list[Line],
        elements: list[Element],
        has_text: np.ndarray,
        is_dense: np.ndarray,
    ) -> None:
        self._lines, self._has_text = lines, has_text
        self._dense_chars = is_dense * np.array([len(line.text) for line in lines])
        self._dense_before = lengths_to_offsets(self._dense_chars).tolist()
        headlines = (
            i
            for i, line in enumerate(lines)
            if line.element.tag == "h1" and has_text[i]
        )
        self._headline = next(headlines, len(lines))
        self._article_of = {None: None}
        self._container_of = {}
        for element in elements:
            self._article_of[element] = (
                element if element.is_article else self._article_of[element.parent]
            )
            is_paragraph = (
                len(element.lines) == 1 and element.parent and not element.is_article
            )
            is_text_block = is_paragraph or element.tag in TEXT_STRUCTURE_TAGS
            self._container_of[element] = (
                self._container_of[element.parent] if is_text_block else element
            )

    def content(self) -> np.ndarray:
        """Return a line mask for the core's enclosing article, or else for the core and its continuations."""
        core = self._core()
        mask = np.zeros(len(self._lines), bool)
        if (article := self._article_of[core]) and article.tag == "article":
            mask[article.start : article.stop] = True
        else:
            for container in self._continuations(core):
                mask[self._text_flow(container)] = True
            mask[self._opening(before=mask.argmax())] = True
        for callout in self._inserts(core):
            mask[callout.start] = False
        return mask & self._has_text

    def _core(self) -> Element:
        """Find the core element: the container whose own paragraphs have the most dense text, after weighting."""
        dense_indices = np.flatnonzero(self._dense_chars)
        containers = {
            i: self._container_of[self._lines[i].element] for i in dense_indices
        }
        # The text after the headline may be only a lead paragraph, followed by the body in a separate element.
        lead_containers = [
            containers[i]
            for i in dense_indices[dense_indices > self._headline][:OPENING_LINES]
        ]
        boosted = {
            element
            for element in lead_containers
            if lead_containers[0] in (element, element.parent)
        }
        scores = Counter()
        for i, container in containers.items():
            weight = ARTICLE_WEIGHT if self._article_of[container] else 1
            weight *= HEADLINE_WEIGHT if container in boosted else 1
            scores[container] += weight * self._dense_chars[i]
        return max(scores, key=scores.get)

    def _continuations(self, core: Element) -> list[Element]:
        """Return the core and its siblings of the same kind, from the first to the last with enough text."""
        if not core.parent:
            return [core]
        has_headline = (
            self._headline in core.parent.lines and self._headline not in core.lines
        )
        is_enclosed = self._article_of[core.parent] or (
            has_headline and core.parent.tag not in ("", "body")
        )
        if core.kind in GENERIC_CONTAINER_KINDS and not is_enclosed:
            return [core]
        dominant_kind = self._usual_kind(core)
        siblings = [child for child in core.parent.children if child.kind == core.kind]
        char_counts = np.array(
            [self._paragraph_text(sibling)[dominant_kind] for sibling in siblings]
        )
        threshold = (
            0
            if core.tag == "section"
            else CONTINUATION_SHARE * char_counts[siblings.index(core)]
        )
        indices = [siblings.index(core), *np.flatnonzero(char_counts > threshold)]
        return [
            sibling
            for sibling in siblings[min(indices) : max(indices) + 1]
            if self._dense_in(sibling)
        ]

    def _opening(self, before: int) -> list[int]:
        """Return the headline and lead paragraph indices, if within ``OPENING_LINES`` text lines of the region."""
        preceding = [i for i in range(self._headline, before) if self._has_text[i]]
        lead = [
            i
            for i in preceding[1:]
            if self._dense_chars[i] and self._lines[i].element.tag == "p"
        ]
        return preceding[:1] + lead if len(preceding) <= OPENING_LINES else []

    def _text_flow(self, container: Element) -> slice:
        """Return the line span covering the container's direct text, paragraphs and blocks of its dominant kind."""
        dominant_kind = self._usual_kind(container)

        def is_text(block: Element) -> bool:
            is_dominant = block.kind == dominant_kind and (
                dominant_kind not in GENERIC_CONTAINER_KINDS
                or self._dense_in(block) > 0
            )
            return is_dominant or block.tag in TEXT_STRUCTURE_TAGS

        indices = [
            i for block in container.children if is_text(block) for i in block.lines
        ]
        indices += [i for i in container.lines if self._lines[i].element is container]
        indices = [i for i in indices if self._has_text[i]]
        return (
            slice(min(indices), max(indices) + 1)
            if indices
            else slice(container.start, container.stop)
        )

    def _inserts(self, core: Element) -> list[Element]:
        """Find callouts to exclude from ``<p>``-based content: divs with a class and one line of direct text."""
        styled_divs = (
            child
            for child in core.children
            if child.tag == "div" and child.kind not in GENERIC_CONTAINER_KINDS
        )
        callouts = [
            div
            for div in styled_divs
            if len(div.lines) == 1 and self._lines[div.start].element is div
        ]
        return callouts if callouts and self._usual_kind(core)[0] == "p" else []

    def _usual_kind(self, container: Element) -> tuple:
        chars_by_kind = self._paragraph_text(container)
        return max(chars_by_kind, key=chars_by_kind.get, default=("", None))

    def _paragraph_text(self, container: Element) -> Counter:
        """Count the dense-text characters in the container's own paragraphs, grouped by kind."""
        chars_by_kind = Counter()
        for block in container.children:
            chars_by_kind[block.kind] += self._dense_in(block) * (
                self._container_of[block] is container
            )
        return +chars_by_kind

    def _dense_in(self, element: Element) -> int:
        return self._dense_before[element.stop] - self._dense_before[element.start]
