"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010): prose has few tags per character, while
menus have many. The ratio of each line is smoothed with a Gaussian kernel and the lines are clustered into a dense
and a sparse class. The element with the most dense text is the content region. The whole region is kept, including
headings and one-word paragraphs whose own ratios are low.

Text in links, and in elements that the page marks as boilerplate, counts as markup and so has a ratio of zero.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from isotherm.llm.html_lines import CONTAINER_TAGS, Element, Line, parse_lines
from isotherm.llm.per_text import map_texts

# Score multiplier for a region that contains or directly follows the headline.
TITLE_BONUS = 3
# Multiplier used instead when the headline matches the page's <title>.
CONFIRMED_TITLE_BONUS = 10
HEADING_TAGS = ("h1", "h2", "h3")


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add the article ``text`` of each full ``html`` page and its length ``n_chars``, in one pass without a shuffle.

    Character references are decoded, whitespace is collapsed, and blocks are joined by one space. ``sigma`` is the
    smoothing bandwidth, in lines. Null, empty and boilerplate-only pages yield an empty string, and malformed markup
    is parsed on a best-effort basis. Each input row produces one output row. Existing ``text`` and ``n_chars``
    columns are overwritten, and all others are preserved.
    """
    text = map_texts(
        col("html"), lambda: lambda html: extract_page_text(html, sigma), pa.string()
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("long")
    )


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    lines, elements, page_title = parse_lines(html)
    eligible = _find_eligible_elements(lines, elements)
    prose_chars = np.array(
        [
            len(line.text) - line.link_chars if line.element in eligible else 0
            for line in lines
        ]
    ).clip(0)
    if not prose_chars.any():
        return ""
    # Use a log scale so that one huge paragraph does not make all others look sparse.
    ratios = np.log1p(prose_chars / np.maximum([line.tags for line in lines], 1))
    # Smoothing may raise the ratio of a short line among long ones, but must not lower a long line among short ones.
    smoothed = np.maximum(gaussian_smooth(ratios, sigma), ratios)
    is_dense = (smoothed >= min(two_means_threshold(smoothed), ratios.max())) & (
        prose_chars > 0
    )
    region = _select_content_region(
        lines, elements, prose_chars * is_dense, eligible, page_title
    )
    line_indices = [
        i for i, line in enumerate(lines) if line.element in region and not line.is_menu
    ]
    if any(element.tag in ("html", "body") for element in region):
        line_indices = _trim_sparse_containers(lines, line_indices, is_dense)
    return " ".join(lines[i].text for i in line_indices)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, renormalizing the weights at the boundaries."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the lowest value of the upper cluster in the two-way split that minimizes within-cluster variance."""
    ordered = np.sort(values)
    if len(ordered) < 2:
        return ordered[0]
    n_lower = np.arange(1, len(ordered))
    between_variance = np.cumsum(ordered - ordered.mean())[:-1] ** 2 / (
        n_lower * (len(ordered) - n_lower)
    )
    return ordered[between_variance.argmax() + 1]


def _find_eligible_elements(lines: list[Line], elements: list[Element]) -> set[Element]:
    """Return the non-boilerplate elements, restricted to ``main`` or ``article`` subtrees if the page has them."""
    direct_chars = Counter()
    for line in lines:
        direct_chars[line.element] += max(len(line.text) - 2 * line.link_chars, 0)
    total_chars = direct_chars.total()
    mains, articles, titles = (
        {el for el in elements if el.tag == tag} for tag in ("main", "article", "h1")
    )
    in_article = _collect_subtrees(elements, articles)

    # Ignore weak boilerplate signals (class, id or form) on elements that wrap the main element, an article's
    # title, or a title together with most of the prose.
    wrappers, title_containers, subtree_chars = (
        mains | titles & in_article,
        set(titles),
        direct_chars.copy(),
    )
    for element in reversed(elements):
        subtree_chars[element.parent] += subtree_chars[element]
        if element in title_containers:
            title_containers.add(element.parent)
        if (
            element in wrappers
            or element in title_containers
            and 2 * subtree_chars[element] > total_chars
        ):
            wrappers |= {element, element.parent}
    boilerplate = {
        element
        for element in elements
        if element.frame or element.named_frame and element not in wrappers
    }
    eligible = set(elements) - _collect_subtrees(elements, boilerplate)

    for subtrees in (_collect_subtrees(elements, mains), in_article):
        inside, outside = (
            sum(direct_chars[el] for el in part)
            for part in (eligible & subtrees, eligible - subtrees)
        )
        # Teasers are also marked as articles, but in that case the title and most of the prose are elsewhere.
        only_teasers = (
            titles & eligible and not titles & eligible & subtrees and outside > inside
        )
        if inside and not only_teasers:
            eligible &= subtrees
    return eligible


def _select_content_region(
    lines: list[Line],
    elements: list[Element],
    dense_chars: np.ndarray,
    eligible: set[Element],
    page_title: str,
) -> set[Element]:
    """Return the eligible elements of the region with the most dense text, plus the headline that introduces it.

    Dense text is weighted by its fraction of the region's text, which penalizes a sidebar of links with one blurb.
    """
    region_by_element = _assign_regions(lines, elements)
    eligible_lines = [
        (line, int(chars))
        for line, chars in zip(lines, dense_chars)
        if line.element in eligible
    ]
    title_line = _find_title_line(page_title, [line for line, _ in eligible_lines])
    n_dense, n_total = Counter(), Counter()
    title = title_region = None
    for line, chars in eligible_lines:
        region = region_by_element[line.element]
        n_dense[region] += chars
        n_total[region] += len(line.text)
        if line is title_line and line.element.tag not in HEADING_TAGS:
            title_region = region
        elif title_region is None and (
            line is title_line if title_line else line.element.tag == "h1"
        ):
            title = line.element
        elif title_region is None and title and chars:
            title_region = region
    bonus = CONFIRMED_TITLE_BONUS if title_line else TITLE_BONUS
    best = max(
        n_dense,
        key=lambda r: n_dense[r] ** 2
        / n_total[r]
        * (bonus if r == title_region else 1),
    )
    members = {element for element in elements if region_by_element[element] == best}
    return _collect_subtrees(elements, members) & eligible | (
        {title} if title and best == title_region else set()
    )


def _find_title_line(page_title: str, lines: list[Line]) -> Line | None:
    """Return the longest heading that matches ``page_title``, or else the first matching line if there is no ``h1``.

    Partial matches are allowed because ``<title>`` often adds the site name or truncates a long headline.
    """

    def matches_title(line: Line) -> bool:
        return (
            line.text.startswith(page_title)
            or 2 * len(line.text) > len(page_title)
            and line.text in page_title
        )

    matches = [
        line
        for line in lines
        if page_title and not line.is_menu and matches_title(line)
    ]
    if headings := [line for line in matches if line.element.tag in HEADING_TAGS]:
        return max(headings, key=lambda line: len(line.text))
    return (
        matches[0]
        if matches and not any(line.element.tag == "h1" for line in lines)
        else None
    )


def _trim_sparse_containers(
    lines: list[Line], line_indices: list[int], is_dense: np.ndarray
) -> list[int]:
    """Drop sparse containers before and after the dense lines. Used when the content region is the whole page."""
    dense_indices = [i for i in line_indices if is_dense[i]] or line_indices
    sibling_groups = {
        (lines[i].element.tag, lines[i].element.parent) for i in dense_indices
    }

    def is_content(element: Element) -> bool:
        return (
            element.tag not in CONTAINER_TAGS
            or (element.tag, element.parent) in sibling_groups
        )

    return [
        i
        for i in line_indices
        if dense_indices[0] <= i <= dense_indices[-1] or is_content(lines[i].element)
    ]


def _assign_regions(
    lines: list[Line], elements: list[Element]
) -> dict[Element, object]:
    """Map each element to a region: its outermost article, or else its nearest container.

    Sibling containers form one region if they are articles, sections or cells, share a class, or each hold at most
    one paragraph.
    """
    parents = {element.parent for element in elements}
    line_counts = Counter(line.element for line in lines)
    region_by_element, in_article = {}, set()
    for element in elements:
        if element.parent in in_article or element.tag not in CONTAINER_TAGS:
            region_by_element[element] = region_by_element[element.parent]
        elif (
            element.parent
            and not element.classes
            and element not in parents
            and line_counts[element] <= 1
        ):
            region_by_element[element] = region_by_element[element.parent]
        elif element.classes or element.tag in ("article", "section"):
            region_by_element[element] = element.parent, element.tag, element.classes
        else:
            region_by_element[element] = element
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
    return region_by_element


def _collect_subtrees(elements: list[Element], roots: set[Element]) -> set[Element]:
    members = set(roots)
    for element in elements if roots else ():
        if element.parent in members:
            members.add(element)
    return members
