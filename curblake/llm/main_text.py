"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Content has
many characters per tag and few links. Each element is scored by its link-adjusted density and by
the sum of its children's densities. The element with the highest sum is the main content node, and
the minimum density on its path to the body is the threshold for including other parts of the page.

This implementation adds two rules. Boilerplate counts as link text, so long comments or notices
cannot outscore the content, and it is never returned. The selection is also expanded to its
enclosing article, so that short paragraphs and the headline are not lost.
"""

import math
from itertools import groupby

from pyspark.sql import DataFrame

from curblake.llm.documents import text_or_empty
from curblake.llm.html_tree import BLOCKS, Element, Page, parse
from curblake.llm.udfs import make_scalar_udf

_MENU_LINKS = 3


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main text extracted from ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Each row is processed independently, regardless of its other
    columns. Null, empty and boilerplate-only pages produce an empty string. Ties in density sum go
    to the first element.
    """
    extract_udf = make_scalar_udf(pages_df.sparkSession, main_text, "string")
    return pages_df.withColumn("text", extract_udf(text_or_empty("html")))


def main_text(html: str) -> str:
    """Return the main text of a single HTML page."""
    page = parse(html)
    densities = Densities(page)
    roots = {root.index for root in _expand_to_article(page, densities.select())}
    included = [False] * len(page.elements)
    for element in page.elements:
        inherited = included[element.parent] and not densities.is_menu(element)
        included[element.index] = element.index in roots or inherited
    texts = (
        text
        for idx, text in page.texts
        if text is None or included[idx] and not page.elements[idx].furniture
    )
    blocks = ("".join(run).split() for is_text, run in groupby(texts, bool) if is_text)
    return "\n".join(" ".join(words) for words in blocks if words)


def composite_density(
    chars: int, link_chars: int, tags: int, links: int, page_link_ratio: float
) -> float:
    """Return the number of characters per tag, penalised for links.

    ``page_link_ratio`` is the fraction of the whole page's text that is link text.
    """
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    safe_link_chars = max(link_chars, 1)
    noise = chars / (chars - link_chars) * safe_link_chars + page_link_ratio * chars
    purity = chars / safe_link_chars * tags / max(links, 1)
    return chars / tags * math.log(purity, math.log(noise + math.e))


class Densities:
    """Per-element scores for a page: its own ``density`` and its children's ``density_sum``."""

    def __init__(self, page: Page):
        self._page = page
        elements = page.elements
        is_noise = [False] * len(elements)
        for element in elements:
            is_noise[element.index] = (
                element.furniture or element.tag == "a" or is_noise[element.parent]
            )
        chars, link_chars, tags, links, blocks = ([0] * len(elements) for _ in range(5))
        for idx, text in page.texts:
            if text:
                chars[idx] += len(text.strip())
                link_chars[idx] = chars[idx] * is_noise[idx]
        for element in reversed(elements[1:]):
            idx, parent = element.index, element.parent
            chars[parent] += chars[idx]
            link_chars[parent] += link_chars[idx]
            tags[parent] += tags[idx] + 1
            links[parent] += links[idx] + is_noise[idx]
            blocks[parent] += blocks[idx] + (element.tag in BLOCKS)
        link_ratio = link_chars[0] / max(chars[0], 1)
        self._links, self._blocks = links, blocks
        self.density = [
            composite_density(*n, link_ratio)
            for n in zip(chars, link_chars, tags, links)
        ]
        self.density_sum = [0.0] * len(elements)
        for element in elements[1:]:
            self.density_sum[element.parent] += self.density[element.index]

    def select(self) -> list[Element]:
        """Return the top-scoring subtree, then the best of each part that meets the threshold."""
        elements = self._page.elements
        best = self._best_subtrees()
        threshold = min(
            self.density[e.index] for e in self._page.path(elements[best[0]])
        )
        eligible = [True] * len(elements)
        selected = [best[0]]
        for element in elements[1:]:
            idx = element.index
            eligible[idx] = (
                eligible[element.parent] and 0 < self.density[idx] >= threshold
            )
            if eligible[idx]:
                selected.append(best[idx])
        return [elements[idx] for idx in dict.fromkeys(selected)]

    def is_menu(self, element: Element) -> bool:
        """Return whether the element is a list containing only links."""
        idx = element.index
        only_links = self._links[idx] >= _MENU_LINKS and not self.density[idx]
        return only_links and element.tag in ("ol", "ul")

    def _best_subtrees(self) -> list[int]:
        """Return, for each element, the index of its subtree with the highest density sum.

        Only descendants that contain blocks are candidates, so a paragraph is not separated from
        its siblings.
        """
        sums = self.density_sum
        best = list(range(len(self.density)))
        for element in reversed(self._page.elements[1:]):
            if self._blocks[element.index]:
                candidates = best[element.parent], best[element.index]
                best[element.parent] = max(
                    candidates, key=lambda idx: (sums[idx], -idx)
                )
        return best


def _expand_to_article(page: Page, selected: list[Element]) -> list[Element]:
    """Return the selection's enclosing article, falling back to the selection and its headline."""

    def find_enclosing_article(element: Element) -> list[Element]:
        path = page.path(element)
        articles = [ancestor for ancestor in path if ancestor.tag == "article"]
        return (
            articles[-1:]
            or [ancestor for ancestor in path if ancestor.tag == "main"][:1]
        )

    main_node = selected[0]
    headlines = [
        e for e in page.elements[: main_node.end] if e.tag == "h1" and not e.furniture
    ]
    h1_articles = find_enclosing_article(headlines[0]) if len(headlines) == 1 else []
    overlapping = [
        a for a in h1_articles if any(a.holds(e) or e.holds(a) for e in selected)
    ]
    return find_enclosing_article(main_node) or overlapping or selected + headlines[-1:]
