"""Main text extraction from web pages by composite text density (Sun, Song and Liao, 2011).

Main content has many characters per tag and few links. Each block is scored by this density, and
the block with the highest sum of child densities is the article's core block. The lowest density
on the path from the core block to the body is the threshold for including additional blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from typefill.llm.page_blocks import Block, parse_blocks
from typefill.llm.workers import map_texts

# A block with multiple links is a menu if they make up more than this fraction of its text.
_MENU_LINK_DENSITY = 0.7
# Minimum density sum of an additional article block, as a fraction of the core block's.
_PART_RATIO = 0.2
# Minimum fraction of the text for an <article> without the page title to count as main content.
_ARTICLE_RATIO = 0.25
# Text next to a title that is shorter than this is a tagline or byline, not an article.
_MIN_PROSE_CHARS = 300
# Elements that can be part of an article but are never its container.
_CONTENT_TAGS = {
    "blockquote",
    "dd",
    "dl",
    "figure",
    "li",
    "ol",
    "p",
    "pre",
    "section",
    "ul",
}
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}


def _iter_path_to_root(block: Block | None) -> Iterator[Block]:
    while block is not None:
        yield block
        block = block.parent


def _composite_density(
    chars: int, tags: int, link_chars: int, links: int, link_ratio: float
) -> float:
    """Return characters per tag, penalized for links. `link_ratio` is the page's link text ratio."""
    if not chars:
        return 0.0
    link_chars = max(link_chars, 1)
    tags = max(tags, 1)
    links = max(links, 1)
    base = log(chars / max(chars - link_chars, 1) * link_chars + link_ratio * chars + e)
    return chars / tags * log(chars / link_chars * tags / links, base)


class _PageMetrics:
    """A page's blocks and their metrics, stored in lists indexed by block number."""

    def __init__(self, html: str):
        self.blocks = blocks = parse_blocks(html)
        self.sizes = self._totals([1] * len(blocks))
        self.is_noise = self._find_noise()
        self.titles = self._totals(
            [b.tag == "h1" and not self.is_noise[b.number] for b in blocks]
        )
        self.chars = self._totals([len(block.text) for block in blocks])

        # Count noise as link text so it lowers the density of the enclosing blocks.
        link_chars = self._totals(
            [
                len(b.text) if noise else b.link_chars
                for b, noise in zip(blocks, self.is_noise)
            ]
        )
        links = self._totals([block.links for block in blocks])
        tags = self._totals([bool(block.tag) + block.links for block in blocks])
        link_ratio = link_chars[0] / max(self.chars[0], 1)
        self.content = [chars - linked for chars, linked in zip(self.chars, link_chars)]
        self.density = [
            _composite_density(
                self.chars[n],
                tags[n] - bool(b.tag),
                link_chars[n],
                links[n],
                link_ratio,
            )
            for n, b in enumerate(blocks)
        ]
        self.density_sum = [
            sum(self.density[c.number] for c in b.children) for b in blocks
        ]

    def _totals(self, values: list[int]) -> list[int]:
        """Accumulate per-block values into subtree sums, in place."""
        for block in self.blocks[:0:-1]:
            values[block.parent.number] += values[block.number]
        return values

    def _find_noise(self) -> list[bool]:
        """Flag menus and blocks marked up as boilerplate, unless they wrap the main content."""
        blocks = self.blocks
        plain_chars = self._totals(
            [len(block.text) - block.link_chars for block in blocks]
        )
        link_chars = self._totals([block.link_chars for block in blocks])
        links = self._totals([block.links for block in blocks])
        titles = self._totals([block.tag == "h1" for block in blocks])
        main_tags = self._totals([block.tag == "main" for block in blocks])
        paragraphs = self._totals(
            [block.tag == "p" and plain_chars[n] > 0 for n, block in enumerate(blocks)]
        )
        is_noise = [False] * len(blocks)
        for n, block in enumerate(blocks[1:], 1):
            wraps_content = main_tags[n] or (
                titles[n] and paragraphs[n] and 2 * plain_chars[n] > plain_chars[0]
            )
            is_menu = links[n] > 1 and link_chars[n] > _MENU_LINK_DENSITY * (
                link_chars[n] + plain_chars[n]
            )
            is_noise[n] = (
                is_noise[block.parent.number]
                or (block.is_surrounding and not wraps_content)
                or (is_menu and not paragraphs[n])
            )
        return is_noise

    def _below(self, block: Block) -> range:
        return range(block.number, block.number + self.sizes[block.number])

    def _is_declared_content(self, article: Block | None) -> bool:
        return article is not None and bool(
            self.titles[article.number]
            or self.content[article.number] >= _ARTICLE_RATIO * self.content[0]
        )

    def _titled_region(self) -> Block:
        """Return the smallest block containing the last title and enough prose, or else the body."""
        titles = [
            b for b in self.blocks if b.tag == "h1" and not self.is_noise[b.number]
        ]
        min_chars = min(_MIN_PROSE_CHARS, _ARTICLE_RATIO * self.content[0])
        for block in _iter_path_to_root(titles[-1] if titles else None):
            if (
                self.content[block.number] - self.content[titles[-1].number]
                >= min_chars
            ):
                return block
        return self.blocks[0]

    def _own_density_sum(self, block: Block) -> float:
        """Sum the densities of direct child paragraphs, so nested replies do not count."""
        paragraphs = (
            c
            for c in block.children
            if not any(grandchild.tag for grandchild in c.children)
        )
        return sum(self.density[paragraph.number] for paragraph in paragraphs)

    def _heart(self, candidates: range, region: Block) -> Block:
        """Return the core block: the densest candidate, expanded to its container.

        Candidates outside the title region are scored on their direct paragraphs only.
        """
        region_indices = self._below(region)

        def score_block(n: int) -> float:
            if n in region_indices:
                return self.density_sum[n]
            return (
                self._own_density_sum(self.blocks[n])
                if self.content[n] >= _MIN_PROSE_CHARS
                else -1
            )

        densest = self.blocks[
            max((n for n in candidates if not self.is_noise[n]), key=score_block)
        ]
        if self._is_declared_content(densest.article):
            return densest.article
        return next(
            block
            for block in _iter_path_to_root(densest)
            if block.tag not in _CONTENT_TAGS
            or block is region
            or block.parent.parent is None
        )

    def _peak(self, block: Block) -> float:
        return max(self.density_sum[n] for n in self._below(block))

    def _further_parts(self, core: Block, region: Block) -> Iterator[Block]:
        """Yield blocks similar to the core block, pruning subtrees below the density threshold."""
        path = set(_iter_path_to_root(core))
        threshold = min(self.density[block.number] for block in path)
        min_sum = _PART_RATIO * self.density_sum[core.number]
        stack = [self.blocks[0]]
        while stack:
            block = stack.pop()
            n = block.number
            if block is core or self.is_noise[n]:
                continue
            if block not in path and block.tag == core.tag == "article":
                # A small article with a heading is a teaser; without one, it is a continuation.
                has_heading = any(
                    self.blocks[k].tag in _HEADING_TAGS for k in self._below(block)
                )
                if self._peak(block) >= (
                    min_sum if has_heading else min(min_sum, threshold)
                ):
                    yield block
                continue
            if self.density[n] < threshold:
                continue
            matches_core = (block.tag, block.classes) == (core.tag, core.classes)
            is_sibling = block.parent is core.parent and n in self._below(region)
            if block not in path and (
                (matches_core and (core.classes or self.titles[n]))
                or (matches_core and is_sibling and self.density_sum[n] >= min_sum)
                or (is_sibling and block.tag in ("p", "section"))
            ):
                yield block
            else:
                stack += block.children

    def _article(self) -> range:
        """Return the range of block numbers from the article's title to its last part."""
        region = self._titled_region()
        core = self._heart(range(len(self.blocks)), region)
        parts = [core, *self._further_parts(core, region)]
        if core.number not in self._below(region) and not self.titles[core.number]:
            # The densest text has no title, so the text under the title belongs to the article too.
            core = self._heart(self._below(region), region)
            parts += [core, *self._further_parts(core, region)]
        is_declared = self._is_declared_content(core.article)
        if (
            region.tag == "main"
            and core.number in self._below(region)
            and not is_declared
        ):
            parts.append(region)
        spans = [self._below(part) for part in parts]
        start = min(span.start for span in spans)
        stop = max(span.stop for span in spans)
        if is_declared and self.titles[core.number]:
            return range(start, stop)
        for block in self.blocks[region.number : start]:
            # A title whose only common ancestor with the article is the body may be the site title.
            belongs_to_article = region.parent is not None or block.parent is region
            if block.article not in (None, core.article):
                belongs_to_article = is_declared and block.article.parent is core.parent
            if (
                block.tag == "h1"
                and belongs_to_article
                and not self.is_noise[block.number]
            ):
                return range(block.number, stop)
        return range(start, stop)

    def main_text(self) -> str:
        texts = (self.blocks[n].text for n in self._article() if not self.is_noise[n])
        return "\n\n".join(filter(None, texts))


def main_text(html: str) -> str:
    """Return a page's article text, with blocks in document order separated by blank lines."""
    return _PageMetrics(html).main_text()


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist()), pa.string())


def extract_main_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add each page's main text as `text_column`, replacing any existing column of that name.

    Menus, headers, footers, sidebars, notices, ads, forms, comments, scripts and markup are
    removed. Short blocks within the article are kept and nothing is truncated. Null or empty pages
    and pages without main text yield an empty string. Ties between subtrees go to the earlier one.
    Rows are processed independently, including duplicates, without a shuffle.
    """
    return pages.withColumn(
        text_column, map_texts(_extract_main_text_batch, html_column, "string")
    )
