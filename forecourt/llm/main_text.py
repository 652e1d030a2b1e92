"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds the substrings that
many distinct pages share. Blocks covered by those substrings are dropped as the host's template;
unique text is kept. Markup resolves the cases that frequency cannot: adverts and reader comments
differ on every page, and an article may legitimately quote the same passage as other articles.

A large host is split into shards of bounded size, each with its own suffix array. Page counts are
summed across shards and sent back to the shards that contain each substring, so thresholds apply
to the whole host and no task holds all of a host's repeated substrings.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from forecourt.llm.arrays import offsets_from_sizes, row_indices_from_offsets
from forecourt.llm.html_blocks import Zone, html_blocks
from forecourt.llm.suffix_array import substring_document_frequencies
from forecourt.llm.words import (
    WHITESPACE_TABLE,
    WordSpans,
    combine_hashes,
    window_hashes,
)
from forecourt.llm.workers import chunked_udf, text_or_empty
from forecourt.operators.skew import join_lookup
from forecourt.sources.workspace import materialize

SHARD_BYTES = 4 << 20
SHARD_PAGES = 500
# A shard with this many pages of a host or section is sure to contain its template more than once.
_MIN_REPRESENTATIVE_SHARD_PAGES = 32


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for detecting a host's template.

    A block is repeated if ``min_cover`` of it is covered by substrings of at least ``min_tokens``
    tokens that each occur on ``min_pages`` pages of the host, regardless of host size. It is
    site-wide if they occur on ``site_wide_pages`` pages and on ``site_wide_share`` of the pages of
    the host or of the page's section. A section is the first directory in the URL path; pages
    outside any directory form their own section.
    """

    min_tokens: int = 8
    min_cover: float = 0.75
    min_pages: int = 2
    site_wide_pages: int = 8
    site_wide_share: float = 0.8


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    shard_pages: int = SHARD_PAGES,
) -> DataFrame:
    """Convert pages (page_id, url, html) to (page_id, url, text), one line per retained block.

    Blocks marked up as menus, headers, footers, sidebars, notices, adverts, forms or comments are
    dropped. If the markup identifies the article, only blocks found on most pages of the host or
    section are removed from it. Otherwise, a block is dropped if it is repeated at least twice as
    often as the page's own body, so duplicate pages keep their text.

    Null or empty HTML yields empty text. Pages without a host are treated as one host. Every input
    row, including duplicates, counts as a page and yields one row. Other columns are ignored.
    """
    shards = _shard_pages(pages, rules, shard_pages).groupBy("host", "shard")
    counts_schema = "host long, shard int, substring long, pages long"
    # Each substring has one row per shard that contains it, rather than one per page.
    templates = (
        shards.applyInArrow(
            lambda shard: _count_substrings(rules, shard), counts_schema
        )
        .withColumn(
            "pages", F.sum("pages").over(Window.partitionBy("host", "substring"))
        )
        .filter(col("pages") >= rules.min_pages)
    )
    output_schema = (
        f"page_id {pages.select('page_id').dtypes[0][1]}, url string, text string"
    )
    cogrouped = shards.cogroup(templates.groupBy("host", "shard"))
    return cogrouped.applyInArrow(
        lambda shard, template: _remove_template(rules, shard, template), output_schema
    )


def _shard_pages(
    pages: DataFrame, rules: BoilerplateRules, shard_pages: int
) -> DataFrame:
    """Parse each page once and assign its shard, so both passes shuffle only compressed blocks."""
    host = lower(regexp_extract(text_or_empty("url"), r"://([^/?#]*)", 1))
    section = regexp_extract(text_or_empty("url"), r"://[^/?#]*(/[^/?#]*/)?", 1)
    pages = pages.select(
        "page_id",
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
        xxhash64(host).alias("host"),
        xxhash64(host, section).alias("section"),
    )
    num_shards = greatest(
        F.sum(octet_length("html")) / SHARD_BYTES, count("*") / shard_pages
    )
    large_hosts = materialize(
        pages.groupBy("host")
        .agg(
            ceil(num_shards).cast("int").alias("shards"), count("*").alias("host_pages")
        )
        .filter(col("shards") > 1)
    )
    section_counts = materialize(
        pages.groupBy("host", "section")
        .agg(count("*").alias("section_pages"))
        .filter(col("section_pages") >= rules.site_wide_pages)
        .join(large_hosts, "host", "left_semi")
        .drop("host")
    )
    parse_udf = chunked_udf(pages.sparkSession, _pack_blocks, "binary")
    parsed = pages.select(
        "page_id", "url", "host", "section", parse_udf("html").alias("blocks")
    )
    key_cols = ["page_id", "url", "blocks"]
    parsed = join_lookup(
        parsed, section_counts, ["section"], "left", ["page_id", "url"]
    )
    return (
        join_lookup(parsed, large_hosts, ["host"], "left", key_cols)
        .withColumn("shards", coalesce("shards", lit(1)))
        .withColumn("shard", pmod(F.hash(*key_cols), "shards"))
    )


def _pack_blocks(pages: pa.Array) -> pa.Array:
    """Serialize and compress each page, one line per block: a zone/element marker, then text."""
    compress = zstandard.ZstdCompressor(level=1).compress
    serialized = (
        "".join(
            f"{zone:d}{element} {text}\n" for zone, element, text in html_blocks(html)
        )
        for html in pages.to_pylist()
    )
    return pa.array([compress(page.encode()) for page in serialized], pa.binary())


class _TokenStream:
    """The concatenated tokens of a shard's pages: each block's marker, followed by its words."""

    def __init__(self, pages: pa.Table) -> None:
        decompress = zstandard.ZstdDecompressor().decompress
        lines = [decompress(page).splitlines() for page in pages["blocks"].to_pylist()]
        self.host_pages = pages["host_pages"][0].as_py() or len(pages)
        self.blocks = [line for page in lines for line in page]
        self.page_offsets = offsets_from_sizes([len(page) for page in lines])
        self.zones = np.array([int(line[:1]) for line in self.blocks], int)
        words = WordSpans(pa.array(self.blocks, pa.binary()), WHITESPACE_TABLE)
        self.block_offsets = words.offsets
        self.block_of = row_indices_from_offsets(words.offsets)
        hashes = words.hashes()
        # Include the block marker so a sentence hashes differently in an advert and in the article.
        self.tokens = combine_hashes(hashes[words.offsets[self.block_of]], hashes)
        self.page_of = row_indices_from_offsets(self.page_offsets)[self.block_of]
        sections = pages["section"].to_numpy().view(np.uint64)
        # Include the section hash so substrings are counted separately for each section.
        self.section_tokens = combine_hashes(sections[self.page_of], self.tokens)
        _, section_indices, counts = np.unique(
            sections, return_inverse=True, return_counts=True
        )
        self.section_pages = self.section_pages_here = counts[section_indices]
        if len(pages) < self.host_pages:
            self.section_pages = pages["section_pages"].fill_null(0).to_numpy()

    def pages(self) -> Iterator[slice]:
        """Yield the slice of blocks that belongs to each page."""
        return (
            slice(start, end) for start, end in pairwise(self.page_offsets.tolist())
        )


def _hash_substrings(tokens: np.ndarray, length: int) -> np.ndarray:
    """Hash the substring at each position to get a key for aggregating counts across shards."""
    return window_hashes(tokens, length).view(np.int64)


def _count_substrings(rules: BoilerplateRules, pages: pa.Table) -> pa.Table:
    """Return one shard's candidate template substrings with their page counts."""
    stream = _TokenStream(pages)
    length = rules.min_tokens
    article_cumsum = offsets_from_sizes(stream.zones[stream.block_of] == Zone.ARTICLE)

    starts, counts = substring_document_frequencies(
        stream.tokens, stream.page_of, length
    )
    is_candidate = counts > 1
    if len(pages) < stream.host_pages:
        # A substring on only one page of this shard may recur in others, but cannot be site-wide.
        is_candidate |= (
            article_cumsum[starts + length] - article_cumsum[starts] < length
        )
        is_candidate |= len(pages) < _MIN_REPRESENTATIVE_SHARD_PAGES
    host_candidates = (
        _hash_substrings(stream.tokens, length)[starts[is_candidate]],
        counts[is_candidate],
    )

    starts, counts = substring_document_frequencies(
        stream.section_tokens, stream.page_of, length
    )
    local_pages, total_pages = (
        n[stream.page_of[starts]]
        for n in (stream.section_pages_here, stream.section_pages)
    )
    is_candidate = (counts > 1) | (local_pages < _MIN_REPRESENTATIVE_SHARD_PAGES)
    is_candidate &= article_cumsum[starts + length] > article_cumsum[starts]
    is_candidate &= _is_site_wide(
        counts + total_pages - local_pages, total_pages, rules
    )
    hashes = _hash_substrings(stream.section_tokens, length)
    section_candidates = hashes[starts[is_candidate]], counts[is_candidate]

    substrings, counts = np.hstack([host_candidates, section_candidates])
    return pa.table(
        {
            "host": pa.repeat(pages["host"][0], len(counts)),
            "shard": pa.repeat(pages["shard"][0], len(counts)),
            "substring": substrings,
            "pages": counts,
        }
    )


def _is_site_wide(
    repeats: np.ndarray, pages: np.ndarray | int, rules: BoilerplateRules
) -> np.ndarray:
    min_repeats = max(rules.min_pages, rules.site_wide_pages)
    return repeats >= np.maximum(min_repeats, rules.site_wide_share * pages)


def _remove_template(
    rules: BoilerplateRules, pages: pa.Table, template: pa.Table
) -> pa.Table:
    texts = []
    if len(pages):
        stream = _TokenStream(pages)
        template = template.sort_by("substring")
        sizes = np.diff(stream.block_offsets)
        repeats = _count_block_repeats(stream, stream.tokens, template, rules)
        is_section_wide = _is_site_wide(
            _count_block_repeats(stream, stream.section_tokens, template, rules),
            stream.section_pages[row_indices_from_offsets(stream.page_offsets)],
            rules,
        )
        for page in stream.pages():
            zones = stream.zones[page]
            mask = _main_text_mask(
                zones,
                sizes[page],
                repeats[page],
                is_section_wide[page],
                stream.host_pages,
                rules,
            )
            lines = (
                stream.blocks[block] for block in page.start + np.flatnonzero(mask)
            )
            texts.append(b"\n".join(line.partition(b" ")[2] for line in lines))
    return pages.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def _count_block_repeats(
    stream: _TokenStream,
    tokens: np.ndarray,
    template: pa.Table,
    rules: BoilerplateRules,
) -> np.ndarray:
    """Return the highest page count reached by ``min_cover`` of each block's tokens, at least 1."""
    sizes = np.diff(stream.block_offsets)
    if not len(template) or not len(sizes):
        return np.ones(len(sizes))
    template_hashes, page_counts = (
        template[name].to_numpy() for name in ("substring", "pages")
    )
    hashes = _hash_substrings(tokens, rules.min_tokens)
    indices = np.searchsorted(template_hashes, hashes).clip(
        max=len(template_hashes) - 1
    )
    starts = np.flatnonzero(template_hashes[indices] == hashes)
    repeats = np.zeros(len(stream.tokens), np.int64)
    for offset in range(rules.min_tokens):
        repeats[starts + offset] = np.maximum(
            repeats[starts + offset], page_counts[indices[starts]]
        )
    # Use a quantile: unlike a mean, it is not lowered by a rare substring in a site-wide block.
    quantile_offsets = sizes - np.ceil(rules.min_cover * sizes).astype(int).clip(
        1, sizes
    )
    stride = repeats.max() + 1
    sorted_keys = np.sort(stream.block_of * stride + repeats)
    return (sorted_keys[stream.block_offsets[:-1] + quantile_offsets] % stride).clip(1)


def _main_text_mask(
    zones: np.ndarray,
    sizes: np.ndarray,
    repeats: np.ndarray,
    is_section_wide: np.ndarray,
    host_pages: int,
    rules: BoilerplateRules,
) -> np.ndarray:
    """Return a boolean mask that selects one page's main text blocks."""
    zone = zones.max(initial=Zone.UNMARKED)
    is_content = zones == zone
    if zone == Zone.ARTICLE:
        not_host_wide = is_content & ~_is_site_wide(repeats, host_pages, rules)
        # An article that is mostly site-wide is a duplicate page, not a template.
        for mask in (not_host_wide & ~is_section_wide, not_host_wide):
            if 2 * sizes[mask].sum() > sizes[is_content].sum():
                return mask
        return is_content
    mask = is_content & (
        repeats < max(rules.min_pages, rules.site_wide_share * host_pages)
    )
    if not mask.any():
        return is_content
    body_repeats = repeats[mask][sizes[mask].argmax()]
    return mask & (repeats < 2 * body_repeats)
