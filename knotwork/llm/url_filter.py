"""URL filtering with a small set of host and path rules and a blocklist of any size.

The blocklist is indexed by a blocked Bloom filter (Putze, Sanders and Singler, 2007), which stores all bits for a URL
in one block. The filter rules out nearly all unlisted URLs during the scan. Only candidate matches are shuffled for
an exact join against the blocklist, which removes the false positives.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from knotwork.llm.columns import (
    evaluate_once,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from knotwork.operators.relational import skew_join
from knotwork.sources.staging import stage, stage_and_measure

ALLOW, BLOCK = "allow", "block"

# Capture groups: host, path and query string.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters that identify the traffic source and do not affect page content.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid|mc_[ce]id)(=|\z)"

# A block is a cache line of eight 64-bit words, and each URL sets one bit per word. At 32 URLs per block, the
# false positive rate is about 0.1%.
WORDS_PER_BLOCK = 8
URLS_PER_BLOCK = 32

# Broadcast threshold for the filter: 84 MB, or 33 million URLs. Larger filters use a shuffle join on the block index.
BROADCAST_BLOCKS = 2**20

# Hash tables cannot spill, so the exact join falls back to sort-merge above this blocklist size per partition.
HASH_TABLE_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class Blocklist:
    """A blocklist's distinct canonical URLs and their Bloom filter, both staged."""

    urls: DataFrame
    url_bytes: int
    blocks: DataFrame
    num_blocks: int

    @classmethod
    def of(cls, entries: DataFrame, urls_per_block: int = URLS_PER_BLOCK) -> Self:
        """Build a blocklist from the `url` column of `entries`, ignoring duplicates, nulls and URLs without a host."""
        canonical = (
            entries.select(canonical_url(col("url")).alias("canonical_url"))
            .distinct()
            .dropna()
        )
        total_bytes = F.sum(octet_length("canonical_url") + _ROW_OVERHEAD_BYTES)
        urls, metrics = stage_and_measure(canonical, count=count("*"), size=total_bytes)
        num_blocks = metrics["count"] // urls_per_block + 1
        url = col("canonical_url")
        words = array(*map(bit_or, _bloom_bit_masks(url))).alias("words")
        blocks = stage(
            urls.groupBy(_bloom_block_index(url, num_blocks).alias("block")).agg(words)
        )
        return cls(urls, metrics["size"] or 0, blocks, num_blocks)

    def screen(self, rows: DataFrame) -> DataFrame:
        """Add `listed` by probing the Bloom filter for `canonical_url`. May give false positives, never false negatives."""
        block_col = unique_column_name(rows, "block")
        words_col = unique_column_name(rows, "words")
        url = col("canonical_url")
        blocks = self.blocks.toDF(block_col, words_col)
        if self.num_blocks <= BROADCAST_BLOCKS:
            blocks = broadcast(blocks)
        probed = skew_join(
            rows.withColumn(block_col, _bloom_block_index(url, self.num_blocks)),
            blocks,
            block_col,
            "left",
        )
        bit_checks = (
            col(words_col)[index].bitwiseAND(mask) != 0
            for index, mask in enumerate(_bloom_bit_masks(url))
        )
        might_contain = reduce(
            operator.and_, bit_checks, url.isNotNull() & isnotnull(words_col)
        )
        return probed.withColumn("listed", might_contain).drop(block_col, words_col)

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add `listed`, which is true if and only if `canonical_url` is in the blocklist."""
        probed = self.screen(rows)
        urls = self.urls.withColumn("listed", lit(True))
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if self.url_bytes <= num_partitions * HASH_TABLE_BYTES:
            urls = urls.hint("shuffle_hash")
        verified = skew_join(
            probed.filter("listed").drop("listed"), urls, "canonical_url", "left"
        )
        return probed.filter("NOT listed").unionByName(
            verified.withColumn("listed", isnotnull("listed"))
        )


def filter_urls(
    pages: DataFrame, blocklist: Blocklist, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add `host`, `path`, `canonical_url`, `listed`, `rule` and `verdict` columns for each `url`.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches, a URL is blocked
    only if it is in the blocklist. A URL that is null, empty or missing `://` has an empty host and path and is allowed.
    Each row is evaluated independently, regardless of its length or other columns.
    """
    url = null_to_empty("url")
    parts = struct(
        _extract_host(url).alias("host"),
        _path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    flagged = blocklist.look_up(with_struct_fields(pages.drop("listed"), parts))

    def build_decision(rule_name: str | None, verdict: Column) -> Column:
        return struct(
            lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    rule_decisions = (
        when(
            rule.fits(col("host"), col("path")),
            build_decision(rule.name, lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    )
    decision = coalesce(
        *rule_decisions,
        build_decision(None, when(col("listed"), BLOCK).otherwise(ALLOW)),
    )
    return flagged.withColumns(
        {"rule": decision["rule"], "verdict": decision["verdict"]}
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Drops the scheme, user info, `www.`, default port, index file, trailing slash, fragment and tracking parameters,
    lowercases the host and sorts the remaining parameters.
    """
    url = trim(url)
    host = regexp_replace(
        _extract_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", ""
    )
    path = regexp_replace(
        regexp_replace(_path(url), "//+", "/"), r"/(index\.(html?|php))?\z", ""
    )
    params = split(regexp_extract(url, URL_PARTS_PATTERN, 3), "&")
    content_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN)
    )
    query = evaluate_once(
        array_join(sort_array(content_params), "&"),
        lambda joined: when(joined != "", joined),
    )
    return evaluate_once(
        host,
        lambda hostname: when(
            hostname != "", concat_ws("?", concat(hostname, path), query)
        ),
    )


def _extract_host(url: Column) -> Column:
    return translate(
        regexp_extract(url, URL_PARTS_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def _path(url: Column) -> Column:
    return regexp_extract(url, URL_PARTS_PATTERN, 2)


def _bloom_block_index(url: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), url), lit(num_blocks))


def _bloom_bit_masks(url: Column) -> list[Column]:
    """Return a single-bit mask per word of the URL's block, each derived from a different 6-bit slice of one hash."""
    url_hash = xxhash64(lit("bits"), url)
    bit_positions = (
        shiftright(url_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(WORDS_PER_BLOCK)
    )
    return [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
