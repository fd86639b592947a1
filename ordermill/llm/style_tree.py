"""Extract the main text of web pages using site style trees.

See Yi, Liu and Li, "Eliminating Noisy Information in Web Pages" (2003).

The DOM trees of a host's pages are merged into one tree. A node with the same content and presentation across pages is
part of the site template, while a node that varies holds page-specific content. Entropy measures both kinds of
variation, and low-importance subtrees are pruned from every page.

The merged tree is a table with one row per node, built by aggregation, so a host of any size is distributed across the
cluster. Frequency statistics cannot classify a host with only one or two pages, so text also counts as uninformative
when the markup identifies it as boilerplate or when it is mostly links.
"""

from collections.abc import Iterator, Set
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    isnull,
    length,
    lit,
    ln,
    lower,
    regexp_extract,
    sequence,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.batches import slice_text_batches
from ordermill.llm.columns import text_or_empty
from ordermill.llm.html_article import select_article_blocks
from ordermill.llm.html_blocks import Block, text_feature_hash, parse_blocks
from ordermill.llm.salting import replicate_by_salt, with_salt
from ordermill.sources.scratch import materialise

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)

# One row per page, node and feature. A feature is an element's style or a block's text; `chars` is null for styles.
_OCCURRENCE_SCHEMA = pa.schema(
    [("host", pa.string()), ("path", pa.list_(pa.int64()))]
    + [(name, pa.int64()) for name in ("feature", "chars", "eligible_chars")]
)


@dataclass(frozen=True)
class PruningConfig:
    """Thresholds for classifying subtrees as noise.

    A subtree is noise if its importance is below `threshold` and it holds less than `minor_share` of a page's
    information. The second condition preserves the article when a host's pages are duplicates of each other. Only
    template subtrees are considered: those on at least `min_pages` pages and `min_page_share` of the host's pages.
    """

    threshold: float = 0.5
    presentation_weight: float = 0.1
    minor_share: float = 0.2
    min_pages: int = 3
    min_page_share: float = 0.001
    max_link_share: float = 0.7

    def is_eligible(self, block: Block) -> bool:
        """Return whether a block can be main text, based only on its own page."""
        is_link_list = block.link_chars > self.max_link_share * len(block.text)
        is_prose = block.prominence == 2 and block.element.tag in ("p", "h1")
        return not block.furniture and (is_prose or not is_link_list)


def extract_main_text(
    pages_df: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return one row per page with `page_id`, `url`, `text` (retained blocks joined by blank lines) and `n_chars`.

    Null or empty HTML yields empty text; long or malformed HTML is parsed in full. A page without a host (e.g. a null
    URL) is evaluated on its own. Duplicate rows and null ids pass through, with each row counted as a page. Other
    columns are ignored, and empty input yields an empty result.
    """
    salted_df = with_salt(_with_hosts(pages_df), "page_id", "url")
    noise_df = (
        build_site_style_tree(pages_df, config)
        .where("is_noise")
        .groupBy("host")
        .agg(collect_list("node").alias("noise"))
    )

    def remove_boilerplate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            inputs = zip(batch["text"].to_pylist(), batch["noise"].to_pylist())
            texts = [
                extract_page_text(html, set(noise_nodes or ()), config)
                for html, noise_nodes in inputs
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    joined_df = salted_df.join(
        materialise(replicate_by_salt(noise_df, salted_df, "host")),
        ["host", "salt"],
        "left",
    )
    cleaned_df = joined_df.mapInArrow(
        remove_boilerplate, "page_id long, url string, text string"
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(
    html: str,
    noise_nodes: Set[int] = frozenset(),
    config: PruningConfig = PruningConfig(),
) -> str:
    """Return the article text of one page, excluding the subtrees rooted at `noise_nodes`."""

    def should_keep(block: Block) -> bool:
        # A headline often shares a subtree with boilerplate, so drop it only if its own node is noise.
        path = block.element.path
        return config.is_eligible(block) and noise_nodes.isdisjoint(
            path[-1:] if block.element.tag == "h1" else path
        )

    return "\n\n".join(
        block.text
        for block in select_article_blocks(
            list(filter(should_keep, parse_blocks(html)))
        )
    )


def build_site_style_tree(
    pages_df: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return one row per `host` and `node` with its `path` from the root, `pages` count, scores and `is_noise` flag.

    For a node on m pages, `presentation` is the base-m entropy of its styles. A text node's content importance is 1
    minus the mean entropy of its distinct texts over those pages; a subtree's `content` is the mean of that value over
    all of its characters. `importance` is a weighted average of the two. All three scores lie between 0 and 1.
    """
    subtrees_df = materialise(
        _with_subtree_totals(
            _aggregate_nodes(_with_hosts(pages_df).where(col("host") != ""), config)
        )
    )
    information_per_page = col("informative_chars") / col("pages")
    roots_df = subtrees_df.where(size("path") == 1).select(
        "host",
        col("pages").alias("host_pages"),
        information_per_page.alias("page_information"),
    )
    nodes_df = with_salt(subtrees_df, "path")
    content_score = col("informative_chars") / col("chars")
    weight = config.presentation_weight
    importance = (1 - weight) * content_score + weight * col("presentation")
    is_template = col("pages") >= greatest(
        lit(config.min_pages), config.min_page_share * col("host_pages")
    )
    is_minor = information_per_page < config.minor_share * col("page_information")
    return nodes_df.join(
        replicate_by_salt(roots_df, nodes_df, "host"), ["host", "salt"]
    ).select(
        "host",
        element_at("path", -1).alias("node"),
        "path",
        "pages",
        "presentation",
        content_score.alias("content"),
        importance.alias("importance"),
        (is_template & is_minor & (importance < config.threshold)).alias("is_noise"),
    )


def _with_hosts(pages_df: DataFrame) -> DataFrame:
    host = regexp_extract(lower(text_or_empty("url")), _HOST_PATTERN, 1).alias("host")
    html = text_or_empty("html").alias("text")
    return pages_df.select(
        col("page_id").cast("long"), col("url").cast("string"), host, html
    )


def _aggregate_nodes(pages_df: DataFrame, config: PruningConfig) -> DataFrame:
    """Aggregate pages into one row per node with its page count, presentation importance and own character counts."""

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            inputs = zip(batch["host"].to_pylist(), batch["text"].to_pylist())
            if rows := [
                (host, *occurrence)
                for host, html in inputs
                for occurrence in _iter_node_occurrences(html, config)
            ]:
                yield pa.record_batch(list(zip(*rows)), _OCCURRENCE_SCHEMA)

    occurrences_df = pages_df.select("host", "text").mapInArrow(
        emit_occurrences, from_arrow_schema(_OCCURRENCE_SCHEMA)
    )
    features_df = occurrences_df.groupBy(
        "host", "path", "feature", isnull("chars").alias("is_style")
    ).agg(
        count("*").alias("seen"),
        F.sum("chars").alias("chars"),
        F.sum("eligible_chars").alias("eligible_chars"),
    )
    frequency = col("seen")
    is_style = col("is_style")
    page_count = F.sum(when(is_style, frequency))

    def diversity_score(mean_log_frequency: Column) -> Column:
        return when(
            page_count > 1, F.round(1 - mean_log_frequency / ln(page_count), 9)
        ).otherwise(1.0)

    return features_df.groupBy("host", "path").agg(
        page_count.alias("pages"),
        diversity_score(
            F.sum(when(is_style, frequency * ln(frequency))) / page_count
        ).alias("presentation"),
        F.sum("chars").alias("chars"),
        (
            F.sum("eligible_chars")
            * diversity_score(avg(when(~is_style, ln(frequency))))
        ).alias("informative_chars"),
    )


def _with_subtree_totals(nodes_df: DataFrame) -> DataFrame:
    """Roll up character counts so that each node includes all of its descendants."""
    ancestors_df = nodes_df.withColumn("depth", explode(sequence(lit(1), size("path"))))
    is_subtree_root = col("depth") == size("path")
    return (
        ancestors_df.groupBy("host", F.slice("path", 1, col("depth")).alias("branch"))
        .agg(
            *[
                F.max(when(is_subtree_root, col(name))).alias(name)
                for name in ("pages", "presentation")
            ],
            *[F.sum(name).alias(name) for name in ("chars", "informative_chars")],
        )
        .withColumnRenamed("branch", "path")
    )


def _iter_node_occurrences(html: str, config: PruningConfig) -> Iterator[tuple]:
    """Yield (path, feature, chars, eligible_chars) for each element containing text and each distinct text per node."""
    styles, text_counts = {}, {}
    for block in parse_blocks(html):
        element = block.element
        char_counts = text_counts.setdefault(
            (element.path, text_feature_hash(block.text)), [0, 0]
        )
        char_counts[0] += len(block.text)
        char_counts[1] += len(block.text) * config.is_eligible(block)
        while element and element.path not in styles:
            styles[element.path] = element.style()
            element = element.parent
    yield from ((path, style, None, None) for path, style in styles.items())
    yield from ((*key, *char_counts) for key, char_counts in text_counts.items())
