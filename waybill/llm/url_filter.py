"""URL classification by allow and block rules, without joining pages to rules.

A rule's *key* is its host concatenated with its path. A URL has one candidate key for each way a
rule could match it: a host suffix followed by a path prefix. One Bloom filter cascade identifies
which of the corpus's keys are rules, and a second identifies which of those are block rules.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from waybill.llm.arrays import run_start_mask
from waybill.llm.bloom_cascade import BloomCascade
from waybill.llm.tasks import map_values
from waybill.operators.row_work import with_parsed
from waybill.scratch import materialize

# Bounds the broadcast size, at under 8 bytes per rule. Larger rule sets take multiple passes.
RULES_PER_PASS = 5_000_000

_RULE_MATCH_TYPE = "struct<size: int, host_size: int, rule: string, blocks: boolean>"


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _parse_host_and_path(url_col: str) -> Column:
    url = coalesce(url_col, lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return struct(_ascii_lower(host).alias("host"), path.alias("path"))


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return the ``key``, ``shape`` (host label count, path length) and ``blocks`` of valid rules."""
    normalized = rules.select(
        _ascii_lower("host").alias("host"), "path", "verdict"
    ).fillna({"path": ""})
    valid_rules = normalized.filter(
        "host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')"
    )
    valid_rules = valid_rules.filter("verdict IN ('allow', 'block')")
    shape = expr("struct(size(split(host, '[.]')) AS labels, length(path) AS chars)")
    grouped = valid_rules.groupBy(
        concat("host", "path").alias("key"), shape.alias("shape")
    )
    return grouped.agg(F.max(col("verdict") == "block").alias("blocks"))


def _build_url_keys(rules: DataFrame) -> Column:
    """Build candidate keys for ``url`` from the rule shapes. The longest rule bounds their count."""
    label_counts, path_lengths = rules.agg(
        collect_set("shape.labels"), collect_set("shape.chars")
    ).first()

    def build_substrings_sql(sizes: list[int], substring_expr: str) -> str:
        sizes_sql = ", ".join(map(str, sorted(sizes) or [0]))
        return f"array_distinct(transform(array({sizes_sql}), n -> {substring_expr}))"

    hosts = build_substrings_sql(label_counts, "substring_index(url.host, '.', -n)")
    paths = build_substrings_sql(path_lengths, "left(url.path, n)")
    return expr(
        f"flatten(transform({hosts}, host -> transform({paths}, path -> host || path)))"
    )


def _find_longest_match(pages: DataFrame, rules: DataFrame) -> Column:
    """Return the longest rule found in each page's ``keys``, as a _RULE_MATCH_TYPE struct."""
    url_keys = pages.select(explode("keys").alias("key"))
    rule_keys = rules.select("key")
    num_url_keys = url_keys.agg(approx_count_distinct("key")).first()[0]
    broadcast_filters = pages.sparkSession.sparkContext.broadcast(
        (
            BloomCascade.build(rule_keys, url_keys, num_url_keys),
            BloomCascade.build(
                rules.filter("blocks").select("key"), rule_keys, rule_keys.count()
            ),
        )
    )

    def match_rules(key_lists: pa.ListArray) -> pa.Array:
        rule_filter, block_filter = broadcast_filters.value
        is_match = rule_filter.holds(key_lists.flatten())
        matched_keys = key_lists.flatten().filter(is_match)
        row_ids = pc.list_parent_indices(key_lists).to_numpy()[is_match]
        hosts = pc.list_element(pc.split_pattern(matched_keys, "/", max_splits=1), 0)
        key_lengths = pc.utf8_length(matched_keys)
        host_lengths = pc.utf8_length(hosts)
        order = np.lexsort((host_lengths, key_lengths, row_ids))[::-1]
        best_indices = order[run_start_mask(row_ids[order])]
        match_by_row = np.full(len(key_lists), -1)
        match_by_row[row_ids[best_indices]] = best_indices
        matches = pa.record_batch(
            {
                "size": key_lengths,
                "host_size": host_lengths,
                "rule": matched_keys,
                "blocks": block_filter.holds(matched_keys),
            }
        )
        return matches.to_struct_array().take(
            pa.array(match_by_row, mask=match_by_row < 0)
        )

    return map_values(pages.sparkSession, col("keys"), match_rules, _RULE_MATCH_TYPE)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the URL's ``host`` and ``path``, the matching ``rule`` and the ``verdict`` to each page.

    ``rules`` has columns host, path and verdict (allow or block). A rule matches its host and all
    subdomains when its path is a prefix of the page's path. The longest rule wins, with ties broken
    by the longer host. A rule listed with both verdicts blocks. Unmatched pages get ``default``.
    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.

    A URL that is null or lacks ``://`` has an empty host and path, and long URLs are never
    truncated. A null rule path is treated as empty, and rules without a host or verdict are
    ignored. Rows are processed independently, so duplicates are kept. Existing columns named like
    the four output columns are replaced and the rest are preserved. Empty input gives empty output.
    """
    rules = materialize(_build_rule_keys(rules))
    num_passes = math.ceil(rules.count() / rules_per_pass)
    wrapped = pages.select(struct("*").alias("row"), "url")
    parsed = with_parsed(wrapped, "url", _parse_host_and_path("url"))
    parsed = with_parsed(parsed, "keys", _build_url_keys(rules))
    classified = parsed.withColumn("fit", lit(None).cast(_RULE_MATCH_TYPE))
    for pass_index in range(num_passes):
        rule_bucket = rules.filter(pmod(xxhash64("key"), lit(num_passes)) == pass_index)
        classified = materialize(classified) if pass_index else classified
        classified = classified.withColumn(
            "fit", greatest("fit", _find_longest_match(parsed, rule_bucket))
        )
    is_blocked = col("fit.blocks")
    verdict = when(is_blocked, "block").when(~is_blocked, "allow").otherwise(default)
    new_cols = {name: col("url")[name] for name in ("host", "path")}
    new_cols |= {"rule": col("fit.rule"), "verdict": verdict}
    passthrough_cols = {
        name: col("row")[name] for name in pages.columns if name.lower() not in new_cols
    }
    return classified.select(
        *[column.alias(name) for name, column in (passthrough_cols | new_cols).items()]
    )
