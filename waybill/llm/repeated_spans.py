"""Exact substring deduplication with suffix arrays.

A *window* is a substring of ``length`` bytes within one document. Equal windows are adjacent in a
suffix array, so a single pass finds the first document containing each. The corpus is too large to
sort in one task, so suffixes are partitioned into blocks by their window's *anchor* (minimizer):
the minimum hash of its substrings of a fixed shorter length. Equal windows have equal anchors, and
consecutive windows usually share an anchor, so they are shuffled together as one short *fragment*.

1. Shuffle only the anchors first. A window with a unique anchor cannot be a duplicate.
2. Range-partition the remaining windows by anchor and suffix-sort each block.
3. An anchor can span block boundaries, for example when a passage appears in a third of all
   documents. Repartition its unmatched windows by a hash of the full window and compare again.

Hashes are used only to route windows. Duplicates are always confirmed by comparing bytes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    octet_length,
    sort_array,
    xxhash64,
)

from waybill.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    split_bytes,
    duplicate_run_mask,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    runs,
    stable_argsort,
    flatten_text_bytes,
)
from waybill.llm.corpus import join_results, select_document_texts
from waybill.llm.suffix_array import SuffixSorter
from waybill.llm.tasks import Batches, Columns, map_groups, map_slices, sliced
from waybill.scratch import materialize, stores_result
from waybill.session import get_shuffle_partitions

# Bytes of fragments per suffix sort, kept small so that the sort fits in the CPU cache.
BLOCK_BYTES = 1 << 18
# Bytes of text whose anchors a task counts at a time.
ANCHOR_SCAN_BYTES = 8 << 20

_MAX_RUN = 1 << 15
_OCCURRENCE_DTYPE = np.dtype(
    [("tag", "u4"), ("doc_id", "i8"), ("start", "i4"), ("windows", "u2")]
)


def _compute_anchors(data: np.ndarray, length: int, anchor_length: int) -> np.ndarray:
    """Compute the anchor of every window in data."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    hashes = np.zeros(len(data) - anchor_length + 1, np.uint64)
    for step in [*range(0, anchor_length - 8, 8), anchor_length - 8]:
        hashes += words[step : step + len(hashes)]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 29
    covered = 1
    hashes_per_window = length - anchor_length + 1
    while step := min(covered, hashes_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
):
    """Return the anchor, row index, offset in data and window count of each same-anchor run."""
    anchors = [np.empty(0, np.uint64)]
    starts = [np.empty(0, np.int64)]
    for pos in range(0, len(data) - length + 1, _MAX_RUN):
        chunk_anchors = _compute_anchors(
            data[pos : pos + _MAX_RUN + length - 1], length, anchor_length
        )
        run_starts = np.flatnonzero(run_start_mask(chunk_anchors))
        anchors.append(chunk_anchors[run_starts])
        starts.append(run_starts + pos)
    anchors = np.concatenate(anchors)
    starts = np.concatenate(starts)
    # Split runs where each text's windows begin and end, and drop runs that cross text boundaries.
    stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([starts, offsets, stops]))
    bounds = bounds[run_start_mask(bounds)]
    bounds, sizes = bounds[:-1], np.diff(bounds)
    rows = np.searchsorted(offsets, bounds, "right") - 1
    within_text = bounds < stops[rows]
    anchors = anchors[np.searchsorted(starts, bounds[within_text], "right") - 1]
    return mix64(anchors), rows[within_text], bounds[within_text], sizes[within_text]


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return split_bytes(data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent byte ranges into one ``spans`` array per document."""
    bounds = spans.groupBy("doc_id").agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    merged = bounds.selectExpr(
        "doc_id",
        "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1]) AS start",
        "filter(ends, (end, i) -> i + 1 = size(ends) OR starts[i + 1] > end) AS end",
    )
    return merged.select("doc_id", arrays_zip("start", "end").alias("spans"))


def _span_bounds(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span."""
    starts, ends = spans.flatten().flatten()
    return pc.list_parent_indices(spans).to_numpy(), starts.to_numpy(), ends.to_numpy()


def _find_candidate_passages(texts: DataFrame, length: int) -> DataFrame:
    """Extract the passages that cover every window whose anchor occurs more than once."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession), total_bytes // ANCHOR_SCAN_BYTES
    )

    def bucket_anchors(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_text_bytes(batch["text"])
        anchors, rows, starts, sizes = _find_anchor_runs(
            data, offsets, length, max(8, length // 2)
        )
        records = np.empty(len(anchors), _OCCURRENCE_DTYPE)
        records["tag"], records["doc_id"] = (
            anchors | 1,
            batch["doc_id"].to_numpy()[rows],
        )
        records["start"], records["windows"] = starts - offsets[rows], sizes
        buckets = (anchors >> 32) % num_buckets
        # Two occurrences prove that an anchor repeats. Extra ones get tag 0 and can use any bucket.
        order = np.argsort(anchors)
        extras = order[2:][anchors[order[2:]] == anchors[order[:-2]]]
        records["tag"][extras], buckets[extras] = (
            0,
            records["doc_id"][extras] % num_buckets,
        )
        order = stable_argsort(buckets)
        run_starts, counts = runs(run_start_mask(buckets[order]))
        payloads = split_bytes(
            records[order].view(np.uint8),
            sizes_to_offsets(counts) * _OCCURRENCE_DTYPE.itemsize,
        )
        return buckets[order[run_starts]], payloads

    def filter_repeated(group: pa.RecordBatch) -> Columns:
        records = flatten_text_bytes(group["sightings"])[0].view(_OCCURRENCE_DTYPE)
        order = stable_argsort(records["tag"])
        is_repeated = records["tag"] == 0
        is_repeated[
            order[duplicate_run_mask(run_start_mask(records["tag"][order]))]
        ] = True
        doc_ids, starts, n_windows = (
            records[name][is_repeated] for name in _OCCURRENCE_DTYPE.names[1:]
        )
        return doc_ids, starts, starts + n_windows + length - 1

    occurrences = map_slices(
        texts, bucket_anchors, "part long, sightings binary"
    ).groupBy("part")
    candidate_spans = map_groups(
        occurrences, filter_repeated, "doc_id long, start int, end int"
    )

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_text_bytes(batch["text"])
        rows, starts, ends = _span_bounds(batch["spans"])
        passages = _extract_byte_ranges(data, offsets[rows] + starts, ends - starts)
        return batch["doc_id"].take(rows), starts, passages

    with_spans = join_results(texts, materialize(_merge_spans(candidate_spans)))
    return materialize(
        map_slices(with_spans, extract_passages, "doc_id long, start int, bytes binary")
    )


def _split_into_fragments(passages: DataFrame, length: int) -> DataFrame:
    """Split passages into fragments, using a shorter anchor to reduce the fragment count."""

    def extract_fragments(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_text_bytes(batch["bytes"])
        anchors, rows, starts, sizes = _find_anchor_runs(
            data, offsets, length, max(8, length // 3)
        )
        return (
            anchors.view(np.int64),
            batch["doc_id"].take(rows),
            batch["start"].to_numpy()[rows] + starts - offsets[rows],
            _extract_byte_ranges(data, starts, sizes + length - 1),
        )

    def chunk_passages(batches: Batches) -> Batches:
        # Keep batches small: overlapping fragments use several times the memory of their source.
        for batch in sliced(batches, 4 * _MAX_RUN):
            if len(batch) > 1:
                yield batch
                continue
            (row,) = batch.to_pylist()
            for pos in range(0, len(row["bytes"]) - length + 1, _MAX_RUN):
                chunk = row["bytes"][pos : pos + _MAX_RUN + length - 1]
                start = row["start"] + pos
                yield pa.RecordBatch.from_pylist(
                    [row | {"start": start, "bytes": chunk}]
                )

    schema = "anchor long, doc_id long, start int, bytes binary"
    return map_slices(passages, extract_fragments, schema, chunk_passages)


def _group_into_blocks(batches: Batches, block_bytes: int) -> Batches:
    """Rebatch rows into blocks of approximately block_bytes."""
    buffer = []
    for chunk in sliced(batches, block_bytes):
        buffer.append(chunk)
        if sum(batch.nbytes for batch in buffer) >= block_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _carry_over_windows(blocks: Batches) -> Batches:
    """Prepend the first occurrence of each window with a block's last anchor to the next block."""
    carryover = []
    for block in blocks:
        block = pa.concat_batches([*carryover, block])
        yield block
        anchors = block["anchor"].to_numpy()
        last_run = block[anchors.searchsorted(anchors[-1]) :]
        carryover = [
            last_run.take(pc.index_in(pc.unique(last_run["bytes"]), last_run["bytes"]))
        ]


def _repeated_window_mask(
    fragments: pa.Array, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask, in fragment order, of the windows that also occur under a lower doc_id."""
    encoded = fragments.dictionary_encode()
    data, offsets = flatten_text_bytes(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    n_windows = np.diff(offsets) - length + 1
    min_doc_ids = np.full(len(n_windows), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    first_doc = np.repeat(min_doc_ids, np.diff(offsets))
    sorter = SuffixSorter(data)
    for bucket in sorter.sorted_buckets(concat_ranges(offsets[:-1], n_windows)):
        starts, sizes = runs(sorter.prefix_changes(bucket, length))
        first_doc[bucket] = np.repeat(
            np.minimum.reduceat(first_doc[bucket], starts), sizes
        )
    return first_doc[concat_ranges(offsets[codes], n_windows[codes])] < np.repeat(
        doc_ids, n_windows[codes]
    )


def _classify_fragments(
    fragments: DataFrame, length: int, block_bytes: int, is_final: bool
) -> DataFrame:
    """Return the repeated and unresolved spans of each fragment.

    Each span has its fragment's ``start``, a ``skip`` offset in bytes from that start, and its
    size. ``bytes`` is set only for unresolved spans.
    """

    def classify_block(block: pa.RecordBatch) -> Columns:
        anchors = block["anchor"].to_numpy()
        doc_ids = block["doc_id"].to_numpy()
        data, offsets = flatten_text_bytes(block["bytes"])
        n_windows = np.diff(offsets) - length + 1
        rows = np.repeat(np.arange(len(block)), n_windows)
        # Skip the sort for anchors that occur in only one document in this block.
        starts, counts = runs(run_start_mask(anchors))
        is_shared = np.repeat(doc_ids[starts] != doc_ids[starts + counts - 1], counts)
        is_repeated = np.zeros(len(rows), bool)
        candidates = block["bytes"].filter(is_shared)
        is_repeated[is_shared[rows]] = _repeated_window_mask(
            candidates, doc_ids[is_shared], length
        )

        run_starts, sizes = runs(run_start_mask(rows, is_repeated))
        at_boundary = np.isin(anchors, [] if is_final else anchors[[0, -1]])
        should_emit = is_repeated[run_starts] | at_boundary[rows[run_starts]]
        run_starts = run_starts[should_emit]
        sizes = sizes[should_emit] + length - 1
        rows = rows[run_starts]
        is_unresolved = ~is_repeated[run_starts]
        span_offsets = run_starts - sizes_to_offsets(n_windows)[rows]
        span_bytes = _extract_byte_ranges(
            data, offsets[rows] + span_offsets, sizes * is_unresolved
        )
        unresolved_bytes = pc.if_else(is_unresolved, span_bytes, None)
        return (
            doc_ids[rows],
            block["start"].take(rows),
            span_offsets,
            sizes,
            unresolved_bytes,
        )

    def rebatch(batches: Batches) -> Batches:
        blocks = _group_into_blocks(batches, block_bytes)
        return _carry_over_windows(blocks) if is_final else blocks

    start_type = fragments.schema["start"].dataType.simpleString()
    schema = f"doc_id long, start {start_type}, skip int, size int, bytes binary"
    return map_slices(
        fragments.sortWithinPartitions("anchor", "doc_id"),
        classify_block,
        schema,
        rebatch,
    )


def _split_into_distinct_windows(passages: DataFrame, length: int) -> DataFrame:
    """Return each document's distinct windows as fragments, anchored by a full-window hash.

    ``start`` is an array of all the offsets at which the window occurs in the document.
    """
    windows = passages.withColumn(
        "skip", expr(f"explode(sequence(0, size - {length}))")
    )
    grouped = windows.groupBy(
        "doc_id", expr(f"substring(bytes, skip + 1, {length}) AS bytes")
    )
    starts = expr("collect_list(start + skip) AS start")
    return grouped.agg(starts).withColumn("anchor", xxhash64("bytes"))


@stores_result
def _find_repeated_spans(texts: DataFrame, length: int, block_bytes: int) -> DataFrame:
    fragments = _split_into_fragments(_find_candidate_passages(texts, length), length)
    partitioned = fragments.repartitionByRange("anchor", "doc_id", "start")
    first_pass = _classify_fragments(partitioned, length, block_bytes, is_final=False)
    first_pass = materialize(
        first_pass.selectExpr("doc_id", "start + skip AS start", "size", "bytes")
    )
    # Each block leaves only one document's copies of a window unresolved, so no hot keys remain.
    windows = _split_into_distinct_windows(
        first_pass.filter("bytes IS NOT NULL"), length
    ).repartition("anchor")
    second_pass = _classify_fragments(windows, length, block_bytes, is_final=True)
    second_pass = second_pass.withColumn("start", explode("start"))
    repeated = first_pass.filter("bytes IS NULL").drop("bytes")
    repeated = repeated.union(second_pass.selectExpr("doc_id", "start + skip", "size"))
    return _merge_spans(repeated.withColumn("end", col("start") + col("size")))


def remove_repeated_spans(
    docs: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs under a lower doc_id.

    Returns one row per document with doc_id, n_bytes, the merged ``spans`` that were removed (UTF-8
    byte offsets, end exclusive) and the ``kept`` bytes, which may begin or end mid-character.
    Matches are computed on the original input and never cross document boundaries. Repetition
    within a single document does not count as a match.

    Null text is treated as empty, and long texts are not truncated. Rows with a null doc_id are
    dropped, and duplicate doc_ids resolve to the maximum text. Other columns are ignored, and
    empty input returns an empty result.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    texts = select_document_texts(docs)

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_text_bytes(batch["text"])
        rows, starts, ends = _span_bounds(batch["spans"])
        bounds = np.column_stack([offsets[rows] + starts, offsets[rows] + ends]).ravel()
        segment_sizes = np.diff(bounds, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        sizes = np.diff(offsets)
        removed_sizes = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        kept_bytes = split_bytes(
            data[keep_mask], sizes_to_offsets(sizes - removed_sizes)
        )
        return batch["doc_id"], sizes, batch["spans"], kept_bytes

    with_spans = join_results(
        texts, _find_repeated_spans(texts, length, block_bytes), "left"
    )
    with_spans = with_spans.withColumn("spans", coalesce("spans", array()))
    schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return map_slices(with_spans, remove_spans, schema)
