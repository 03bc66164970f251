"""Remove exact and near-duplicate lines by edit distance, using only DataFrame functions.

Two lines within d edits share a *deletion variant*, a string obtained from each by at most d
deletions (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Candidate pairs are
found by joining on variant hashes and then verified by edit distance.

A line has as many variants as characters, and almost none of them match. For the default limit of
one edit, candidates are therefore pruned in stages: first delete half of the line, then a segment
of about the square root of that length, and finally single characters. A deleted segment, or *gap*,
is refined only if another line shares its *context*, the rest of the line. Any variant pruned this
way is unique to one line.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    left,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    sha2,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from waybill.llm.corpus import (
    join_results,
    select_document_texts,
    deduplicate_by_id,
    join_sparse_results,
)
from waybill.operators.joins import lookup_join, semi_join
from waybill.operators.row_work import with_parsed
from waybill.scratch import materialize, stores_result

_WHITESPACE = " \t\x0b\x0c\r"
# Lengths are rounded down to a multiple of this so that near-duplicates split at the same offsets.
_LENGTH_BUCKET_WIDTH = 8

SegmentCountFn = Callable[[Column], Column]


def _two_segments(frame: Column) -> Column:
    return lit(2)


def _sqrt_segments(frame: Column) -> Column:
    return greatest(sqrt(frame).cast("int"), lit(1))


def _trim_whitespace(text_col: str) -> Column:
    """Trim whitespace, checking the ends first because ``btrim`` indexes the whole string."""
    text = col(text_col)
    is_padded = reduce(
        or_, (text.startswith(char) | text.endswith(char) for char in _WHITESPACE)
    )
    return when(is_padded, btrim(text, lit(_WHITESPACE))).otherwise(text)


def _digest(*cols: Column | str) -> Column:
    return unhex(substring(sha2(concat_ws("\n", *cols), 256), 1, 32))


def _length_buckets(length: Column) -> list[Column]:
    """Return the buckets for ``length`` and ``length - 1``, to cover a shorter near-duplicate."""
    lengths = (length, greatest(length - 1, lit(0)))
    return [size - size % _LENGTH_BUCKET_WIDTH for size in lengths]


def _segment_deletions(text_col: str, num_segments: SegmentCountFn) -> Column:
    """Return the prefix (head) and suffix (tail) lengths left by each single-segment deletion.

    Two texts one edit apart share a deletion that leaves both with the same prefix and suffix.
    """

    def build_deletions(frame: Column) -> Column:
        def build_deletion(index: Column) -> Column:
            head, end = (
                floor(frame * n / num_segments(frame)).cast("int")
                for n in (index - 1, index)
            )
            return struct(head.alias("head"), (frame - end).cast("int").alias("tail"))

        return transform(sequence(lit(1), num_segments(frame)), build_deletion)

    buckets = array_distinct(array(*_length_buckets(F.length(text_col).cast("long"))))
    return array_distinct(flatten(transform(buckets, build_deletions)))


def _fingerprint_lines(texts: DataFrame) -> DataFrame:
    """Return the position, digest and half-line hashes of each non-blank line."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", _trim_whitespace("line")).filter("line != ''")
    bucket, alt_bucket = _length_buckets(col("size"))
    hashes, alt_hashes = (
        [xxhash64(slice_fn("line", shiftright(size, 1))) for slice_fn in (left, right)]
        for size in (bucket, alt_bucket)
    )
    return lines.withColumn("size", F.length("line")).select(
        struct("doc_id", "line_no").alias("place"),
        _digest("line").alias("digest"),
        when(bucket == alt_bucket, array(*hashes))
        .otherwise(array(*hashes, *alt_hashes))
        .alias("halves"),
    )


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    return semi_join(df, df.groupBy(key).count().filter("count > 1"), [key])


def _narrow_gaps(gaps: DataFrame, num_segments: SegmentCountFn) -> DataFrame:
    """Split each gap into segments and keep those whose context is shared by another line."""
    head, tail = col("head"), col("tail")
    segments = gaps.select("*", inline(_segment_deletions("gap", num_segments))).select(
        "place",
        _digest(F.hex("context"), left("gap", head), right("gap", tail)).alias(
            "context"
        ),
        substr("gap", head + 1, F.length("gap") - head - tail).alias("gap"),
    )
    return _filter_shared_keys(materialize(segments), "context")


def _full_line_gaps(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Fetch the lines at the given positions, each as a full-line gap with an empty context."""
    line_nos = (
        positions.select("place.*")
        .groupBy("doc_id")
        .agg(collect_set("line_no").alias("nos"))
    )
    parsed = with_parsed(
        join_sparse_results(texts, materialize(line_nos)), "lines", split("text", "\n")
    )
    selected_lines = expr("transform(nos, n -> struct(n AS line_no, lines[n] AS line))")
    return parsed.select("doc_id", inline(selected_lines)).select(
        struct("doc_id", "line_no").alias("place"),
        lit(b"").alias("context"),
        _trim_whitespace("line").alias("gap"),
    )


def _generate_deletion_variants(gaps: DataFrame, max_edits: int) -> DataFrame:
    """Return a row per deletion variant, with its hash ``key`` and hashed ``deleted`` positions."""
    variants = gaps.withColumns(
        {"variant": col("gap"), "at": lit(0), "deleted": lit(0)}
    )
    pos = col("at")
    for _ in range(max_edits):
        # Positions are non-decreasing, so each set is generated once. Position 0 deletes nothing.
        variants = (
            variants.filter(pos <= F.length("variant"))
            .withColumn("at", explode(sequence(pos, F.length("variant"))))
            .withColumn(
                "variant", concat(left("variant", pos - 1), substr("variant", pos + 1))
            )
            .withColumn("deleted", xxhash64("deleted", pos))
        )
    join_key = xxhash64("context", "variant").alias("key")
    return variants.select(
        join_key, "deleted", struct("place", "context", "gap").alias("line")
    )


def _find_near_duplicate_lines(gaps: DataFrame, max_edits: int) -> DataFrame:
    """Return each near-duplicate line with the ``first`` earlier line within ``max_edits``."""
    variants = materialize(_generate_deletion_variants(gaps, max_edits))
    # Lines that produce a variant by deleting the same positions align equally well with any other
    # line, so only the earliest is needed. This bounds the join fan-out, even for hot keys.
    earliest = (
        variants.groupBy("key", "deleted")
        .agg(F.min("line").alias("other"))
        .drop("deleted")
    )
    candidates = lookup_join(variants.drop("deleted"), earliest, "key", "inner").filter(
        "other.place < line.place AND other.context = line.context"
    )
    verified = candidates.select(
        col("line.place").alias("place"),
        col("other.place").alias("first"),
        levenshtein("line.gap", "other.gap").alias("distance"),
    ).filter(col("distance") <= max_edits)
    matches = verified.groupBy("place").agg(
        F.min(struct("first", "distance")).alias("found")
    )
    return matches.select("place", "found.*")


@stores_result
def repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Find lines within ``max_edits`` character edits of any earlier line in the corpus.

    Lines are split on LF, numbered from 0, and trimmed before comparison. They are ordered by
    (doc_id, line_no), and the earlier line may itself be a duplicate. Returns doc_id, line_no, the
    earliest match as first_doc_id and first_line_no, and the edit ``distance`` to it. An exact
    duplicate references its first occurrence. For max_edits above 1, the cost grows with line
    length to the power of max_edits.

    Blank lines, including null and empty texts, are never duplicates. Lines are never truncated.
    Rows with a null doc_id are dropped, and duplicate doc_ids keep the maximum text. Other columns
    are ignored. Empty input produces an empty result.
    """
    texts = select_document_texts(docs)
    fingerprints = materialize(_fingerprint_lines(texts))
    first = F.min(struct("place", "halves")).alias("first")
    distinct = materialize(
        fingerprints.groupBy("digest").agg(first, count("*").alias("copies"))
    )
    originals = distinct.filter("copies > 1").select(
        "digest", col("first.place").alias("first")
    )
    duplicates = lookup_join(
        fingerprints.drop("halves"), originals, "digest", "inner"
    ).filter("place != first")
    duplicates = duplicates.select("place", "first", lit(0).alias("distance"))

    if max_edits == 1:
        # Line halves were hashed during the scan, so only lines that share a hash are re-read.
        half_hashes = distinct.select(
            "first.place", explode("first.halves").alias("half")
        )
        gaps = _full_line_gaps(texts, _filter_shared_keys(half_hashes, "half"))
        gaps = _narrow_gaps(_narrow_gaps(gaps, _two_segments), _sqrt_segments)
    else:
        gaps = _full_line_gaps(texts, distinct.select("first.place"))
    if max_edits:
        duplicates = duplicates.union(_find_near_duplicate_lines(gaps, max_edits))
    return duplicates.selectExpr(
        "place.*",
        "first.doc_id AS first_doc_id",
        "first.line_no AS first_line_no",
        "distance",
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, removed: str = "removed_lines"
) -> DataFrame:
    """Remove duplicate lines from documents. See ``repeated_lines`` for edge case handling.

    The removed line numbers are added in the column named by ``removed``, and all other columns
    pass through. Null text stays null, and text with every line removed becomes empty.
    """
    docs = deduplicate_by_id(docs)
    removed_line_nos = sort_array(collect_list("line_no")).alias("gone")
    duplicates = repeated_lines(docs, max_edits).groupBy("doc_id").agg(removed_line_nos)
    joined = join_results(
        docs.select("doc_id", struct("*").alias("row")), duplicates, "left"
    )
    joined = with_parsed(
        joined, "lines", when(isnotnull("gone"), split("row.text", "\n"))
    )
    retained_line_nos = array_except(sequence(lit(0), F.size("lines") - 1), "gone")
    text = array_join(transform(retained_line_nos, lambda n: get("lines", n)), "\n")
    row = col("row").withField("text", coalesce(text, "row.text"))
    row = row.withField(removed, coalesce("gone", array()))
    return joined.select(inline(array(row)))
