"""Detect licenses by the digest of their normalized text, using only DataFrame functions.

Normalization removes differences that the SPDX matching guidelines treat as insignificant: case,
whitespace, punctuation, comment markers, list numbering, copyright lines and spelling variants. Any
other change produces a different digest, so a license with an added or modified term does not match
the original.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_remove,
    col,
    collect_set,
    create_map,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from waybill.llm.corpus import select_document_texts, literal_table
from waybill.llm.license_texts import common_licenses
from waybill.operators.joins import lookup_join
from waybill.operators.row_work import with_parsed
from waybill.scratch import materialize

# Maps words that are equivalent in license text to their canonical form.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright notice, but not a wrapped line that happens to start with "copyright".
# The match includes "All rights reserved" on the following line.
_COPYRIGHT_LINE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n©(]*+(?:copyright:? *+(?:\(c\)|[©\d<\[{])|©|\(c\) *+\d{4}).*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*$)?"
)
_LIST_MARKER_PATTERN = r"^[^\p{L}\p{N}]*+(?:\d{1,2}|[a-h]|i{2,3})[.)]\s+(?=\S)"


def _normalize_lines(text_col: str) -> Column:
    """Return the non-empty normalized lines, each a concatenation of its canonical words."""
    spellings = create_map(
        *[lit(word) for pair in SPELLING_VARIANTS.items() for word in pair]
    )

    def normalize_spelling(word: Column) -> Column:
        return when(word.isin(*SPELLING_VARIANTS), spellings[word]).otherwise(word)

    def normalize_line(line: Column) -> Column:
        words = split(regexp_replace(line, _LIST_MARKER_PATTERN, ""), r"[^\p{L}\p{N}]+")
        return array_join(transform(words, normalize_spelling), "")

    without_copyright = regexp_replace(lower(text_col), _COPYRIGHT_LINE_PATTERN, "")
    lines = split(replace(without_copyright, lit("&"), lit(" and ")), "\n")
    return array_remove(transform(lines, normalize_line), "")


def license_digests(licenses: DataFrame) -> DataFrame:
    """Hash (license, text) rows and keep the minimum license name for each ``digest``."""
    normalized = array_join(_normalize_lines("text"), "")
    valid = licenses.select(
        "license", nullif(normalized, lit("")).alias("canonical")
    ).dropna()
    by_digest = valid.groupBy(sha2("canonical", 256).alias("digest"))
    return by_digest.agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Match each document's full text and individual lines against known license digests.

    ``licenses`` has the columns license and text, and defaults to ``common_licenses``. Returns one
    row per document: doc_id, the text_digest of the full normalized text, the ``license`` matching
    the full text, if any, and the sorted ``licenses`` matching either the full text or a full line.

    Null or copyright-only text gets the digest of the empty string and no license. Texts are never
    truncated. Rows with a null doc_id are dropped, and duplicate doc_ids keep the maximum text.
    Other columns are ignored, as are known licenses with a null name or empty normalized text.
    Empty input produces an empty result.
    """
    if licenses is None:
        licenses = literal_table(
            docs.sparkSession, common_licenses(), "license", "text"
        )
    parsed = with_parsed(select_document_texts(docs), "lines", _normalize_lines("text"))
    text_and_lines = array_prepend("lines", array_join("lines", ""))
    passages = parsed.select(
        "doc_id", posexplode(text_and_lines).alias("place", "passage")
    ).select(
        "doc_id",
        (col("place") == 0).alias("is_entire"),
        sha2("passage", 256).alias("digest"),
    )
    joined = lookup_join(passages, materialize(license_digests(licenses)), "digest")
    return (
        joined.filter("is_entire OR license IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.max(when(col("is_entire"), col("digest"))).alias("text_digest"),
            F.max(when(col("is_entire"), col("license"))).alias("license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )
