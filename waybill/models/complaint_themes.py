"""Extract complaint themes from low-scoring reviews.

A comment often contains several complaints, so it is split into clauses, which are then clustered
on bag-of-words features.
"""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    split,
)

from waybill.functions.measures import mean_delivery_days, share_of_group
from waybill.models.clustering import fit_best_kmeans
from waybill.operators.enrichment import with_seller_region
from waybill.operators.joins import lookup_join
from waybill.operators.orders import delivered_orders
from waybill.scratch import materialize

# Keywords used to label each learned theme with a subject. They do not affect clustering.
SUBJECT_KEYWORDS = {
    "delivery": """arrive arrived box carrier courier crushed delay delayed delivered delivery late
        lost package parcel shipping slow waiting""",
    "product": "broken color colour defective fake faulty missing new piece quality size wrong",
    "service": "answer contact refund reply response rude seller support",
}
WORD_PATTERN = r"[\p{L}\p{M}]+(?:'\p{L}+)?"
# Feature hashing avoids having to store or truncate a vocabulary.
WORD_HASH_BUCKETS = 1 << 15


@dataclass(frozen=True)
class Theme:
    """A cluster of clauses, described by its most frequent terms and inferred subject."""

    terms: str
    subject: str


def _to_sql_in_list(words: list[str]) -> str:
    """Format words as a SQL IN list, which Spark optimizes into a hash set lookup."""
    return "(" + ", ".join("'" + word.replace("'", r"\'") + "'" for word in words) + ")"


def extract_complaint_clauses(
    reviews: DataFrame, max_score: int = 2, language: str = "english"
) -> DataFrame:
    """Return each low-scoring review's distinct clauses as sorted tokens without stop words."""
    low_reviews = reviews.filter(
        (col("review_score") <= max_score) & (col("review_comment") != "")
    )
    clauses = low_reviews.select(
        "review_id",
        "order_id",
        explode(split(lower("review_comment"), r"[.,;!?\r\n]+")).alias("clause"),
    )
    stop_words = _to_sql_in_list(StopWordsRemover.loadDefaultStopWords(language))
    tokenized = clauses.withColumn(
        "words", regexp_extract_all("clause", lit(WORD_PATTERN), 0)
    ).selectExpr(
        "review_id",
        "order_id",
        f"sort_array(filter(array_distinct(words), word -> word NOT IN {stop_words})) AS words",
    )
    return tokenized.distinct().filter("size(words) > 0")


def _build_theme(counts: dict[str, int]) -> Theme:
    """Build a theme from the number of its clauses that contain each word."""
    min_count = max(counts.values(), default=1) / 4
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:4]
    subject_scores = {
        subject: sum(counts.get(keyword, 0) for keyword in keywords.split())
        for subject, keywords in SUBJECT_KEYWORDS.items()
    }
    subject = max(subject_scores, key=subject_scores.get)
    terms = " ".join(word for word in top_words if counts[word] >= min_count)
    return Theme(terms, subject if subject_scores[subject] >= min_count else "other")


def _summarize_themes(clustered: DataFrame, themes: int) -> list[Theme]:
    """Return themes in theme_no order, collecting only their top four words and subject keywords."""
    words = clustered.select("theme_no", explode("words").alias("word"))
    counts = materialize(words.groupBy("theme_no", "word").count())
    rank = row_number().over(
        Window.partitionBy("theme_no").orderBy(desc("count"), "word")
    )
    top_word_counts = (
        counts.withColumn("place", rank).filter("place <= 4").drop("place")
    )
    keyword_counts = counts.filter(
        col("word").isin(" ".join(SUBJECT_KEYWORDS.values()).split())
    )
    count_rows = top_word_counts.union(keyword_counts).collect()
    return [
        _build_theme(
            {
                word: count
                for theme_no, word, count in count_rows
                if theme_no == target_theme_no
            }
        )
        for target_theme_no in range(1, themes + 1)
    ]


def assign_themes(clauses: DataFrame, themes: int = 12) -> DataFrame:
    """Cluster the clauses into themes and add theme_no (1-based), terms and subject."""
    clustered = clauses.withColumn("theme_no", lit(1))
    if not clauses.isEmpty():
        hashing_tf = HashingTF(
            inputCol="words", outputCol="counts", numFeatures=WORD_HASH_BUCKETS
        )
        normalizer = Normalizer(inputCol="counts", outputCol="features")
        features = normalizer.transform(hashing_tf.transform(clauses))
        predictions = fit_best_kmeans(features, themes).transform(features)
        clustered = predictions.select(
            *clauses.columns, (col("prediction") + 1).alias("theme_no")
        )
    summaries = _summarize_themes(clustered, themes)
    theme_index = col("theme_no") - 1
    return clustered.withColumns(
        {
            "terms": lit([theme.terms for theme in summaries])[theme_index],
            "subject": lit([theme.subject for theme in summaries])[theme_index],
        }
    )


def complaint_themes(
    reviews: DataFrame, landing: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate complaint counts and mean delivery days by seller state and theme."""
    clauses = materialize(extract_complaint_clauses(reviews))
    review_themes = assign_themes(clauses).drop("words").distinct()
    order_states = with_seller_region(delivered_orders(landing, "seller_ids"), sellers)
    themes = (
        lookup_join(review_themes, order_states, "order_id", "inner")
        .groupBy("seller_state", "theme_no", "terms", "subject")
        .agg(F.count("*").alias("complaints"), mean_delivery_days())
    )
    return themes.withColumn(
        "state_share", share_of_group("complaints", "seller_state")
    )
