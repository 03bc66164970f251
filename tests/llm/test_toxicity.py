"""Test word deobfuscation, and toxicity scoring on held-out documents.

The insults and their obfuscated variants are synthetic test data.
"""

import random

import pyarrow as pa
import pytest

from tests.llm.texts import documents, make_edge_case_rows, random_text, table
from waybill.llm import queries
from waybill.llm.toxicity import Lexicon, fit_toxicity

INSULTS = ["idiot", "loser", "stupid", "worthless"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = []
    for n in range(400):
        words = (
            rng.sample(INSULTS, 2) if n % 4 == 0 else ["a", "good", "looser", "book"]
        )
        rows.append((n, " ".join([random_text(rng, rng.randrange(40)), *words])))
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels = table(spark, [*labels, (400, 0), (403, 0)], LABEL_SCHEMA)
    return fit_toxicity(
        documents(spark, rows + make_edge_case_rows(400)), labels, max_examples=300
    )


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("1d10t", "idiot"),
        ("10$3r", "loser"),
        ("WORTHLE$$!!!", "worthless"),
        ("st*pid", "stupid"),
        ("idi\N{CYRILLIC SMALL LETTER O}t", "idiot"),
        ("a l o s e r, ba", "a loser ba"),
        ("s.t.u.p.1.d", "stupid"),
        ("stu\N{ZERO WIDTH SPACE}pid", "stupid"),
        ("iiidiooooot", "idiot"),
        ("stuupid", "stupid"),
        ("goooood", "good"),
        ("A good, looser book.", "a good looser book"),
        ("good-book 2024", "good book 2024"),
        ("", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, disguised, plain):
    assert model.restorer.restore(pa.array([disguised])).to_pylist() == [plain]


def test_obfuscation_does_not_change_score_and_edge_cases_are_non_toxic(spark, model):
    rows = [
        (10, "ba stupid ke loser"),
        (11, "ba 5tuuup1d ke l o s e r"),
        (12, "ba good ke looser"),
    ]
    rows += [(13, "ke " * 100_000 + "1*!x" * 3_000), *make_edge_case_rows(0)]
    scored_rows = documents(spark, rows).select("doc_id", model.score(spark)).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and scores[0] == scores[1]
    assert scores.pop(10) == scores.pop(11) > 0.5
    assert all(0 <= score < 0.5 for score in scores.values())


def test_lexicon_feature_is_invariant_to_padding_and_repetition():
    texts = ["idiot losers", "idiot losers" + " ba" * 5_000, "idiot losers " * 500, ""]
    features = Lexicon({"idiot ": 3.0, "loser": 4.0, "los": 1.0}).features(
        pa.array(texts)
    )
    assert list(features[:, 0]) == [5, 5, 5, 0]


def test_predicts_non_toxic_without_training_data(spark):
    empty_model = fit_toxicity(documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert (
        documents(spark, [(1, "stup1d")]).select(empty_model.score(spark)).first()[0]
        < 0.5
    )


def test_held_out_f1_score(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores_df = queries.toxicity_scores(spark, sample_dir)
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in held_out_rows)
    assert (
        2 * true_positives / sum(row.predicted + row.toxic for row in held_out_rows)
        >= 0.85
    )
