"""Language identification on held-out texts. The small languages are made up for the tests."""

import random
import zlib

import pyarrow.parquet as pq
import pytest

from homefeed.llm.language_id import LanguageFilters, TrainingConfig
from homefeed.llm.queries import predicted_languages
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import collect_sorted_rows, values

ALPHABETS = [
    "abcd",
    "cdef",
    "efgh",
    "ghij",
    "ijkl",
    "klmn",
    "mnop",
    "opqr",
    "абвг",
    "漢字文書",
]


def generate_language_text(alphabet, seed, num_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_language_text(alphabet, seed), alphabet)
        for alphabet in ALPHABETS
        for seed in range(30)
    ]
    edge_cases = [
        (1, None, "abcd"),
        (None, "stuv", None),
        (2, "123", "digits"),
        (3, "abc", "opqr"),
    ]
    return with_conflicting_columns(documents(spark, rows + edge_cases))


@pytest.fixture(scope="module")
def filters(labelled):
    return LanguageFilters.train(labelled, TrainingConfig(sample_per_language=20))


def make_held_out_df(spark):
    return documents(
        spark,
        enumerate(
            generate_language_text(alphabet, 99, 300).upper() for alphabet in ALPHABETS
        ),
    )


def test_distinguishes_more_than_eight_languages(spark, filters):
    assert sorted(filters.languages) == sorted(ALPHABETS)
    predictions = collect_sorted_rows(filters.predict(make_held_out_df(spark)))
    assert [language for _, language, _ in predictions] == ALPHABETS
    assert all(0.8 < score <= 1 for *_, score in predictions)


def test_duplicate_documents_do_not_affect_training(spark, labelled, filters):
    single_doc_df = labelled.where("doc_id = 0 AND lang = 'cdef'")
    duplicates_df = single_doc_df.selectExpr(
        "*", "explode(sequence(1, 5000)) AS copy"
    ).drop("copy")
    retrained = LanguageFilters.train(
        labelled.union(duplicates_df), TrainingConfig(sample_per_language=20)
    )
    assert retrained.languages == filters.languages
    assert retrained.masks.tobytes() == filters.masks.tobytes()


def test_saturated_filter_false_positives_do_not_bias_predictions(spark, labelled):
    large_df = documents(
        spark, [(1, generate_language_text("stuvwxyz", 1, 900), "large")]
    )
    training_df = large_df.unionByName(labelled.select(*large_df.columns))
    saturated = LanguageFilters.train(
        training_df, TrainingConfig(max_filter_bytes=2**14)
    )
    assert saturated.masks.nbytes <= 2**14 and saturated.false_rates.max() > 0.4
    assert [
        language
        for _, language, _ in collect_sorted_rows(
            saturated.predict(make_held_out_df(spark))
        )
    ] == ALPHABETS
    unknown_language_df = documents(
        spark, [(1, generate_language_text("ａｂｃαβγδεζηθικλμνξ", 1, 2_000))]
    )
    assert saturated.predict(unknown_language_df).first().score < 0.15


def test_only_texts_without_letters_are_undetermined(spark, filters):
    rows = [*EDGE_CASE_ROWS, (20, "12 ?! 🙂"), (21, "é")]
    predictions_df = filters.predict(with_conflicting_columns(documents(spark, rows)))
    undetermined_df = predictions_df.where("lang_pred = 'und'")
    assert collect_sorted_rows(undetermined_df, "doc_id", "score") == [
        (n, 0) for n in (None, 1, 2, 3, 20)
    ]
    assert predictions_df.where("score BETWEEN 0 AND 1").count() == len(rows)


def test_prediction_uses_full_text_and_is_independent_of_other_rows(spark, filters):
    long_mixed_row = (
        1,
        generate_language_text("abcd", 1, 30_000)
        + " "
        + generate_language_text("klmn", 1, 40_000),
    )
    rows = [long_mixed_row, (2, "ab"), (3, "cd ef")]
    batch_predictions = collect_sorted_rows(
        filters.predict(documents(spark, rows).coalesce(1))
    )
    assert batch_predictions == [
        tuple(filters.predict(documents(spark, [row])).first()) for row in rows
    ]
    assert batch_predictions[0][1] == "klmn"


def test_rejects_unknown_languages_and_texts_without_letters(spark, filters):
    rows = [
        (1, generate_language_text("abcd", 77)),
        (2, generate_language_text("αβγδ", 1)),
        (3, None),
        (4, "1 2 3"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert filters.keep_recognised(docs).collect() == docs.where("doc_id = 1").collect()
    empty_filters = LanguageFilters.train(docs)
    assert values(empty_filters.predict(docs), "lang_pred") == ["und"] * 4
    assert values(empty_filters.keep_recognised(docs), "doc_id") == [1, 2]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert LanguageFilters.train(docs).predict(docs).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    labels = dict(zip(docs["doc_id"], docs["lang"]))
    predictions = predicted_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
