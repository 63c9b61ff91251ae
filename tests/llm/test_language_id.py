from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, when

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.jobs import Corpus, document_languages
from tillhouse.llm.language_id import (
    WHOLE_WORD,
    identify_language,
    train_language_model,
)

# Two synthetic languages that share an alphabet, so only longer n-grams distinguish them.
SYLLABLES = {
    "open": "ka lo mi nu pe ra si tü".split(),
    "shut": "akk oll imm unn epp arr üt".split(),
}


def train_model(spark, rows, **options):
    return train_language_model(
        spark.createDataFrame(rows, "lang string, text string"), **options
    )


def predict_languages(spark, model, texts):
    predictions_df = identify_language(
        create_documents_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    return [tuple(row.language) for row in predictions_df.collect()]


def test_unseen_words_back_off_to_ngrams_and_sampling_balances_languages(spark):
    rows = [("open", generate_text(n, 40, SYLLABLES["open"])) for n in range(600)]
    rows += [("shut", generate_text(n, 40, SYLLABLES["shut"])) for n in range(9)] + [
        rows[0]
    ] * 300
    model = train_model(spark, rows, sample_bytes=6000)
    words_df = model.filter(col("length") == WHOLE_WORD)
    bytes_by_lang = dict(
        words_df.groupBy("lang").agg(F.sum(octet_length("feature"))).collect()
    )
    assert all(1000 < bytes_by_lang[lang] < 3500 for lang in SYLLABLES)

    expected = list(SYLLABLES) * 50
    unseen_words = [
        generate_text(-n - 0.5, 5, SYLLABLES[lang]).replace(" ", "")
        for n, lang in enumerate(expected)
    ]
    assert [
        lang for lang, _ in predict_languages(spark, model, unseen_words)
    ] == expected


def test_known_words_skip_ngram_scoring_and_ties_break_alphabetically(spark):
    model = train_model(spark, [("b", "tolkas atolka both"), ("a", "tolka xyzzy both")])
    predictions = predict_languages(spark, model, ["Tolka!", "olkas", "both", "ωμέγα"])
    assert [lang for lang, _ in predictions] == ["a", "b", "a", "a"]
    assert [score > 0.5 for _, score in predictions] == [True, True, False, False]


def test_handles_edge_case_rows(spark):
    rows = [(1, generate_text(1, 200_000)), (2, "½ ² _"), *make_edge_case_rows()]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    unlabelled_df = docs.withColumns({"lang": lit(None), "text": lit("never learned")})
    predictions = identify_language(
        docs, train_language_model(docs.union(unlabelled_df))
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(char.isalpha() for char in row.text or "")
        assert tuple(row.language) == (("en", 1) if has_letter else ("und", 0))


def test_empty_tables(spark):
    model = train_model(spark, [])
    assert predict_languages(spark, model, ["some words"]) == [("und", 0)]
    assert predict_languages(spark, model, []) == []


def test_held_out_predictions_are_accurate_without_label_leakage(spark, shop, tmp_path):
    docs = Corpus(spark, shop)["documents"]
    predictions_df = document_languages(spark, shop)
    joined_df = docs.join(predictions_df, "doc_id")
    is_correct = [
        row.lang == row.lang_pred for row in joined_df.filter("held_out").collect()
    ]
    assert len(is_correct) > 30 and sum(is_correct) >= 0.98 * len(is_correct)

    relabelled_df = joined_df.withColumn(
        "lang", when(joined_df.held_out, "wrong").otherwise(joined_df.lang)
    )
    relabelled_df.select(docs.columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        document_languages(spark, str(tmp_path))
    ) == collect_sorted_rows(predictions_df)
