"""Tests for language identification against a pure-Python reference and held-out labels. Languages are synthetic."""

import random
import re
from collections import Counter, defaultdict
from math import exp, log, sqrt
from statistics import mean
from string import ascii_lowercase

import pytest

from haulometer.llm import language
from haulometer.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
    sample_training_data,
)
from haulometer.llm.queries import document_languages
from haulometer.llm.tables import read_table
from tests.llm.support import (
    make_documents_df,
    prose,
    speech,
    make_string_array,
    table,
    sort_rows_null_safe,
)

SCHEMA = "lang string, text string"
OTHER_SYLLABLES = "bä dü fö gy hul zet ka"


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        ("aa", "mama mama Tomato, both"),
        ("bb", "kiki kiki mamamamo both"),
        (None, "zzz"),
        ("cc", None),
    ]
    return train_language_model(table(spark, labelled, SCHEMA))


def reference_features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def build_reference_predictor(labelled):
    """Build a pure-Python predictor from feature counts per language and n-gram order."""
    counts = defaultdict(Counter)
    for lang, text in labelled:
        for order in range(6):
            counts[lang, order].update(
                feature
                for word in text.split()
                for feature in reference_features(word, order)
            )
    labels = sorted({lang for lang, _ in labelled})
    probs = {
        key: {feature: n / (counter.total() + 1) for feature, n in counter.items()}
        for key, counter in counts.items()
    }
    unseen_probs = [
        0.1 * min(min(probs[label, order].values()) for label in labels)
        for order in range(6)
    ]

    def predict(text):
        log_probs, known_weight, n_scored, words = (
            dict.fromkeys(labels, 0),
            0,
            0,
            re.findall(r"[^\W\d_]+", text.lower()),
        )
        for word in words:
            for order in (0, 5, 4, 3, 2, 1):
                features = reference_features(word, order)
                if known := [
                    feature
                    for feature in features
                    if any(feature in counts[label, order] for label in labels)
                ]:
                    for label in labels:
                        log_probs[label] += mean(
                            log(probs[label, order].get(feature, unseen_probs[order]))
                            for feature in known
                        )
                    known_weight, n_scored = (
                        known_weight + len(known) / len(features) * (order / 5 or 1),
                        n_scored + 1,
                    )
                    break
        best_label = max(labels, key=log_probs.get)
        coverage = (1 + sum(n for n in counts[best_label, 0].values() if n > 1)) / (
            1 + counts[best_label, 0].total()
        )
        normalizer = sum(
            exp((log_prob - log_probs[best_label]) / sqrt(n_scored or 1))
            for log_prob in log_probs.values()
        )
        return (
            best_label,
            min(known_weight / coverage, n_scored) / len(words) / normalizer,
        )

    return predict


def test_predictions_and_scores_match_reference(spark, no_broadcasts):
    labelled = [("aa", speech(n, 40)) for n in range(9)] + [
        ("bb", speech(n, 30, OTHER_SYLLABLES)) for n in range(6)
    ]
    labelled.append(("cc", prose(0, 200)))
    generators = (speech, prose, lambda *args: speech(*args, OTHER_SYLLABLES).title())
    texts = [
        generate(-seed, n)
        for generate in generators
        for seed in range(1, 9)
        for n in (1, 2, 9, 200)
    ] + ["да 7 kalo", "да"]
    actual = identify_languages(
        make_documents_df(spark, texts),
        train_language_model(table(spark, labelled * 2, SCHEMA)),
    )
    actual, expected = sorted(actual.collect()), list(
        map(build_reference_predictor(labelled), texts)
    )
    assert [row.lang_pred for row in actual] == [lang for lang, _ in expected]
    assert [row.score for row in actual] == pytest.approx(
        [score for _, score in expected], abs=1e-5
    )


def test_known_words_are_scored_by_their_frequency(model):
    assert model.languages == ["aa", "bb"]
    # In aa, "mama" has a smoothed frequency of 2 / (4 + 1). It is unseen in bb, so gets 0.1 * the lowest frequency.
    odds = (2 / 5) / 0.02
    languages, scores = model.predict(make_string_array("MAMA!", "mama both", "both"))
    assert languages.tolist() == ["aa"] * 3
    assert scores == pytest.approx(
        [odds / (odds + 1), 1 / (1 + odds ** -sqrt(0.5)), 0.5]
    )


def test_unknown_words_back_off_to_their_longest_known_ngrams(model):
    # The first word matches a 5-gram from aa, which takes precedence over its shorter n-grams from bb.
    # The last word matches only a unigram.
    assert model.predict(make_string_array("kitomatki", "mamam", "xkix", "xtx"))[
        0
    ].tolist() == ["aa", "bb", "bb", "aa"]


def test_words_in_an_unknown_script_lower_the_score(model):
    baseline_score, mixed_script_score = model.predict(
        make_string_array("kiki", "один два kiki три")
    )[1]
    assert mixed_script_score == pytest.approx(baseline_score / 4)


def test_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 + 3",
        "́",
        "中文",
        "kiki " * 600_000,
        "ki" * 200_000,
        "mama",
        "mama",
    ]
    input_df = make_documents_df(
        spark, texts, [0, 1, 2, 3, 4, 5, 6, None, None]
    ).withColumnRenamed("rank", "score")
    result_df = identify_languages(input_df, model).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    expected = [(n, "und", False) for n in range(4)] + [
        (4, "aa", False),
        (5, "bb", True),
        (6, "bb", True),
    ]
    assert sort_rows_null_safe(result_df) == expected + [(None, "aa", True)] * 2
    # The single long word is predicted as bb but dropped because almost none of its n-grams are known.
    filtered_df = drop_unidentified(input_df, model)
    assert filtered_df.columns == input_df.columns and sort_rows_null_safe(
        filtered_df.select("doc_id")
    ) == [(5,), (None,), (None,)]


def test_empty_model_drops_only_texts_without_letters(spark, model):
    empty_model = train_language_model(table(spark, [], SCHEMA))
    input_df = make_documents_df(spark, ["word", "123"])
    assert (
        sort_rows_null_safe(
            identify_languages(input_df, empty_model).select("lang_pred", "score")
        )
        == [("und", 0.0)] * 2
    )
    assert sort_rows_null_safe(
        drop_unidentified(input_df, empty_model).select("text")
    ) == [("word",)]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_model_stores_only_observed_language_feature_pairs(spark):
    # Each language has two unique ideographs, each tokenized as a word, plus one word shared by all languages.
    words = {f"l{i:03d}": chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i) for i in range(300)}
    trained_model = train_language_model(
        table(spark, [(lang, f"{word} ok") for lang, word in words.items()], SCHEMA)
    )
    assert len(trained_model.tables[language.WORD_ORDER].gains) == 3 * len(words)
    assert trained_model.predict(
        make_string_array(*(f"ok {word[::-1]}" for word in words.values()))
    )[0].tolist() == list(words)


def test_sample_respects_budget_and_is_stratified_by_language(spark):
    labelled = [("aa", speech(n, 20)) for n in range(3000)] + [
        ("aa", speech(0, 20))
    ] * 2000
    labelled += [("bb", "kiki"), ("bb", "koko"), ("bb", "ki " * 20_000)]
    sample = sort_rows_null_safe(
        sample_training_data(table(spark, labelled, SCHEMA), 40_000)
    )
    assert 17_000 < sum(len(text) for lang, text in sample if lang == "aa") <= 20_000
    assert sample[-2:] == [("bb", "kiki"), ("bb", "koko")] and len(set(sample)) == len(
        sample
    )
    assert (
        sort_rows_null_safe(
            sample_training_data(table(spark, labelled[::-1], SCHEMA), 40_000)
        )
        == sample
    )


def test_sample_reallocates_unused_budget_from_rare_labels(spark):
    labelled = [("aa", speech(n, 20)) for n in range(3000)] + [
        (f"stray {n}", "ten letter") for n in range(500)
    ]
    sample = sort_rows_null_safe(
        sample_training_data(table(spark, labelled, SCHEMA), 40_000)
    )
    assert 31_000 < sum(len(text) for lang, text in sample if lang == "aa") <= 35_000
    assert len(dict(sample)) == 501


def test_rare_words_stay_in_vocabulary(spark):
    # N-gram backoff would classify "kikiki" as bb.
    labelled = [("aa", "mama " * 300_000 + "kikiki"), ("bb", "kikikiki")]
    trained_model = train_language_model(table(spark, labelled, SCHEMA))
    assert trained_model.predict(make_string_array("kikiki"))[0].tolist() == ["aa"]


def test_drops_mislabelled_unknown_language_texts_even_when_duplicated(spark):
    rng = random.Random(0)
    clean_rows = [("aa", speech(n, 80)) for n in range(30)] + [
        ("bb", speech(n, 80, OTHER_SYLLABLES)) for n in range(30)
    ]
    clean_rows += [(None, speech("unlabelled", 80)), ("bb", speech("mislabelled", 80))]
    gibberish = " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9))) for _ in range(80)
    )
    unknown_lang_rows = [("aa", "это придуманный текст на совсем другом языке")] * 5 + [
        ("aa", gibberish)
    ]
    filtered_df = drop_unidentified(
        table(spark, clean_rows + unknown_lang_rows, SCHEMA)
    )
    assert sort_rows_null_safe(
        filtered_df.select("lang", "text")
    ) == sort_rows_null_safe(clean_rows)


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    sample_df = read_table(spark, sample_dir, "documents")
    corrupted_df = sample_df.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 3 = 1, 'leak', lang) AS lang"
    )
    corrupted_df.write.parquet(str(tmp_path / "documents.parquet"))
    held_out = (
        document_languages(spark, str(tmp_path))
        .where("held_out")
        .join(sample_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 250
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.99 * len(held_out)
