"""Tests for quality rules: exact counts, fertility metrics versus SentencePiece, and per-language bands."""

import math
import random
import string
from collections import Counter
from statistics import mean

import numpy as np
import pytest
import sentencepiece

from shelfcast.llm import queries
from shelfcast.llm.fertility import (
    BASE_COUNT_COLUMNS,
    ENTROPY_WINDOW_TOKENS,
    METRIC_COLUMNS,
    REFERENCE_BANDS,
    apply_quality_rules,
    compute_text_metrics,
)
from shelfcast.llm.plain_prose import REFERENCE_TEXTS
from shelfcast.llm.vocabularies import resolve_vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_by_doc_id,
    generate_text,
    run_sql,
    read_table_rows,
    split_words,
)

TO_GREEK = str.maketrans("abcdefgilmnoprstuvw", "αβψδεφγιλμνοπρστθως")


@pytest.fixture
def paths():
    return [resolve_vocabulary_path(name) for name in queries.FERTILITY_VOCABULARIES]


def test_base_counts_match_sql_for_edge_case_texts(spark, tmp_path):
    half_repeated = (
        f"{generate_text(15, 1)} {generate_text(30, 2)} {generate_text(15, 1)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(49, 0),
        generate_text(50, 0),
        half_repeated,
        f"{half_repeated} {generate_text(3, 1)}",
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.quality_verdicts(spark, str(tmp_path)).select(
        "doc_id", *BASE_COUNT_COLUMNS, "base_failed"
    )
    assert_same_rows(
        result_df, run_sql(queries.BASE_QUALITY_COUNTS_SQL, tmp_path, "documents")
    )
    assert [row.base_failed for row in collect_by_doc_id(result_df)[-4:]] == [
        True,
        False,
        False,
        True,
    ]


def test_sample_results_match_sql_and_labels(spark, medium_dir):
    result_df = queries.quality_verdicts(spark, medium_dir)
    expected = run_sql(queries.BASE_QUALITY_COUNTS_SQL, medium_dir, "documents")
    assert_same_rows(result_df.select(expected.column_names), expected)
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    rows = result_df.collect()
    assert not any(row.kept and row.base_failed for row in rows)
    assert (
        mean(
            row.kept
            for row in rows
            if labels.get(row.doc_id) == 1 and not row.base_failed
        )
        > 0.97
    )
    assert (
        mean(
            row.kept
            for row in rows
            if labels.get(row.doc_id) == 0 and not row.base_failed
        )
        < 0.1
    )


def test_token_metrics_match_sentencepiece(spark, paths):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=paths[0])

    def compute_entropy(tokens):
        probabilities = [count / len(tokens) for count in Counter(tokens).values()]
        return (
            -sum(p * math.log(p, len(tokens)) for p in probabilities)
            if len(tokens) > 1
            else 1
        )

    texts = [*EDGE_CASE_TEXTS, generate_text(500, 0)]
    for text, row in zip(
        texts,
        collect_by_doc_id(compute_text_metrics(make_documents(spark, texts), paths)),
    ):
        tokens = [
            token for word in split_words(text) for token in tokenizer.encode(word)
        ]
        window_ends = range(
            ENTROPY_WINDOW_TOKENS,
            len(tokens) + ENTROPY_WINDOW_TOKENS,
            ENTROPY_WINDOW_TOKENS,
        )
        expected = [0, 0, 0]
        if tokens:
            entropies = [
                compute_entropy(tokens[:end][-ENTROPY_WINDOW_TOKENS:])
                for end in window_ends
            ]
            expected = [
                row.word_chars / len(tokens),
                mean(map(tokenizer.is_byte, tokens)),
                mean(entropies),
            ]
        assert [
            row.chars_per_token[0],
            row.fallback_share[0],
            row.token_entropy[0],
        ] == pytest.approx(expected)


def test_bands_are_per_language_and_unaffected_by_duplicates(spark, paths):
    english_docs = [(generate_text(200, seed), "en") for seed in range(20)]
    greek_docs = [
        (generate_text(200, seed).translate(TO_GREEK), "el") for seed in range(10)
    ]
    # Synthetic low-quality documents: a pipe-delimited table and text with out-of-vocabulary characters.
    table_doc = (generate_text(200, "table").replace(" ", " | "), "en")
    oov_doc = (
        " ".join(
            word + chr(0x16A0 + len(word) * 3)
            for word in generate_text(200, "runes").split()
        ),
        "en",
    )
    texts, langs = zip(
        *english_docs,
        *greek_docs,
        (generate_text(200, "unknown"), None),
        (table_doc[0], None),
        oov_doc,
        *[table_doc] * 60,
    )
    rows = collect_by_doc_id(
        apply_quality_rules(make_documents(spark, texts, lang=langs), paths)
    )
    assert [row.kept for row in rows] == [True] * 31 + [False] * 62
    assert (rows[0].script, rows[20].script) == ("latin", "greek")
    assert (
        "fallback_share" in rows[32].out_of_band
        and "token_entropy" in rows[33].out_of_band
    )


def test_single_gibberish_document_does_not_set_band_and_results_match_reference(
    spark, small_dir, paths
):
    def generate_gibberish(alphabet):
        """Generate synthetic text of random words drawn from ``alphabet``."""
        rng = random.Random(0)
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(200)
        )

    welsh_text = (
        "Roedd y pentref yn dawel iawn y bore hwnnw, ac roedd niwl yn gorwedd dros y caeau. Cerddodd y ffermwr i lawr "
        "at yr afon gyda'i gi i chwilio am ddefaid oedd wedi crwydro yn ystod y nos. Pan gyrhaeddodd y bont, gwelodd "
        "fod y plant eisoes yn aros am fws yr ysgol, a chododd ei law arnynt cyn troi tuag adref i gael brecwast."
    )
    hebrew_letters = list(map(chr, range(0x5D0, 0x5EB)))
    gibberish_docs = [
        (generate_gibberish(string.digits), "en"),
        (generate_gibberish(hebrew_letters), "he"),
        (generate_gibberish(string.ascii_lowercase), "sw"),
    ]
    corpus_docs = [
        (row["text"], row["lang"]) for row in read_table_rows(small_dir, "documents")
    ]
    reference_docs = [
        (sentence, "sample")
        for sentences in REFERENCE_TEXTS.values()
        for sentence in sentences
    ]
    texts, langs = zip(
        *gibberish_docs, (welsh_text, "cy"), *corpus_docs, *reference_docs
    )
    rows = collect_by_doc_id(
        apply_quality_rules(make_documents(spark, texts, lang=langs), paths)
    )
    assert [(row.base_failed, row.kept) for row in rows[:4]] == [(False, False)] * 3 + [
        (False, True)
    ]
    assert [row.script for row in rows[-len(reference_docs) :]] == [
        script for script, sentences in REFERENCE_TEXTS.items() for _ in sentences
    ]

    def is_in_band(row, metric, margin):
        group_rows = {
            texts[r.doc_id]: r
            for r in rows
            if (r.script, r.lang) == (row.script, row.lang)
        }
        values = np.round(
            [r[metric] for r in group_rows.values() if not r.base_failed], 3
        )
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75], axis=0)
        half_width = np.maximum(3.5 * (q3 - q1), margin)
        weight = (len(values) - 1) / (len(values) + 3)
        reference_values = np.array(
            [r[metric] for r in rows if (r.script, r.lang) == (row.script, "sample")]
        )
        prior_band = np.array(
            REFERENCE_BANDS[metric](
                reference_values.min(axis=0), reference_values.max(axis=0)
            )
        )
        lower, upper = (
            weight * np.array([median - half_width, median + half_width])
            + (1 - weight) * prior_band
        )
        return ((lower <= row[metric]) & (row[metric] <= upper)).all()

    for row in rows:
        in_bands = (
            is_in_band(row, metric, margin)
            for metric, margin in zip(METRIC_COLUMNS, (0.3, 0.1, 0.07))
        )
        assert row.kept == (
            not row.base_failed and row.script != "none" and all(in_bands)
        )
