"""Tests for benchmark decontamination: block-max WAND versus brute-force scoring, and leak detection rules."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.bm25 import FULL_SCORE, K1, B, CollectionStats, InvertedIndex
from shelfcast.llm.decontamination import LeakParams, drop_contaminated, find_leaks
from shelfcast.workspace import get_shared_root
from tests.comparison import read_csv_folder
from tests.llm.corpus import (
    make_documents,
    get_executed_plan,
    collect_by_doc_id,
    generate_text,
    read_table_rows,
)

ITEMS_SCHEMA = "item_id BIGINT, question STRING, answer STRING"


def reference_bm25_shares(entries, query):
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))
    idf = {
        term: math.log(1 + (len(entries) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    for entry in entries:
        length_norm = K1 * (1 - B + B * len(entry) / avg_length)
        scores = {
            term: idf[term] * tf * (K1 + 1) / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        yield sum(score for term, score in scores.items() if term in query) / sum(
            scores.values()
        )


@pytest.mark.parametrize("threshold", [0.0513, 0.3137, 0.9071])
def test_search_returns_exactly_the_entries_above_threshold(threshold):
    rng = random.Random(0)
    terms = [rng.getrandbits(64) for _ in range(400)]
    weights = [1 / rank for rank in range(1, 401)]
    entries = [rng.choices(terms, weights, k=rng.randint(1, 30)) for _ in range(300)]
    search_queries = [
        rng.choices(terms, weights, k=rng.randint(0, 60)) + entries[n] * (n % 2)
        for n in range(40)
    ]
    doc_freqs = np.unique(
        np.array([term for entry in entries for term in set(entry)], np.uint64),
        return_counts=True,
    )
    stats = CollectionStats(len(entries), np.mean(list(map(len, entries))), *doc_freqs)
    index = InvertedIndex.of([np.array(entry, np.uint64) for entry in entries], stats)
    in_vocab, term_ids = index.look_up(np.array(sum(search_queries, []), np.uint64))
    query_ids = np.repeat(
        np.arange(len(search_queries)), list(map(len, search_queries))
    )[in_vocab]
    actual = {
        hit[:2]: hit[2] / FULL_SCORE
        for hit in index.search(query_ids, term_ids, round(threshold * FULL_SCORE))
    }
    expected = dict(
        np.ndenumerate(
            [
                list(reference_bm25_shares(entries, set(query)))
                for query in search_queries
            ]
        )
    )
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, abs=1e-4)
    assert {pair for pair, share in expected.items() if share >= threshold} <= set(
        actual
    )
    assert actual and min(actual.values()) >= threshold


@pytest.mark.parametrize("params", [LeakParams(), LeakParams(max_index_bytes=1500)])
def test_leak_detection_rules(spark, params):
    question = generate_text(30, "question")
    answer = generate_text(8, "answer")
    long_item = generate_text(400, "long")
    short_item = ("Which river flows through the old town?", "Quixby")
    items = [(1, question, answer)] * 2 + [
        (2, *short_item),
        (3, long_item, None),
        (4, "Yes", "no"),
        (5, None, None),
    ]
    edited_words = [
        word if position % 12 else "changed"
        for position, word in enumerate(f"{question} {answer}".split())
    ]
    cases = [
        (f"{question}\n{answer}", [1]),
        (f"“{question.upper().replace(' ', ',  ')}” {answer}", [1]),
        (" ".join(edited_words), [1]),
        (question, [1]),
        (answer, []),
        (" ".join(sorted(question.split())), []),
        (" ".join(short_item), [2]),
        (short_item[0], []),
        (f"{long_item} {question} {answer}", [1, 3]),
        ("Yes no", []),
    ]
    texts = [
        f"{generate_text(61 * n, n)} {text} {generate_text(3000, -n)}"
        for n, (text, _) in enumerate(cases)
    ]
    docs, items = make_documents(spark, [*texts, None, ""]), spark.createDataFrame(
        items, ITEMS_SCHEMA
    )
    actual = collect_by_doc_id(find_leaks(docs, items, params))
    expected = [*(leaked_ids for _, leaked_ids in cases), [], []]
    assert [sorted(leak.item_id for leak in row.leaks) for row in actual] == expected
    assert (
        actual[0].leaks == [(1, 1.0, 1.0, 1.0)]
        and actual[3].leaks[0].answer_overlap == 0
    )
    clean_ids = [
        row.doc_id for row in collect_by_doc_id(drop_contaminated(docs, items, params))
    ]
    assert clean_ids == [
        doc_id for doc_id, leaked_ids in enumerate(expected) if not leaked_ids
    ]


def test_sharded_index_gives_same_scores_without_copying_corpus(spark):
    prefixes = [
        generate_text(12, "opening") * (item_id % 3 == 0) for item_id in range(30)
    ]
    items = [
        (item_id, f"{prefix} {generate_text(30, item_id)}", generate_text(8, -item_id))
        for item_id, prefix in enumerate(prefixes)
    ]
    truncated = [question.rsplit(" ", 4)[0] for _, question, _ in items]
    texts = [
        f"{generate_text(10_000, (n, 0))} {truncated[n]} {generate_text(200, (n, 1))} {truncated[n + 15]}"
        for n in range(15)
    ]
    docs, items = make_documents(spark, [*texts, texts[0]]), spark.createDataFrame(
        items, ITEMS_SCHEMA
    )
    unsharded_rows = collect_by_doc_id(find_leaks(docs, items))
    assert all(
        [leak.bm25_share < 1 for leak in row.leaks] == [True, True]
        for row in unsharded_rows
    )

    shared_root = Path(get_shared_root(spark))
    existing_files = set(shared_root.rglob("part-*"))
    assert (
        collect_by_doc_id(find_leaks(docs, items, LeakParams(max_index_bytes=3000)))
        == unsharded_rows
    )
    assert (
        0
        < sum(
            part.stat().st_size
            for part in set(shared_root.rglob("part-*")) - existing_files
        )
        < sum(map(len, texts)) / 5
    )


def test_unsharded_index_is_searched_once_without_shuffle(spark):
    docs = make_documents(spark, [generate_text(50, 0)])
    items = spark.createDataFrame([(1, generate_text(20, 0), None)], ITEMS_SCHEMA)
    for operator in (find_leaks, drop_contaminated):
        plan = get_executed_plan(operator(docs, items))
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("rows", [[], [(1, "Too", "short"), (2, None, None)]])
def test_finds_no_leaks_without_usable_benchmark_items(spark, rows):
    docs = make_documents(spark, [generate_text(50, 0)])
    items = spark.createDataFrame(rows, ITEMS_SCHEMA)
    assert find_leaks(docs, items).collect() == [(0, [])]
    assert drop_contaminated(docs, items).count() == 1


def test_flags_contaminated_sample_documents_with_few_false_positives(
    spark, medium_dir
):
    items = [row["text"] for row in read_table_rows(medium_dir, "benchmark")]
    docs = read_table_rows(medium_dir, "documents")
    exact_match_ids = {
        row["doc_id"] for row in docs if any(item in row["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, medium_dir).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids - exact_match_ids) <= 2
    )


def test_finds_all_items_when_document_contains_entire_benchmark(spark):
    items = [
        (
            item_id,
            generate_text(40, ("question", item_id)),
            generate_text(item_id % 8, ("answer", item_id)),
        )
        for item_id in range(1500)
    ]
    docs = make_documents(
        spark, ["\n".join(f"{question} {answer}" for _, question, answer in items)]
    )
    leaks = find_leaks(docs, spark.createDataFrame(items, ITEMS_SCHEMA)).first().leaks
    assert [(leak.item_id, leak.question_overlap) for leak in leaks] == [
        (item_id, 1) for item_id in range(1500)
    ]


def test_finds_question_without_its_long_answer(spark):
    items = [
        (
            item_id,
            generate_text(15, ("question", item_id)),
            generate_text(48, ("answer", item_id)),
        )
        for item_id in range(50)
    ]
    docs = make_documents(
        spark,
        [
            f"{generate_text(7 * n, n)} {question} {generate_text(80, -n)}"
            for n, question, _ in items
        ],
    )
    actual = collect_by_doc_id(
        find_leaks(docs, spark.createDataFrame(items, ITEMS_SCHEMA))
    )
    assert [[leak.item_id for leak in row.leaks] for row in actual] == [
        [item_id] for item_id in range(50)
    ]


def reference_leaks(texts, items):
    """Apply the leak rule to every document-item pair by brute force, without candidate retrieval."""

    def tokenize(text):
        return tuple(re.findall(r"[^\W_]+", (text or "").lower()))

    tokenized_items = [
        (item_id, list(map(tokenize, parts))) for item_id, *parts in items
    ]
    for doc_index, doc_words in enumerate(map(tokenize, texts)):
        ngrams = {
            doc_words[start : start + size]
            for start in range(len(doc_words))
            for size in range(1, 6)
        }
        for item_id, parts in tokenized_items:
            overlap_counts = []
            for words in parts:
                size = min(5, len(words))
                match_starts = (
                    start
                    for start in range(len(words) - size + 1)
                    if words[start : start + size] in ngrams
                )
                overlap_counts.append(
                    len(
                        {
                            start + offset
                            for start in match_starts
                            for offset in range(size)
                        }
                    )
                )
            meets_threshold = [
                2 * count >= len(words) for count, words in zip(overlap_counts, parts)
            ]
            if all(meets_threshold) or any(
                is_match and count >= 13
                for is_match, count in zip(meets_threshold, overlap_counts)
            ):
                yield doc_index, item_id


def test_find_leaks_matches_brute_force(spark):
    rng, texts = random.Random(0), []
    items = [
        (
            n,
            generate_text(rng.randint(6, 120), (n, "q")),
            generate_text(rng.randint(0, 70), (n, "a")),
        )
        for n in range(60)
    ]
    for doc_id in range(400):
        _, question, answer = rng.choice(items)
        words, edit_rate = rng.choice(
            [question, answer, f"{question} {answer}"]
        ).split(), rng.choice([0, 0.05, 0.15])
        leaked_words = [
            "edited" if rng.random() < edit_rate else word
            for word in words[rng.randint(0, len(words) // 2) :]
        ]
        texts.append(
            " ".join(
                [
                    generate_text(rng.randint(0, 90), doc_id),
                    *leaked_words,
                    generate_text(40, -doc_id),
                ]
            )
        )
    rows = find_leaks(
        make_documents(spark, texts), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).collect()
    actual = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    expected = set(reference_leaks(texts, items))
    assert 200 < len(expected) < 400 and actual == expected


def test_query_matches_brute_force_on_sample_data(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents")
    items = (
        queries.load_benchmark_items(spark, medium_dir)
        .select("item_id", "question", "answer")
        .collect()
    )
    expected = {
        (docs[doc_index]["doc_id"], item_id)
        for doc_index, item_id in reference_leaks([row["text"] for row in docs], items)
    }
    rows = queries.benchmark_contamination(spark, medium_dir).collect()
    assert (
        expected
        and {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
        == expected
    )


def test_query_lists_all_matches_breaks_ties_by_id_and_reports_short_items(
    spark, tmp_path, out_dir
):
    items = [
        (9, generate_text(30, 9)),
        (4, generate_text(30, 4)),
        (7, "Too short."),
        (8, None),
    ]
    spark.createDataFrame(items, "item_id BIGINT, text STRING").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    make_documents(spark, [f"{items[0][1]} {items[1][1]}", "Too short."]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_by_doc_id(
        queries.benchmark_contamination(spark, str(tmp_path), out_dir)
    )
    assert [(row.contaminated, row.item_id, row.item_ids) for row in rows] == [
        (True, 4, [4, 9]),
        (False, None, []),
    ]
    too_short_items = read_csv_folder(f"{out_dir}/reports/unchecked_items")
    assert sorted((row["item_id"], row["n_words"]) for row in too_short_items) == [
        ("7", "2"),
        ("8", "0"),
    ]
