"""Integration tests for the jobs and pipeline, using realistic tables and synthetic cases."""

import random
from hashlib import sha256
from zlib import crc32

import pytest

import corpus_pipeline
from cardsift.llm import jobs
from cardsift.llm.__main__ import main
from cardsift.llm.pieces import PieceTokenizer
from cardsift.llm.quality_rules import COUNTS
from cardsift.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_forest import brute_force_clusters, shingles
from tests.llm.test_quality_rules import plain_counts
from tests.support import read_table_rows


def hexdigest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(data_dir):
    return sorted(read_table_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"])


def test_language_accuracy_on_held_out_documents(spark, data_dir, docs):
    rows = collect_sorted_by_id(jobs.document_languages(spark, data_dir))
    assert [row.held_out for row in rows] == [
        crc32(str(doc["doc_id"]).encode()) % 3 == 1 for doc in docs
    ]
    is_correct = [
        row.lang_pred == doc["lang"] for row, doc in zip(rows, docs) if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_per_class_recall_on_held_out_documents(spark, data_dir, docs, job, label):
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(data_dir, "labels")
    }
    rows = collect_sorted_by_id(job(spark, data_dir))
    assert len(rows) == len(docs)
    for target_class in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == target_class
        ]
        assert predictions.count(target_class) >= 0.8 * len(predictions)


def test_token_digests(spark, data_dir, docs):
    processor = PieceTokenizer.load().decoder
    for row, doc in zip(
        collect_sorted_by_id(jobs.token_digests(spark, data_dir)), docs, strict=True
    ):
        ids = processor.encode(doc["text"] or "", add_eos=True)
        assert row[1:] == (
            len(ids),
            hexdigest(" ".join(map(str, ids))),
            hexdigest(processor.decode(ids)),
        )


def test_quality_rule_counts(spark, data_dir, docs):
    rows = collect_sorted_by_id(
        jobs.quality_rule_verdicts(spark, data_dir).select(
            "doc_id", *COUNTS, "base_failed"
        )
    )
    assert [row[1:] for row in rows] == [plain_counts(doc["text"]) for doc in docs]


def test_near_duplicates_match_brute_force(spark, data_dir, docs):
    components = brute_force_clusters([shingles(doc["text"], 2) for doc in docs])
    actual = [
        row.component_id
        for row in collect_sorted_by_id(jobs.near_duplicates(spark, data_dir))
    ]
    assert actual == [docs[root_index]["doc_id"] for root_index in components.values()]


def test_flags_all_documents_containing_benchmark_items(spark, data_dir, docs):
    items = [item["text"] for item in read_table_rows(data_dir, "benchmark")]
    exact_match_ids = {
        doc["doc_id"]
        for doc in docs
        if any(item in (doc["text"] or "") for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_contamination(spark, data_dir).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 2 * len(exact_match_ids)
    )


def test_cli_writes_job_output(spark, data_dir, docs, tmp_path):
    main(["benchmark_contamination", data_dir, str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/benchmark_contamination").count() == len(
        docs
    )


def test_each_pipeline_stage_produces_expected_output(spark, data_dir, docs):
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(data_dir, "labels")
        if row["quality"] == 1
    }
    english_text = " ".join(
        doc["text"]
        for doc in docs
        if doc["doc_id"] in high_quality_ids and doc["lang"] == "en"
    )
    words = list(filter(str.isalpha, english_text.split()))
    rng = random.Random(1)
    clean_text, duplicate_text, contaminated_text, pii_text = (
        " ".join(rng.choices(words, k=400)) for _ in range(4)
    )
    # The spam text and email address are synthetic.
    test_rows = [
        (101, clean_text),
        (101, clean_text),
        (102, duplicate_text),
        (103, duplicate_text + " more"),
        (104, "BUY!! NOW!! " * 200),
    ]
    test_rows += [
        (
            105,
            f"{contaminated_text} {read_table_rows(data_dir, 'benchmark')[0]['text']}",
        ),
        (106, f"{pii_text} jo@mail.example"),
    ]
    input_df = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS, *test_rows, (None, None, None, None)]
        )
    )

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, input_df, data_dir))
        assert output_df.dtypes == input_df.dtypes
        ids_by_stage.append(
            [
                row.doc_id
                for row in collect_sorted_by_id(output_df.filter("doc_id > 100"))
            ]
        )
        input_df = output_df
    assert ids_by_stage == [
        [101, 101, 102, 103, 105, 106],
        [101, 102, 105, 106],
        [101, 102, 106],
        [101, 102, 106],
    ]

    masked = collect_sorted_by_id(input_df)[-1]
    encoded = collect_sorted_by_id(
        corpus_pipeline.STAGES[-1][1](spark, input_df, data_dir)
    )[-1]
    assert (masked.text, masked.n_chars) == (f"{pii_text} [EMAIL]", len(pii_text) + 8)
    assert PieceTokenizer.load().decoder.decode(encoded.ids) == masked.text


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
