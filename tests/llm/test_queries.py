"""Tests for the corpus queries and pipeline on sample data, empty tables and edge cases."""

from __future__ import annotations

import runpy
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from scorelake.llm import queries
from scorelake.llm.expected_sql import EXACT_COPIES
from scorelake.llm.tokens import packed
from tests.llm.corpus import (
    sort_rows,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
)
from tests.support.comparison import assert_same_rows


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def by_id(sample):
    return {
        row["doc_id"]: row
        for row in pq.read_table(sample / "documents.parquet").to_pylist()
    }


def test_empty_tables_return_no_rows(spark, sample, tmp_path):
    for name in ("documents.parquet", "conversations.parquet"):
        pq.write_table(pq.read_schema(sample / name).empty_table(), tmp_path / name)
    with ThreadPoolExecutor(4) as pool:
        jobs = [corpus_pipeline.run, *queries.QUERIES]
        assert not any(
            pool.map(lambda query: query(spark, str(tmp_path)).collect(), jobs)
        )


def test_cli_runs_query(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["", "chat_perspectives", str(sample), "--output", str(tmp_path / "views")],
    )
    runpy.run_module("scorelake.llm", run_name="__main__")
    turns = pq.read_table(sample / "conversations.parquet").to_pylist()
    training_spans = [
        (
            view["conv_id"],
            view["participant"],
            view["text"][span["start"] : span["end"]],
        )
        for view in pq.read_table(tmp_path / "views").to_pylist()
        for span in view["mask"]
    ]
    expected = [
        (turn["conv_id"], turn["role"], f"{turn['text']}<|im_end|>") for turn in turns
    ]
    assert sorted(training_spans) == sorted(
        turn for turn in expected if turn[1] != "system"
    )


def test_exact_copies_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample / 'documents.parquet'}'"
    )
    assert_same_rows(
        queries.exact_copies(spark, str(sample)).toArrow(),
        connection.sql(EXACT_COPIES).to_arrow_table(),
    )


def test_token_files_round_trip_sample_in_doc_id_order(spark, sample, by_id):
    expected, start = [], 0
    for doc_id, ids in zip(
        sorted(by_id),
        reference_token_ids(by_id[doc_id]["text"] for doc_id in sorted(by_id)),
    ):
        expected.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert (
        sorted(queries.token_file_round_trip(spark, str(sample)).collect()) == expected
    )


def test_packing_efficiency_on_sample_exceeds_99_percent(spark, sample):
    chunks = queries.best_fit_packing(spark, str(sample)).collect()
    assert sum(chunk.length for chunk in chunks) > 0.99 * 4096 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_predicts_languages_of_held_out_documents(spark, sample, by_id):
    predictions = queries.predicted_languages(spark, str(sample)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == by_id[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert len(predictions) == len(by_id) and sum(is_correct) > 0.97 * len(is_correct)


def test_license_notices_match_documents_with_license_lines(spark, sample, by_id):
    license_lines = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "GNU General Public License",
    }
    license_lines |= {
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "All-Rights-Reserved": "All rights reserved",
    }
    notice_rows = queries.license_notices(spark, str(sample)).collect()
    actual = {
        (row.doc_id, notice.license) for row in notice_rows for notice in row.notices
    }
    normalized_texts = {
        doc_id: " ".join(row["text"].split()) for doc_id, row in by_id.items()
    }
    assert actual == {
        (doc_id, name)
        for doc_id, text in normalized_texts.items()
        for name, line in license_lines.items()
        if line in text
    }
    assert actual


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = generate_text(20, 2000)
    passage = generate_text(21, 100)
    texts = {
        20: original,
        21: original.replace(" ", "\n", 3),
        22: original.upper(),
        23: f"{generate_text(23, 150)}.{passage}",
        24: f"{passage},{generate_text(24, 150)}",
        25: "1234 5678",
        26: generate_text(26, 80, "kmuzhä"),
    }
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "bb" if doc_id == 26 else "aa",
            "n_chars": 0,
            "kept": 1,
        }
        for doc_id, text in [*make_edge_case_rows(longest=3000), *texts.items()]
    ]
    schema = {
        "doc_id": "int64",
        "text": "str",
        "lang": "str",
        "source": "str",
        "n_chars": "int64",
        "kept": "int8",
    }
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(schema)), tmp_path / "documents.parquet"
    )

    docs_df, ids_by_stage = queries.read_corpus(spark, str(tmp_path)), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.columns == list(schema)
        ids_by_stage.append(
            sorted(
                row.doc_id
                for row in docs_df.collect()
                if row.doc_id in (1, 2, 3, 8, *texts)
            )
        )
    assert ids_by_stage == [
        [8, 8, 8, 20, 21, 22, 23, 24, 26],
        [8, 8, 20, 22, 23, 24, 26],
        *[[8, 8, 20, 23, 24, 26]] * 2,
    ]

    retained_rows = docs_df.collect()
    assert {row.text for row in retained_rows if row.doc_id in (23, 24)} == {
        f"{generate_text(23, 150)}.",
        f",{generate_text(24, 150)}",
    }
    assert all(row.n_chars == len(row.text) for row in retained_rows)
    expected = [
        (row.doc_id, start, packed(ids[start : start + 4096]))
        for row, ids in zip(
            retained_rows, reference_token_ids(row.text for row in retained_rows)
        )
        for start in range(0, len(ids), 4096)
    ]
    chunks = (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "start", "ids")
        .collect()
    )
    assert sort_rows(chunks) == sort_rows(expected)
