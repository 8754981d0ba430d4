"""Tests for the built-in corpus reports and the corpus pipeline on the sample tables."""

import hashlib
import shutil
import subprocess
import sys
import zlib
from itertools import combinations

import duckdb
import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from barweave.llm import queries, queries_sql
from barweave.llm.frames import broadcast_model, materialize
from barweave.llm.packing import SequenceLimits
from barweave.llm.pretokens import vocabulary_path
from barweave.llm.tables import read_documents
from tests.llm import brute_force
from tests.llm.support import (
    random_text,
    assert_same_multiset,
    make_embeddings,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def documents(folder):
    return pd.read_parquet(f"{folder}/documents.parquet").set_index("doc_id")


def test_broadcast_model_loads_without_package_installed(spark, tmp_path):
    broadcast = broadcast_model(spark, SequenceLimits(64))
    script = "import pickle, sys; print(pickle.load(open(sys.argv[1], 'rb')).longest_piece, 'barweave' in sys.modules)"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script, broadcast._path], cwd=tmp_path
        )
        == b"64 False\n"
    )


def test_secret_report_hashes_high_confidence_findings(spark, folder, documents):
    report = queries.secret_report(spark, folder).collect()
    assert len(report) == len(documents) and any(row.n_live for row in report)
    for row in report:
        findings = brute_force.find_high_confidence_secrets(documents.text[row.doc_id])
        spans = [":".join(map(str, finding)) for finding in findings]
        assert list(row[1:4]) == [
            sum(finding[0] == kind for finding in findings)
            for kind in ("assign", "access", "hex")
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.benchmark_search, queries_sql.BENCHMARK_SEARCH),
    ],
    ids=["exact_duplicates", "benchmark_search"],
)
def test_reports_match_reference_sql(spark, sample_data, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                str(sample_data / "sf0.01" / f"{name}.parquet")
            ).create_view(name)
        expected = connection.sql(sql)
        report_df = query(spark, str(sample_data / "sf0.01"))
        assert report_df.columns == expected.columns and len(expected) >= 1000
        assert_same_multiset(report_df.collect(), expected.fetchall())


def test_repeated_passage_report_hashes_remaining_text(spark, folder, documents):
    rows = [(doc_id, text.encode()) for doc_id, text in documents.text.items()]
    expected = []
    for (doc_id, text), ranges in zip(rows, brute_force.repeated_ranges(rows, 50)):
        remaining = brute_force.remove_ranges(text, ranges)
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(remaining),
                len(ranges),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert_same_multiset(
        queries.repeated_passage_report(spark, folder).collect(), expected
    )


def test_nearest_neighbours_meet_recall_target_on_unclustered_embeddings(
    spark, sample_data
):
    embeddings = pd.read_parquet(sample_data / "sf0.1" / "embeddings.parquet")
    ids = embeddings.vec_id.to_numpy()
    matrix = np.stack(embeddings.embedding).astype(float)
    scores = np.where(ids[:, None] == ids, -np.inf, matrix @ matrix.T)
    nearest = zip(ids, ids[np.argsort(-scores)[:, :20]])
    expected = {
        (query_id, vec_id)
        for query_id, neighbour_ids in nearest
        if query_id % 20 == 0
        for vec_id in neighbour_ids
    }
    actual = (
        queries.nearest_embeddings(spark, str(sample_data / "sf0.1"))
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(
        expected & set(map(tuple, actual))
    ) >= 0.9 * len(expected)


def test_language_detection_is_accurate_on_held_out_documents(spark, folder, documents):
    predictions = (
        queries.document_languages(spark, folder).toPandas().join(documents, "doc_id")
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97


def test_toxicity_predictions_are_accurate_on_held_out_documents(
    spark, sample_data, tmp_path
):
    labels = pd.read_parquet(sample_data / "sf0.1" / "labels.parquet")
    labels[labels.doc_id % 3 > 0].to_parquet(tmp_path / "labels.parquet")
    shutil.copyfile(
        sample_data / "sf0.1" / "documents.parquet", tmp_path / "documents.parquet"
    )
    scores = queries.toxicity_scores(spark, str(tmp_path)).toPandas()
    held_out = scores.merge(
        labels[labels.doc_id % 3 == 0], on="doc_id", suffixes=("", "_label")
    )
    false_positive_rate, recall = held_out.groupby("toxic_label").toxic.mean()
    assert (
        false_positive_rate < 0.005
        and recall > 0.9
        and set(scores.grade) == {0, 1, 2, 3}
    )


def test_each_pipeline_stage_processes_injected_documents(spark, sample_data):
    # Synthetic documents: an original, a duplicate, a repeated passage, a fake credential and placeholder toxic text.
    original = random_text(1, 300, "aehinrt")
    unique_text = random_text(2, 60, "aehinrt")
    injected = {
        -5: original,
        -4: original.upper(),
        -3: f"{unique_text}|{original[:400]}",
        -2: "password = 9q8w7e6r5t4y3u",
        -1: f"{random_text(3, 40, 'aehinrt')} stupid idiot, worthless moron",
    }
    folder = str(sample_data / "sf0.01")
    sample_df = read_documents(spark, folder)
    rows = [
        (doc_id, text, "en", "planted", len(text)) for doc_id, text in injected.items()
    ]
    docs = with_clashing_columns(
        sample_df.union(
            spark.createDataFrame([*rows, (-6, *[None] * 4)], sample_df.schema)
        )
    )
    texts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, previous_docs = materialize(stage(spark, docs, folder)), docs
        assert (
            docs.dtypes == previous_docs.dtypes
            and docs.where("n_chars != length(text)").isEmpty()
        )
        texts_by_stage.append(
            dict(docs.where("doc_id < 0").select("doc_id", "text").collect())
        )

    assert [sorted(texts) for texts in texts_by_stage[:2]] == [
        [-6, -5, -4, -3, -2],
        [-6, -5, -3, -2],
    ]
    assert texts_by_stage[2] == {
        -6: None,
        -5: original,
        -3: f"{unique_text}|",
        -2: injected[-2],
    }
    assert texts_by_stage[3] == texts_by_stage[2] | {-2: "<SECRET>"}
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert_same_multiset(
        packed_df.where("piece = 0").select("doc_id").collect(),
        docs.select("doc_id").collect(),
    )


def test_passwords_after_repeated_header_are_fully_removed(spark, folder):
    # Synthetic config files with fake passwords.
    header = "[database]\nhost = db.internal.invalid\nport = 5432\nuser = service\npassword = "
    passwords = ["q9w8e7r6t5y4u3i2", "zk1xv2jn3mm4hp5", "q9w8e7LLmmNNooPP"]
    rows = [
        (doc_id, f"{header}{password}\n{doc_id}", "own")
        for doc_id, password in enumerate(passwords)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for _, stage in corpus_pipeline.STAGES[2:4]:
        docs = materialize(stage(spark, docs, folder))
    expected_texts = [header.replace("password = ", "<SECRET>\n0"), "\n1", "\n2"]
    assert_same_multiset(
        docs.select("doc_id", "text").collect(), enumerate(expected_texts)
    )


def test_empty_documents_fill_sequence_to_capacity(spark, tmp_path):
    spark.range(2048).selectExpr("id AS doc_id", "'' AS text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed = queries.packed_sequences(spark, str(tmp_path)).toPandas()
    assert packed.sequence_id.nunique() == 1 and sorted(packed.offset) == list(
        range(2048)
    )


def test_packing_report_splits_and_packs_at_2048_tokens(spark, folder, documents):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.PACKING_VOCABULARY))
    packed = queries.packed_sequences(spark, folder).toPandas()
    lengths = documents.text.map(
        lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
    )
    assert packed.groupby("doc_id").length.sum().to_dict() == lengths.to_dict()
    assert (
        set(packed[packed.piece > 0].length)
        == {2048}
        == {packed.groupby("sequence_id").length.sum().max()}
    )


def test_simhash_report_clusters_within_hamming_distance_two(spark, folder, documents):
    ids = documents.index.tolist()
    fingerprints = list(map(brute_force.simhash, documents.text))
    edges = [
        (a, b)
        for a, b in combinations(range(len(ids)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        brute_force.min_component_ids(ids, edges),
    )
    assert_same_multiset(queries.simhash_duplicates(spark, folder).collect(), expected)


def test_embedding_report_applies_cosine_similarity_threshold(spark, tmp_path):
    angles = np.cumsum([0, np.arccos(0.901), np.arccos(0.899)])
    rows = enumerate(np.column_stack([np.cos(angles), np.sin(angles)]).tolist())
    make_embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = queries.embedding_duplicates(spark, str(tmp_path)).collect()
    assert_same_multiset(actual, [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)])


def test_token_reports_match_sentencepiece_and_each_other(spark, folder, documents):
    tokenizer = SentencePieceProcessor(vocabulary_path(queries.PIECE_VOCABULARY))
    counts = queries.document_token_counts(spark, folder).toPandas().set_index("doc_id")
    for row in queries.piece_encodings(spark, folder).collect():
        assert (
            row.ids == tokenizer.encode(documents.text[row.doc_id]) and row.round_trip
        )
        assert counts.loc[row.doc_id, ["n_tokens", "n_unigram_tokens"]].tolist() == [
            len(row.ids),
            len(row.unigram_ids),
        ]
    assert (
        len(counts) == len(documents)
        and (counts.n_tokens != counts.n_unigram_tokens).any()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_null_empty_long_and_duplicate_rows(
    spark, folder, name, stage
):
    duplicate_row = (4, random_text(4, 30, "aehinrt"))
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(5, 50_000, "aehinrt")),
        (None, random_text(6, 30, "aehinrt")),
        duplicate_row,
        duplicate_row,
    ]
    input_df = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], read_documents(spark, folder).schema
    )
    result_df = stage(spark, with_clashing_columns(input_df), folder)
    if name == "best_fit_packing":
        assert_same_multiset(
            result_df.where("piece = 0").select("doc_id").collect(),
            [row[:1] for row in rows],
        )
    else:
        expected = [rows[0], *rows[2:-1]] if name == "simhash_near_dedup" else rows
        assert_same_multiset(result_df.select("doc_id", "text").collect(), expected)


def test_interrupted_pipeline_resumes_from_incomplete_stage(
    spark, folder, documents, tmp_path, monkeypatch
):
    calls = []

    def increment_ids(spark, docs, sf_dir):
        calls.append(docs.agg({"doc_id": "min"}).first()[0] - documents.index.min())
        if len(calls) == 2:
            raise InterruptedError
        return docs.withColumn("doc_id", docs["doc_id"] + 1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", increment_ids), ("second", increment_ids)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_to_folder(spark, folder, str(tmp_path))
    result_df = corpus_pipeline.run_to_folder(spark, folder, str(tmp_path))
    assert calls == [0, 1, 1] and sorted(
        row.doc_id for row in result_df.collect()
    ) == sorted(documents.index + 2)


def test_pipeline_recomputes_only_when_document_is_added(spark, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("only", lambda spark, docs, sf_dir: calls.append(1) or docs)],
    )
    for count in (1, 2):
        new_doc_df = spark.createDataFrame(
            [(count, "text")], "doc_id long, text string"
        )
        new_doc_df.write.parquet(
            str(tmp_path / "data" / "documents.parquet"), mode="append"
        )
        for _ in range(2):
            result_df = corpus_pipeline.run_to_folder(
                spark, str(tmp_path / "data"), str(tmp_path / "out")
            )
            assert result_df.count() == len(calls) == count


def test_pipeline_runs_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
