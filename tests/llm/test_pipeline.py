"""End-to-end tests of the five pipeline stages, using synthetic documents that exercise each."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm.queries import END_OF_DOCUMENT, TOKENIZER_FILE, read_table
from tablewright.llm.tokenizing import TOKEN_TYPE
from tablewright.storage.scratch import materialize
from tests.llm.support import prose, table, write_empty_corpus
from tests.support.tables import collect_rows, collect_values


def stage_results(spark, data_dir: str) -> list:
    results = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    passage = prose(100, 60)
    benchmark_text = prose(101, 12)
    texts = {n: f" {prose(n, 120)}\n" for n in range(40)}
    texts |= {n: f"{prose(n, 40)} nitwit" for n in range(40, 50)}
    texts |= {
        50: texts[1],
        51: f"{texts[2]} more",
        52: f"{prose(52, 90)} {passage}",
        53: f"{prose(53, 90)}\n\n{passage} the\tend",
        54: passage,
        55: f"{prose(55, 90)} {benchmark_text}.",
    }
    documents = table("documents", texts.items())
    documents = documents.append_column("n_chars", pa.array(map(len, texts.values())))
    labels = table("labels", [(n, int(n >= 40)) for n in range(10, 48)])
    benchmark = table("benchmark", [(0, benchmark_text)])
    for name, rows in {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        pq.write_table(rows, tmp_path / f"{name}.parquet")

    *filtered_dfs, packed_df = stage_results(spark, str(tmp_path))
    retained_ids = [set(collect_values(df, "doc_id")) for df in filtered_dfs]
    removed_ids = [
        before - after for before, after in zip(retained_ids, retained_ids[1:])
    ]
    assert removed_ids == [set(range(40, 50)), {50, 51}, {54}, {55}]
    texts[53] = f"{prose(53, 90)}\n\nthe\tend"
    assert collect_rows(filtered_dfs[-1]) == [
        (n, texts[n], None, len(texts[n])) for n in sorted(retained_ids[-1])
    ]
    assert set(collect_values(packed_df, "doc_id")) == retained_ids[-1]


def test_pipeline_preserves_schema_and_edge_case_rows(spark, corpora):
    documents_df, *filtered_dfs, packed_df = stage_results(spark, corpora["odd"])
    assert all(df.dtypes == documents_df.dtypes for df in filtered_dfs)
    assert collect_rows(filtered_dfs[-1].filter("doc_id < -1"), "doc_id", "text") == [
        (-3, None),
        (-2, ""),
    ]
    assert collect_rows(packed_df.filter("doc_id < -1"), "doc_id", "length") == [
        (-3, 1),
        (-2, 1),
    ]


def test_empty_corpus_produces_no_sequences(spark, corpora):
    assert corpus_pipeline.run(spark, corpora["empty"]).count() == 0


def test_written_sequences_decode_to_deduplicated_documents(spark, tmp_path):
    texts = {n: prose(n, 20 + 9 * n) for n in range(12)}
    write_empty_corpus(str(tmp_path))
    documents_with_duplicate = table("documents", [*texts.items(), (12, texts[3])])
    pq.write_table(documents_with_duplicate, tmp_path / "documents.parquet")

    path = corpus_pipeline.write_sequences(spark, str(tmp_path), str(tmp_path / "out"))
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    decoded = []
    for sequence in pq.read_table(path).to_pylist():
        pieces = np.split(
            np.frombuffer(sequence["ids"], TOKEN_TYPE), sequence["offsets"][1:]
        )
        assert all(piece[-1] == END_OF_DOCUMENT for piece in pieces)
        decoded += zip(
            sequence["doc_ids"], (tokenizer.decode(p[:-1].tolist()) for p in pieces)
        )
    assert sorted(decoded) == list(texts.items())
    assert list((tmp_path / "out").iterdir()) == [Path(path)]
