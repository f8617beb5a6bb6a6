"""Test each built-in corpus job against brute force on realistic, edge-case and empty tables."""

import hashlib
import html
import math
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from tokenizers import Tokenizer

from tablewright.llm import queries
from tablewright.queries.catalog import get_topic_queries
from tests.llm import brute_force
from tests.llm.support import SCHEMAS, read_by_id, read_rows
from tests.support.expected import get_reference_sql
from tests.support.tables import collect_rows

QUERIES_WITH_SQL = [
    name
    for name, query in get_topic_queries(queries).items()
    if get_reference_sql(query)
]


def get_job_and_trial(test) -> tuple[str, str]:
    params = test.callspec.params
    return params.get("name", test.originalname.removeprefix("test_")), params["trial"]


@pytest.fixture(scope="module")
def started_jobs(request, spark, corpora):
    """Submit the jobs that the selected tests are named after to a thread pool."""

    def run_job(name: str, trial: str) -> list[tuple]:
        return collect_rows(getattr(queries, name)(spark.newSession(), corpora[trial]))

    selected_jobs = [
        get_job_and_trial(test)
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {job: pool.submit(run_job, *job) for job in dict.fromkeys(selected_jobs)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["realistic", "odd", "empty"])
def trial(request) -> str:
    return request.param


@pytest.fixture
def rows(request, started_jobs, trial) -> list[tuple]:
    return started_jobs[get_job_and_trial(request.node)].result()


@pytest.fixture
def folder(corpora, trial) -> str:
    return corpora[trial]


@pytest.fixture
def texts(folder) -> dict[int, str | None]:
    return read_by_id(folder, "documents")


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("trial", ["realistic", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_job_matches_reference_sql(rows, folder, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        assert rows == sorted(
            connection.sql(get_reference_sql(getattr(queries, name))).fetchall()
        )


def test_toxicity_scores(rows, texts):
    assert [row[:2] for row in rows] == [
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id in texts
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for *_, score, predicted in rows
    )


def test_archive_round_trip(rows, folder):
    expected, first_id_by_payload = [], {}
    for page_id, payload in brute_force.encode_texts(
        read_by_id(folder, "pages", content=2)
    ).items():
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), sha256(payload), *record_fields))
    assert rows == expected


def test_document_languages(rows, texts, folder):
    known_languages = {lang for *_, lang in read_rows(folder, "documents")} - {None}
    assert [row[:2] for row in rows] == [
        (doc_id, assign_fold(doc_id, 3) == 1) for doc_id in texts
    ]
    for doc_id, _, language, score in rows:
        assert language in (
            known_languages if any(map(str.isalpha, texts[doc_id] or "")) else {"und"}
        )
        assert 0 <= score <= 1


def test_repeated_byte_removal(rows, texts):
    expected = []
    removed = brute_force.repeated_bytes(texts, 200)
    for doc_id, data in brute_force.encode_texts(texts).items():
        deduplicated = bytes(
            byte for i, byte in enumerate(data) if i not in removed[doc_id]
        )
        num_spans = sum(i - 1 not in removed[doc_id] for i in removed[doc_id])
        expected.append(
            (doc_id, len(data), len(removed[doc_id]), num_spans, sha256(deduplicated))
        )
    assert rows == expected


def test_repeated_passage_removal(rows, texts):
    expected = []
    removed = brute_force.repeated_words(texts, 50)
    for doc_id, data in brute_force.encode_texts(texts).items():
        deduplicated = [
            word for i, word in enumerate(data.split()) if i not in removed[doc_id]
        ]
        expected.append(
            (
                doc_id,
                len(data.split()),
                len(removed[doc_id]),
                sha256(b" ".join(deduplicated)),
            )
        )
    assert rows == expected


def test_page_main_texts(rows, folder):
    expected = []
    for page_id, page in read_by_id(folder, "pages", content=2).items():
        article = (page or "").rpartition("<article>")[2].partition("</article>")[0]
        blocks = re.split("</?(?:p|h1)>", re.sub("<br?>", " ", article))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, text, len(text)))
    assert [(page_id, *rest) for page_id, _, *rest in rows] == expected


def test_benchmark_contamination(rows, texts, folder):
    expected = []
    hits = brute_force.benchmark_hits(texts, read_rows(folder, "benchmark"), 10)
    for doc_id, (positions, item_ids) in hits.items():
        digest = sha256(",".join(sorted(map(str, item_ids))).encode())
        num_words = len(brute_force.tokenize_words(texts[doc_id]))
        expected.append(
            (doc_id, num_words, len(positions), len(item_ids), digest, bool(positions))
        )
    assert rows == expected


def test_packed_pieces(rows, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            chunk = token_ids[max(end - 1024, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append(
                (doc_id, chunk_index, end - len(chunk), len(chunk), checksum)
            )
    assert [row[:5] for row in rows] == expected

    sequence_lengths = Counter()
    for *_, length, _, sequence_id, offset in sorted(rows, key=lambda row: row[5:]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths.values()) == brute_force.best_fit_fills(
        [row[3] for row in rows], 1024
    )


def test_near_duplicate_components(rows, texts):
    roots = brute_force.near_duplicates(texts, "0.85")
    shingle_counts = {
        doc_id: len(brute_force.shingles(text)) for doc_id, text in texts.items()
    }
    assert rows == [
        (doc_id, shingle_counts[doc_id], root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_embedding_neighbours(rows, folder):
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in read_by_id(folder, "embeddings").items()
        if vector
        and None not in vector
        and any(vector)
        and all(map(math.isfinite, vector))
    }
    dim_counts = Counter(map(len, valid_vectors.values()))
    vectors = {
        vec_id: v
        for vec_id, v in valid_vectors.items()
        if dim_counts[len(v)] == max(dim_counts.values())
    }
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in rows:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
        neighbours_by_query[query_id].append((score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
    assert list(neighbours_by_query) == [
        vec_id for vec_id in vectors if vec_id % 100 == 0
    ]
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(neighbours)
        expected_ids = {
            vec_id for _, vec_id in brute_force.nearest(vectors, query_id, 10)
        }
        assert sum(vec_id in expected_ids for _, vec_id in neighbours) >= 9
