"""Helpers for small test corpora. All texts, pages and vectors are synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = "score held_out group row document spans start end length offset count kept a.b".split()


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build the named corpus table, padding short rows with nulls."""
    fields = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def make_corpus(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Build a documents DataFrame with up to three partitions from texts keyed by id."""
    return spark.createDataFrame(table("documents", texts.items())).coalesce(3)


def prose(seed: int, num_words: int) -> str:
    """Generate random text with almost no vocabulary overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=6)) for _ in range(num_words)
    )


def read_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a table's rows as tuples, selecting only the columns declared in ``SCHEMAS``."""
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(SCHEMAS[name])
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def read_by_id(data_dir: str, name: str, content: int = 1) -> dict:
    """Map each non-null id to its content, keeping the greatest by ``repr`` for duplicate ids."""
    rows = sorted(read_rows(data_dir, name), key=lambda row: repr(row[content] or ""))
    return dict(
        sorted({row[0]: row[content] for row in rows if row[0] is not None}.items())
    )


def write_empty_corpus(output_dir: str) -> None:
    """Write an empty Parquet file for each corpus table."""
    for name in SCHEMAS:
        pq.write_table(table(name, []), f"{output_dir}/{name}.parquet")


def write_edge_case_corpus(output_dir: str) -> None:
    """Write tables with nulls in every column, duplicate rows and ids, and conflicting columns."""
    passage = prose(1, 70)
    leaked_text = prose(2, 14)
    long_text = prose(3, 150_000)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "12 ?!",
        "one",
        "One",
        "a b c d",
        "\0",
        "日本語\xa0🏔 x",
    ]
    texts += [
        passage,
        passage,
        passage.upper(),
        passage.replace(" ", " \n"),
        f"{passage} end",
    ]
    texts += [
        f"{prose(4, 90)}\n{passage} {prose(5, 40)}",
        f"{prose(6, 30)}, {leaked_text}! <|endoftext|>",
    ]
    texts += [
        long_text,
        long_text[500_000:503_000],
        "z" * 3000,
        "ha " * 900,
        "you utter fool",
    ]
    documents = [
        (n - 3, text, [None, "aa", "bb"][n % 3]) for n, text in enumerate(texts)
    ]
    documents += [(2**62, prose(7, 80), "aa")] * 2 + [(None, passage, "aa")]
    documents += [(70, "lesser", "aa"), (70, "more", "bb")]
    labels = [(n, 0) for n in range(-3, 17)] + [
        (17, 1),
        (17, 1),
        (None, 1),
        (70, None),
        (999, 1),
    ]
    items = [
        (1, leaked_text),
        (1, leaked_text),
        (10, "ONE"),
        (9, "one"),
        (2, None),
        (3, "?"),
        (None, passage),
    ]
    items += [(4, "ha " * 40), (5, long_text[700_000:714_000])]
    article = f"<article><p>{passage}</p></article>"
    htmls = [None, "", "<", "<p>x</p>", "<p>x</p>", article, article, f"<p>{long_text}"]
    pages = [
        (n, [None, "", "http://a.example/ \r\n"][n % 3], h) for n, h in enumerate(htmls)
    ]
    pages += [pages[5], (None, "http://a.example/", article), (-4, "nowhere", article)]
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [nan, 1.0],
        [-infinity, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors = [(100 * n, vector) for n, vector in enumerate(invalid_vectors, 2)]
    vectors += [(n, [1.0 + n % 3, 0.5]) for n in (*range(20), -100, 100, 7)] + [
        (None, [1.0, 0.5])
    ]
    rows_by_table = dict(
        zip(SCHEMAS, (documents, labels, items, pages, vectors), strict=True)
    )
    for name, rows in rows_by_table.items():
        arrow_table = table(name, rows)
        for column in CONFLICTING_COLUMNS:
            arrow_table = arrow_table.append_column(
                column, pa.array([column] * len(rows))
            )
        pq.write_table(arrow_table, f"{output_dir}/{name}.parquet")
