"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens generated by the same template fragment occur equally often on every page, so they share an
*occurrence vector*. Frequent tokens with the same vector form a class. A class is valid if its
tokens are consistently ordered and its instances nest properly with those of other classes. The
nested valid classes form the template, and the gaps between their tokens are its slots.

No task needs all of a host's pages: vectors are represented by an order-independent aggregate
hash, and validity is checked per page and then aggregated.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from tablewright.llm.arrays import lengths_to_offsets
from tablewright.llm.batches import Columns, map_slices, nest, numbers
from tablewright.llm.corpus import deduplicate_by_key
from tablewright.llm.html_outline import TEXT, Outline, get_token_kind
from tablewright.operators.joins import enable_skew_join
from tablewright.storage.scratch import materialize, materialize_with_cleanup

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)"

# Maximum fraction of a valid class's pages that may violate its token order or nesting.
_TOLERATED_SHARE = 0.1

_OUTLINE_SCHEMA = (
    "host string, page_id long, tokens array<long>, "
    "tallies array<struct<token: long, times: int, first: int, prose: long>>"
)
_VALIDATION_SCHEMA = (
    "host string, class_id long, broken boolean, parent_id long, slot int, pages long"
)


def get_pages_with_host(pages: DataFrame) -> DataFrame:
    """Return one row per page ID, with non-null, valid UTF-8 ``html`` and a nullable ``host``."""
    host = regexp_extract(lower(trim("url")), _HOST_PATTERN, 1)
    return deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        col("page_id").cast("long"),
        "url",
        nullif(host, lit("")).alias("host"),
        make_valid_utf8(coalesce("html", lit(""))).alias("html"),
    )


def infer_templates(
    pages: DataFrame, min_pages: int = 8, min_support: float = 0.1
) -> DataFrame:
    """Return the valid equivalence classes for each host.

    Each row has ``host``, ``class_id``, the number of ``pages`` containing the class, its ordered
    ``tokens``, the mean ``prose`` in the element each opening token starts, and its most common
    ``parent_id`` and ``slot`` (null for a top-level class). ``places`` lists every (parent, slot)
    pair that holds the class's first occurrence on more than one page.

    A class must appear on at least ``min_pages`` pages and a ``min_support`` fraction of its host's
    pages. The latter also caps template size at a multiple of the average page size. Repeated text
    with no markup of its own is treated as shared content and does not form a class. Pages with no
    host or no text are ignored.
    """

    def build_templates() -> DataFrame:
        pages_with_host = (
            get_pages_with_host(pages).filter("host IS NOT NULL").drop("url")
        )
        outlines = materialize(
            map_slices(pages_with_host, _parse_outlines, _OUTLINE_SCHEMA, by="html")
        )
        classes = materialize(_find_frequent_classes(outlines, min_pages, min_support))
        ranked_classes = sort_array(
            collect_list(struct("pages", F.size("tokens"), "class_id", "tokens")),
            asc=False,
        )
        classes_by_host = materialize(
            classes.groupBy("host").agg(ranked_classes.alias("classes"))
        )
        pages_with_classes = outlines.select("host", "tokens").join(
            classes_by_host, "host"
        )
        location_counts = (
            map_slices(
                pages_with_classes, _check_pages, _VALIDATION_SCHEMA, by="tokens"
            )
            .groupBy("host", "class_id", "broken", "parent_id", "slot")
            .agg(F.sum("pages").alias("pages"))
        )
        location = struct("parent_id", "slot")
        is_recurring = ~col("broken") & (col("pages") > 1)
        validation_stats = location_counts.groupBy("host", "class_id").agg(
            F.sum(col("pages") * col("broken").cast("int")).alias("broken"),
            max_by(location, struct(~col("broken"), "pages", location)).alias("place"),
            sort_array(collect_list(when(is_recurring, location))).alias("places"),
        )
        valid_classes = classes.join(validation_stats, ["host", "class_id"]).filter(
            col("broken") <= _TOLERATED_SHARE * col("pages")
        )
        return valid_classes.select(*classes.columns, "place.*", "places")

    return materialize_with_cleanup(pages.sparkSession, build_templates)


class Template:
    """One host's nested equivalence classes, built from its ``infer_templates`` rows."""

    def __init__(self, classes: list[dict]):
        classes = sorted(
            classes, key=lambda c: (-c["pages"], -len(c["tokens"]), -c["class_id"])
        )
        self._members = dict(_members(classes))
        self._prose = {
            c["class_id"]: dict(zip(c["tokens"], c["prose"])) for c in classes
        }
        self._slots = {
            c["class_id"]: {
                (location["parent_id"], location["slot"])
                for location in (c, *c["places"])
            }
            for c in classes
        }

    def cuts(self, tokens: list[int]) -> dict[int, float]:
        """Return the tokens that delimit a page's slots, mapped to the mean prose inside each.

        A class found outside its expected slots is treated as content rather than as delimiters.
        If the class or its parent is invalid on this page, the slot is unknown and its tokens
        still act as delimiters.
        """
        sequence = [self._members[token] for token in tokens if token in self._members]
        results = list(_check_page(sequence))
        valid_ids = {class_id for class_id, is_invalid, *_ in results if not is_invalid}
        delimiters = {}
        for class_id, is_invalid, parent_id, slot in results:
            expected_slots = self._slots[class_id]
            if (
                is_invalid
                or (parent_id, slot) in expected_slots
                or any(p not in valid_ids for p, _ in expected_slots)
            ):
                delimiters |= self._prose[class_id]
        return delimiters


def _parse_outlines(batch: pa.RecordBatch) -> Iterator[Columns]:
    rows = []
    sequences = []
    token_stats = []
    distinct_counts = []
    for row, page in enumerate(batch["html"].to_pylist()):
        outline = Outline(page)
        if not outline.blocks:
            continue
        counts, prose = Counter(outline.tokens), Counter()
        for element in outline.elements:
            prose[element.role] += element.prose
        token_stats += [
            (t, counts[t], first_seen, prose.get(t, 0))
            for first_seen, t in enumerate(counts)
        ]
        rows.append(row)
        sequences.append(outline.tokens)
        distinct_counts.append(len(counts))
    if rows:
        token, counts, first_seen, prose = map(pa.array, zip(*token_stats, strict=True))
        offsets = lengths_to_offsets(distinct_counts)
        yield {
            "host": batch["host"].take(rows),
            "page_id": batch["page_id"].take(rows),
            "tokens": sequences,
            "tallies": nest(
                offsets, token=token, times=counts, first=first_seen, prose=prose
            ),
        }


def _find_frequent_classes(
    outlines: DataFrame, min_pages: int, min_support: float
) -> DataFrame:
    token_stats = outlines.select("host", "page_id", inline("tallies"))
    tokens = token_stats.groupBy("host", "token").agg(
        bit_xor(xxhash64("page_id", "times")).alias("class_id"),
        count("*").alias("pages"),
        F.sum("first").alias("lateness"),
        (F.sum("prose") / F.sum("times")).alias("prose"),
    )
    host_page_counts = enable_skew_join(
        outlines.groupBy("host").agg(count("*").alias("host_pages"))
    )
    frequent_tokens = (
        tokens.filter(col("pages") >= min_pages)
        .join(host_page_counts, "host")
        .filter(col("pages") >= min_support * col("host_pages"))
    )
    classes = frequent_tokens.groupBy("host", "class_id", "pages").agg(
        sort_array(collect_list(struct("lateness", "token", "prose"))).alias("members"),
        bool_or(get_token_kind(col("token")) != TEXT).alias("has_markup"),
    )
    return classes.filter("has_markup").select(
        "host",
        "class_id",
        "pages",
        col("members.token").alias("tokens"),
        "members.prose",
    )


@dataclass(eq=False)
class _EquivalenceClass:
    class_id: int
    weakness: int
    size: int


def _check_pages(batch: pa.RecordBatch) -> Iterator[Columns]:
    members_by_host, result_counts = {}, Counter()
    for row, host in enumerate(batch["host"].to_pylist()):
        if host not in members_by_host:
            members_by_host[host] = dict(_members(batch["classes"][row].as_py()))
        members = members_by_host[host]
        tokens = numbers(batch["tokens"][row].values).tolist()
        sequence = [members[token] for token in tokens if token in members]
        result_counts.update((host, *result) for result in _check_page(sequence))
    names = ("host", "class_id", "broken", "parent_id", "slot")
    columns = {
        name: [result[i] for result in result_counts] for i, name in enumerate(names)
    }
    yield {**columns, "pages": list(result_counts.values())}


def _members(
    classes: list[dict],
) -> Iterator[tuple[int, tuple[_EquivalenceClass, int]]]:
    for rank, row in enumerate(classes):
        eq_class = _EquivalenceClass(row["class_id"], rank, len(row["tokens"]))
        yield from (
            (token, (eq_class, position))
            for position, token in enumerate(row["tokens"])
        )


def _check_page(sequence: list[tuple[_EquivalenceClass, int]]) -> Iterator[tuple]:
    """Yield each class on a page with whether it is invalid and, if valid, its parent and slot."""
    token_counts, invalid_classes = Counter(), set()
    for eq_class, position in sequence:
        if position != token_counts[eq_class] % eq_class.size:
            invalid_classes.add(eq_class)
        token_counts[eq_class] += 1
    while isinstance(
        result := _resolve_nesting(
            [s for s in sequence if s[0] not in invalid_classes]
        ),
        _EquivalenceClass,
    ):
        invalid_classes.add(result)
    yield from ((eq_class.class_id, True, None, None) for eq_class in invalid_classes)
    yield from (
        (eq_class.class_id, False, *location) for eq_class, location in result.items()
    )


def _resolve_nesting(
    sequence: list[tuple[_EquivalenceClass, int]],
) -> dict[_EquivalenceClass, tuple] | _EquivalenceClass:
    """Map each class to its parent and slot, or return the lower-priority class if two cross."""
    locations, stack = {}, []
    for eq_class, position in sequence:
        if position:
            innermost, _ = stack.pop()
            if innermost is not eq_class:
                return max(eq_class, innermost, key=lambda c: c.weakness)
        elif stack:
            parent, slot = stack[-1]
            locations.setdefault(eq_class, (parent.class_id, slot))
        else:
            locations.setdefault(eq_class, (None, None))
        if position < eq_class.size - 1:
            stack.append((eq_class, position))
    return locations
