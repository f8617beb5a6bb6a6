"""Main content extraction using per-host page templates.

A template provides two signals that a single page cannot: which text is static across the site, and
which slot usually holds the main content, even on a page where that slot is short.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from tablewright.llm.batches import Columns, struct_column
from tablewright.llm.html_outline import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    Outline,
)
from tablewright.llm.templates import Template, infer_templates, get_pages_with_host
from tablewright.storage.scratch import materialize

# The main content search descends into a child that holds more than this fraction of its parent's
# non-link text, provided that no paragraphs would be dropped.
_DOMINANT_SHARE = 0.6


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``.

    The text consists of the main slot's blocks in document order, joined by blank lines, with HTML
    entities decoded and whitespace collapsed. Static template text is removed, as are elements
    whose tag or attributes mark them as a menu, header, footer, sidebar, notice, ad, form or
    comment. ``templates`` are inferred from ``pages`` if not provided.

    Pages without a template (no host, or too few pages for the host) fall back to their own
    structure. Null or empty ``html`` produces empty text, and unclosed tags are closed implicitly.
    Ties resolve to the first slot. Input rows are deduplicated; empty input returns no rows.
    """
    templates = infer_templates(pages) if templates is None else templates
    entries = collect_list(struct(*templates.drop("host").columns)).alias("template")
    templates_by_host = materialize(templates.groupBy("host").agg(entries))
    extracted = struct_column(
        _extract_batch, "text string", col("html"), col("host"), col("template")
    )
    pages_with_templates = get_pages_with_host(pages).join(
        templates_by_host, "host", "left"
    )
    return pages_with_templates.select(
        "page_id", "url", extracted["text"].alias("text")
    )


def _extract_batch(pages: pa.Array, hosts: pa.Array, templates: pa.Array) -> Columns:
    template_cache, texts = {}, []
    for i, (page, host) in enumerate(
        zip(pages.to_pylist(), hosts.to_pylist(), strict=True)
    ):
        if host not in template_cache:
            template_cache[host] = Template(templates[i].as_py() or [])
        outline = Outline(page)
        blocks = _TemplateMatch(
            outline, template_cache[host].cuts(outline.tokens)
        ).article()
        texts.append("\n\n".join(block.text for block in blocks))
    return {"text": texts}


class _TemplateMatch:
    """A page outline and its matched template tokens, mapped to their mean non-link text length."""

    def __init__(self, outline: Outline, template: dict[int, float]):
        self._outline, self._template = outline, template
        self._fixed = dict.fromkeys(outline.elements, 0)
        for block in outline.blocks:
            if block.token in template:
                self._fixed[block.element] += len(block.text)
        for element in reversed(outline.elements):
            if element.parent and not element.furniture:
                self._fixed[element.parent] += self._fixed[element]

    def article(self) -> list[Block]:
        """Return the main slot's blocks, prepending the title if it precedes the slot."""
        slot = self._main_slot()
        blocks = list(self._content(slot))
        # Keep static text if it dominates the slot: the pages are then duplicates of one article.
        if self._weight(slot) >= self._fixed[slot]:
            blocks = [
                b
                for b in blocks
                if b.token not in self._template or b.element.tag == "h1"
            ]
        if slot.tag != "article" and not any(
            block.element.tag == "h1" for block in blocks
        ):
            return self._title_before(slot) + blocks
        return blocks

    def _weight(self, element: Element) -> float:
        """Return the element's non-link text length, excluding static template text.

        Uses the host's mean length for template slots and this page's length for other elements.
        """
        return max(
            self._template.get(element.role, element.prose) - self._fixed[element], 0
        )

    def _main_slot(self) -> Element:
        """Select the main content element, preferring template slots.

        A semantic element outside the template is used if the best slot has no other content.
        """
        semantic_main = self._declared_main(self._outline.elements)
        if semantic_main.role not in self._template:
            slots = [e for e in self._outline.elements[1:] if e.role in self._template]
            template_main = self._narrowed(self._declared_main(slots))
            if template_main in slots and self._has_paragraphs(
                template_main, beside=semantic_main
            ):
                return template_main
        return self._narrowed(semantic_main)

    def _narrowed(self, slot: Element) -> Element:
        in_main = slot.tag == "main"
        while slot.tag != "article":
            children = [child for child in slot.children if not child.furniture]
            best_child = max(children, key=self._weight, default=None)
            if best_child is None or best_child.tag not in CONTAINER_TAGS:
                break
            is_repeated = sum(child.role == best_child.role for child in children) > 1
            if is_repeated or self._weight(
                best_child
            ) <= _DOMINANT_SHARE * self._weight(slot):
                break
            if self._has_paragraphs(slot, beside=best_child, in_main=in_main):
                break
            slot = best_child
        return slot

    def _has_paragraphs(
        self, slot: Element, beside: Element, in_main: bool = False
    ) -> bool:
        """Check whether a slot has page-specific text outside ``beside``, titles and boilerplate.

        Text directly inside a nested container only counts within a ``main`` element, which
        explicitly marks it as content.
        """
        stack = [slot]
        while stack:
            element = stack.pop()
            children = [child for child in element.children if not child.furniture]
            total_chars, *child_chars = (
                e.prose - self._fixed[e] for e in (element, *children)
            )
            is_eligible = (
                in_main or element is slot or element.tag not in CONTAINER_TAGS
            )
            if is_eligible and total_chars > sum(child_chars):
                return True
            stack += [
                child for child in children if child is not beside and child.tag != "h1"
            ]
        return False

    def _declared_main(self, candidates: Iterable[Element]) -> Element:
        """Return the highest-weight ``article`` element, falling back to ``main``, then the root.

        Elements inside boilerplate are only eligible if the page has no other content, e.g. when a
        form or misleadingly named container wraps everything. Such a form can also act as the root.
        """
        root = self._outline.root
        boilerplate_depth = {None: 0}
        for element in self._outline.elements:
            boilerplate_depth[element] = boilerplate_depth[element.parent] + bool(
                element.furniture
            )
        eligible = [
            e for e in candidates if not (boilerplate_depth[e] and self._weight(root))
        ]
        semantic_elements = [
            element for element in eligible if element.tag in ("article", "main")
        ]
        wrapper_forms = [
            e for e in eligible if e.tag == "form" and e.end - e.first == root.end > 1
        ]
        return max(
            semantic_elements or wrapper_forms,
            key=lambda e: (
                -boilerplate_depth[e],
                e.tag == "article",
                self._weight(e),
                e.prose,
            ),
            default=root,
        )

    def _content(self, slot: Element) -> Iterator[Block]:
        """Yield a slot's non-boilerplate blocks, plus any headings in an article's header."""
        depth_deltas = [0] * (slot.end - slot.first + 1)
        stack, headings = list(slot.children), set()
        while stack:
            element = stack.pop()
            if not element.furniture:
                stack += element.children
                continue
            depth_deltas[element.first - slot.first] += 1
            depth_deltas[element.end - slot.first] -= 1
            if slot.tag == "article" and element.furniture == {"header"}:
                header_blocks = self._outline.blocks[element.first : element.end]
                headings.update(
                    b.element for b in header_blocks if b.element.tag in HEADING_TAGS
                )
        blocks = self._outline.blocks[slot.first : slot.end]
        for block, boilerplate_depth in zip(
            blocks, accumulate(depth_deltas), strict=False
        ):
            if not boilerplate_depth or block.element in headings:
                yield block

    def _title_before(self, slot: Element) -> list[Block]:
        titles = [
            block
            for block in self._content(self._outline.root)
            if block.element.tag == "h1"
            and block.element.end <= slot.first
            and block.token not in self._template
        ]
        return titles[-1:]
