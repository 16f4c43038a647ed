"""Extract the main text of web pages using per-host wrapper induction.

Each task pre-aggregates its pages into partial wrappers per host, and only these are shuffled and merged.
Every page therefore contributes to its host's wrapper, while even a large host needs only a few per task.

Classes and ids that appear on few of a host's pages, such as heading anchors, are not part of its template. They
are counted first, and their elements are aligned by tag alone, so that the wrapper doesn't grow with the page count.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.functions.sql import named_columns
from starcast.llm.arrays import slice_batches
from starcast.llm.articles import extract_article_text
from starcast.llm.corpus import stored, materialize_group_counts
from starcast.llm.markup import Part, extract_page_labels, parse_page
from starcast.llm.urls import HOST_SQL
from starcast.llm.wrappers import Wrapper
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.skew import Skew

# A class or id is used for alignment only if it appears on at least one in this many of the host's pages.
PAGES_PER_NAME = 100
# A host's partial wrappers are merged in two stages: first within up to this many groups, then across groups.
MERGE_GROUPS = 256

_HTML = "make_valid_utf8(coalesce(string(html), ''))"
_WRAPPER_SCHEMA = "host STRING, n BIGINT, wrapper STRING, labels STRING"
_SLICE_BYTES = 2**23


def infer_wrappers(pages: DataFrame, pages_per_name: int = PAGES_PER_NAME) -> DataFrame:
    """Return one row per ``host`` with its page count ``n``, its ``wrapper`` as JSON, and its retained ``labels``.

    Use ``Wrapper.from_json(wrapper).pattern()`` to inspect the pattern. Labels are space-separated, and null means
    all are retained. A label is retained if at least one in ``pages_per_name`` pages has it. Pages without a host are skipped.
    """
    pages_df = pages.select(*named_columns(host=HOST_SQL, body=_HTML)).where(
        "host != ''"
    )
    common_labels, skew = _find_common_labels(pages_df, pages_per_name)
    partial_df = lookup(pages_df, common_labels, skew=skew).mapInArrow(
        _build_partial_wrappers, _WRAPPER_SCHEMA
    )
    salted_df = partial_df.selectExpr(
        "*", f"spark_partition_id() DIV {MERGE_GROUPS} % {MERGE_GROUPS} AS part"
    )
    merged_df = salted_df.groupBy("host", "part").applyInArrow(
        _merge_partial_wrappers, _WRAPPER_SCHEMA
    )
    return merged_df.groupBy("host").applyInArrow(_finalize_wrappers, _WRAPPER_SCHEMA)


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the main text of each page (``page_id``, ``url``, ``html``), removing boilerplate such as menus, ads and comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines in document order. Pass ``wrappers`` to reuse the output of ``infer_wrappers``.

    Returns one row per input row: ``page_id``, ``url``, ``text`` and its length in code points, ``n_chars``.

    Null HTML and pages without an article give an empty text. A page with a null or invalid URL, or
    the only page on its host, uses a wrapper inferred from that page alone. Duplicate rows get the same text
    and are not treated as evidence of a template. Ties between article candidates go to the first. Each page,
    regardless of length or depth, is parsed in full by one task, using up to a kilobyte per element. Other
    columns are ignored, and empty input gives an empty result.
    """
    wrappers_df = infer_wrappers(pages) if wrappers is None else wrappers
    multi_page_wrappers, skew = materialize_group_counts(
        wrappers_df.where("n > 1"), "host"
    )
    # Pages without a host match no wrapper. Give them a synthetic join key so they don't skew a single task.
    host_expr = f"coalesce(nullif({HOST_SQL}, ''), concat('/', xxhash64(page_id)))"
    pages_df = pages.select(
        "page_id", "url", *named_columns(host=host_expr, body=_HTML)
    )
    joined_df = lookup(
        pages_df, multi_page_wrappers.select("wrapper", "labels"), skew=skew
    )
    articles_df = joined_df.mapInArrow(
        _extract_article_batches,
        joined_df.select("page_id", "url").schema.add("text", "string"),
    )
    return articles_df.selectExpr("*", "bigint(char_length(text)) AS n_chars")


def _find_common_labels(
    pages_df: DataFrame, pages_per_name: int
) -> tuple[Dimension, Skew]:
    """Return the common ``labels`` of each host that also has rare labels, along with the host key skew."""
    host_counts, skew = materialize_group_counts(
        pages_df.groupBy("host").agg(*named_columns(n="count(*)")), "host"
    )
    partial_counts_df = pages_df.mapInArrow(
        _count_labels, "host STRING, label STRING, pages BIGINT"
    )
    label_counts_df = lookup(
        partial_counts_df.groupBy("host", "label").agg(
            *named_columns(pages="sum(pages)")
        ),
        host_counts,
        skew=skew,
    )
    is_rare_expr = f"pages * {pages_per_name} < n"
    labels_expr = (
        f"array_join(sort_array(collect_list(IF({is_rare_expr}, NULL, label))), ' ')"
    )
    host_labels_df = label_counts_df.groupBy("host").agg(
        *named_columns(labels=labels_expr, has_rare=f"bool_or({is_rare_expr})")
    )
    return (
        stored(host_labels_df.where("has_rare").select("host", "labels"), "host"),
        skew,
    )


def _count_labels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        pages = zip(batch["host"].to_pylist(), batch["body"])
        counts = Counter(
            (host, label)
            for host, source in pages
            for label in extract_page_labels(source.as_py())
        )
        if counts:
            hosts, labels = map(list, zip(*counts))
            yield pa.record_batch(
                {"host": hosts, "label": labels, "pages": list(counts.values())}
            )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Part]:
    """Parse each page into a tree, marking elements whose label is rare on the host to be aligned without their names."""
    encoded_labels = batch["labels"].dictionary_encode()
    label_sets = [
        frozenset(labels.split()) for labels in encoded_labels.dictionary.to_pylist()
    ]
    for label_set_index, source in zip(
        encoded_labels.indices.to_pylist(), batch["body"]
    ):
        page = parse_page(source.as_py())
        if label_set_index is not None:
            page.fold_names(label_sets[label_set_index])
        yield page


def _build_partial_wrappers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        wrappers: dict[str, Wrapper] = {}
        row_index_by_host: dict[str, int] = {}
        for row_index, (host, page) in enumerate(
            zip(batch["host"].to_pylist(), _parse_pages(batch))
        ):
            wrappers.setdefault(host, Wrapper()).add_page(page)
            row_index_by_host[host] = row_index
        yield _build_wrapper_batch(
            batch.select(["host", "labels"]).take(list(row_index_by_host.values())),
            list(wrappers.values()),
        )


def _merge_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield _merge_wrapper_batches(batches, finished=False)


def _finalize_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _merge_wrapper_batches(batches, finished=True)


def _merge_wrapper_batches(
    batches: Iterator[pa.RecordBatch], finished: bool
) -> pa.RecordBatch:
    merged = Wrapper()
    for batch in filter(len, batches):
        for wrapper_json in batch["wrapper"]:
            merged.merge(Wrapper.from_json(wrapper_json.as_py()))
    return _build_wrapper_batch(batch.slice(0, 1), [merged], finished)


def _build_wrapper_batch(
    hosts: pa.RecordBatch, wrappers: list[Wrapper], finished: bool = False
) -> pa.RecordBatch:
    page_counts = [wrapper.instances for wrapper in wrappers]
    serialized = [wrapper.to_json(finished) for wrapper in wrappers]
    return pa.record_batch(
        {
            "host": hosts["host"],
            "n": page_counts,
            "wrapper": serialized,
            "labels": hosts["labels"],
        }
    )


def _extract_article_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        encoded_wrappers = batch["wrapper"].dictionary_encode()
        wrappers = [
            Wrapper.from_json(wrapper_json)
            for wrapper_json in encoded_wrappers.dictionary.to_pylist()
        ]
        texts = []
        for wrapper_index, page in zip(
            encoded_wrappers.indices.to_pylist(), _parse_pages(batch)
        ):
            texts.append(
                extract_article_text(
                    page,
                    (
                        Wrapper.of([page])
                        if wrapper_index is None
                        else wrappers[wrapper_index]
                    ),
                )
            )
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )
