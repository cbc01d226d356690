"""Extract the main text of web pages by diffing each page against its nearest neighbor by URL.

Pages on the same host with adjacent paths in sort order usually share a template. Each page is
aligned line by line with such a neighbor, and the shared lines are removed as boilerplate.

Diffing alone would keep ads that vary between pages and remove a paragraph quoted by two
articles. Markup heuristics therefore override the diff: they can exclude or protect a line.

Consecutive duplicate pages form a run, represented by its first and last page. The neighbor
search skips the page's own run and any further duplicates, stopping at the host boundary.

Sorting and pairing use only line hashes and work on bounded ranges, so the job tolerates any
amount of skew by host.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from os.path import commonprefix

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from annals.llm.arrays import split_batches_by_bytes, rebatch_by_key
from annals.llm.html_lines import find_lcs_positions, parse_page
from annals.llm.runtime import (
    SHUFFLE_CLEANUP_CONF,
    Batches,
    Columns,
    join_on_key,
    map_batches,
)
from annals.operators.skew import find_hot_keys, lookup_join
from annals.session import overriding
from annals.sources.scratch import ScratchSpace, materialize

PAGES_PER_RANGE = 500
DUPLICATE_THRESHOLD = 0.9

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_LINE_DTYPE = np.dtype([("hash", "<u8"), ("chars", "<u4"), ("vouched", "?")])
_OUTLINE_SCHEMA = "key bigint, host string, path string, title bigint, lines binary"
_RUN_SCHEMA = (
    f"{_OUTLINE_SCHEMA}, number bigint, range bigint, outer boolean, serial bigint"
)
_NEIGHBOR_MATCH_SCHEMA = (
    "key bigint, side int, settled boolean, common int, gap bigint, shared array<int>"
)
_EXTRACTED_TEXT_SCHEMA = "page_id bigint, url string, text string"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Text blocks are joined with a newline in document order. Null or empty HTML yields an empty
    string. Pages with no host or no neighbor use markup heuristics only, and duplicates do not
    count as neighbors. Duplicate rows get the same text, and pages with the same path are ordered
    by hash. All other columns are dropped.
    """
    spark = pages.sparkSession
    url = F.col("url").cast("string")
    html = F.col("html").cast("string")
    keyed = pages.select(
        F.col("page_id").cast("bigint"),
        url,
        F.coalesce(html, F.lit("")).cast("binary").alias("html"),
        F.xxhash64(url, html).alias("key"),
    )
    host, path = (F.regexp_extract("url", _URL_PATTERN, group) for group in (1, 2))
    with_url_parts = keyed.select(
        "key", F.lower(host).alias("host"), path.alias("path"), "html"
    )
    with overriding(spark, SHUFFLE_CLEANUP_CONF), ScratchSpace(spark) as scratch:
        outlines = scratch.keep(
            map_batches(with_url_parts, _build_outlines, _OUTLINE_SCHEMA)
        )
        with_host = outlines.filter("host != ''").dropDuplicates(["key"])
        runs = _assign_runs(_number_pages(with_host, scratch), scratch)
        shared_lines = materialize(
            _select_best_neighbors(_find_neighbors(runs, scratch))
        )
        hot_keys = materialize(find_hot_keys(outlines, ["key"]))
    return map_batches(
        join_on_key(keyed, shared_lines, "left", hot_keys),
        _extract_batches,
        _EXTRACTED_TEXT_SCHEMA,
    )


def _number_pages(outlines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign global row numbers by host and path without sending a whole host to one task."""
    sort_cols = ("host", "path", "key")
    ordered = outlines.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    index_cols = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    ordered = scratch.keep(ordered.withColumns(index_cols))
    return _add_global_index(
        ordered, "number", size=F.count("*"), first=F.min("serial")
    )


def _assign_runs(numbered: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign each page a ``run`` ID and flag the first and last page of each run as ``outer``."""
    marked = map_batches(_replicate_to_ranges(numbered), _mark_runs, _RUN_SCHEMA)
    marked = scratch.keep(marked.withColumn("part", F.spark_partition_id()))
    return _add_global_index(marked, "run", size=F.max("serial"), first=F.lit(1))


def _add_global_index(
    df: DataFrame, output_col: str, size: Column, first: Column
) -> DataFrame:
    """Convert the ``serial`` counter within each ``part`` to a global zero-based index."""
    # One row per partition, so the window and the broadcast stay small at any data volume.
    partition_stats = df.groupBy("part").agg(size.alias("size"), first.alias("first"))
    start_index = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    offsets = F.broadcast(
        partition_stats.select("part", (start_index - F.col("first")).alias("shift"))
    )
    indexed = df.join(offsets, "part").withColumn(
        output_col, F.col("serial") + F.col("shift")
    )
    return indexed.drop("part", "serial", "shift")


def _replicate_to_ranges(numbered: DataFrame) -> DataFrame:
    """Assign each page to its ``own`` range and replicate boundary pages to the adjacent range."""
    min_range, own_range, max_range = (
        F.floor((F.col("number") + offset) / PAGES_PER_RANGE) for offset in (-1, 0, 1)
    )
    replicated = numbered.withColumn(
        "range", F.explode(F.sequence(min_range, max_range))
    )
    replicated = replicated.withColumn("own", F.col("range") == own_range)
    return replicated.repartitionByRange("range").sortWithinPartitions(
        "range", "number"
    )


def _find_neighbors(runs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Search both sides of each page for the nearest non-duplicate page on the same host.

    Runs are grouped into bounded buckets (the ``shelf`` column). The search starts in the page's
    own bucket, and each unresolved side moves outward, doubling the buckets scanned per pass.
    """
    own_bucket = F.floor(F.col("run") / PAGES_PER_RANGE)
    bucketed = runs.withColumn("shelf", own_bucket)
    max_bucket = bucketed.agg(F.max("shelf")).first()[0] or 0
    probes = bucketed.withColumn("sides", F.array(F.lit(-1), F.lit(1)))
    matches, radius = [], 0
    while not matches or not probes.isEmpty():
        tiles = _assign_tiles(probes, bucketed.filter(F.col("outer")))
        matches.append(
            scratch.keep(map_batches(tiles, _diff_pages, _NEIGHBOR_MATCH_SCHEMA))
        )
        side_status = (
            matches[-1].groupBy("key", "side").agg(F.max("settled").alias("settled"))
        )
        steps = F.explode(F.sequence(F.lit(radius + 1), F.lit(2 * radius + 1)))
        next_probes = runs.join(
            side_status.filter(~F.col("settled")), "key"
        ).withColumn("step", steps)
        target_bucket = (own_bucket + F.col("side") * F.col("step")).alias("shelf")
        next_probes = next_probes.select(
            *runs.columns, target_bucket, F.array("side").alias("sides")
        )
        probes = scratch.keep(next_probes.filter(F.col("shelf").between(0, max_bucket)))
        radius = 2 * radius + 1
    return reduce(DataFrame.union, matches)


def _assign_tiles(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Group probes and candidates into (bucket, probe range) tiles, so long runs span many tiles."""
    tile_keys = probes.select("shelf", "range").distinct()
    candidates = lookup_join(tile_keys, candidates.drop("range"), ["shelf"], "inner")
    tiles = probes.unionByName(candidates, allowMissingColumns=True)
    tiles = tiles.withColumn("tile", F.xxhash64("shelf", "range"))
    return tiles.repartition("tile").sortWithinPartitions("tile", "number")


def _select_best_neighbors(matches: DataFrame) -> DataFrame:
    """Pick each page's neighbor by longest common path prefix and return any ``shared`` lines."""
    distance = F.struct(-F.col("common"), "gap", "side")
    matches_by_page = matches.filter(F.col("shared").isNotNull()).groupBy("key")
    return matches_by_page.agg(F.min_by("shared", distance).alias("shared")).filter(
        F.size("shared") > 0
    )


def _build_outlines(batches: Batches) -> Iterator[Columns]:
    """Hash each page's title and lines. Lines excluded by markup still align, but have length 0."""
    for batch in split_batches_by_bytes(batches, "html"):
        title_hashes, outlines = [], []
        for html in batch["html"].to_pylist():
            title, lines = parse_page(html.decode(errors="replace"))
            title_hashes.append(xxh3_64_intdigest(title) >> 1 if title else None)
            line_records = [
                (xxh3_64_intdigest(text), 0 if is_excluded else len(text), is_protected)
                for text, is_excluded, is_protected in lines
            ]
            outlines.append(np.array(line_records, _LINE_DTYPE).tobytes())
        columns = {name: batch[name] for name in ("key", "host", "path")}
        yield {**columns, "title": title_hashes, "lines": outlines}


def _mark_runs(batches: Batches) -> Iterator[Columns]:
    """Flag run boundaries and set ``serial`` to the run's 1-based index within the partition."""
    run_count = 0
    for pages in _iter_groups(batches, "range"):
        boundaries = [
            True,
            *(not _are_duplicates(*pair) for pair in pairwise(pages)),
            True,
        ]
        marked = []
        for page, (starts_run, ends_run) in zip(
            pages, pairwise(boundaries), strict=True
        ):
            if page.pop("own"):
                run_count += starts_run
                marked.append(
                    {**page, "outer": starts_run or ends_run, "serial": run_count}
                )
        yield from _rows_to_columns(marked)


def _diff_pages(batches: Batches) -> Iterator[Columns]:
    """Match each probe page to its tile's candidates per side, skipping probes with no text."""
    for pages in _iter_groups(batches, "tile"):
        candidates = [page for page in pages if not page["sides"]]
        run_ids = [page["run"] for page in candidates]
        matches = []
        for page in pages:
            if (
                page["sides"]
                and np.frombuffer(page["lines"], _LINE_DTYPE)["chars"].any()
            ):
                scan_order = {
                    -1: reversed(range(bisect_left(run_ids, page["run"]))),
                    1: range(bisect_right(run_ids, page["run"]), len(candidates)),
                }
                for side in page["sides"]:
                    result = _match_first_neighbor(
                        page, (candidates[index] for index in scan_order[side])
                    )
                    matches.append({"key": page["key"], "side": side, **result})
        yield from _rows_to_columns(matches)


def _match_first_neighbor(page: dict, candidates: Iterable[dict]) -> dict:
    """Align a page with the first non-duplicate candidate on the same host, if any."""
    null_fields = dict.fromkeys(("common", "gap", "shared"))
    lines = np.frombuffer(page["lines"], _LINE_DTYPE)
    for candidate in candidates:
        if candidate["host"] != page["host"]:
            return {"settled": True, **null_fields}
        if (shared := _find_shared_lines(page, candidate)) is not None:
            is_removable = (lines["chars"][shared] > 0) & ~lines["vouched"][shared]
            return {
                "settled": True,
                "common": len(commonprefix([page["path"], candidate["path"]])),
                "gap": abs(candidate["run"] - page["run"]),
                "shared": shared[is_removable].tolist(),
            }
    return {"settled": False, **null_fields}


def _are_duplicates(left: dict, right: dict) -> bool:
    pairs = ((left, right), (right, left))
    return left["host"] == right["host"] and all(
        _find_shared_lines(*pair) is None for pair in pairs
    )


def _find_shared_lines(page: dict, other: dict) -> np.ndarray | None:
    """Return the indices of the page's lines shared with ``other``, or None for a duplicate.

    A duplicate contains all of the page's text, or has the same title and nearly all of its text.
    """
    lines, other_lines = (
        np.frombuffer(row["lines"], _LINE_DTYPE) for row in (page, other)
    )
    shared = np.array(
        find_lcs_positions(lines["hash"].tolist(), other_lines["hash"].tolist()),
        np.intp,
    )
    same_title = page["title"] is not None and other["title"] == page["title"]
    threshold = DUPLICATE_THRESHOLD if same_title else 1
    return (
        shared
        if lines["chars"][shared].sum() < threshold * lines["chars"].sum()
        else None
    )


def _iter_groups(batches: Batches, key: str) -> Iterator[list[dict]]:
    for batch in rebatch_by_key(split_batches_by_bytes(batches, "lines"), key):
        yield from (
            list(pages) for _, pages in groupby(batch.to_pylist(), itemgetter(key))
        )


def _rows_to_columns(rows: list[dict]) -> Iterator[Columns]:
    if rows:
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _extract_batches(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches, "html"):
        texts = []
        for row in batch.select(["html", "shared"]).to_pylist():
            lines = parse_page(row["html"].decode(errors="replace")).lines
            shared = set(row["shared"] or ())
            remaining_lines = (
                line for index, line in enumerate(lines) if index not in shared
            )
            texts.append(
                "\n".join(line.text for line in remaining_lines if not line.ruled_out)
            )
        yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
