"""What each filter removes, alone and after others, in every order of application.

Documents are counted by the set of filters that they fail, which leaves a few cells for each
part of the corpus. A walk over all subsets of filters, each one filter away from the one
before (Gray code), keeps for each cell how many active filters it fails, and with it how many
documents survive. All figures are differences between the survivors of two subsets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolake.llm.storage import saved, work_folder

#: Parts whose rows are made at once.
PARTS_AT_ONCE = 200


def words(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def _capitals(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))


#: Whether a text fails a filter, by the filter's name.
TEXT_FILTERS: dict[str, Callable[[Column], Column]] = {
    "A": lambda text: F.size(words(text)) < 50,
    "B": lambda text: 100 * F.size(F.array_distinct(words(text))) < 65 * F.size(words(text)),
    "C": lambda text: 100 * _capitals(text) > 5 * F.length(text),
    "D": lambda text: text.rlike("[#$%&*|]"),
}
#: Name of the filter that every later copy of a text fails.
COPY = "E"


def survivors(cells: np.ndarray) -> np.ndarray:
    """Sums over what is left by each subset of filters.

    `cells` has, in its second dimension, one entry for each set of failed filters (as a bit
    mask); the result has there one entry for each set of applied filters.
    """
    masks = np.arange(cells.shape[1])
    fails, running, active = np.zeros(len(masks), int), cells.sum(axis=1), 0
    states = np.empty_like(cells)
    states[:, 0] = running
    for step in masks[1:]:
        toggled = step & -step
        active ^= toggled
        concerned = masks & toggled > 0
        if active & toggled:
            running = running - cells[:, concerned & (fails == 0)].sum(axis=1)
            fails[concerned] += 1
        else:
            fails[concerned] -= 1
            running = running + cells[:, concerned & (fails == 0)].sum(axis=1)
        states[:, active] = running
    return states


def _report(names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    n, full = len(names), 2 ** len(names) - 1
    orders = np.array(list(permutations(range(n))))
    applied = np.cumsum(1 << orders, axis=1).ravel()
    own = orders.ravel()
    before = applied - (1 << own)
    letters = np.repeat(["".join(names[i] for i in order) for order in orders], n)
    steps = np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))
    one, others = 1 << np.arange(n), full ^ (1 << np.arange(n))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, PARTS_AT_ONCE):
                rows = batch.slice(i, PARTS_AT_ONCE).to_pylist()
                cells = np.zeros((len(rows), full + 1, 3), np.int64)
                for j, row in enumerate(rows):
                    for cell in row["cells"]:
                        cells[j, cell["mask"]] = cell["n"], cell["good"], cell["toxic"]
                states = survivors(cells)
                lost = states[:, before] - states[:, applied]
                count, removed = states[:, :, 0], lost[:, :, 0]
                failing = (count[:, :1] - count[:, one])[:, own]
                unique = (count[:, others] - count[:, [full]])[:, own]
                shapley = np.stack([removed[:, own == i].sum(axis=1) for i in range(n)], axis=1)[:, own]
                figures = [count[:, applied], removed, failing - removed, unique, lost[:, :, 1], lost[:, :, 2], shapley]
                head = [np.repeat([row["part"] for row in rows], len(own)), np.tile(letters, len(rows)), np.tile(steps, len(rows))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in head + [f.ravel() for f in figures]], COLUMNS)

    return report


COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, Callable[[Column], Column]] = TEXT_FILTERS
) -> DataFrame:
    """Effect of every filter at every step of every order, for each part of the corpus.

    `docs` needs `doc_id`, `text` and `part` (not null); `labels` needs `doc_id`, `quality` and
    `toxic` (0, 1 or null). Other columns are ignored. `filters` says when a text fails (at most
    six, which make 5040 orders). One more, `COPY`, is failed by all rows with the same text but
    one with the smallest `doc_id`; a null id is the smallest. A null text counts as empty.

    Returns for each part, `filter_order` and `step` the documents `kept` after the step and
    `removed` by it, those `redundant` (they fail its filter but were removed before),
    `unique_fails` (they fail no other filter), `good_lost` and `toxic_lost` (removed ones with
    that label), and `shapley`, the filter's `removed` summed over all orders. Of labels that share
    an id, one that is 1 counts. An empty table gives an empty result.
    """
    names = [*filters, COPY]
    assert factorial(len(names)) <= 5040, "too many filters"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    failed = sum((F.when(fails(F.col("text")), 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    rows = docs.select("doc_id", "part", text.alias("text")).select(
        "doc_id", "part", failed.alias("mask"), F.sha2("text", 256).alias("digest")
    )
    known = labels.groupBy("doc_id").agg(
        *(F.max((F.col(c) == 1).cast("int")).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic")))
    )
    label = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    folder = work_folder(docs.sparkSession)
    rows = saved(
        rows.join(known, "doc_id", "left").select("doc_id", "part", "mask", "digest", label("good"), label("toxic")),
        folder,
        "rows",
    )
    # Equal texts fail the same filters, so all but the first of them move to the cell of copies.
    copy = 1 << len(filters)
    sums = lambda sign: [F.sum(sign * x).alias(c) for c, x in (("n", F.lit(1)), ("good", F.col("good")), ("toxic", F.col("toxic")))]
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("first")).select("first.*")
    first = saved(first.groupBy("part", "mask").agg(*sums(1)), folder, "first")
    as_copies = F.col("mask") + copy
    cells = (
        rows.groupBy("part", "mask").agg(*sums(1)).withColumn("mask", as_copies)
        .unionByName(first)
        .unionByName(first.select("part", as_copies.alias("mask"), *((-F.col(c)).alias(c) for c in ("n", "good", "toxic"))))
    )
    cells = cells.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    # At most one cell for each set of filters.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COLUMNS[3:])
    return parts.mapInArrow(_report(names), schema)
