"""Audit what each filter of a cleaning pipeline removes under every possible filter order.

The texts are read once. A document's failed filters are encoded as a bit *mask*, and documents with the
same part and mask form a *cell*. All metrics derive from the cell counts. A recursive CTE extends each
filter prefix with each unused filter, tracks the bits already applied, and joins the part's cells
to compute the new step. Orders with a common prefix share those steps.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)

from airledger.llm.hot_groups import with_group_minimum
from airledger.llm.tasks import materialize

# Sentinel used in place of a condition: a document fails if one with a smaller id, in any part, has the same text.
DUPLICATE_FILTER = "later copy"

Filters = Mapping[str, Column | str]

# Eight filters already produce 322,560 rows per part.
MAX_FILTERS = 8

# Each metric sums a count over the cells matching a condition on the filter's ``bit`` and the previously ``applied`` bits.
_REMOVED_CONDITION = "cell.mask & bit != 0 AND cell.mask & applied = 0"
_METRICS = {
    "kept": ("docs", "cell.mask & (applied | bit) = 0"),
    "removed": ("docs", _REMOVED_CONDITION),
    "redundant": ("docs", "cell.mask & bit != 0 AND cell.mask & applied != 0"),
    "unique_fails": ("docs", "cell.mask = bit"),
    "good_lost": ("good", _REMOVED_CONDITION),
    "toxic_lost": ("toxic", _REMOVED_CONDITION),
}
_METRIC_SUM_EXPRS = (
    f"aggregate(cells, 0L, (n, cell) -> n + if({condition}, cell.{count_field}, 0))"
    for count_field, condition in _METRICS.values()
)

# The recursive term cannot group rows, so each part's cells are passed as one array. LIMIT ALL disables
# Spark's recursion row limit, which a few thousand parts would exceed.
_STEPS_SQL = f"""
WITH RECURSIVE steps (part, prefix, applied, {", ".join(_METRICS)}) AS (
    SELECT part, '', 0, {", ".join("0L" for _ in _METRICS)} FROM {{parts}}
    UNION ALL
    SELECT part, concat(prefix, letter), applied | bit, {", ".join(_METRIC_SUM_EXPRS)}
    FROM (
        SELECT steps.part, prefix, applied, cells, letter, shiftleft(1, place) AS bit
        FROM steps JOIN {{parts}} AS masks ON steps.part = masks.part
        LATERAL VIEW posexplode(split({{letters}}, '')) AS place, letter
    )
    WHERE applied & bit = 0
)
SELECT * FROM steps LIMIT ALL"""


def audit_filters(
    docs: DataFrame,
    filters: Filters,
    labels: DataFrame | None = None,
    part: str = "source",
) -> DataFrame:
    """Return filter metrics for each ``part``, ``filter_order`` and ``step``, including rows with all-zero counts.

    ``filters`` maps a letter to a failure condition. Conditions may use ``text``, where null is treated
    as empty, and a null result counts as a pass. Use :data:`DUPLICATE_FILTER` to filter exact duplicates.

    Documents are counted per part: ``kept`` remain after the step, ``removed`` are dropped by it, ``redundant``
    fail it but were dropped earlier, and ``unique_fails`` fail only this filter. ``good_lost`` and
    ``toxic_lost`` count removed documents with any ``quality`` or ``toxic`` label of 1. ``shapley`` is the
    filter's ``removed`` count summed over all orders, i.e. its Shapley value times the number of orders.

    Texts are evaluated without truncation and never shuffled. A null part is treated as ''. Each row counts
    as a document, including duplicate rows, and a null id is neither smaller nor greater than any other.
    Extra columns are ignored, and empty input produces no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or not all(
        len(name) == 1 and name.isalpha() for name in filters
    ):
        raise ValueError(f"give 1 to {MAX_FILTERS} filters, each named by one letter")
    cells = mask_cells(docs, filters, labels, part)
    cells_by_part = cells.groupBy("part").agg(
        collect_list(struct("mask", "docs", "good", "toxic")).alias("cells")
    )
    steps = docs.sparkSession.sql(
        _STEPS_SQL,
        parts=materialize(cells_by_part, "mask-cells"),
        letters="".join(filters),
    )
    steps = materialize(steps, "filter-steps")

    filter_orders = steps.filter(length("prefix") == len(filters)).select(
        "part", col("prefix").alias("filter_order")
    )
    filter_orders = filter_orders.withColumn(
        "step", explode(sequence(lit(1), lit(len(filters))))
    )
    step_metrics = filter_orders.withColumn(
        "prefix", left("filter_order", "step")
    ).join(steps, ["part", "prefix"])
    shapley = expr("sum(removed) OVER (PARTITION BY part, right(prefix, 1)) AS shapley")
    return step_metrics.select("part", "filter_order", "step", *_METRICS, shapley)


def mask_cells(
    docs: DataFrame,
    filters: Filters,
    labels: DataFrame | None = None,
    part: str = "source",
) -> DataFrame:
    """Return the ``docs``, ``good`` and ``toxic`` counts per ``part`` and ``mask``. The first filter is bit 0."""
    filter_bits = dict(
        zip(filters, (1 << position for position in range(len(filters))))
    )
    duplicate_bits = sum(
        filter_bits[name]
        for name, condition in filters.items()
        if condition is DUPLICATE_FILTER
    )
    failure_bits = [
        when(condition, filter_bits[name]).otherwise(0)
        for name, condition in filters.items()
        if condition is not DUPLICATE_FILTER
    ]

    def coalesce_to_empty(col_name: str) -> Column:
        return coalesce(col(col_name).cast("string"), lit(""))

    texts = docs.select(
        "doc_id",
        coalesce_to_empty(part).alias("part"),
        coalesce_to_empty("text").alias("text"),
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    masks = texts.select(
        "doc_id", "part", sum(failure_bits, lit(0)).alias("mask"), digest
    )
    if duplicate_bits:
        masks = materialize(masks, "filter-masks")
        masks = with_group_minimum(masks, masks, "digest", "doc_id", "first_id")
        masks = masks.withColumn(
            "mask", expr(f"mask + if(doc_id > first_id, {duplicate_bits}, 0)")
        )

    if labels is None:
        masks = masks.withColumns({"good": lit(False), "toxic": lit(False)})
    else:
        label_flags = expr("bool_or(quality = 1) AS good"), expr(
            "bool_or(toxic = 1) AS toxic"
        )
        masks = masks.join(labels.groupBy("doc_id").agg(*label_flags), "doc_id", "left")
    counts = (
        count("*").alias("docs"),
        count_if("good").alias("good"),
        count_if("toxic").alias("toxic"),
    )
    return masks.groupBy("part", "mask").agg(*counts)
