"""An exact edit-distance self-join that avoids comparing all pairs within a block.

The shorter of two strings is split into segments. Each edit affects at most one segment, so the
rest appear unchanged in the longer string, shifted by at most the number of preceding edits.
Strings are joined on hashes of these unedited segments, and only the candidates are compared in
full. This is the partition filter of Li, Deng, Wang and Feng (Pass-Join, VLDB 2011), with three
unedited segments instead of one, so that a common first name alone does not produce a candidate.
"""

from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import exprs, literal, quoted
from pitchlake.scratch import materialize

_UNEDITED_SEGMENTS = 3


class _Alignment(NamedTuple):
    """The length difference between two strings, the unedited segments, and their shifts."""

    growth: int
    kept: tuple[int, ...]
    shifts: tuple[int, ...]


def find_similar_pairs(
    df: DataFrame, id_col: str, block_col: str, text_col: str, max_edits: int
) -> DataFrame:
    """Find all row pairs with the same non-null blocking key and texts at most `max_edits` apart.

    Returns `first` (the smaller id), `second` (the larger id), the blocking key and `distance`.
    """
    records = df.select(
        *exprs(id=quoted(id_col), block=quoted(block_col), text=quoted(text_col))
    )
    records = materialize(records.filter("block IS NOT NULL AND text IS NOT NULL"))
    texts = records.select("block", "text").distinct()
    exact_matches = texts.selectExpr(
        "block", "text AS shorter", "text AS longer", "0 AS distance"
    )
    return (
        _find_similar_text_pairs(texts, max_edits)
        .unionByName(exact_matches)
        .join(
            records.selectExpr("block", "text AS shorter", "id AS one"),
            ["block", "shorter"],
        )
        .join(
            records.selectExpr("block", "text AS longer", "id AS other"),
            ["block", "longer"],
        )
        .filter("distance > 0 OR one < other")
        .selectExpr(
            "least(one, other) AS first",
            "greatest(one, other) AS second",
            f"block AS {quoted(block_col)}",
            "bigint(distance) AS distance",
        )
    )


def _find_similar_text_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """Find (`shorter`, `longer`) text pairs in each block that are 1 to `max_edits` edits apart."""
    num_segments = max_edits + _UNEDITED_SEGMENTS
    alignments = _enumerate_alignments(num_segments, max_edits)
    unshifted = [a for a in alignments if not a.growth and not any(a.shifts)]
    shorter = _compute_signatures(texts, num_segments, unshifted).withColumnRenamed(
        "text", "shorter"
    )
    longer = _compute_signatures(texts, num_segments, alignments).withColumnRenamed(
        "text", "longer"
    )
    return (
        longer.join(shorter, ["signature", "block"])
        .filter("length(shorter) < length(longer) OR shorter < longer")
        .select("block", "shorter", "longer")
        .withColumn("distance", F.levenshtein("shorter", "longer", max_edits))
        .filter("distance > 0")
        .distinct()
    )


def _enumerate_alignments(num_segments: int, max_edits: int) -> list[_Alignment]:
    """List all segment alignments whose edits do not shorten the string overall."""
    alignments = set()
    for edited in combinations(range(num_segments), max_edits):
        unedited = tuple(
            segment for segment in range(num_segments) if segment not in edited
        )
        for length_deltas in product((-1, 0, 1), repeat=max_edits):
            edits = list(zip(edited, length_deltas, strict=True))
            shifts = tuple(
                sum(delta for i, delta in edits if i < segment) for segment in unedited
            )
            if sum(length_deltas) >= 0:
                alignments.add(_Alignment(sum(length_deltas), unedited, shifts))
    return sorted(alignments)


def _compute_signatures(
    texts: DataFrame, num_segments: int, alignments: list[_Alignment]
) -> DataFrame:
    """Hash the unedited segments into one join signature per text and alignment."""

    def build_boundary_sql(segment: str) -> str:
        return f"int(({segment}) * partner_length div {num_segments})"

    def build_segment_sql(index: int) -> str:
        start = build_boundary_sql(f"kept[{index}]")
        end = build_boundary_sql(f"kept[{index}] + 1")
        return f"kept[{index}], substr(text, 1 + {start} + shifts[{index}], {end} - {start})"

    alignments_sql = ", ".join(
        f"struct({', '.join(map(literal, a))})" for a in alignments
    )
    segments_sql = ", ".join(map(build_segment_sql, range(_UNEDITED_SEGMENTS)))
    return (
        texts.selectExpr(
            "*", f"inline(array({alignments_sql})) AS (growth, kept, shifts)"
        )
        .withColumn("partner_length", F.expr("length(text) - growth"))
        .selectExpr(
            "block", "text", f"xxhash64(partner_length, {segments_sql}) AS signature"
        )
    )
