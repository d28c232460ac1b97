"""Exactly-once ingestion of raw lines into a set of target tables."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from tallyfit.operators.joins import Lookup, lookup_join
from tallyfit.storage import Table

STARTING_VERSION = 0
LINE_RANGE_KEY = ["folder", "file_name", "stretch"]


def iter_pending_batches(
    lines: DataFrame, ledger: Table, targets: Sequence[Table]
) -> Iterator[tuple[int, DataFrame]]:
    """Yield pending ``(version, lines)`` batches. The caller must write each to all ``targets`` under that version.

    The ledger is a write-ahead log: each batch is recorded before it is yielded, as one bitmask per range of 64 lines,
    so a file's lines may arrive in any order. After a restart, an incomplete batch is replayed with the same version,
    and targets that have already committed it skip the write.
    """
    indexed_lines = lines.selectExpr(
        "*",
        "shiftright(line_no, 6) AS stretch",
        "shiftleft(1L, int(line_no & 63)) AS line_bit",
    )

    def get_batch_lines(batch: Lookup) -> DataFrame:
        return (
            batch.attach(indexed_lines, LINE_RANGE_KEY)
            .filter("line_bits & line_bit <> 0")
            .select(*lines.columns)
        )

    ledger_versions = ledger.versions()
    new_lines = indexed_lines
    if ledger_versions:
        if not all(ledger_versions[-1] in target.versions() for target in targets):
            yield ledger_versions[-1], get_batch_lines(
                Lookup.of(ledger.written_in(ledger_versions[-1]))
            )
        applied_masks = (
            ledger.read()
            .groupBy(*LINE_RANGE_KEY)
            .agg(bit_or("line_bits").alias("applied"))
        )
        new_lines = lookup_join(
            indexed_lines, applied_masks, LINE_RANGE_KEY, "left"
        ).filter("coalesce(applied, 0) & line_bit = 0")

    batch = Lookup.of(
        new_lines.groupBy(*LINE_RANGE_KEY).agg(bit_or("line_bit").alias("line_bits"))
    )
    if batch.n_rows or not ledger_versions:
        version = max(ledger_versions, default=STARTING_VERSION) + 1
        ledger.append(batch.rows, version)
        yield version, get_batch_lines(batch)
