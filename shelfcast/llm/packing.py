"""Pack tokenized documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfcast.llm.frames import (
    passthrough_columns,
    count_partitions_needed,
    materialize,
)

MAX_OPEN_BINS = 1024

_ID_BYTES = 4
# A wave is a batch of pieces sized to fill half of a packer's open bins. Each is sorted longest first, so that
# short pieces can still fill the gaps left by long ones. Each packer processes this many waves.
_WAVES_PER_PACKER = 8
_PLACEMENT_SCHEMA = "sequence_id long, offset long"


class BestFitPacker:
    """An online bin packer with at most `open_bins` open bins. Bit `s` of a bitset is set if one has free space `s`."""

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._open_bins = open_bins
        self._bins_with: defaultdict[int, list[int]] = defaultdict(list)
        self._free_spaces = self._n_open = self._n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting open bin, or open a new bin, closing the fullest one if necessary.

        Returns the bin id and the item's offset within the bin.
        """
        if self._free_spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            bin_id, free_space = self._n_bins, self._capacity
            self._n_bins += 1
        if free_space > length:
            if self._n_open == self._open_bins:
                self._take_tightest(0)
            self._bins_with[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self._n_open += 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        """Pop the open bin with the least free space that still fits `length`, and return its id and free space."""
        fit_mask = self._free_spaces >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins_with[free_space].pop()
        if not self._bins_with[free_space]:
            self._free_spaces ^= 1 << free_space
        self._n_open -= 1
        return bin_id, free_space


def split_into_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split each row from `tokenize` into pieces of `capacity` tokens. Only the last piece may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` within the document, `length` and the piece's token `ids`.
    """
    starts = posexplode(sequence(lit(0), col("n_tokens") - 1, lit(capacity))).alias(
        "piece", "start"
    )
    length = least(lit(capacity), col("n_tokens") - col("start"))
    ids = substring(
        "ids", (col("start") * _ID_BYTES + 1).cast("int"), capacity * _ID_BYTES
    )
    exploded = tokens.select("doc_id", "n_tokens", "ids", starts)
    return exploded.select(
        "doc_id", "piece", "start", length.alias("length"), ids.alias("ids")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, open_bins: int = MAX_OPEN_BINS
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, so that sequences hold at most `capacity` tokens.

    Rows are hash-partitioned across packers, whose number scales with the total token count. The result depends
    on neither input partitioning nor retries. Each packer streams its pieces and keeps only its open bins in memory.

    Every row is placed, including duplicates and rows without an id. A `length` that is null or outside 1 to
    `capacity` raises `ValueError`. Other columns pass through, unless an output column has the same name.
    Empty input gives empty output.
    """
    if min(capacity, open_bins) < 1:
        raise ValueError("capacity and open_bins must be at least 1")
    placement_schema = StructType.fromDDL(_PLACEMENT_SCHEMA)
    pieces = materialize(
        pieces.select(*passthrough_columns(pieces.columns, placement_schema.names)),
        "pieces",
    )
    is_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    total_tokens, n_invalid = pieces.agg(
        F.sum("length"), count_if(~is_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")
    n_waves = count_partitions_needed(2 * (total_tokens or 0), open_bins * capacity)
    n_packers = count_partitions_needed(n_waves, _WAVES_PER_PACKER)
    output_columns = [*pieces.columns, *placement_schema.names]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_id = None
        packer = BestFitPacker(capacity, open_bins)
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            for i, (packer_id, length) in enumerate(
                zip(batch["packer"].to_pylist(), batch["length"].to_pylist())
            ):
                if packer_id != current_id:
                    current_id = packer_id
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length)
                placements[:, i] = bin_id * n_packers + packer_id, offset
            yield pa.record_batch(
                [*batch["row"].flatten(), *placements], output_columns
            )

    hash_columns = passthrough_columns(
        [name for name, dtype in pieces.dtypes if "map<" not in dtype], added=()
    )
    rows = pieces.select(
        struct("*").alias("row"), "length", xxhash64(*hash_columns).alias("hash")
    )
    rows = rows.withColumn("wave", pmod("hash", lit(n_waves))).withColumn(
        "packer", col("wave") % n_packers
    )
    sorted_rows = rows.repartition("packer").sortWithinPartitions(
        "packer", "wave", desc("length"), "hash"
    )
    return sorted_rows.select("packer", "length", "row").mapInArrow(
        pack_partition, StructType([*pieces.schema, *placement_schema])
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id`: ordered `doc_ids` and `lengths`, and concatenated `ids`."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    columns = (
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        ids.alias("ids"),
    )
    return (
        packed.groupBy("sequence_id").agg(sorted_pieces).select("sequence_id", *columns)
    )
