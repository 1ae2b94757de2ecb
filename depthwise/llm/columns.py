"""Run array code over the texts of a table, in place and without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import bound_batches
from .words import slices, text_buffers

#: Bytes of text that are worked on at a time, as results can be larger than texts.
PART_BYTES = 4 << 20

#: Gets the texts of one part (some may be null) and returns one array for each new column.
Computed = Callable[[pa.Array], Sequence[pa.Array]]


def from_texts(docs: DataFrame, keep: Sequence[str] | None, schema: str, prepare: Callable[[], Computed]) -> DataFrame:
    """Columns `row` (a struct of the columns `keep`, all if None) and `found` (a struct of the new ones).

    `prepare` runs once in each task, so that what it sets up serves all of the task's texts. The two
    structs keep names apart, whatever columns `docs` has.
    """
    bound_batches(docs.sparkSession)
    keep = list(docs.columns if keep is None else keep)
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    rows = docs.select(kept) if "text" in keep else docs.select(kept, "text")
    fields = StructType.fromDDL(schema)
    names = fields.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            # Arrow keeps freed memory, and the task shares its machine's memory with others.
            pa.default_memory_pool().release_unused()
            row = batch.column("row")
            text = row.field("text") if "text" in keep else batch.column("text")
            for a, b in slices(text_buffers(text)[1], PART_BYTES):
                found = compute(text.slice(a, b - a))
                yield pa.RecordBatch.from_arrays([row.slice(a, b - a), pa.StructArray.from_arrays(list(found), names)],
                                                 ["row", "found"])
        # The worker process stays for later tasks, and shouldn't hold the last texts until then.
        compute = batch = row = text = found = None
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, StructType().add("row", rows.schema["row"].dataType).add("found", fields))
