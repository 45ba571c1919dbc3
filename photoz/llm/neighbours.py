"""Process documents in the order of their ids together with the one that follows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_NO_ID = -(2**63)


def map_with_next(docs: DataFrame, function: Callable[[pa.Array, pa.Array, pa.Array], pa.RecordBatch],
                  schema: str | StructType, blocks: int) -> DataFrame:
    """Apply ``function(ids, texts, next_texts)`` to batches of documents.

    The next document is the one with the next higher ``doc_id``; after the last
    comes the first.  Null ids come first, and rows that repeat an id follow
    each other in the order of their texts.

    Documents are dealt to ``blocks`` ranges of ids.  The first document of each
    range also goes to the range before, so every range knows its last next
    document, and texts are shuffled only once.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("_at"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    cuts = np.unique(np.array(keyed.select("_at").approxQuantile(
        "_at", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []).clip(_NO_ID, 2**63 - 1024).astype(np.int64))

    def place(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, at.to_numpy(), "right"))

    block = F.pandas_udf(place, "int")
    firsts = np.sort([r[0] for r in keyed.groupBy(block("_at")).agg(F.min("_at")).select("min(_at)").collect()])
    before = {int(at): int(np.searchsorted(cuts, firsts[i - 1], "right")) for i, at in enumerate(firsts)}

    def targets(at: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, at.to_numpy(), "right").tolist()
        return pd.Series([[o, before[a]] if a in before else [o] for o, a in zip(own, at.tolist())])

    dealt = (keyed.select("*", F.posexplode(F.pandas_udf(targets, "array<int>")("_at")).alias("_copy", "_block"))
             .repartition(blocks, "_block").sortWithinPartitions("_block", "_copy", "_at", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = batch if held is None else pa.concat_batches([held, batch])
            held = rows.slice(rows.num_rows - 1)
            own = (rows.column("_copy").to_numpy(zero_copy_only=False)[:-1] == 0).nonzero()[0]
            if len(own):
                ids = rows.column("_at").take(pa.array(own))
                yield function(pa.array(ids.to_numpy(), pa.int64(), mask=ids.to_numpy() == _NO_ID),
                               rows.column("text").take(pa.array(own)), rows.column("text").take(pa.array(own + 1)))

    return dealt.mapInArrow(run, schema)
