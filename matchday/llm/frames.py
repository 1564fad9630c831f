"""Running batch functions over documents without losing their other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matchday.llm.words import pieces

Results = dict[str, pa.Array]


def map_documents(docs: DataFrame, added: str, start: Callable[[], Callable[[pa.RecordBatch], Results]]) -> DataFrame:
    """``docs`` with the columns ``added`` (a DDL schema), computed by batches of about 4 MB of text.

    ``start`` runs once in each task and returns the function of a batch, which
    returns the added columns, and may return ``text`` to replace it. A column of
    docs that has the name of an added one gives way to it.
    """
    extra = StructType.fromDDL(added)
    taken = {name.lower() for name in extra.names}
    kept = docs.select(*[docs[name] for name in docs.columns if name.lower() not in taken])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results_of = start()
        for batch in batches:
            for piece in pieces(batch):
                results = results_of(piece)
                names = piece.schema.names
                columns = [results.get(name, piece.column(name)) for name in names]
                yield pa.record_batch([*columns, *(results[name] for name in extra.names)], [*names, *extra.names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *extra.fields]))
