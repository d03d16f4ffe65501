"""Shared pieces of the corpus operators: word patterns, staged tables and
Arrow workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.session import stage

__all__ = ["SPACES", "SPACE_RUN", "WORD", "let", "map_batches", "split_batch", "stage", "unused_name", "words"]

#: White space that separates words: space and the control characters 9 to 13.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = "[ \t\n\\x0B\f\r]+"
WORD = "[^ \t\n\\x0B\f\r]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times inside ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def unused_name(df: DataFrame, name: str) -> str:
    """A name for a helper column that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def words(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), lambda w: w != "")


def map_batches(
    df: DataFrame, schema: str, fn: Callable[[pa.RecordBatch], dict[str, list | pa.Array]], max_bytes: int = 2 << 20
) -> DataFrame:
    """Apply ``fn`` to every Arrow batch, in slices of about ``max_bytes``; it
    returns the output columns."""
    target = pa.schema([(f.name, _arrow_type(f.dataType)) for f in T.StructType.fromDDL(schema).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch(batch, max_bytes):
                out = fn(part)
                columns = [out[f.name] for f in target]
                columns = [
                    c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                    for c, f in zip(columns, target)
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=target)

    return df.mapInArrow(run, schema)


def split_batch(batch: pa.RecordBatch, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``max_bytes`` so that long texts do
    not pile up as Python objects; no row is dropped."""
    if batch.nbytes <= max_bytes or batch.num_rows <= 1:
        if batch.num_rows:
            yield batch
        return
    half = batch.num_rows // 2
    yield from split_batch(batch.slice(0, half), max_bytes)
    yield from split_batch(batch.slice(half), max_bytes)


def _arrow_type(t: T.DataType) -> pa.DataType:
    simple = {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
        "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(),
    }
    if isinstance(t, T.ArrayType):
        return pa.list_(_arrow_type(t.elementType))
    if isinstance(t, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in t.fields])
    return simple[t.simpleString()]
