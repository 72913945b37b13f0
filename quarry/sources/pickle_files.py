"""Pickled record batches: each payload is a pickled list of dicts.

Only plain data loads.  The unpickler refuses to look up any class or global,
so a payload that names one (a ``datetime.date``, say) is refused whole with a
reason, and no code can run while decoding.  Decoding runs per file with
``mapInArrow``.
"""

from __future__ import annotations

import io
import pickle
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark import cloudpickle

# Ship this module's code with the tasks that decode, so executors need only
# pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RefusedPayload(Exception):
    """The payload is not a plain list of records."""


class _PlainDataUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        raise RefusedPayload(f"pickle names {module}.{name}")


def _plain_records(payload: bytes) -> list[dict]:
    try:
        value = _PlainDataUnpickler(io.BytesIO(payload)).load()
    except RefusedPayload:
        raise
    except Exception as exc:
        raise RefusedPayload(f"payload does not unpickle: {type(exc).__name__}: {exc}") from exc
    if not isinstance(value, list):
        raise RefusedPayload(f"payload is a {type(value).__name__}, not a list of records")
    for i, record in enumerate(value):
        if not isinstance(record, dict):
            raise RefusedPayload(f"item {i} is a {type(record).__name__}, not a record")
    return value


def _field(record: dict, key: str, kind: str, i: int):
    value = record.get(key)
    if value is None:
        return None
    if kind == "long":
        if isinstance(value, int) and not isinstance(value, bool):
            if not -(2**63) <= value < 2**63:
                raise RefusedPayload(f"record {i}: {key} does not fit 64 bits")
            return value
        raise RefusedPayload(f"record {i}: {key} is a {type(value).__name__}, not an integer")
    if isinstance(value, str):
        if any("\ud800" <= c <= "\udfff" for c in value):
            raise RefusedPayload(f"record {i}: {key} is not valid text")
        return value
    raise RefusedPayload(f"record {i}: {key} is a {type(value).__name__}, not text")


def decode_pickle_files(
    files: DataFrame, fields: list[tuple[str, str]], payload_col: str = "payload"
) -> DataFrame:
    """Decode each file into record rows, or one refusal row.

    ``fields`` lists ``(key, kind)`` with kind ``text`` or ``long``.  Output
    columns: ``file_name``, ``rec_idx`` (0-based position in the list), one
    column per key (null when missing; other keys are ignored) and
    ``refusal`` (null for records; the reason on the single row of a refused
    file, whose ``rec_idx`` is null).
    """
    arrow_type = {"text": pa.string(), "long": pa.int64()}
    spark_type = {"text": "string", "long": "bigint"}
    schema = pa.schema(
        [pa.field("file_name", pa.string()), pa.field("rec_idx", pa.int64())]
        + [pa.field(k, arrow_type[kind]) for k, kind in fields]
        + [pa.field("refusal", pa.string())]
    )
    ddl = ", ".join(
        ["file_name string", "rec_idx bigint"]
        + [f"`{k}` {spark_type[kind]}" for k, kind in fields]
        + ["refusal string"]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # one output batch per file, so memory holds one file's records at a time
        for batch in batches:
            names = batch.column("file_name").to_pylist()
            payloads = batch.column(payload_col).to_pylist()
            for name, payload in zip(names, payloads):
                try:
                    records = _plain_records(payload)
                    rows = [[_field(r, k, kind, i) for k, kind in fields] for i, r in enumerate(records)]
                    refusal = None
                    positions = list(range(len(rows)))
                except RefusedPayload as exc:
                    rows, refusal, positions = [[None] * len(fields)], str(exc), [None]
                cols = {"file_name": [name] * len(rows), "rec_idx": positions}
                for j, (k, _) in enumerate(fields):
                    cols[k] = [row[j] for row in rows]
                cols["refusal"] = [refusal] * len(rows)
                if rows:
                    yield pa.RecordBatch.from_pydict(cols, schema=schema)

    return files.select("file_name", payload_col).mapInArrow(decode, ddl)
