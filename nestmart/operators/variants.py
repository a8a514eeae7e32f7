"""What variants hold, at any depth, without a schema."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fields are noted in Python workers; ship the code with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Levels of nesting that are opened by recursion; what lies deeper waits its turn in a list.
LEVELS = 8

_TYPES = {type(None): "null", bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}


def _fields_of(document: object) -> frozenset[tuple[str, str]]:
    """The distinct ``(path, type)`` of all that a parsed document holds."""
    found: set[tuple[str, str]] = set()
    waiting = [("", [document])]

    def note(path: str, parents: list, levels: int) -> None:
        """Note the members of all objects and arrays at a path together, as a list has many alike."""
        prefix = f"{path}." if path else ""
        members: dict[str, list] = {}
        for parent in parents:
            if type(parent) is dict:
                for key, value in parent.items():
                    members.setdefault(prefix + key, []).append(value)
            elif type(parent) is list and parent:
                members.setdefault(f"{path}[]", []).extend(parent)
        for at, values in members.items():
            kinds = set(map(type, values))
            found.update((at, _TYPES[kind]) for kind in kinds)
            if dict in kinds or list in kinds:
                if levels > 1:
                    note(at, values, levels - 1)
                else:
                    waiting.append((at, values))

    while waiting:
        note(*waiting.pop(), LEVELS)
    return frozenset(found)


def nested_fields(df: DataFrame, value: str, keep: Sequence[str], out: str = "fields") -> DataFrame:
    """The distinct ``(path, type)`` of all that each row's variant holds: ``(*keep, out)``.

    A path is the field names from the top joined by ``.``, with ``[]`` for an array's elements;
    types are those of JSON.  The variant itself is not among them, and a scalar has no fields.
    NULL has no row.  The result is checkpointed, so that documents are walked once.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keep, F.to_json(value).alias("_text"))
    fields = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Many documents have the same fields; each set is turned into an Arrow value once.
            sets: dict[frozenset[tuple[str, str]], int] = {}
            which = [sets.setdefault(_fields_of(json.loads(text.as_py(), parse_int=float)), len(sets)) for text in batch.column(len(keep))]
            distinct = pa.array([[{"path": path, "type": kind} for path, kind in sorted(held)] for held in sets], fields)
            columns = [*batch.columns[: len(keep)], distinct.take(pa.array(which, pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, out])

    columns = [f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema[: len(keep)]]
    columns.append(f"`{out}` array<struct<path: string, type: string>>")
    return rows.mapInArrow(run, ", ".join(columns)).checkpoint(eager=True)
