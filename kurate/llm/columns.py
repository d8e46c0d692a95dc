"""Adding columns computed from a text column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RESULT = "_computed_from_text"


def with_text_columns(
    rows: DataFrame,
    inputs: list[str],
    schema: str,
    start: Callable[[], Callable[..., dict[str, list]]],
) -> DataFrame:
    """``rows`` with the columns of ``schema`` added, computed from ``inputs``.

    ``start`` runs once per task and returns the function that turns one batch
    (a pandas Series for each input) into a dict of equally long columns. Only the inputs
    travel to Python. A column of ``rows`` with the name of an added one is
    replaced; all others pass through."""
    fields = StructType.fromDDL(schema)

    if len(inputs) == 1:

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            compute = start()
            for batch in batches:
                yield pd.DataFrame(compute(batch), columns=fields.names)

    else:

        def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
            compute = start()
            for batch in batches:
                yield pd.DataFrame(compute(*batch), columns=fields.names)

    run.__annotations__ = {
        "batches": Iterator[pd.Series] if len(inputs) == 1 else Iterator[tuple[pd.Series, ...]],
        "return": Iterator[pd.DataFrame],
    }
    # Marked non-deterministic so that a later filter on a result does not make
    # the optimizer run the Python step a second time inside the filter.
    computed = F.pandas_udf(run, fields).asNondeterministic()
    names = [c for c in rows.columns if c not in fields.names]
    return rows.select(*[F.col(f"`{c}`") for c in names], computed(*[F.col(f"`{c}`") for c in inputs]).alias(RESULT)).select(
        *[F.col(f"`{c}`") for c in names], *[F.col(RESULT)[c].alias(c) for c in fields.names]
    )
