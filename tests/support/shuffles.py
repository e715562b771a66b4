"""Measuring what jobs send through shuffles."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrameWriter

_SHUFFLE_STAGE_PATTERN = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)"
_BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20}


def shuffled(result):
    """The ``rows`` and ``bytes`` that are shuffled to compute a DataFrame, to about three digits."""
    result.collect()
    with redirect_stdout(StringIO()) as plan:
        result.explain("formatted")
    totals = Counter()
    for size, unit, rows in re.findall(_SHUFFLE_STAGE_PATTERN, plan.getvalue()):
        totals.update(rows=float(rows), bytes=float(size) * _BYTES_PER_UNIT[unit])
    return totals


def spy_on_writes(monkeypatch, method, measure=shuffled):
    """A list that gains the ``measure`` of each DataFrame that is written with the writer's ``method``."""
    measured = []
    write = getattr(DataFrameWriter, method)

    def watched(writer, *arguments, **options):
        measured.append(measure(writer._df))
        write(writer, *arguments, **options)

    monkeypatch.setattr(DataFrameWriter, method, watched)
    return measured
