"""Add columns computed from whole texts to the rows they belong to."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from jobtide.session import ship_package


def per_text(docs: DataFrame, text: str, keep, fields: str, prepare) -> DataFrame:
    """``row``, a struct of the ``keep`` columns, and the computed ``fields``.

    ``prepare()`` runs once per task and returns a function that turns an
    Arrow array of texts into one array per field.  Carried columns travel
    inside ``row``, so their names cannot clash with the computed ones.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(*[docs[name] for name in keep]).alias("row"), docs[text].alias("text"))
    added = _parse_datatype_string(fields)
    schema = StructType([rows.schema["row"], *added.fields])
    names = schema.names

    def run(batches):
        compute = prepare()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *compute(batch.column(1))], names=names)

    return rows.mapInArrow(run, schema)
