"""Reader for published prediction records (one JSON object per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hanok.functions.columns import one_json_value
from hanok.schema import PREDICTION_FIELDS, PREDICTION_RECORD


def json_records_scan(records: DataFrame, column: str = "record") -> DataFrame:
    """Type each published record: ints, a double prediction and text fields.

    JSON null or a missing key gives NULL, the bare token NaN gives NaN and
    ``\\uXXXX`` escapes are decoded.  The contract day stays 'YYYY-MM-DD' text.
    A record that is not a JSON object keeps its row with six NULL fields.
    """
    standard = F.regexp_replace(column, r":\s*NaN", ":null")
    parsed = F.when(
        one_json_value(standard), F.from_json(F.col(column), PREDICTION_RECORD, {"allowNonNumericNumbers": "true"})
    )
    meta = [c for c in ("record_id", "run_id", "published_at", "seq") if c in records.columns]
    return records.select(*meta, parsed.alias("_r")).select(
        *meta, *[F.col(f"_r.{f}").alias(f) for f in PREDICTION_FIELDS]
    )


def read_prediction_json(spark, path: str, multiline: bool = False) -> DataFrame:
    """Read published predictions from JSON files: one array per file or JSON Lines.

    The contract day stays text; every field is typed by the prediction
    schema rather than inferred, so a file without some key still reads.
    """
    return spark.read.schema(PREDICTION_RECORD).option("multiLine", multiline).json(path)


def variant_table_scan(spark, table: str = "raw_real", fields: dict[str, str] | None = None) -> DataFrame:
    """Typed fields out of a one-column VARIANT table (column ``SRC``).

    ``fields`` maps field names to Spark SQL types; the default is the six
    prediction fields.  A value that does not fit its type reads as NULL.
    """
    if fields is None:
        fields = {f.name: f.dataType.simpleString() for f in PREDICTION_RECORD.fields}
    return spark.table(table).select(
        *[F.try_variant_get("SRC", f"$.{name}", typ).alias(name) for name, typ in fields.items()]
    )
