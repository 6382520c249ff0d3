"""Declared schemas of the project's input tables and a reader for them.

Every job reads its inputs with an explicit schema, so no inference pass runs
and the plan stays lazy; Parquet scans then receive only the projected columns
and the pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "readings": _schema(
        ("measured_at", _TS), ("station_code", _S), ("station_name", _S),
        ("parameter", _S), ("parameter_name", _S), ("unit", _S),
        ("value", _D), ("loaded_at", _TS)),
    "stations": _schema(
        ("station_id", _L), ("station_code", _S), ("station_name", _S),
        ("borough", _S), ("latitude", _D), ("longitude", _D),
        ("altitude_m", _D), ("opened_on", T.DateType())),
    "boroughs": _schema(
        ("borough_id", _L), ("borough_name", _S), ("population", _L),
        ("area_km2", _D), ("households", _L), ("altitude_m", _D),
        ("green_space_ha", _D), ("median_age", _D), ("vehicles", _L)),
    "facilities": _schema(
        ("facility_id", _L), ("kind", _S), ("name", _S), ("borough", _S),
        ("address", _S), ("geo_point", _S), ("geometry", _S)),
    "purchases": _schema(
        ("member_number", _L), ("date", _S), ("item_description", _S)),
    "reviews": _schema(
        ("review_id", _L), ("clothing_id", _L), ("age", _L), ("title", _S),
        ("review_text", _S), ("rating", _L), ("recommended", _L),
        ("class_name", _S)),
    "feature_bags": _schema(
        ("image_id", _L), ("image_name", _S), ("bag", _S)),
    "scans": _schema(
        ("scan_id", _L), ("path", _S), ("modality", _S), ("finding", _S),
        ("view", _S), ("height", _I), ("width", _I), ("channels", _I),
        ("pixels", T.BinaryType()), ("mask", T.BinaryType()),
        ("volume_id", _L), ("slice_no", _I)),
    "clips": _schema(
        ("clip_id", _L), ("path", _S), ("split", _S), ("sample_rate", _I),
        ("samples", T.ArrayType(T.FloatType())), ("speakers", _L),
        ("speakers_sex", _S), ("f", _L), ("m", _L)),
    "epoch_logits": _schema(
        ("model", _S), ("epoch", _L), ("split", _S), ("sample_id", _L),
        ("label", _L), ("logits", T.ArrayType(_D))),
    "fasta_records": _schema(
        ("seq_id", _S), ("header", _S), ("residues", _S)),
    "timing_runs": _schema(
        ("run_id", _L), ("experiment", _S), ("processors", _L),
        ("seconds", _D), ("repetition", _I)),
    "events": _schema(
        ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S),
        ("value", _D), ("props", _S)),
    "embeddings": _schema(
        ("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
