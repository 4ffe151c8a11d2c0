"""Declared schemas of the input tables and the one reader that uses them.

Reading by a declared schema (never inference) keeps product codes such as
``0001234567`` as text and makes every job's column types fixed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I, _B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "reviews": _schema(
        ("reviewerID", _S), ("asin", _S), ("helpful", _S), ("overall", _D),
        ("reviewTime", _S), ("unixReviewTime", _L),
    ),
    "review_arrivals": _schema(("line_id", _L), ("file_name", _S), ("asin", _S), ("unixReviewTime", _L)),
    "products": _schema(
        ("asin", _S), ("title", _S), ("price", _D),
        ("categories", T.ArrayType(T.ArrayType(_S))),
        ("salesRank", T.MapType(_S, _I)),
        ("related", T.MapType(_S, T.ArrayType(_S))),
    ),
    "readiness": _schema(
        ("schoolyear", _S), ("file_name", _S), ("OrganizationLevel", _S),
        ("OrganizationId", _L), ("OrganizationName", _S), ("CountyName", _S),
        ("StudentGroupType", _S), ("StudentGroup", _S), ("Domain", _S),
        ("Measure", _S), ("MeasureValue", _S), ("DevelopmentLevel", _S),
        ("Numerator", _L), ("Denominator", _L), ("Percent", _D), ("Suppress", _D),
    ),
    "people": _schema(("name", _S), ("living", _B), ("sex", _S)),
    "parent_child": _schema(("p1", _S), ("p2", _S)),
    "books": _schema(("doc_id", _L), ("file_name", _S), ("text", _S)),
    "productivity": _schema(
        ("record_id", _L), ("date", _S), ("quarter", _S), ("department", _S),
        ("day", _S), ("team", _I), ("targeted_productivity", _D), ("smv", _D),
        ("wip", _D), ("over_time", _I), ("incentive", _I), ("idle_time", _D),
        ("idle_men", _I), ("no_of_style_change", _I), ("no_of_workers", _D),
        ("actual_productivity", _D),
    ),
    "beans": _schema(
        ("bean_id", _L), ("Area", _L), ("Perimeter", _D), ("MajorAxisLength", _D),
        ("MinorAxisLength", _D), ("AspectRatio", _D), ("Eccentricity", _D),
        ("ConvexArea", _L), ("EquivDiameter", _D), ("Extent", _D), ("Solidity", _D),
        ("Roundness", _D), ("Compactness", _D), ("ShapeFactor1", _D),
        ("ShapeFactor2", _D), ("ShapeFactor3", _D), ("ShapeFactor4", _D), ("Class", _S),
    ),
    "passengers": _schema(
        ("passenger_id", _L), ("survived", _I), ("pclass", _I), ("sex_male", _I),
        ("age", _D), ("sib_sp", _I), ("parch", _I), ("fare", _D), ("embarked_c", _I),
        ("embarked_q", _I), ("embarked_s", _I), ("title_mr", _I), ("title_mrs", _I),
        ("title_miss", _I), ("title_master", _I), ("has_cabin", _I),
    ),
    "images": _schema(
        ("image_id", _L), ("split", _S), ("label", _I), ("height", _I),
        ("width", _I), ("channels", _I), ("pixels", T.BinaryType()),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder (one Parquet per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a table by its declared schema; Catalyst prunes columns and pushes filters."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
