"""Landed raw indexer records (one JSON text per row, with the file it came from).

Paths look like graph/<YYYY-MM-DD>/<v2|v3>/<entity>_<key>=<value>_..._.json. Snapshot date, version,
entity and file parameters come from the path; the JSON is parsed with explicit schemas (numbers arrive
as text), never inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ELEMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("transaction", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("amount0", T.StringType()),
        T.StructField("amount1", T.StringType()),
        T.StructField("amount0In", T.StringType()),
        T.StructField("amount0Out", T.StringType()),
        T.StructField("amount1In", T.StringType()),
        T.StructField("amount1Out", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("to", T.StringType()),
        T.StructField("owner", T.StringType()),
    ]
)

_TOKEN_REF = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("symbol", T.StringType()), T.StructField("decimals", T.StringType())]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("mints", T.ArrayType(_ELEMENT)),
        T.StructField("burns", T.ArrayType(_ELEMENT)),
        T.StructField("swaps", T.ArrayType(_ELEMENT)),
        T.StructField("id", T.StringType()),
        T.StructField("createdAtTimestamp", T.StringType()),
        T.StructField("createdAtBlockNumber", T.StringType()),
        T.StructField("token0", _TOKEN_REF),
        T.StructField("token1", _TOKEN_REF),
        T.StructField("feeTier", T.StringType()),
    ]
)

EVENT_ENTITIES = ("mints", "burns", "swaps")


def file_name(path: str | Column = "source_file") -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"([^/]+)$", 1)


def with_path_parts(records: DataFrame) -> DataFrame:
    """Add snapshot_date, version, entity and file_params parsed from source_file."""
    name = file_name("source_file")
    params = F.expr(
        "map_from_entries(transform(filter(split(__rest, '_'), x -> instr(x, '=') > 0), "
        "x -> struct(substring_index(x, '=', 1) AS key, substr(x, instr(x, '=') + 1) AS value)))"
    )
    return (
        records.withColumn("snapshot_date", F.to_date(F.regexp_extract("source_file", r"graph/(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd"))
        .withColumn("version", F.regexp_extract("source_file", r"graph/[^/]+/([^/]+)/", 1))
        .withColumn("entity", F.substring_index(name, "_", 1))
        .withColumn("__stem", F.regexp_replace(name, r"\.json$", ""))
        .withColumn("__rest", F.when(F.instr("__stem", "_") > 0, F.expr("substr(__stem, instr(__stem, '_') + 1)")).otherwise(F.lit("")))
        .withColumn("file_params", params)
        .drop("__rest", "__stem")
    )


def _with_end_mark(record: str | Column) -> tuple[Column, Column]:
    """The record parsed as the first element of a list that ends with a mark, and that mark.

    Spark's parser stops after the first value and takes any text behind it. In the list, such text keeps the mark from
    being the second element. The mark is a digest of the record, so no record holds its own.
    """
    c = F.col(record) if isinstance(record, str) else record
    mark = F.md5(c)
    return F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), mark, F.lit('"]'))), mark


def is_valid_json(record: str | Column = "record") -> Column:
    """Whether the text is one JSON value and nothing else."""
    parsed, mark = _with_end_mark(record)
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == mark, F.lit(False))


#: The parts of a JSON text without white space: a string, a number, anything else.
_JSON_PARTS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.E-]*+|[^"0-9-]++'
_OTHER_FORM = r"^-?[0-9][0-9.]*(?:\.0|E-?[0-9]+)$"


def _plain_number(part: Column) -> Column:
    """A number such as 1.0 or 1.5E7 as 1 and 15000000, if 38 digits can hold it; any other part as it is."""
    whole, small = (part.try_cast(kind) for kind in ("decimal(38,0)", "decimal(38,18)"))
    same = lambda number: number.cast("double") == part.try_cast("double")
    plain = F.when(same(whole), whole.cast("string")).when(same(small), F.regexp_replace(F.format_string("%s", small), "0+$", ""))
    return F.when(part.rlike(_OTHER_FORM), F.coalesce(plain, part)).otherwise(part)


def canonical_json(record: str | Column = "record") -> Column:
    """JSON text with object keys sorted, white space outside strings removed, and equal numbers written alike."""
    text = F.to_json(F.try_variant_get(_with_end_mark(record)[0], "$[0]", "variant"))
    plain = F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_JSON_PARTS), F.lit(0)), _plain_number), "")
    return F.when(text.rlike(r"[0-9]\.0(?![0-9])|[0-9]E-?[0-9]"), plain).otherwise(text)


def fingerprint(record: str | Column = "record") -> Column:
    """16 lower-case hex characters of SHA-1 over the canonical JSON text."""
    return F.substring(F.sha1(canonical_json(record)), 1, 16)


def parse_records(records: DataFrame) -> DataFrame:
    """Valid records with path parts and the parsed payload in column ``rec``."""
    return with_path_parts(records.where(is_valid_json("record"))).withColumn("rec", F.from_json("record", RECORD_SCHEMA))
