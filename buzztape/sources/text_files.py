"""CSV and JSON I/O for exchange symbol lists, raw comments and per-run exports."""

from __future__ import annotations

import csv
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    from_json,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    try_url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from buzztape.sources.folders import resolve_hadoop_path
from buzztape.sources.sinks import (
    NULL_PARTITION,
    create_empty_df,
    read_output,
    replace_partitions,
)

# Spark's default would truncate timestamps to milliseconds.
JSON_DIALECT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

# RFC 4180 with a header. Spark's defaults would escape with backslashes and trim whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

RUN_COLUMN = "run_folder"


def read_csv_by_header(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read `columns` as strings from all CSV files under `folder`, adding `source_file`.

    Columns are resolved from each file's header, ignoring case and surrounding whitespace. Missing
    columns are null and extra columns are dropped. Values are read verbatim, so 'NA' stays a
    string. Files with the same header are read in one scan.
    """
    file_path = col("_metadata.file_path")
    lines_df = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(folder)
    headers_df = (
        lines_df.filter(
            (col("_metadata.file_block_start") == 0) & col("value").rlike(r"\S")
        )
        .select(file_path, "value", monotonically_increasing_id().alias("line_no"))
        .groupBy("file_path")
        .agg(min_by("value", "line_no").alias("header"))
        .groupBy("header")
        .agg(collect_list("file_path").alias("files"))
    )
    source_file = _source_name(spark, folder)

    def read_file_group(header: str, files: list[str]) -> DataFrame:
        names = next(csv.reader([header.lstrip("\ufeff")]))
        normalised_names = [name.strip().casefold() for name in names]
        fields = [
            StructField(
                name if name and normalised_names.index(key) == n else f"_c{n}",
                StringType(),
            )
            for n, (name, key) in enumerate(zip(names, normalised_names))
        ]
        line_sep = "\r\n" if header.endswith("\r") else "\n"
        options = {"multiLine": True, "recursiveFileLookup": True, "lineSep": line_sep}
        csv_df = spark.read.options(**CSV_DIALECT, **options).csv(
            folder, StructType(fields)
        )
        group_df = csv_df.filter(file_path.isin(files)).select("*", source_file)
        positional_df = group_df.toDF(*map(str, range(len(fields))), "source_file")
        columns_by_name = {
            key: col(str(normalised_names.index(key))) for key in normalised_names
        }
        selected_columns = (
            columns_by_name.get(name.casefold(), lit(None)) for name in columns
        )
        return positional_df.select(*selected_columns, "source_file")

    schema = StructType(
        [StructField(name, StringType()) for name in (*columns, "source_file")]
    )
    dfs = (read_file_group(*row) for row in headers_df.collect())
    return reduce(DataFrame.union, dfs, create_empty_df(spark, schema))


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read exchange CSV files into ticker_listings rows, regardless of column layout."""
    df = read_csv_by_header(spark, folder, ["symbol", "name"])
    return df.withColumnRenamed("name", "company_name")


def read_symbol_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct symbols in the exchange CSV files, with record and file counts."""
    return (
        read_listings(spark, folder)
        .filter(col("symbol") != "")
        .groupBy("symbol")
        .agg(
            count("*").alias("listing_count"),
            count_distinct("source_file").alias("file_count"),
        )
    )


def split_json_lines(lines_df: DataFrame, schema: str) -> tuple[DataFrame, DataFrame]:
    """Split text lines (column `value`) into typed records and malformed JSON lines.

    Missing or mistyped fields become null; the rest of the record is preserved.
    """
    fields = StructType.fromDDL(schema)
    string_cols = {field.name for field in fields if field.dataType == StringType()}
    # Parsing as a string would coerce numbers and objects. A variant preserves the JSON type.
    read_fields = [
        StructField(f.name, VariantType()) if f.name in string_cols else f
        for f in fields
    ]
    is_json = _is_json(col("value"))
    parsed_fields = inline(array(from_json("value", StructType(read_fields))))
    parsed_df = (
        lines_df.filter(is_json)
        .select(parsed_fields)
        .withColumns({name: _json_text(col(name)) for name in string_cols})
    )
    return parsed_df, lines_df.filter(~is_json)


def write_runs(
    df: DataFrame, folder: str, file_format: str, runs: DataFrame | None = None
) -> None:
    """Write 'csv' or 'json' files partitioned by RUN_COLUMN. A rerun overwrites its partition.

    Existing partitions for any of `runs` that have no rows in `df` are emptied.
    """
    requested_runs = () if runs is None else runs
    replace_partitions(
        df,
        folder,
        RUN_COLUMN,
        file_format,
        requested_runs,
        **_get_format_options(file_format),
    )


def read_runs(
    spark: SparkSession, folder: str, schema: StructType, file_format: str
) -> DataFrame:
    """Read back exactly what `write_runs` wrote."""
    options = _get_format_options(file_format)
    if file_format == "csv":
        # Nulls are written as empty fields and empty strings as "". The reader distinguishes them
        # only if nullValue is a sentinel that does not occur in the data.
        options |= {"multiLine": True, "nullValue": uuid.uuid4().hex}
    return read_output(spark, folder, schema, file_format, **options)


def _source_name(spark: SparkSession, folder: str) -> Column:
    """Return a file's path relative to `folder`, or a part file's folder or partition value."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    depth = fs.makeQualified(hadoop_path).depth()

    def percent_decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    prefix_pattern = rf"\A[^/]*(?://[^/]*)?/(?:[^/]+/){{0,{depth}}}"
    rel_path = percent_decode(regexp_replace("_metadata.file_path", prefix_pattern, ""))
    partition = regexp_extract(
        rel_path, r"(?s)\A(?:[^/=]*=)?(.*)/part-[0-9]{5}[^/]*\z", 1
    )
    return (
        when(partition == "", rel_path)
        .when(partition == NULL_PARTITION, "")
        .otherwise(percent_decode(partition))
    )


def _get_format_options(file_format: str) -> dict[str, object]:
    # A fixed line separator stops the CSV library from normalising line breaks inside values.
    return {"csv": CSV_DIALECT, "json": JSON_DIALECT}[file_format] | {"lineSep": "\n"}


def _is_json(line: Column) -> Column:
    """Check whether a line is a single JSON value with no trailing content.

    Spark's parser stops after the first value, so the line is wrapped in an array and followed by
    a sentinel. The sentinel parses as the second element only if there is no trailing content.
    """
    sentinel = uuid.uuid4().hex
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    json_array = concat(lit("["), line, lit(f',"{sentinel}"]'))
    return get(from_json(json_array, "array<string>", strict_options), 1).eqNullSafe(
        sentinel
    )


def _json_text(variant: Column) -> Column:
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))
