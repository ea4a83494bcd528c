"""Read, parse and audit pipe-delimited chart files (one file per patient).

Spark's CSV source maps columns by position, does not provide line numbers and accepts malformed values such as
``1d`` as numbers. Chart headers vary between files and line position is the only record order, so the files are
parsed with array expressions instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from wardsight import runtime, schema
from wardsight.functions.names import file_stem, parent_folder
from wardsight.operators.columns import aggregate, build_literal_array_sql, assign
from wardsight.sources import filesystem

CHART_FILE_SUFFIX = ".psv"
LINES_PER_CHUNK = 1000

# Files up to this size are parsed by the task that reads them, without a shuffle.
LARGE_FILE_BYTES = 128 * 2**10
HIDDEN_FILE_BATCH_BYTES = 32 * 2**20

IS_CHART_FILE_EXPR = f"endswith(file_path, '{CHART_FILE_SUFFIX}')"

_DECIMAL_NUMBER_REGEX = (
    r"r'^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z'"
)
_NUMERIC_LINE_REGEX = r"r'^(?:(?:NaN|-?+[0-9]++\.?+[0-9]*+)(?:\|(?!\z)|\z))++\z'"
_INVALID_VALUE_SENTINEL = "CAST('inf' AS DOUBLE)"
_BINARY_FILE_SCHEMA = schema.build_schema(
    path=schema.TEXT, modificationTime=schema.INSTANT, content=BinaryType()
)
_HEADER_NAME_LITERALS = build_literal_array_sql(schema.COLUMN_TO_HEADER.values())


def read_chart_folder(
    spark: SparkSession, root: str, include_empty: bool = False
) -> DataFrame:
    """Return one row per file under ``root``, with its relative ``file_path``, ``modified_at`` and ``file_text``.

    Spark lists zero-byte files but does not read them; ``include_empty`` adds them from the file listing. Spark also
    skips names starting with '_' or '.', so hidden folders are loaded explicitly and hidden files are read one by one.
    """
    hidden_entries = list(filesystem.list_hidden_entries(spark, root))
    input_dirs = [
        str(root),
        *(entry.path for entry in hidden_entries if entry.is_folder),
    ]
    files_df = spark.read.load(
        list(map(filesystem.literal_pattern, input_dirs)),
        "binaryFile",
        recursiveFileLookup=True,
    )
    if include_empty:
        files_df = assign(
            _list_input_files(files_df).join(files_df, "path", "left"),
            {"content": "coalesce(content, X'')"},
        )
    files_df = files_df.select(*_BINARY_FILE_SCHEMA.names)
    if hidden_files := [entry for entry in hidden_entries if not entry.is_folder]:
        files_df = files_df.union(_stage_hidden_files(spark, hidden_files))
    return _decode_chart_files(files_df, root)


def _list_input_files(files_df: DataFrame) -> DataFrame:
    """Return the input paths of a file scan as a DataFrame, built in the JVM to avoid copying the listing to Python."""
    spark = files_df.sparkSession
    file_uris = spark._jvm.scala.runtime.ScalaRunTime.genericWrapArray(
        files_df._jdf.inputFiles()
    )
    listing_jdf = spark._jsparkSession.createDataset(
        file_uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    path_expr = (
        "regexp_replace(url_decode(replace(value, '+', '%2B')), ':///', ':/') AS path"
    )
    return DataFrame(listing_jdf, spark).selectExpr(path_expr)


def _stage_hidden_files(
    spark: SparkSession, entries: Sequence[filesystem.FileEntry]
) -> DataFrame:
    """Copy hidden files, which Spark skips, to a staging table in size-bounded batches. Only chart files are read."""
    staging_path = runtime.new_scratch_path(spark, "hidden")
    batch = []
    batch_bytes = 0
    for entry in entries:
        content = (
            filesystem.read(spark, entry.path)
            if entry.path.endswith(CHART_FILE_SUFFIX)
            else b""
        )
        batch.append((entry.path, entry.modified_at, content))
        batch_bytes += len(content)
        if batch_bytes >= HIDDEN_FILE_BATCH_BYTES or entry is entries[-1]:
            runtime.create_local_df(spark, batch, _BINARY_FILE_SCHEMA).write.parquet(
                staging_path, mode="append"
            )
            batch, batch_bytes = [], 0
    return spark.read.schema(_BINARY_FILE_SCHEMA).parquet(staging_path)


def read_chart_folder_stream(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive, regardless of modification time, with the same columns as `read_chart_folder`.

    The streaming file source skips names starting with '_' or '.', so this raises ``ValueError`` at startup if any
    chart file would be skipped.
    """
    for entry in filesystem.list_hidden_entries(spark, root):
        if (
            _has_chart_files(spark, entry.path)
            if entry.is_folder
            else entry.path.endswith(CHART_FILE_SUFFIX)
        ):
            raise ValueError(
                f"A stream would skip {entry.path}. Rename it, or merge the folder in a batch job."
            )
    reader = spark.readStream.schema(
        "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _decode_chart_files(
        reader.load(
            str(root), "binaryFile", recursiveFileLookup=True, maxFileAge="36500d"
        ),
        root,
    )


def _has_chart_files(spark: SparkSession, folder: str) -> bool:
    options = {"recursiveFileLookup": True, "pathGlobFilter": f"*{CHART_FILE_SUFFIX}"}
    return not spark.read.load(
        filesystem.literal_pattern(folder), "binaryFile", **options
    ).isEmpty()


def _decode_chart_files(files_df: DataFrame, root: str) -> DataFrame:
    root_prefix = filesystem.join(
        filesystem.qualify_path(files_df.sparkSession, root), ""
    )
    return files_df.selectExpr(
        f"substring(path, {len(root_prefix) + 1}) AS file_path",
        "modificationTime AS modified_at",
        "make_valid_utf8(CAST(content AS STRING)) AS file_text",
    )


def with_chart_keys(files_df: DataFrame) -> DataFrame:
    """Add the ``folder`` and ``patient_id`` key columns derived from ``file_path``."""
    return files_df.withColumns(
        {
            "folder": parent_folder("file_path"),
            schema.PATIENT_COL: file_stem("file_path", CHART_FILE_SUFFIX),
        }
    )


def _with_header(files_df: DataFrame) -> DataFrame:
    """Add a ``header`` column with the field names from each file's first non-empty line, or null if there is none."""
    header_line_expr = (
        r"regexp_extract(file_text, r'\A\x{FEFF}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)')"
    )
    return assign(
        files_df,
        {
            "header": rf"transform(split(nullif({header_line_expr}, ''), r'\|'), name -> trim(name))"
        },
    )


def _split_into_chunks(files_df: DataFrame, source_cols: Sequence[str]) -> DataFrame:
    """Split files into chunks of up to `LINES_PER_CHUNK` lines.

    Each chunk includes the header's field count (``width``) and the index of each chart column in it (``places``).
    """
    strip_bom_expr = (
        "IF(startswith(file_text, '\ufeff'), substring(file_text, 2), file_text)"
    )
    split_df = assign(
        _with_header(files_df),
        {
            "lines": rf"array_remove(split(replace({strip_bom_expr}, '\r\n', '\n'), '\n'), '')"
        },
    )
    chunk_starts_expr = f"sequence(1, greatest(size(lines) - 1, 1), {LINES_PER_CHUNK})"
    chunk_expr = f"named_struct('first_line', first, 'page', slice(lines, first + 1, {LINES_PER_CHUNK}))"
    return split_df.selectExpr(
        *source_cols,
        "size(header) AS width",
        f"transform({_HEADER_NAME_LITERALS}, name -> CAST(array_position(header, name) AS INT) - 1) AS places",
        f"inline(transform({chunk_starts_expr}, first -> {chunk_expr}))",
    )


def parse_lines(files_df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Parse chart files into one row per data line, with ``file_path``, ``line_no`` and ``passthrough_cols``.

    Valid lines have their chart columns mapped by header name and a null ``bad_text``. A line is rejected if its
    field count differs from the header's, or if a chart field is not empty, ``NaN`` or a finite decimal number that
    fits the column type. Only large files are shuffled, in chunks, so that multiple tasks can parse one file.
    """
    source_cols = ["file_path", *passthrough_cols]
    charts_df = files_df.filter(IS_CHART_FILE_EXPR)
    is_large_expr = f"octet_length(file_text) > {LARGE_FILE_BYTES}"
    large_file_chunks_df = _split_into_chunks(
        charts_df.filter(is_large_expr), source_cols
    ).repartition("file_path", "first_line")
    chunks_df = _split_into_chunks(
        charts_df.filter(f"NOT {is_large_expr}"), source_cols
    ).union(large_file_chunks_df)
    lines_df = chunks_df.selectExpr(
        *source_cols,
        "width",
        "places",
        "first_line",
        "posexplode(page) AS (offset, text)",
    )
    # Parse every field as a number, using infinity as a sentinel for malformed values. These only reject a line in chart columns.
    parse_fields_expr = rf"""transform(split(text, r'\|'), field -> CASE
        WHEN field = 'NaN' THEN NULL
        WHEN field RLIKE {_DECIMAL_NUMBER_REGEX} THEN CAST(field AS DOUBLE)
        WHEN trim(field) NOT IN ('', 'NaN') THEN {_INVALID_VALUE_SENTINEL} END)"""
    # Fast path: nearly all lines contain only plain numbers and NaN, which a single regex match on the line can validate.
    numbers_expr = rf"IF(text RLIKE {_NUMERIC_LINE_REGEX}, CAST(split(text, r'\|') AS ARRAY<DOUBLE>), {parse_fields_expr})"
    # Apply logic shared by all columns to the array; per-column expressions would generate code too large to JIT-compile.
    readings_df = assign(lines_df, {"numbers": numbers_expr}).selectExpr(
        "*",
        "transform(places, place -> nanvl(get(numbers, place), NULL)) AS readings",
        f"size(numbers) != width OR exists(readings, reading -> abs(reading) <=> {_INVALID_VALUE_SENTINEL}) AS damaged",
    )
    column_exprs, reject_conditions = {}, ["damaged"]
    for index, (column, data_type) in enumerate(schema.CHART_COLUMN_TYPES.items()):
        column_exprs[column] = number_expr = f"get(readings, {index})"
        if data_type != schema.DOUBLE:
            field_expr = f"substring_index(substring_index(text, '|', places[{index}] + 1), '|', -1)"
            column_exprs[column] = _parse_integer_expr(
                field_expr, number_expr, data_type.simpleString()
            )
            reject_conditions.append(
                f"({number_expr} IS NOT NULL AND {column} IS NULL)"
            )
    return assign(readings_df, column_exprs).selectExpr(
        *source_cols,
        f"CAST(first_line + offset AS BIGINT) AS {schema.LINE_COL}",
        *schema.CHART_COLUMNS,
        f"IF({' OR '.join(reject_conditions)}, text, NULL) AS bad_text",
    )


def _parse_integer_expr(field_expr: str, number_expr: str, type_name: str) -> str:
    """Build a SQL expression that casts a field to an integer type, or to null if it is fractional or out of range.

    Doubles are only exact to 15 digits, so longer fields are reparsed as decimals.
    """
    decimal_expr = f"try_cast({field_expr} AS DECIMAL(38, 19))"
    return f"""CASE
        WHEN {number_expr} IS NULL OR {number_expr} != rint({number_expr}) OR abs({number_expr}) > 1e19D THEN NULL
        WHEN {number_expr} = 0 OR abs({number_expr}) < 1e15D AND length({field_expr}) <= 15 THEN try_cast({number_expr} AS {type_name})
        WHEN {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS {type_name}) END"""


def select_valid_lines(
    parsed_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the valid rows from `parse_lines`, keyed by ``folder``, ``patient_id`` and ``line_no``."""
    return with_chart_keys(parsed_df.filter("bad_text IS NULL")).selectExpr(
        *schema.MERGED_LINES_SCHEMA.names, *passthrough_cols
    )


def select_rejected_lines(
    parsed_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rejected rows from `parse_lines`, with the path, line number and raw text needed to fix them."""
    # Use explode because a filter would be pushed down into the parsing expressions and re-evaluate them for every column.
    return parsed_df.selectExpr(
        "file_path",
        schema.LINE_COL,
        "explode(array_compact(array(bad_text))) AS line_text",
        *passthrough_cols,
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``status``, valid and rejected line counts, and missing and unknown header column counts."""
    header_stats_df = _with_header(
        assign(files_df, {"file_text": f"IF({IS_CHART_FILE_EXPR}, file_text, NULL)"})
    ).selectExpr(
        "file_path",
        f"array_size(array_except({_HEADER_NAME_LITERALS}, header)) AS absent_columns",
        f"array_size(filter(header, name -> NOT array_contains({_HEADER_NAME_LITERALS}, name))) AS unknown_columns",
        f"array_contains(header, '{schema.COLUMN_TO_HEADER[schema.LABEL_COL]}') AS has_label",
    )
    line_stats_df = aggregate(
        parse_lines(runtime.spread(files_df)),
        ["file_path"],
        {
            "line_count": "count(*)",
            "bad_lines": "count(bad_text)",
            "first_bad_line": f"min(nvl2(bad_text, {schema.LINE_COL}, NULL))",
        },
    )
    return header_stats_df.join(line_stats_df, "file_path", "left").selectExpr(
        "file_path",
        f"""CASE WHEN NOT {IS_CHART_FILE_EXPR} THEN 'skipped' WHEN has_label IS NULL THEN 'empty'
            WHEN line_count IS NULL THEN 'header_only' WHEN bad_lines > 0 THEN 'damaged' ELSE 'ok' END AS status""",
        "coalesce(line_count - bad_lines, 0) AS good_lines",
        "coalesce(bad_lines, 0) AS bad_lines",
        "first_bad_line",
        "absent_columns",
        "unknown_columns",
        "has_label",
    )
