"""Plain-text and delimited sources and sinks."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.parsing import lenient_double, strict_boolean, strict_int
from quarry.session import materialize


def write_one_line_result(result: DataFrame, output_dir: str, sep: str = "\t") -> None:
    """Write a one-row result as one tab-separated text line, replacing earlier output in the folder."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in result.columns])
    result.select(line.alias("value")).coalesce(1).write.mode("overwrite").text(output_dir)


def read_positional_csv(spark: SparkSession, path: str) -> DataFrame:
    """Quote-aware CSV records with no schema and no header handling: columns ``_c0, _c1, ...`` as text.

    Quoted fields may hold commas and line breaks, so records can span lines
    and each file is read by one task; parallelism comes from the file count.
    """
    return (
        spark.read.option("header", "false")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("recursiveFileLookup", "true")
        .csv(path)
    )


def read_header_csv(spark: SparkSession, path: str, null_value: str = "\u0000") -> DataFrame:
    """Quote-aware CSV with column names from the header line and every column as text (no inference).

    An unquoted empty field is NULL and a quoted empty field ``""`` is ``''``:
    the reader maps unquoted empties to ``null_value`` (a NUL by default, which
    text does not use) and that value to NULL, so quoted empties stay ``''``.
    """
    reader = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("recursiveFileLookup", "true")
    )
    return reader.option("nullValue", null_value).csv(path)


def write_quoted_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """CSV with minimal quoting: fields with a comma, quote or line break are quoted, inner quotes doubled.

    White space is written verbatim, NULL is an empty field and ``''`` is ``""``.
    """
    (
        df.write.mode("overwrite")
        .option("header", str(header).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_lines_skipping_headers(spark: SparkSession, path: str, header_lines: bool = True) -> DataFrame:
    """Whole text lines as ``value``, with the first line of every file dropped when ``header_lines``.

    The CSV reader is used with NUL as its separator and quoting off, so each
    line is one field; it skips one header line per file, as a table declared
    with a header does. A NUL character ends a line's field.
    """
    return (
        spark.read.option("header", str(header_lines).lower())
        .option("sep", "\u0000")
        .option("quote", "")
        .option("escape", "\u0000")
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "true")
        .schema("value string")
        .csv(path)
        .select(F.coalesce(F.col("value"), F.lit("")).alias("value"))
    )


def read_delimited_table(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """A delimited text table under a declared schema: one header line per file skipped, no quoting.

    Every line is split on every separator. Field k fills column k; missing
    fields are NULL, extra fields are dropped; text is kept as is (an empty
    field is ``''``). Integer columns take only valid 32-bit decimal integers,
    booleans only ``true``/``false`` in any case; anything else is NULL.
    """
    fields = F.split(F.col("value"), re.escape(sep), -1)
    lines = read_lines_skipping_headers(spark, path).select(fields.alias("_f"))
    cols = []
    for k, f in enumerate(schema.fields):
        c = F.get(F.col("_f"), F.lit(k))
        t = f.dataType.simpleString()
        if t == "int":
            cols.append(strict_int(c).alias(f.name))
        elif t == "boolean":
            cols.append(strict_boolean(c).alias(f.name))
        elif t == "string":
            cols.append(c.alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return lines.select(*cols)


def read_numeric_csv(spark: SparkSession, path: str, names: Sequence[str], line_col: str = "line") -> DataFrame:
    """Comma-separated text whose every field must be a finite number, with each row's place in the input.

    ``line`` counts from zero over all data lines, files in the order of their
    names. The first line of every file is its header and is skipped, whatever
    it says. The load runs at once and raises ``ValueError`` if any other line,
    an empty one included, does not hold one finite decimal number for each of
    ``names``. So no later step can avoid the check by not using a column.

    Large files are read by many tasks. Each line is written with the stretch of
    the file that its task read and its place there; the lines before a stretch
    come from one count per stretch.
    """
    fields = F.split("value", ",", -1)
    numbers = F.transform(fields, lenient_double)
    fine = (F.size(fields) == len(names)) & F.forall(numbers, lambda x: x.isNotNull())
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    rows = materialize(
        lines.select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("at"), F.when(fine, numbers).alias("numbers"), F.when(~fine, F.col("value")).alias("bad"),
        ),
        "numeric-lines",
    )
    stretches = rows.groupBy("file", "start").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    header = F.when(F.col("start") == 0, 1).otherwise(0)
    before = F.sum(F.col("rows") - header).over(Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1))
    stretches = stretches.select("file", "start", "first", (F.coalesce(before, F.lit(0)) - header).alias("before"))
    data = rows.join(stretches, ["file", "start"]).filter("start > 0 or at > first").withColumn(line_col, F.expr("before + at - first"))
    if wrong := data.filter("bad is not null").orderBy(line_col).select("file", line_col, "bad").first():
        raise ValueError(f"{wrong.file}: data line {wrong[line_col]} does not hold {len(names)} finite numbers: {wrong.bad[:200]!r}")
    return data.select(line_col, *[F.col("numbers")[k].alias(name) for k, name in enumerate(names)])
