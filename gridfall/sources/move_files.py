"""Reader for move files: a header line, then five unquoted, comma-separated text fields per line.

Spark's CSV parser would convert empty fields to nulls and tolerate the wrong number of fields. Here
an empty result means the game is still in progress and a short line means the file is corrupt, so
lines are read as text and split on commas.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.schemas import MOVE_FIELDS
from gridfall.session import bind_to_session, clone_session

NULL_MARKER = "\\N"
# A large file may arrive as a folder of parts (`part=0/*`, `part=1/*`, ...), each with a header.
PART_SUFFIX = r"/part=([0-9]+)/[^/]+$"

_IDS_PER_TASK = 1 << 33


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the `line` column, replacing it with the five move fields and `malformed_line`.

    Empty lines are skipped. A line with the wrong number of fields is kept in `malformed_line` and
    has null fields. Nothing is trimmed or unquoted, except for one trailing carriage return.
    """
    line_expr = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    is_well_formed = f"size(fields) = {len(MOVE_FIELDS)}"
    field_exprs = (
        f"if({is_well_formed}, nullif(get(fields, {index}), r'{NULL_MARKER}'), NULL) AS {name}"
        for index, name in enumerate(MOVE_FIELDS)
    )
    malformed_expr = f"if({is_well_formed}, NULL, {line_expr}) AS malformed_line"
    return (
        lines.where(r"line NOT IN ('', '\r')")
        .selectExpr("*", f"split({line_expr}, ',', -1) AS fields")
        .selectExpr("* EXCEPT (line, fields)", *field_exprs, malformed_expr)
    )


def malformed_line_message() -> Column:
    """Return a column with a short log message for malformed lines and null for the rest."""
    message = F.format_string("malformed line '%.200s'", "malformed_line")
    return F.when(F.isnotnull("malformed_line"), message)


def read_move_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Parse move files in one scan, splitting large files across tasks and adding `source_file`.

    The first line of each file is its header, even if blank. The text source has no line numbers,
    so the scan is configured to assign one file split per task. A header is then the first row of a
    task whose split starts at byte 0. A scan keeps the settings of the session that created it.
    """
    one_split_per_task = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    reader = clone_session(spark, one_split_per_task).read.schema("line string")
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    lines = reader.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        "line",
        F.col("_metadata.file_path").alias("source_file"),
        (is_first_row & (F.col("_metadata.file_block_start") == 0)).alias("is_header"),
    )
    return parse_lines(
        bind_to_session(spark, lines.where(~F.col("is_header")).drop("is_header"))
    )


def logical_file_path(path: Column | str) -> Column:
    """Strip any part suffix from `path`, so all parts of a multipart file share one path."""
    return F.regexp_replace(path, PART_SUFFIX, "")


def file_id_columns() -> list[Column]:
    """Extract the IDs from the `load_id=N/file_id=M` folders of `source_file` (null if absent)."""

    def extract_id(name: str) -> Column:
        suffix = F.substring_index("source_file", f"/{name}=", -1)
        parsed_id = F.substring_index(suffix, "/", 1).try_cast("bigint")
        return F.when(suffix != F.col("source_file"), parsed_id).alias(name)

    return [extract_id("load_id"), extract_id("file_id")]


def parse_archived_lines(move_lines: DataFrame) -> DataFrame:
    """Parse move files that were archived as numbered lines, as in the `move_lines` table."""
    return parse_lines(move_lines.where(F.col("line_number") != 1).drop("line_number"))
