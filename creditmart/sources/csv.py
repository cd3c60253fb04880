"""Reading delivered loan CSV files.

Cells are read as text and bound to columns by the header of their own file, so files may order
their columns differently. Doubled quotes and quoted newlines are kept, so a file is read whole
by one task (``multiLine``), once; its records are stored with their positions, and all later
work is spread over them. Cells equal to a missing token become null, and each file's two last
records, its totals lines, are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from creditmart.functions import missing_to_null
from creditmart.operators.joins import fits_broadcast, join_checked
from creditmart.session import cut_lineage
from creditmart.sources.tables import POSITION_COLUMNS

# Records per file that are totals, not loans.
TOTALS_LINES = 2
# Most cells read of each record. A header that needs them all is refused, so none is cut off unseen.
MOST_CELLS = 200
# Header cells looked up at once. Spark reads tables in batches up to 100 columns, wider ones row by row.
CELLS_AT_ONCE = 50


def _by_name(layouts: dict[int, list[str | None]]) -> dict[str, Column]:
    """Each column that any layout names, taken from where a record's own layout has it. Of
    columns with the same name in one file, the first counts."""
    places: dict[str, dict[int, list[int]]] = {}
    for layout, names in layouts.items():
        for name in dict.fromkeys(n for n in names if n is not None and n not in POSITION_COLUMNS):
            places.setdefault(name, {}).setdefault(names.index(name), []).append(layout)
    return {
        name: F.coalesce(*[
            F.col(f"_c{place}") if len(own) == len(layouts) else F.when(F.col("_layout").isin(own), F.col(f"_c{place}"))
            for place, own in where.items()
        ])
        for name, where in places.items()
    }


def _header_cells(spark: SparkSession, path: str, most_cells: int) -> int:
    """How many cells to read of each record so that every file's header is read whole: one more than the
    commas of the longest header line allow, at most ``most_cells``. The lines are only looked through as text."""
    lines = spark.read.text(path).where("_metadata.file_block_start = 0 AND value != ''").select(
        F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_seq"), "value")
    first = cut_lineage(lines.groupBy("_file").agg(F.min("_seq").alias("_seq")))
    headers = join_checked(lines.select("_seq", "value"), first.select("_seq"), "_seq", "left_semi")
    quotes, commas = (F.length("value") - F.length(F.replace("value", F.lit(c))) for c in '",')
    # A header with an open quote goes on in the next line.
    cells = headers.agg(F.max(F.when(quotes % 2 == 0, commas + 2).otherwise(most_cells))).first()[0]
    return min(cells or most_cells, most_cells)


def read_csv_lines(spark: SparkSession, path: str, most_cells: int = MOST_CELLS) -> DataFrame:
    """Every record of the headed CSV files under ``path`` as text, with ``source_file``
    (the file's name, or its ``source_file=`` folder when written partitioned), ``line_no``
    (record position; the header is line 1) and ``_records``, how many the file has. A column
    that a file lacks is null there. A missing path fails naming it."""
    try:
        read_cells = _header_cells(spark, path, most_cells)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise FileNotFoundError(f"source not found: {path}") from exc
        raise
    cells = [f"_c{i}" for i in range(read_cells)]
    reader = spark.read.option("multiLine", "true").option("escape", '"').option("mode", "PERMISSIVE")
    # One cell more is declared than is read. Spark then fills up shorter records with nulls; it would
    # otherwise take each for malformed, with an error for every cell that the record lacks.
    reader = reader.option("columnPruning", "true").schema(", ".join(f"{c} string" for c in [*cells, "_unread"]))
    parsed = reader.csv(path)
    name = F.col("source_file" if "source_file" in parsed.columns else "_metadata.file_name")
    parsed = cut_lineage(parsed.select(
        name.alias("source_file"), F.col("_metadata.file_path").alias("_file"),
        # A multi-line file is read by one task, so the ids of its records are consecutive.
        F.monotonically_increasing_id().alias("_seq"), *cells,
    ))
    headers = cut_lineage(parsed.groupBy("_file").agg(F.min("_seq").alias("_seq"), (F.count("*") - 1).alias("_records")))
    few, names = fits_broadcast(headers), []
    for start in range(0, read_cells, CELLS_AT_ONCE):
        names.append(f"_names{start}")
        part = parsed.select("_seq", F.array(*cells[start : start + CELLS_AT_ONCE]).alias(names[-1]))
        headers = join_checked(part, headers, "_seq", known_small=few)
    headers = headers.select("_file", F.col("_seq").alias("_first"), "_records", F.concat(*names).alias("names"))
    headers = cut_lineage(headers.withColumn("_layout", F.xxhash64(F.array_join("names", "\n", ""))))
    layouts = {row["_layout"]: row["names"] for row in headers.select("_layout", "names").distinct().collect()}
    if read_cells == most_cells and any(names[-1] is not None for names in layouts.values()):
        raise ValueError(f"a file under {path} has {most_cells} columns or more")
    lines = join_checked(parsed, headers.drop("names"), "_file", known_small=few).where("_seq > _first")
    return lines.select(
        "source_file",
        (F.col("_seq") - F.col("_first") + 1).alias("line_no"),
        "_records",
        *[column.alias(name) for name, column in _by_name(layouts).items()],
    )


def csv_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data records of the delivered loan CSV files under ``path``: ``source_file``, ``line_no`` and every
    loan column as delivered text. Each file's totals lines are dropped here, once."""
    lines = read_csv_lines(spark, path)
    return lines.where(F.col("line_no") <= F.col("_records") + 1 - TOTALS_LINES).drop("_records")


def read_loan_csv(spark: SparkSession, path: str) -> DataFrame:
    """The data records with missing tokens as null."""
    data = csv_data_lines(spark, path)
    loan_cols = [c for c in data.columns if c not in POSITION_COLUMNS]
    return data.select(*POSITION_COLUMNS, *[missing_to_null(F.col(f"`{c}`")).alias(c) for c in loan_cols])


def write_loan_csv(lines: DataFrame, path: str) -> None:
    """Write delivered loan lines back as headed CSV, one file per ``source_file`` folder,
    records in ``line_no`` order, standard quoting, nulls as empty cells."""
    loan_cols = [c for c in lines.columns if c not in POSITION_COLUMNS]
    (
        lines.repartition("source_file").sortWithinPartitions("source_file", "line_no")
        .select("source_file", *loan_cols)
        .write.mode("overwrite").partitionBy("source_file")
        .option("header", "true").option("escape", '"').option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
