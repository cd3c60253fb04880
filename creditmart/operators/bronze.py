"""Bronze: the delivered loan lines, typed, with totals lines and re-sent copies removed.

A delivered file ends with two totals lines, and some lines arrive twice. Both show in the
positions alone: one pass over the two narrow position columns sums them up, 64 lines of a file
to a row, in a bit for each line that arrived and one for each that arrived an even number of
times. From this small table come the cut-off of each file and the lines that were re-sent. Only
those lines are shuffled to keep one copy; all others go straight through, however large their file.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.functions.parsing import missing_to_null_sql, plain_decimal_float_sql, quoted
from creditmart.operators.joins import BROADCAST_ROW_LIMIT, join_checked
from creditmart.operators.ranking import running_totals
from creditmart.schema import BRONZE_COLUMNS, FLOAT_COLUMNS
from creditmart.session import cut_lineage
from creditmart.sources.tables import POSITION_COLUMNS, loan_columns


#: Lines of a file that one row of :func:`position_blocks` covers, one for each bit of a long.
BLOCK_LINES = 64


def position_blocks(raw: DataFrame) -> DataFrame:
    """Which lines arrived, and which may have arrived more than once: ``source_file``, ``_block``,
    ``_seen`` and ``_again``, both with a bit for each line of the block. The table is stored."""
    positions = raw.select(
        "source_file",
        F.floor(F.col("line_no") / BLOCK_LINES).alias("_block"),
        F.expr(f"shiftleft(1L, int(pmod(line_no, {BLOCK_LINES})))").alias("_bit"),
    )
    blocks = positions.groupBy("source_file", "_block").agg(
        F.bit_or("_bit").alias("_seen"), F.bit_xor("_bit").alias("_odd"), F.count("*").alias("_lines"))
    even = F.col("_seen").bitwiseAND(F.bitwise_not("_odd"))
    extra = F.col("_lines") - F.bit_count("_seen")
    # One more arrival for each even line explains all copies, or else some line came three times or more.
    return cut_lineage(blocks.select("source_file", "_block", "_seen", F.when(extra == F.bit_count(even), even).otherwise(F.col("_seen")).alias("_again")))


def file_cutoffs(blocks: DataFrame) -> DataFrame:
    """Per source file, ``_cut``: the second-highest line that arrived; lines below it are data.

    Files with fewer than two lines have no data lines and no row.
    """
    def highest(bits: Column) -> Column:
        return F.when(bits != 0, F.length(F.bin(bits)) - 1)

    first = highest(F.col("_seen"))
    second = highest(F.expr("_seen & ~shiftleft(1L, length(bin(_seen)) - 1)"))
    top = blocks.select("source_file", F.explode(F.array(first, second)).alias("_place"), "_block").where("_place IS NOT NULL")
    top = top.select("source_file", (F.col("_block") * BLOCK_LINES + F.col("_place")).alias("_line"))
    last = top.groupBy("source_file").agg(F.max("_line").alias("_last"))
    return top.join(last, "source_file").where("_line < _last").groupBy("source_file").agg(F.max("_line").alias("_cut"))


def data_lines(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct (source_file, line_no) that is not one of its file's two
    last positions, with the position columns and ``columns`` (all loan columns if None).
    """
    wanted = loan_columns(raw) if columns is None else [c for c in columns if c in raw.columns]
    blocks = position_blocks(raw)
    lines = join_checked(raw.select(*POSITION_COLUMNS, *wanted), cut_lineage(file_cutoffs(blocks)), "source_file")
    lines = lines.where(F.col("line_no") < F.col("_cut")).drop("_cut")
    return one_copy(lines, _resent(blocks))


def delivered_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct (source_file, line_no), totals lines included, with all columns."""
    return one_copy(raw, _resent(position_blocks(raw)))


def _resent(blocks: DataFrame) -> DataFrame:
    return blocks.where("_again != 0").select("source_file", "_block", "_again")


def one_copy(lines: DataFrame, again: DataFrame) -> DataFrame:
    """Keep one copy of each line. Lines outside ``again`` aren't shuffled, as long as that table can be
    broadcast; beyond that all lines are."""
    held = again.limit(BROADCAST_ROW_LIMIT + 1).count()
    if not held:
        return lines
    if held > BROADCAST_ROW_LIMIT:
        return lines.dropDuplicates(list(POSITION_COLUMNS))
    marked = lines.withColumn("_block", F.floor(F.col("line_no") / BLOCK_LINES))
    marked = marked.join(F.broadcast(again), ["source_file", "_block"], "left")
    resent = F.coalesce(F.expr(f"_again & shiftleft(1L, int(pmod(line_no, {BLOCK_LINES})))") != 0, F.lit(False))
    once, copies = marked.where(~resent).select(lines.columns), marked.where(resent).select(lines.columns)
    return once.unionByName(copies.dropDuplicates(list(POSITION_COLUMNS)))


def head_lines(raw: DataFrame, n: int, columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` distinct positions in (source_file, line_no) order, totals lines included.

    Positions are ranked with a distributed running count, so which lines are kept does
    not depend on partitioning or file splits.
    """
    wanted = loan_columns(raw) if columns is None else [c for c in columns if c in raw.columns]
    positions = raw.select(*POSITION_COLUMNS).distinct()
    ranked = running_totals(positions, [], list(POSITION_COLUMNS), out="_rank")
    kept = ranked.where(F.col("_rank") <= F.lit(n)).select(*POSITION_COLUMNS)
    narrowed = raw.select(*POSITION_COLUMNS, *wanted)
    # ``kept`` holds at most n rows, a bound known before the job runs.
    lines = join_checked(narrowed, kept, list(POSITION_COLUMNS), "left_semi", known_small=n <= BROADCAST_ROW_LIMIT)
    return lines.dropDuplicates(list(POSITION_COLUMNS))


def whitelisted(columns: Sequence[str], whitelist: Sequence[str] = BRONZE_COLUMNS) -> list[str]:
    """Whitelisted columns present in ``columns``, in whitelist order."""
    present = set(columns)
    return [c for c in whitelist if c in present]


def warn_absent(columns: Sequence[str], whitelist: Sequence[str] = BRONZE_COLUMNS) -> list[str]:
    """Warn about whitelisted columns that the source lacks; returns them."""
    present = set(columns)
    absent = [c for c in whitelist if c not in present]
    if absent:
        warnings.warn(f"whitelisted columns absent from the source: {', '.join(absent)}", UserWarning, stacklevel=2)
    return absent


def type_cells(lines: DataFrame, keep: Sequence[str] = (), whitelist: Sequence[str] = BRONZE_COLUMNS) -> DataFrame:
    """Bronze typing of delivered cells, keeping the whitelisted columns present in whitelist order.

    A cell equal to a missing token is null. Float columns hold the cell read as a plain
    decimal number at single precision, else null; text columns keep the cell unchanged.
    Columns in ``keep`` (such as the file position) are carried first.
    """
    types = {f.name: f.dataType.simpleString() for f in lines.schema.fields}
    texts = lines.select(*keep, *[
        F.col(c) if types[c] == "string" else F.col(c).cast("string").alias(c)
        for c in whitelisted(lines.columns, whitelist)
    ])
    exprs = []
    for c in whitelisted(lines.columns, whitelist):
        # No missing token is a plain decimal number, so float cells need no token check.
        sql = plain_decimal_float_sql(quoted(c)) if c in FLOAT_COLUMNS else missing_to_null_sql(c)
        exprs.append(F.expr(sql).alias(c))
    return texts.select(*keep, *exprs)


def bronze_lines(raw: DataFrame, keep_position: bool = True, sample_size: int | None = None) -> DataFrame:
    """Typed Bronze rows of the delivered lines.

    With ``sample_size`` N > 0, the first N distinct lines in file order (development
    mode, totals lines not removed); otherwise every data line.
    """
    wanted = whitelisted(raw.columns)
    if sample_size:
        lines = head_lines(raw, sample_size, wanted)
    else:
        lines = data_lines(raw, wanted)
    keep = list(POSITION_COLUMNS) if keep_position else []
    return type_cells(lines, keep=keep)
