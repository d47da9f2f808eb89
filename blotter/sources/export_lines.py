"""Raw CSV export files, read as text lines and turned into records and fields.

The export files arrive as ``(file_name, line_no, line)`` rows. A CSV record may
span lines when a quoted field holds a line break. Whether a line starts inside
such a field depends on the lines before it, but only lines with quotes change
that. Two flags of each of those lines are therefore followed through its file, and
the lines where a break opens or closes bound the records that span lines. The lines of
those records are marked in a bit table of fixed size that every task gets. Only marked
lines are shuffled, however many there are.

A field is quoted when it starts with a quote; a quote elsewhere is plain text, as in
Python's CSV reader. All of this runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.joins import join_with_small, materialise_small

# Lines per chunk when following and ranking lines with quotes; bounds one window partition.
CHUNK_LINES = 1 << 16

# 64-bit words of the table that marks lines of spanning records. Lines share bits by chance,
# so when a hundredth of the bits are set, a hundredth of the other lines is shuffled too.
MARK_WORDS = 1 << 20

# The inside of a quoted field, where a doubled quote stands for one.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'

# One field with the comma before it; text after a closing quote belongs to the field.
_FIELD = rf'\G,("{_QUOTED}(?:"[^,]*+)?|[^,]*+)'

# A line that ends inside a quoted field: whole fields, then one left open.
_LEFT_OPEN = rf'\A(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+"{_QUOTED}\z'

# Header names of the report and model jobs and the column each becomes.
EXPORT_HEADER_COLUMNS = {
    "ID": "id",
    "Date": "date_raw",
    "Primary Type": "primary_type",
    "Location Description": "location_description",
    "Arrest": "arrest",
    "Domestic": "domestic",
    "District": "district",
    "Year": "year",
}


def _follow(flags: DataFrame, group: list[str], order: str) -> DataFrame:
    """Compose the steps of each group in order.

    A step says whether text ends inside quotes when it starts outside
    (``opens``) or inside (``stays``) them. Added are ``to_opens`` and
    ``to_stays``, the same for everything from the group's start to this row.
    A step with equal flags forgets what came before; one with ``opens`` alone
    swaps the two states.
    """
    so_far = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swaps = F.sum((F.col("opens") & ~F.col("stays")).cast("int")).over(so_far)
    counted = flags.withColumn("swaps", swaps)
    fixed = F.when(F.col("opens") == F.col("stays"), F.struct("opens", "swaps"))
    last = counted.withColumn("fixed", F.last(fixed, ignorenulls=True).over(so_far))
    odd = (F.col("swaps") - F.coalesce("fixed.swaps", F.lit(0))) % 2 == 1
    return last.select(
        *flags.columns,
        (F.coalesce("fixed.opens", F.lit(False)) != odd).alias("to_opens"),
        (F.coalesce("fixed.opens", F.lit(True)) != odd).alias("to_stays"),
    )


def quote_borders(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """The lines at which a quoted line break opens or closes: ``file_name, line_no, chunk``.

    Lines with quotes are followed inside chunks of ``chunk_lines`` lines, then
    chunk by chunk, so one task never follows a whole large file.
    """
    line = F.col("line")
    steps = lines.where(line.contains('"')).select(
        "file_name",
        "line_no",
        F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("chunk"),
        line.rlike(_LEFT_OPEN).alias("opens"),
        F.concat(F.lit('"'), line).rlike(_LEFT_OPEN).alias("stays"),
    )
    inside = _follow(steps, ["file_name", "chunk"], "line_no")
    chunks = inside.groupBy("file_name", "chunk").agg(
        F.max_by("to_opens", "line_no").alias("opens"), F.max_by("to_stays", "line_no").alias("stays")
    )
    in_order = Window.partitionBy("file_name").orderBy("chunk")
    starts = _follow(chunks, ["file_name"], "chunk").select(
        "file_name", "chunk", F.lag("to_opens", 1, False).over(in_order).alias("starts_open")
    )
    after = F.when(F.col("starts_open"), F.col("to_stays")).otherwise(F.col("to_opens"))
    before = F.lag("after").over(Window.partitionBy("file_name", "chunk").orderBy("line_no"))
    return (
        inside.join(starts, ["file_name", "chunk"])
        .withColumn("after", after)
        .withColumn("before", F.coalesce(before, F.col("starts_open")))
        .where(F.col("before") != F.col("after"))
        .select("file_name", "line_no", "chunk")
    )


def assemble_records(lines: DataFrame, chunk_lines: int | None = None) -> DataFrame:
    """Join physical lines into CSV records.

    Input columns ``file_name``, ``line_no``, ``line``. A trailing carriage
    return belongs to the line ending and is removed. Output: one row per record
    with ``file_name``, ``line_no`` (of the record's first line) and ``record``
    (its lines joined by ``\\n``). Empty lines become empty records.

    The lines at which quoted line breaks open and close are ranked per file;
    consecutive pairs of them bound the records that span lines. Only the lines of
    those records are regrouped. ``chunk_lines`` sets the line range ranked by one
    task (default 65,536).
    """
    line = F.col("line")
    base = lines.select(
        "file_name",
        "line_no",
        F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line).alias("line"),
    )
    odd_lines, _ = materialise_small(quote_borders(base, chunk_lines or CHUNK_LINES))
    # Rank those lines per file in two levels, so that even a file full of
    # them is ranked by many tasks: counts per (file, chunk of lines), a running
    # total over each file's chunks, then row numbers inside each chunk.
    per_chunk = odd_lines.groupBy("file_name", "chunk").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_chunk.select(
        "file_name",
        "chunk",
        F.coalesce(
            F.sum("n").over(
                Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("before"),
    )
    odd = odd_lines.join(offsets, ["file_name", "chunk"]).select(
        "file_name",
        "line_no",
        (
            F.col("before")
            + F.row_number().over(Window.partitionBy("file_name", "chunk").orderBy("line_no"))
        ).alias("k"),
    )
    opens = odd.filter(F.col("k") % 2 == 1).select("file_name", F.col("line_no").alias("start"), "k")
    closes = odd.filter(F.col("k") % 2 == 0).select("file_name", F.col("line_no").alias("end"), (F.col("k") - 1).alias("k"))
    spans, _ = materialise_small(opens.join(closes, ["file_name", "k"], "left").select("file_name", "start", "end"))

    # A quote left open runs to the end of its file.
    if spans.where("end IS NULL").head(1):
        last = base.groupBy("file_name").agg(F.max("line_no").alias("last"))
        spans = spans.join(last, "file_name").select("file_name", "start", F.coalesce("end", "last").alias("end"))
    members = spans.select("file_name", F.col("start").alias("record_start"), F.explode(F.sequence("start", "end")).alias("line_no"))
    marked, others = mark_members(base, members)
    first = F.coalesce("record_start", "line_no")
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "line"))).getField("line")
    joined = marked.join(members, ["file_name", "line_no"], "left").groupBy("file_name", first.alias("first"))
    joined = joined.agg(F.array_join(in_order, "\n").alias("record"))
    return others.select("file_name", "line_no", F.col("line").alias("record")).union(joined)


def mark_members(lines: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into those that may be among ``members``, and those that are not."""
    place = F.xxhash64("file_name", "line_no")
    bit = F.expr("shiftleft(1L, int(shiftrightunsigned(place, 58)))")
    word = F.pmod("place", F.lit(MARK_WORDS)).alias("word")
    words = members.select(place.alias("place")).groupBy(word).agg(F.bit_or(bit).alias("bits"))
    looked_up = lines.withColumn("place", place).withColumn("word", word).join(F.broadcast(words), "word", "left")
    hit = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return looked_up.where(hit).select(lines.columns), looked_up.where(~hit).select(lines.columns)


def unquote(field: Column) -> Column:
    """A field as CSV reads it: one that starts with a quote loses that quote and the
    closing one, and its doubled quotes collapse; other fields stay as written."""
    parts = rf'(?s)\A"({_QUOTED})"?(.*)\z'
    inner = F.replace(F.regexp_extract(field, parts, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, parts, 2))).otherwise(field)


def split_raw_fields(record: Column | str) -> Column:
    """Quote-aware split of a CSV record into its fields as written (still quoted).

    An empty record gives an empty array. Fields are unquoted only when read,
    with :func:`field_at`, so a job pays for the fields it uses.
    """
    rec = F.col(record) if isinstance(record, str) else record
    fields = F.regexp_extract_all(F.concat(F.lit(","), rec), F.lit(_FIELD), 1)
    return F.when(rec == "", F.array().cast("array<string>")).otherwise(fields)


def split_fields(record: Column | str) -> Column:
    """Quote-aware split of a CSV record into an array of unquoted field texts."""
    return F.transform(split_raw_fields(record), unquote)


def field_at(fields: Column | str, index: Column | int) -> Column:
    """The unquoted field at a 0-based position of a raw field array; null past the end."""
    arr = F.col(fields) if isinstance(fields, str) else fields
    return unquote(F.get(arr, index))


def split_records(records: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the ``fields`` of each record as written (see :func:`field_at`)."""
    # The split runs once per record inside a generator: filters and keys that
    # read the fields then use the produced array instead of being rewritten to
    # split the record again for every reference.
    return records.select(*keep, F.inline(F.array(F.struct(split_raw_fields("record").alias("fields")))))


def export_records(lines: DataFrame) -> DataFrame:
    """Records of export lines: ``file_name``, ``line_no`` and ``fields``."""
    return split_records(assemble_records(lines), "file_name", "line_no")


def counted_records(records: DataFrame, min_fields: int) -> DataFrame:
    """Records as the count jobs keep them.

    Empty records, every header copy (first field exactly ``ID``) and records
    with fewer than ``min_fields`` fields are dropped.
    """
    return records.filter(
        (F.size("fields") >= F.lit(max(min_fields, 1))) & (field_at("fields", 0) != F.lit("ID"))
    )


def count_job_records(lines: DataFrame, min_fields: int) -> DataFrame:
    """Records of export lines as the count jobs keep them."""
    return counted_records(export_records(lines), min_fields)


def positional_field(lines: DataFrame, index: int) -> DataFrame:
    """One field by 0-based position, as the count jobs read it.

    Output ``file_name``, ``line_no`` (first line of the record) and ``field``,
    the raw field text, unquoted and unstripped.
    """
    return count_job_records(lines, index + 1).select(
        "file_name", "line_no", field_at("fields", index).alias("field")
    )


def bind_headers(lines: DataFrame, records: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Attach each file's header line and the position of every required name to its records.

    The header is the first line of each file, taken with an aggregate over the
    lines (one row per file), checkpointed and counted, and broadcast when that
    count is small. Fails when a file lacks a required name.
    """
    columns = columns or EXPORT_HEADER_COLUMNS
    headers = (
        lines.groupBy("file_name")
        .agg(F.min("line_no").alias("header_line"), F.min_by("line", "line_no").alias("header"))
        .select(
            "file_name",
            "header_line",
            *[
                (F.array_position(split_fields(F.regexp_replace("header", "\r$", "")), name) - 1)
                .cast("int")
                .alias(f"pos_{col}")
                for name, col in columns.items()
            ],
        )
    )
    headers, _ = materialise_small(headers)
    lacking = headers.filter(F.least(*[F.col(f"pos_{c}") for c in columns.values()]) < 0).select("file_name")
    missing = lacking.head(1)
    if missing:
        raise ValueError(f"export file {missing[0]['file_name']} lacks a required header name")
    return join_with_small(records, headers, ["file_name"])


def named_fields(columns: dict[str, str]) -> list[Column]:
    """The required fields of records bound to their header, empty ones as null."""

    def field(col: str) -> Column:
        value = field_at("fields", F.col(f"pos_{col}"))
        return F.when(value != "", value).alias(col)

    return [field(col) for col in columns.values()]


def read_incident_export(lines: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Read export files by header name into text columns, as the report jobs load them.

    The first line of each file is its header; later header copies are
    ordinary records. Fields bind by header name per file, so files may order
    their columns differently. Missing fields of short records and empty fields
    are null; values are not trimmed. Fails when a file lacks a required name.
    """
    columns = columns or EXPORT_HEADER_COLUMNS
    bound = bind_headers(lines, export_records(lines), columns).filter(
        (F.col("line_no") != F.col("header_line")) & (F.size("fields") > 0)
    )
    return bound.select("file_name", "line_no", *named_fields(columns))
