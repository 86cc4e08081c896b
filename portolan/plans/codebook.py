"""Code-book text files: line numbering, code lists and their history.

A code-book file holds ``value NAME`` blocks of ``code = 'label'`` entries,
with ``/* ... */`` comments in between. Which block an entry belongs to
depends on the order of lines, and a distributed line scan has no order, so
each file stays whole in one row: comments are removed, blocks are found
with one pattern and entries with another, all as Spark expressions that run
on the executors. Any number of files is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.relational import broadcast_if_bounded, identity_id

# Code-list names used in the files.
COUNTRY_FORMAT = "i94cntyl"
PORT_FORMAT = "$i94prtl"
MODE_FORMAT = "i94model"
STATE_FORMAT = "i94addrl"

# Purpose categories live only in a comment of the code book, so they are
# stated here: visa code -> label.
VISA_LABELS = {1: "Business", 2: "Pleasure", 3: "Student"}

# Catch-all state code for states outside the valid list.
OTHER_STATE = "99"

# A quoted string ('' is an escaped quote) or a /* comment */. Replacing every
# match with group 1 keeps quoted text and drops comments, including comments
# that contain quotes or semicolons.
COMMENT_OR_QUOTED = r"('[^']*+(?:''[^']*+)*+')|/\*(?s:.*?)\*/"

# A block: the keyword 'value' at the start of a line, the list name, then
# everything up to the first semicolon outside quotes (or the end of text).
BLOCK = r"(?im)^[ \t]*value[ \t]+(\$?[A-Za-z_][A-Za-z0-9_]*)((?:'[^']*+'|[^';]++)*+)(?:;|\z)"

# An entry: a bare integer or a quoted code, '=', and a quoted label.
ENTRY = r"(?<![\w'])('[^']*+'|[0-9]++)[ \t]*=[ \t]*'([^']*+(?:''[^']*+)*+)'"

# Blanks and tabs trimmed from codes and labels.
BLANKS = " \t"


def number_lines(files: DataFrame, content_col: str, id_cols: Sequence[str],
                 start: int = 0, stop: int | None = None) -> DataFrame:
    """One row per line of each text: ``(*id_cols, line_no, text)``.

    Lines split at LF; one CR right before the LF is removed, and a final line
    end does not start an extra empty line. Only zero-based line numbers in
    ``[start, stop)`` are kept; the range is cut from each file's line array
    before it is exploded, so lines outside it are never materialised.
    """
    content = F.col(content_col)
    lines = F.split(content, "\n", -1)
    n = F.size(lines) - F.when(content.endswith("\n") | (content == ""), 1).otherwise(0)
    upper = n if stop is None else F.least(n, F.lit(stop))
    length = F.greatest(upper - F.lit(start), F.lit(0))
    kept = F.slice(lines, F.lit(start + 1), length)
    exploded = files.select(
        *id_cols, F.size(lines).alias("_pieces"), F.posexplode(kept).alias("_i", "_line")
    )
    line_no = F.col("_i") + F.lit(start)
    ended_by_lf = line_no < F.col("_pieces") - 1
    return exploded.select(
        *id_cols,
        line_no.cast("int").alias("line_no"),
        F.when(ended_by_lf, F.regexp_replace("_line", "\r\\z", "")).otherwise(F.col("_line")).alias("text"),
    )


def raw_entries(files: DataFrame, keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """Entries with their raw tokens: ``(*keep, format, pos, raw_code, raw_label)``.

    ``raw_code`` is the code token as written (quotes included) and
    ``raw_label`` the text between the label's quotes, escapes untouched.
    """
    clean = F.regexp_replace(F.col("content"), COMMENT_OR_QUOTED, "$1")
    blocks = files.select(
        *keep,
        F.arrays_zip(
            F.regexp_extract_all(clean, F.lit(BLOCK), 1).alias("format"),
            F.regexp_extract_all(clean, F.lit(BLOCK), 2).alias("body"),
        ).alias("_blocks"),
    ).select(*keep, F.explode("_blocks").alias("_b"))
    entries = blocks.select(
        *keep,
        F.col("_b.format").alias("format"),
        F.arrays_zip(
            F.regexp_extract_all("_b.body", F.lit(ENTRY), 1).alias("code"),
            F.regexp_extract_all("_b.body", F.lit(ENTRY), 2).alias("label"),
        ).alias("_entries"),
    ).select(*keep, "format", F.posexplode("_entries").alias("pos", "_e"))
    return entries.select(
        *keep, "format", F.col("pos").cast("int").alias("pos"),
        F.col("_e.code").alias("raw_code"), F.col("_e.label").alias("raw_label"),
    )


def clean_code(raw_code):
    """Code without quotes, surrounding blanks removed; inner blanks and zeros kept."""
    return F.btrim(F.regexp_replace(raw_code, r"^'|'$", ""), F.lit(BLANKS))


def clean_label(raw_label):
    """Label with doubled quotes made single and surrounding blanks removed."""
    return F.btrim(F.replace(raw_label, F.lit("''"), F.lit("'")), F.lit(BLANKS))


def extract_code_lists(files: DataFrame, keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """Every entry of every code list: ``(*keep, format, pos, code, label)``.

    ``format`` is the list name as written (``$`` included) and ``pos`` the
    entry's order within its block from 0. Entries inside comments, such as
    the purpose categories, give no rows. CRLF and LF files give the same rows.
    """
    return raw_entries(files, keep).select(
        *keep, "format", "pos",
        clean_code(F.col("raw_code")).alias("code"),
        clean_label(F.col("raw_label")).alias("label"),
    )


def _strip_note(state):
    return F.btrim(F.regexp_replace(state, r"\s*\([^()]*\)\s*$", ""), F.lit(" "))


def port_labels(entries: DataFrame) -> DataFrame:
    """Port entries split into clean ``(file_id, pos, port_code, port_city, port_state)``.

    City: text before the first comma, trimmed (the whole label without a
    comma). State: text after the last comma, trimmed, without a trailing
    note such as ``(BPS)``; NULL when the label has no comma.
    """
    label = F.col("label")
    has_comma = label.contains(",")
    return entries.where(F.col("format") == PORT_FORMAT).select(
        "file_id", "pos",
        F.col("code").alias("port_code"),
        F.btrim(F.substring_index(label, ",", 1), F.lit(" ")).alias("port_city"),
        F.when(has_comma, _strip_note(F.substring_index(label, ",", -1))).alias("port_state"),
    )


def classify_entries(entries: DataFrame) -> DataFrame:
    """Add ``status``: invalid, collapsed, unassigned or valid, from the label prefix."""
    label = F.col("label")
    status = (
        F.when(label.startswith("INVALID"), "invalid")
        .when(label.startswith("Collapsed"), "collapsed")
        .when(label.startswith("No ") & label.contains("Code ("), "unassigned")
        .otherwise("valid")
    )
    return entries.withColumn("status", status)


def file_order(files: DataFrame) -> DataFrame:
    """Files with their sequence number and predecessor, by arrival then id.

    ``seq`` counts from 0 without gaps, over any number of files.
    """
    order = [F.col("received_at").asc_nulls_first(), F.col("file_id").asc_nulls_first()]
    numbered = identity_id(files.select("file_id", "received_at"), order, "seq")
    before = numbered.select((F.col("seq") + 1).alias("seq"), F.col("file_id").alias("prev_file_id"))
    return numbered.join(before, "seq", "left").select("file_id", "received_at", "seq", "prev_file_id")


def first_entry_per_code(entries: DataFrame, keys: Sequence[str] = ("file_id", "format", "code")) -> DataFrame:
    """One entry per ``keys``: the one with the lowest ``pos``."""
    keys = list(keys)
    return entries.groupBy(*keys).agg(F.min_by("label", "pos").alias("label"))


def current_code_book(entries: DataFrame, files: DataFrame) -> DataFrame:
    """The current label of every code: ``(format, code, label, file_id)``.

    The entry comes from the latest file listing the code (arrival time, then
    id); within that file the lowest ``pos`` wins. Codes dropped later keep
    their last label. An aggregate per code, not a window.
    """
    dated = entries.join(broadcast_if_bounded(files.select("file_id", "received_at")), "file_id")
    pick = F.struct("received_at", "file_id", (-F.col("pos")).alias("neg_pos"))
    best = dated.groupBy("format", "code").agg(
        F.max_by(F.struct("label", "file_id"), pick).alias("_best")
    )
    return best.select("format", "code", F.col("_best.label").alias("label"),
                       F.col("_best.file_id").alias("file_id"))


def code_book_diff(entries: DataFrame, files: DataFrame) -> DataFrame:
    """What each file adds, removes or relabels against the file before it.

    ``(file_id, format, code, change, old_label, new_label)``; the first file
    gives no rows. Each entry list is reduced to one label per code (lowest
    ``pos``), then a file's list meets its predecessor's in one outer join.
    """
    order = file_order(files).where(F.col("prev_file_id").isNotNull()).select("file_id", "prev_file_id")
    order = broadcast_if_bounded(order)
    firsts = first_entry_per_code(entries)
    current = firsts.join(order.select("file_id"), "file_id").withColumnRenamed("label", "new_label")
    previous = (
        firsts.withColumnRenamed("file_id", "prev_file_id")
        .join(order, "prev_file_id")
        .select("file_id", "format", "code", F.col("label").alias("old_label"))
    )
    both = current.join(previous, ["file_id", "format", "code"], "full_outer")
    change = (
        F.when(F.col("old_label").isNull(), "added")
        .when(F.col("new_label").isNull(), "removed")
        .when(F.col("old_label") != F.col("new_label"), "relabelled")
    )
    return both.select("file_id", "format", "code", change.alias("change"), "old_label",
                       "new_label").where(F.col("change").isNotNull())


def port_label_history(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Versions of each port code's label across files, one row per unchanged stretch.

    Consecutive files listing a code with the same label form a version; a
    file that drops the code or changes its label ends it, and a code that
    returns starts a new one. ``(port_code, label, valid_from, valid_to,
    first_file_id)``; ``valid_to`` is NULL while the latest file has the code.
    A per-code window over at most one row per file.
    """
    order = broadcast_if_bounded(file_order(files))
    ports = first_entry_per_code(entries.where(F.col("format") == PORT_FORMAT))
    seq = ports.join(order, "file_id").select(
        F.col("code").alias("port_code"), "label", "seq", "file_id", "received_at"
    )
    w = Window.partitionBy("port_code").orderBy("seq")
    starts = (
        (F.lag("seq").over(w).isNull())
        | (F.lag("seq").over(w) != F.col("seq") - 1)
        | (F.lag("label").over(w) != F.col("label"))
    )
    flagged = seq.withColumn("_start", starts.cast("int"))
    versioned = flagged.withColumn("_version", F.sum("_start").over(w))
    spans = versioned.groupBy("port_code", "_version").agg(
        F.first("label").alias("label"),
        F.min("seq").alias("_first_seq"),
        F.max("seq").alias("_last_seq"),
        F.min_by("received_at", "seq").alias("valid_from"),
        F.min_by("file_id", "seq").alias("first_file_id"),
    )
    ends = order.select(F.col("seq").alias("_end_seq"), F.col("received_at").alias("valid_to"))
    return spans.join(ends, spans["_last_seq"] + 1 == ends["_end_seq"], "left").select(
        "port_code", "label", "valid_from", "valid_to", "first_file_id"
    )


def shipped_port_rows(files: DataFrame) -> DataFrame:
    """Port rows as the shipped comma file has them, raw quirks kept.

    ``(file_id, _c0, port_code, port_city, port_state)``: code with blanks
    then quotes removed (a blank inside the quotes stays); label with quotes
    then blanks removed from both ends, doubled quotes inside left doubled;
    city before the first comma and state after the last comma, untrimmed;
    a label without a comma is both.
    """
    ports = raw_entries(files).where(F.col("format") == PORT_FORMAT)
    code = F.btrim(F.btrim(F.col("raw_code"), F.lit(BLANKS)), F.lit("'"))
    quoted = F.concat(F.lit("'"), F.col("raw_label"), F.lit("'"))
    label = F.btrim(F.btrim(quoted, F.lit("'")), F.lit(BLANKS))
    return ports.select(
        "file_id",
        F.col("pos").cast("bigint").alias("_c0"),
        code.alias("port_code"),
        F.substring_index(label, ",", 1).alias("port_city"),
        F.substring_index(label, ",", -1).alias("port_state"),
    )
