"""Code-book jobs: lines, code lists, port labels, history and the port file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.jobs import inputs
from portolan.plans import codebook
from portolan.session import output_root
from portolan.sources.files import sink_csv

# The zero-based, half-open line range that holds the port list in the
# shipped code book.
PORT_LINES_START = 303
PORT_LINES_STOP = 962

# DuckDB forms of the code-book patterns (no possessive quantifiers or
# look-behind there); they find the same blocks and entries.
# Each is written as a SQL string body, quotes doubled.
_COMMENT_OR_QUOTED_RE2 = r"('[^']*(?:''[^']*)*')|/\*(?s:.*?)\*/".replace("'", "''")
_BLOCK_RE2 = r"(?im)^[ \t]*value[ \t]+(\$?[A-Za-z_][A-Za-z0-9_]*)((?:'[^']*'|[^';])*)(?:;|\z)".replace("'", "''")
_ENTRY_RE2 = r"(?:^|[^\w'])('[^']*'|[0-9]+)[ \t]*=[ \t]*'([^']*(?:''[^']*)*)'".replace("'", "''")
_BLANKS = "' ' || chr(9)"

LABEL_FILE_LINES_SQL = f"""
WITH s AS (SELECT file_id, string_split(content, chr(10)) AS l,
                  len(string_split(content, chr(10)))
                    - CASE WHEN content LIKE '%' || chr(10) OR content = '' THEN 1 ELSE 0 END AS n
           FROM label_files),
u AS (SELECT file_id, l, n, unnest(range(len(l))) AS i FROM s)
SELECT file_id, CAST(i AS INTEGER) AS line_no,
       CASE WHEN i < len(l) - 1 THEN regexp_replace(l[i + 1], '\\r$', '') ELSE l[i + 1] END AS text
FROM u WHERE i < n AND i >= {PORT_LINES_START} AND i < {PORT_LINES_STOP}
"""

RAW_ENTRIES_SQL = f"""
SELECT file_id, format, CAST(pos AS INTEGER) AS pos, raw_code, raw_label
FROM (SELECT file_id, format,
             unnest(regexp_extract_all(body, '{_ENTRY_RE2}', 1)) AS raw_code,
             unnest(regexp_extract_all(body, '{_ENTRY_RE2}', 2)) AS raw_label,
             unnest(range(len(regexp_extract_all(body, '{_ENTRY_RE2}', 1)))) AS pos
      FROM (SELECT file_id,
                   unnest(regexp_extract_all(c, '{_BLOCK_RE2}', 1)) AS format,
                   unnest(regexp_extract_all(c, '{_BLOCK_RE2}', 2)) AS body
            FROM (SELECT file_id, regexp_replace(content, '{_COMMENT_OR_QUOTED_RE2}', '\\1', 'g') AS c
                  FROM label_files) f) b) e
"""

EXTRACT_CODE_LISTS_SQL = f"""
SELECT file_id, format, pos,
       trim(regexp_replace(raw_code, '^''|''$', '', 'g'), {_BLANKS}) AS code,
       trim(replace(raw_label, '''''', ''''), {_BLANKS}) AS label
FROM ({RAW_ENTRIES_SQL}) r
"""

EXTRACT_PORT_LABELS_SQL = f"""
SELECT file_id, pos, code AS port_code,
       trim(split_part(label, ',', 1), ' ') AS port_city,
       CASE WHEN contains(label, ',') THEN
            trim(regexp_replace(string_split(label, ',')[-1], '\\s*\\([^()]*\\)\\s*$', ''), ' ')
       END AS port_state
FROM ({EXTRACT_CODE_LISTS_SQL}) e
WHERE format = '$i94prtl'
"""

CLASSIFY_CODE_ENTRIES_SQL = f"""
SELECT file_id, format, pos, code, label,
       CASE WHEN starts_with(label, 'INVALID') THEN 'invalid'
            WHEN starts_with(label, 'Collapsed') THEN 'collapsed'
            WHEN starts_with(label, 'No ') AND contains(label, 'Code (') THEN 'unassigned'
            ELSE 'valid' END AS status
FROM ({EXTRACT_CODE_LISTS_SQL}) e
"""

CURRENT_CODE_BOOK_SQL = f"""
SELECT format, code, arg_max_null(label, (received_at, e.file_id, -pos)) AS label,
       arg_max_null(e.file_id, (received_at, e.file_id, -pos)) AS file_id
FROM ({EXTRACT_CODE_LISTS_SQL}) e JOIN label_files f ON f.file_id = e.file_id
GROUP BY format, code
"""

_FIRSTS_SQL = f"""
SELECT file_id, format, code, arg_min_null(label, pos) AS label
FROM ({EXTRACT_CODE_LISTS_SQL}) e GROUP BY 1, 2, 3
"""

_FILE_ORDER_SQL = """
SELECT file_id, received_at, row_number() OVER (ORDER BY received_at, file_id) AS seq,
       lag(file_id) OVER (ORDER BY received_at, file_id) AS prev_file_id
FROM label_files
"""

CODE_BOOK_DIFF_SQL = f"""
WITH firsts AS ({_FIRSTS_SQL}), o AS ({_FILE_ORDER_SQL}),
cur AS (SELECT f.file_id, f.format, f.code, f.label FROM firsts f JOIN o ON o.file_id = f.file_id
        WHERE o.prev_file_id IS NOT NULL),
prev AS (SELECT o.file_id, f.format, f.code, f.label FROM firsts f JOIN o ON o.prev_file_id = f.file_id)
SELECT coalesce(cur.file_id, prev.file_id) AS file_id, coalesce(cur.format, prev.format) AS format,
       coalesce(cur.code, prev.code) AS code,
       CASE WHEN prev.label IS NULL THEN 'added' WHEN cur.label IS NULL THEN 'removed'
            ELSE 'relabelled' END AS change,
       prev.label AS old_label, cur.label AS new_label
FROM cur FULL OUTER JOIN prev
  ON cur.file_id = prev.file_id AND cur.format = prev.format AND cur.code = prev.code
WHERE prev.label IS NULL OR cur.label IS NULL OR prev.label <> cur.label
"""

PORT_LABEL_HISTORY_SQL = f"""
WITH firsts AS ({_FIRSTS_SQL}), o AS ({_FILE_ORDER_SQL}),
p AS (SELECT f.code AS port_code, f.label, o.seq, o.file_id, o.received_at
      FROM firsts f JOIN o ON o.file_id = f.file_id WHERE f.format = '$i94prtl'),
flagged AS (SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR lag(seq) OVER w <> seq - 1
                            OR lag(label) OVER w <> label THEN 1 ELSE 0 END AS s
            FROM p WINDOW w AS (PARTITION BY port_code ORDER BY seq)),
v AS (SELECT *, sum(s) OVER (PARTITION BY port_code ORDER BY seq) AS version FROM flagged),
spans AS (SELECT port_code, version, any_value(label) AS label, max(seq) AS last_seq,
                 arg_min_null(received_at, seq) AS valid_from, arg_min_null(file_id, seq) AS first_file_id
          FROM v GROUP BY 1, 2)
SELECT port_code, label, valid_from, o.received_at AS valid_to, first_file_id
FROM spans LEFT JOIN o ON o.seq = spans.last_seq + 1
"""

EXPORT_PORT_LOCATIONS_CSV_SQL = f"""
SELECT file_id, CAST(pos AS BIGINT) AS _c0,
       trim(trim(raw_code, {_BLANKS}), '''') AS port_code,
       split_part(trim(trim(concat('''', raw_label, ''''), ''''), {_BLANKS}), ',', 1) AS port_city,
       string_split(trim(trim(concat('''', raw_label, ''''), ''''), {_BLANKS}), ',')[-1] AS port_state
FROM ({RAW_ENTRIES_SQL}) r WHERE format = '$i94prtl'
"""


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return codebook.extract_code_lists(inputs.label_files(spark, data_dir))


def label_file_lines(spark: SparkSession, data_dir: str, start: int = PORT_LINES_START,
                     stop: int = PORT_LINES_STOP) -> DataFrame:
    """Numbered lines of each code-book file within the port-list line range."""
    files = inputs.label_files(spark, data_dir)
    return codebook.number_lines(files, "content", ["file_id"], start, stop)


def extract_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every code list of every code-book file, one row per entry."""
    return _entries(spark, data_dir)


def extract_port_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's port list as clean port code, city and state."""
    return codebook.port_labels(_entries(spark, data_dir))


def classify_code_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code-book entry marked valid, invalid, collapsed or unassigned."""
    return codebook.classify_entries(_entries(spark, data_dir))


def current_code_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current label of every code: the one in the latest file listing it."""
    files = inputs.label_files(spark, data_dir)
    return codebook.current_code_book(_entries(spark, data_dir), files)


def code_book_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each code-book file adds, removes or relabels against the one before."""
    files = inputs.label_files(spark, data_dir)
    return codebook.code_book_diff(_entries(spark, data_dir), files)


def port_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each port code's label history, one row per unchanged stretch."""
    files = inputs.label_files(spark, data_dir)
    return codebook.port_label_history(_entries(spark, data_dir), files)


def export_port_locations_csv(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Derive the port file from each code book, raw quirks kept, and write it.

    Writes one comma file per code-book file (a folder per ``file_id``),
    with a header, a leading row index and blanks kept in values, rows in
    block order. Returns the rows written.
    """
    rows = codebook.shipped_port_rows(inputs.label_files(spark, data_dir))
    path = out_dir or f"{output_root(spark, data_dir)}/port_locations_csv"
    ordered = rows.repartition("file_id").sortWithinPartitions("file_id", "_c0")
    sink_csv(ordered, path, index_column="_c0", partition_by=["file_id"])
    return rows.select("file_id", "_c0", "port_code", "port_city", "port_state")
