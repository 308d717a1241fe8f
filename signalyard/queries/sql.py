"""Shared SQL fragments for the report queries, in the DuckDB dialect."""

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
_DECIMAL_PATTERN = (
    rf"{_WHITESPACE_PATTERN}[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?{_WHITESPACE_PATTERN}"
)

MESSAGE = "db_catalog_key, signal_name, event_time, value"
CATALOG_COLUMNS = "id, path, size, vehicle_id, firmware, note"
IS_AVRO = r"magic = 'Obj\x01'::BLOB"


def number(expr: str) -> str:
    """Return SQL that casts a finite decimal string to a double, and anything else to null."""
    cast = f"try_cast({expr} AS DOUBLE)"
    is_decimal = f"regexp_full_match({expr}, '{_DECIMAL_PATTERN}')"
    return f"(CASE WHEN {is_decimal} AND isfinite({cast}) THEN {cast} END)"


def valid_time(expr: str = "event_time") -> str:
    """Return SQL that parses epoch seconds, yielding null outside the valid range."""
    return f"(CASE WHEN {number(expr)} >= 1e9 AND {number(expr)} < 2e9 THEN {number(expr)} END)"


def exported_time(expr: str = "event_time") -> str:
    """Return SQL matching the export job's time cast, which also accepts NaN and Infinity."""
    is_literal = (
        f"regexp_full_match({expr}, '{_DECIMAL_PATTERN}| *(NaN|[+-]?Infinity) *')"
    )
    return f"(CASE WHEN {is_literal} THEN try_cast({expr} AS DOUBLE) END)"


def utc_day(epoch_seconds: str) -> str:
    return f"(DATE '1970-01-01' + floor({epoch_seconds} / 86400)::INTEGER)"


def entries(catalog_table: str = "session_catalog") -> str:
    """Build the `entries` CTE: valid catalog rows deduplicated by id, with size as `weight`.

    For each id, the row that sorts first by the catalog columns is kept.
    """
    order_by = ", ".join(
        f"{column} NULLS FIRST" for column in CATALOG_COLUMNS.split(", ")
    )
    return f"""entries AS (
    SELECT {CATALOG_COLUMNS}, {number("size")} AS weight FROM {catalog_table}
    WHERE id IS NOT NULL AND path IS NOT NULL AND {number("size")} >= 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order_by}) = 1)"""


def hashes(table: str, name_col: str = "signal_name") -> str:
    """Build the `hashes` CTE: each distinct non-null `name_col` with its MurmurHash3 signal hash."""

    def multiply32(word: str, factor: int) -> str:
        return f"(({word})::HUGEINT * {factor} % {2**32})::BIGINT"

    def rotate_left32(word: str, bits: int) -> str:
        return f"(({word}) * {2**bits} % {2**32} + ({word}) // {2 ** (32 - bits)})"

    def mix_word(word: str) -> str:
        return multiply32(rotate_left32(multiply32(word, 0xCC9E2D51), 15), 0x1B873593)

    mix_step = f"({rotate_left32('xor(h, ' + mix_word('k') + ')', 13)} * 5 + {0xE6546B64}) % {2**32}"
    return f"""hashes AS (
    WITH coded AS (
        SELECT name, flatten([
            CASE WHEN unicode(c) < 65536 THEN [unicode(c)::BIGINT]
                 ELSE [55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024] END
            FOR c IN regexp_extract_all(name, '(?s).')]) AS units, len(units) AS n
        FROM (SELECT DISTINCT {name_col} AS name FROM {table} WHERE {name_col} IS NOT NULL)),
    folded AS (
        SELECT *, list_reduce(
            [{0xF7CA7FD2}::BIGINT] || [units[i] * 65536 + units[i + 1] FOR i IN range(1, n, 2)],
            lambda h, k: {mix_step}) AS body
        FROM coded),
    mixed AS (
        SELECT name,
               xor(CASE WHEN n % 2 = 1 THEN xor(body, {mix_word("units[n]")}) ELSE body END, n)
                   AS a,
               {multiply32("xor(a, a >> 16)", 0x85EBCA6B)} AS b,
               {multiply32("xor(b, b >> 13)", 0xC2B2AE35)} AS c
        FROM folded)
    SELECT name AS {name_col}, ((xor(c, c >> 16) + {2**31}) % {2**32} - {2**31})::INTEGER AS hash
    FROM mixed)"""


def counts(left: str, right: str, columns: str, count_aliases: tuple[str, str]) -> str:
    """Build a query that counts how often each distinct row occurs in each of two relations."""
    return f"""SELECT {columns},
       count(*) FILTER (is_left) AS {count_aliases[0]}, count(*) FILTER (NOT is_left) AS {count_aliases[1]}
FROM (SELECT {columns}, true AS is_left FROM {left} UNION ALL SELECT {columns}, false FROM {right})
GROUP BY {columns}"""


ENTRIES_CTE = entries()

READABLE_CTE = f"""{ENTRIES_CTE},
readable AS (SELECT * FROM entries JOIN session_files USING (path) WHERE {IS_AVRO})"""

READY_CTE = f"""{READABLE_CTE},
ready AS (SELECT * FROM readable ANTI JOIN ingest_ledger USING (id))"""

RANKED_CTE = f"""{READY_CTE},
ranked AS (
    SELECT *, row_number() OVER by_size AS position, sum(weight) OVER () / 4 AS budget,
           coalesce(sum(weight) OVER (by_size ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS load_before
    FROM ready WINDOW by_size AS (ORDER BY weight DESC, id))"""

_RESOLVED_PATH = """list_reduce(['/'] || string_split(path, '/'), lambda above, step:
    CASE WHEN step IN ('', '.') THEN above WHEN step != '..' THEN above || step || '/'
         WHEN above != '/' THEN regexp_replace(above, '[^/]+/$', '') END)[2:-2]"""

RANKED_BY_RESOLVED_PATH_CTE = RANKED_CTE.replace(
    "FROM entries JOIN",
    f"FROM (SELECT * REPLACE ({_RESOLVED_PATH} AS path) FROM entries) JOIN",
)

PARSED_CTE = f"""parsed AS (SELECT *, {valid_time()} AS t, {number("value")} AS v FROM messages)"""

TIMED_CTE = f"""{PARSED_CTE},
timed AS (
    SELECT * FROM parsed
    WHERE db_catalog_key IS NOT NULL AND signal_name IS NOT NULL AND t IS NOT NULL)"""

POINTS_CTE = f"""{TIMED_CTE},
points AS (SELECT db_catalog_key, signal_name, t, max(v) AS v FROM timed WHERE v IS NOT NULL
      GROUP BY ALL)"""

SERIES_WINDOW = "PARTITION BY db_catalog_key, signal_name ORDER BY t"

EXPORTED_LAKE_QUERY = f"""SELECT db_catalog_key, signal_name, {exported_time()} AS event_time, value
FROM lake_messages"""
