"""Detect personal data (PII) by matching fixed formats, then bootstrapping from their contexts.

Well-formed email addresses, IP addresses, card numbers and phone numbers are the seeds. The words
around each identifier form context patterns, and patterns and identifiers form a bipartite graph. A
pattern is scored by the identifiers it matches, and an identifier by its best pattern. Each
iteration uses newly discovered identifiers to score more patterns (Riloff and Jones, 1999). For
example, given enough contexts like "call me on +44 20 7946 0958", the number in "call me on
020 7946 0123" is also detected.

Secrets have no fixed format: an access token looks like any checksum. Their seed entities are long
values assigned to a name such as `password`, plus any known secrets supplied by the caller.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, lit, struct
from pyspark.sql.pandas.types import from_arrow_type

from signalyard.columns import column
from signalyard.llm.frames import map_text_batches, materialize_join_side
from signalyard.sources.scratch import materialize, materialize_with_metrics

PII_KINDS = ("email", "ip", "card", "phone")
SECRET_KIND = "secret"

# Seed regexes, written to avoid backtracking over long runs. Emails are located by their "@".
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidate identifiers: tokens containing digits or "@", or groups of digits.
_DIGIT_OR_AT_SIGN = re.compile(r"[0-9@]")
_TOKEN_PREFIX_CHARS = string.ascii_letters + "._%+-("
_TOKEN_SUFFIX = re.compile(
    r"(?:[A-Za-z0-9@]|[._%+:/-](?=[A-Za-z0-9])|(?<=[0-9])\)?[ -]?\(?(?=[0-9]))++"
)
_CONTEXT_WORD = re.compile(r"[^\W\d_]+|[:=#]")
_CONTEXT_CHARS = 48
_SHORTEST = 6
_FEWEST_DIGITS = 4
_SHORTEST_SECRET = 16
# Matches common credential names in code and config files, up to the start of the value.
_SECRET_NAME = re.compile(
    r"""(?:token|secret|passw(?:or)?d|(?:api|access|private|secret)[ _-]?key)["' ]*[:=]["' ]*\Z""",
    re.IGNORECASE,
)

_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value": pa.string(),
            "patterns": pa.list_(pa.string()),
            "is_named_secret": pa.bool_(),
        }
    )
)


def find_personal_data(
    docs: DataFrame,
    known_entities: DataFrame | None = None,
    *,
    min_confidence: float = 0.75,
    min_support: int = 5,
    iterations: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per span: id, `kind`, `start`, `end`, `value`, `is_seed` and `confidence`.

    Offsets are in code points, and `end` is exclusive. Seeds are the leftmost, non-overlapping
    matches of each kind that pass validation, and all are reported. A discovered span never
    overlaps a seed and takes the kind of its best pattern. A pattern must match at least
    `min_support` distinct known identifiers, so duplicate documents add no support, and those
    identifiers must make up at least `min_confidence` of all its matches.

    `known_entities` supplies additional seed entities, as `value` and an arbitrary `kind`. These
    and the named secrets are reported wherever they occur, with confidence 1; `is_seed` is true
    only for format matches.

    The texts are scanned once, and the graph is never collected to the driver. Null texts, empty
    texts and empty input produce no rows. Spans from duplicate rows are deduplicated. Null ids are
    passed through, and other columns are ignored.
    """
    mentions_col = map_text_batches(
        _extract_mentions, from_arrow_type(_MENTIONS_TYPE), column(text_col)
    )
    mentions = materialize(
        docs.select(column(id_col).alias("id"), inline(mentions_col))
    )
    secrets = mentions.where("is_named_secret").select(
        "value", lit(SECRET_KIND).alias("kind")
    )
    seed_values = (
        secrets
        if known_entities is None
        else secrets.union(known_entities.select("value", "kind").dropna())
    )
    entities = seed_values.groupBy("value").agg(
        F.min("kind").alias("kind"), lit(1.0).alias("score")
    )
    scored_entities = discover_entities(
        mentions, entities, min_confidence, min_support, iterations
    )
    scored_entities = materialize_join_side(scored_entities.union(entities))
    span_cols = ["id", "kind", "start", "end", "value"]
    seed_spans = mentions.where("kind IS NOT NULL").select(
        *span_cols, lit(True), lit(1.0)
    )
    entity_spans = (
        mentions.where("kind IS NULL").drop("kind").join(scored_entities, "value")
    )
    spans = seed_spans.union(
        entity_spans.select(*span_cols, lit(False), "score")
    ).distinct()
    return spans.toDF(id_col, *span_cols[1:], "is_seed", "confidence")


def discover_entities(
    mentions: DataFrame,
    entities: DataFrame,
    min_confidence: float,
    min_support: int,
    iterations: int,
) -> DataFrame:
    """Return the `value`, `kind` and `score` of new entities matched by trusted patterns.

    Format matches and values already in `entities` are excluded.
    """
    edges = mentions.select("value", explode("patterns").alias("pattern")).distinct()
    pattern_counts = edges.groupBy("pattern").agg(F.count("*").alias("reach"))
    graph = materialize(
        edges.join(
            materialize_join_side(pattern_counts.where(col("reach") > min_support)),
            "pattern",
        )
    )
    format_matches = mentions.where("kind IS NOT NULL").select(
        "value", "kind", lit(1.0).alias("score")
    )
    seeds = materialize(format_matches.union(entities).distinct())
    discovered, count = seeds.limit(0), 0
    for _ in range(iterations):
        # Add 1 to the denominator to penalise patterns that match few identifiers.
        confidence = F.sum("score") / (F.max("reach") + 1)
        trusted_patterns = (
            graph.join(seeds.union(discovered), "value")
            .groupBy("pattern", "kind")
            .agg(confidence.alias("score"), F.count("*").alias("support"))
            .where((col("score") >= min_confidence) & (col("support") >= min_support))
        )
        matches = graph.join(materialize_join_side(trusted_patterns), "pattern").join(
            seeds, "value", "left_anti"
        )
        best_matches = matches.groupBy("value").agg(
            F.max(struct("score", "kind")).alias("best")
        )
        result = materialize_with_metrics(
            best_matches.select("value", "best.kind", "best.score")
        )
        discovered = result.frame
        previous_count = count
        count = result.row_count
        if count == previous_count:
            break
    return discovered


def find_seed_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the kind, start and end of each well-formed identifier."""
    spans, end = [], 0
    for match in _EMAIL_DOMAIN.finditer(text):
        start = _find_run_start(text, match.start(), end, _EMAIL_LOCAL_CHARS)
        if start < match.start():
            spans.append(("email", start, end := match.end()))
    numeric_formats = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, regex, is_valid in numeric_formats:
        spans += [
            (kind, *match.span())
            for match in regex.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_run_start(text: str, end: int, min_start: int, allowed_chars: str) -> int:
    """Return the start of the run of `allowed_chars` before `end`, no earlier than `min_start`."""
    while end > min_start and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in string.digits]


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _iter_candidate_spans(
    text: str, seeds: list[tuple[str, int, int]]
) -> Iterator[tuple[None, int, int]]:
    """Yield spans that look like identifiers and do not overlap a seed."""
    seed_ranges = sorted((start, end) for _, start, end in seeds)
    max_seed_ends = [0, *accumulate((end for _, end in seed_ranges), max)]
    end = 0
    while anchor := _DIGIT_OR_AT_SIGN.search(text, end):
        start = _find_run_start(text, anchor.start(), end, _TOKEN_PREFIX_CHARS)
        end = _TOKEN_SUFFIX.match(text, anchor.start()).end()
        value = text[start:end].lstrip("._%-")
        start = end - len(value)
        min_digits = _FEWEST_DIGITS if len(value) < _SHORTEST_SECRET else 1
        is_plausible = "@" in value[1:] or len(_extract_digits(value)) >= min_digits
        if (
            len(value) >= _SHORTEST
            and is_plausible
            and max_seed_ends[bisect_left(seed_ranges, (end,))] <= start
        ):
            yield None, start, end


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's context patterns, with "_" as its placeholder.

    The single-word pattern also includes the span's character shape.
    """
    before = _CONTEXT_WORD.findall(text[max(start - _CONTEXT_CHARS, 0) : start].lower())
    after = _CONTEXT_WORD.findall(text[end : end + _CONTEXT_CHARS].lower())
    before = ["^", "^", "^", *before][-3:]
    after = [*after, "$", "$"][:2]
    shape = re.sub(
        "[A-Za-z]+", "a", re.sub("[0-9]", "9", text[start:end][:_CONTEXT_CHARS])
    )
    windows = (
        [*before, "_"],
        [*before[1:], "_"],
        [before[-1], "_", after[0]],
        ["_", *after],
        [before[-1], f"_{shape}"],
    )
    return [
        " ".join(window)
        for window in windows
        if set(window) - {"^", "$", "_", f"_{shape}"}
    ]


def _build_mention(text: str, kind: str | None, start: int, end: int) -> tuple:
    is_secret_candidate = kind is None and end - start >= _SHORTEST_SECRET
    is_named_secret = is_secret_candidate and _SECRET_NAME.search(
        text, max(start - _CONTEXT_CHARS, 0), start
    )
    return (
        kind,
        start,
        end,
        text[start:end],
        _extract_context_patterns(text, start, end),
        bool(is_named_secret),
    )


def _extract_mentions(texts: list[str]) -> pa.Array:
    mentions = []
    for text in texts:
        seeds = (
            find_seed_spans(text)
            if (has_anchor := _DIGIT_OR_AT_SIGN.search(text))
            else []
        )
        spans = [*seeds, *_iter_candidate_spans(text, seeds)] if has_anchor else []
        mentions.append([_build_mention(text, *span) for span in spans])
    return pa.array(mentions, _MENTIONS_TYPE)
