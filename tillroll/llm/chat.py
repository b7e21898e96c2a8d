"""Format and parse chat transcripts with loss masks, using only native Spark expressions.

Example transcript::

    <s>[SYS]Be brief.[/SYS][INST]Hi[MORE]Anyone there?[/INST][ANS]Yes.</s>[ROLE]tool[TEXT]7[/ROLE]

Consecutive turns with the same role are merged into one message, separated by ``[MORE]``. Texts
and roles are escaped by doubling backslashes and inserting a backslash after the first character
of each marker. This prevents marker injection and ensures all turns can be parsed back.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tillroll.operators.ordering import with_running_totals
from tillroll.storage.scratch import materialize_with_count

# Chat template markers: delimiters for standard roles, delimiters for the name and text of any
# other role, the transcript start marker, and the separator between merged turns.
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
_OTHER_ROLE = "[ROLE]"
_OTHER_TEXT = "[TEXT]"
_OTHER_END = "[/ROLE]"
_START_MARKER = "<s>"
_CONTINUATION_MARKER = "[MORE]"

_OPENING_MARKERS = [opener for opener, _ in _ROLE_MARKERS.values()]
_CLOSING_MARKERS = [*(closer for _, closer in _ROLE_MARKERS.values()), _OTHER_END]
MARKERS = (
    _START_MARKER,
    _CONTINUATION_MARKER,
    _OTHER_ROLE,
    _OTHER_TEXT,
    *_OPENING_MARKERS,
    *_CLOSING_MARKERS,
)

_SEGMENT_KEYS = ("conv_id", "segment")
_TURN_COLUMNS = ("turn", "role", "text")


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_segment: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as transcripts.

    Returns ``conv_id``, ``segment``, ``part``, ``formatted`` and ``loss_spans``: the zero-based
    ``start`` and ``length``, in code points, of each ``loss_role`` text. A segment covers
    ``turns_per_segment`` turn numbers. If duplicate or null numbers push it over that many turns,
    it is split into parts of at most that size, numbered from 0. Each part is a complete
    transcript, so a very long conversation spans many rows and tasks; a typical one is one row.

    Null texts and roles are treated as empty. Ties on turn number are broken by role and text,
    duplicate rows are preserved, and turns with a null number sort last, in a null segment. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    if turns_per_segment < 1:
        raise ValueError("a segment needs at least one turn")
    turn_number = col("turn").cast("bigint")
    segment = floor(turn_number / turns_per_segment).alias("segment")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    segmented_df = turns.select(
        "conv_id", segment, turn_number.alias("turn"), role, text
    )
    fragments = flatten(
        transform("messages", lambda message: _pieces(message, loss_role))
    )
    return (
        _collect_turns(segmented_df, turns_per_segment)
        .withColumn("edges", _find_role_boundaries(col("turns")))
        .withColumn("messages", _merge_turns(col("turns"), col("edges")))
        .withColumn("pieces", fragments)
        .select(
            *_SEGMENT_KEYS,
            "part",
            concat(lit(_START_MARKER), array_join("pieces.text", "")).alias(
                "formatted"
            ),
            _compute_loss_spans(col("pieces")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a transcript back into the original ``role`` and ``text`` of each turn."""

    def parse_message(message: Column) -> Column:
        header, body = message[0], message[1]
        role = _unescape(substr(header, lit(len(_OTHER_ROLE) + 1)))
        for name, (opener, _) in _ROLE_MARKERS.items():
            role = when(header == opener, name).otherwise(role)
        return transform(
            split(body, re.escape(_CONTINUATION_MARKER)),
            lambda text: struct(role.alias("role"), _unescape(text).alias("text")),
        )

    raw_messages = split(
        substr(formatted, lit(len(_START_MARKER) + 1)),
        _build_marker_pattern(_CLOSING_MARKERS),
    )
    body_delimiter = (
        f"(?<={_build_marker_pattern(_OPENING_MARKERS)})|{re.escape(_OTHER_TEXT)}"
    )
    messages = transform(
        array_remove(raw_messages, ""), lambda text: split(text, body_delimiter, 2)
    )
    return flatten(transform(messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the text of all loss spans without a separator and unescape it."""
    texts = transform(
        loss_spans, lambda span: formatted.substr(span.start + 1, span.length)
    )
    return _unescape(array_join(texts, ""))


def compute_transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's parsed transcripts.

    Use these to audit stored transcripts against their source. The digests cannot be computed
    incrementally, so each conversation's text must fit in a single value.
    """
    formatted = col("formatted")
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed_df = transcripts.withColumn("turns", parse_turns(formatted)).select(
        "conv_id",
        size("turns").alias("n_turns"),
        F.length(formatted).alias("n_chars"),
        struct(
            isnull("segment").alias("unnumbered"),
            "segment",
            "part",
            array_join(lines, "").alias("lines"),
            extract_loss_text(formatted, col("loss_spans")).alias("loss"),
        ).alias("content"),
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("n_chars").alias("formatted_chars"),
        sort_array(collect_list("content")).alias("parts"),
    )
    loss_text = array_join("parts.loss", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.lines", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _collect_turns(df: DataFrame, max_turns: int) -> DataFrame:
    """Collect sorted ``turns`` for each segment ``part``, with at most ``max_turns`` per part."""
    segment_key = struct(*_SEGMENT_KEYS)
    oversized_df, n_oversized = materialize_with_count(
        df.groupBy(*_SEGMENT_KEYS)
        .count()
        .filter(col("count") > max_turns)
        .select(segment_key.alias("crowded"))
    )
    is_oversized = segment_key == col("crowded")
    within_limit_df = df.join(oversized_df, is_oversized, "anti") if n_oversized else df
    unsplit_df = within_limit_df.groupBy(*_SEGMENT_KEYS).agg(
        lit(0).cast("bigint").alias("part"),
        sort_array(collect_list(struct(*_TURN_COLUMNS))).alias("turns"),
    )
    if not n_oversized:
        return unsplit_df
    return unsplit_df.unionByName(
        _split_segments(df.join(oversized_df, is_oversized, "semi"), max_turns)
    )


def _split_segments(df: DataFrame, max_turns: int) -> DataFrame:
    """Split segments into parts by turn rank. Duplicates are shuffled as one row with a count."""
    counts_df = df.groupBy(*_SEGMENT_KEYS, *_TURN_COLUMNS).count()
    start = col("end") - col("count")
    end = col("end")
    part = col("part")
    copies = least(end, (part + 1) * max_turns) - greatest(start, part * max_turns)
    sorted_turns = sort_array(
        collect_list(struct(*_TURN_COLUMNS, copies.cast("int").alias("copies")))
    )
    turns = transform(
        sorted_turns, lambda row: array_repeat(row.dropFields("copies"), row.copies)
    )
    return (
        with_running_totals(
            counts_df, _TURN_COLUMNS, {"end": col("count")}, within=_SEGMENT_KEYS
        )
        .withColumn(
            "part",
            explode(sequence(floor(start / max_turns), floor((end - 1) / max_turns))),
        )
        .groupBy(*_SEGMENT_KEYS, "part")
        .agg(flatten(turns).alias("turns"))
    )


def _build_marker_pattern(markers: list[str]) -> str:
    return "|".join(map(re.escape, markers))


def _escape(text: Column) -> Column:
    text = replace(text, lit("\\"), lit("\\\\"))
    for marker in MARKERS:
        text = replace(text, lit(marker), lit(f"{marker[0]}\\{marker[1:]}"))
    return text


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def _find_role_boundaries(turns: Column) -> Column:
    """Return the start index of each run of same-role turns, followed by the turn count."""
    starts = transform(
        turns, lambda turn, i: when(~turn.role.eqNullSafe(get(turns, i - 1).role), i)
    )
    return array_append(array_compact(starts), size(turns))


def _merge_turns(turns: Column, boundaries: Column) -> Column:
    """Merge the turns between consecutive boundaries into messages of ``role`` and ``texts``."""

    def build_message(start: Column, end: Column) -> Column:
        texts = F.slice(turns, start + 1, end - start).text
        return struct(turns[start].role.alias("role"), texts.alias("texts"))

    n_messages = size(boundaries) - 1
    return zip_with(
        F.slice(boundaries, 1, n_messages),
        F.slice(boundaries, 2, n_messages),
        build_message,
    )


def _pieces(message: Column, loss_role: str) -> Column:
    """Render a message as marker and escaped text fragments; ``trained`` flags the loss text."""

    def build_fragment(text: Column, in_loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(in_loss).alias("trained"))

    opener = concat(lit(_OTHER_ROLE), _escape(message.role), lit(_OTHER_TEXT))
    closer = lit(_OTHER_END)
    for role, (role_opener, role_closer) in _ROLE_MARKERS.items():
        opener = when(message.role == role, role_opener).otherwise(opener)
        closer = when(message.role == role, role_closer).otherwise(closer)
    return aggregate(
        message.texts,
        array().cast("array<struct<text: string, trained: boolean>>"),
        lambda acc, text: concat(
            acc,
            array(
                build_fragment(
                    when(size(acc) == 0, opener).otherwise(_CONTINUATION_MARKER)
                ),
                build_fragment(_escape(text), message.role == loss_role),
            ),
        ),
        lambda acc: array_append(acc, build_fragment(closer)),
    )


def _compute_loss_spans(fragments: Column) -> Column:
    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        length = F.length(fragment.text)
        span = struct(acc.at.alias("start"), length.alias("length"))
        spans = when(fragment.trained, array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return struct((acc.at + length).alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    initial = struct(lit(len(_START_MARKER)).alias("at"), empty_spans.alias("spans"))
    return aggregate(fragments, initial, accumulate_spans, lambda acc: acc.spans)
