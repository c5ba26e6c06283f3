"""Deduplicate conversation snapshots in a chat log and apply a chat template, using only Spark SQL.

A service that logs the full history with every request stores each conversation many times, with each snapshot
a prefix of the next. A rolling hash over the turns identifies every prefix of every conversation, and an
anti-join keeps the conversations whose full hash does not match a proper prefix of another.

Conversations are partitioned into segments of ``segment_turns`` turn numbers, with sizes and hashes accumulated
across segments. Segments with more rows than that are split further. This limits skew: no task holds all of a
very long conversation, or all of the conversations logged under a single default id.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.llm.tasks import column
from countersign.stores.scratch import materialize

_SEGMENT_KEY = ["conversation", "segment"]
# Use two independent 64-bit hashes, since a single hash would collide across billions of prefixes.
_HASH_LANES = {"high": 1, "low": 2}


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role`` + role + ``before_text`` + text + ``after_text``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    missing_role: str = "unknown"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 4096,
    columns: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text"),
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one.

    Returns the columns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` and ``text``.

    Conversations are compared by their ordered roles and texts, regardless of turn numbers. Duplicates are
    reduced to the smallest id and counted in ``n_copies``. Each conversation produces one row with ``part`` 0,
    unless it exceeds ``segment_turns`` turns, in which case its text is the concatenation of its parts in order.

    Duplicate rows count once. Distinct rows with the same turn number are all kept and ordered by digest, and
    null turn numbers sort last. Null roles become the template's ``missing_role``, null texts become empty, and
    rows with a null id form one conversation. Other columns are ignored. Empty input produces empty output.
    """
    if segment_turns < 1:
        raise ValueError("a segment needs at least one turn")
    turns = _split_skewed_segments(
        _normalize_turns(turns, template, segment_turns, columns), segment_turns
    )
    prefixes = _compute_prefix_hashes(turns.select(*_SEGMENT_KEY, "place"))
    maximal_segments = materialize(
        _find_maximal_segments(prefixes, segment_turns), "chat-segments"
    )
    return _render_conversations(turns, maximal_segments, template)


def _normalize_turns(
    turns: DataFrame, template: ChatTemplate, segment_turns: int, columns: tuple
) -> DataFrame:
    conv_id, turn, role, text = map(column, columns)
    normalized = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct(conv_id.alias("id")).alias("conversation"),
        turn.cast("long").alias("turn"),
        F.coalesce(role.cast("string"), F.lit(template.missing_role)).alias("role"),
        F.coalesce(text.cast("string"), F.lit("")).alias("text"),
    )
    return normalized.selectExpr(
        "*",
        f"nvl(turn DIV {segment_turns}, {2**63 - 1}) AS segment",
        "struct(turn IS NULL AS last, turn, unhex(md5(concat(length(role), ':', role, text))) AS digest) AS place",
    )


def _split_skewed_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split segments skewed by duplicate or null turn numbers into buckets of about ``segment_turns`` rows.

    Digests are uniformly distributed, so a row's digest approximates its rank within its turn number.
    Detecting skewed segments does not read the text column.
    """
    turns = turns.withColumn("number", F.struct("turn"))
    join_key = [*_SEGMENT_KEY, "number"]
    skewed = materialize(
        turns.groupBy(*_SEGMENT_KEY).count().filter(f"count > {segment_turns}"),
        "chat-crowds",
    )
    counts = (
        turns.join(skewed, _SEGMENT_KEY, "left_semi")
        .groupBy(*join_key)
        .agg(F.count("*").alias("tied"))
    )
    running_window = (
        "OVER (PARTITION BY conversation, segment ORDER BY number.turn NULLS LAST)"
    )
    counts = materialize(
        counts.selectExpr("*", f"sum(tied) {running_window} - tied AS earlier"),
        "chat-ties",
    )

    quantile = f"bigint(conv(hex(substr(place.digest, 1, 6)), 16, 10)) / {2**48}"
    bucket = f"if(tied IS NULL, 0, (earlier + floor(tied * ({quantile}))) DIV {segment_turns}) AS piece"
    return turns.join(counts, join_key, "left").withColumn(
        "segment", F.expr(f"struct(segment AS span, {bucket})")
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's position and prefix hash, the cumulative XOR of the (position, digest) hashes."""
    window = (
        "OVER (PARTITION BY conversation, segment ORDER BY {} ROWS UNBOUNDED PRECEDING)"
    )
    preceding = "OVER (PARTITION BY conversation ORDER BY segment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    ranked = turns.distinct().selectExpr(
        *_SEGMENT_KEY, "place.digest", f"row_number() {window.format('place')} AS rank"
    )
    ranked = materialize(ranked, "chat-turns")

    sizes = ranked.groupBy(*_SEGMENT_KEY).agg(F.count("*").alias("size"))
    sizes = sizes.selectExpr(
        *_SEGMENT_KEY,
        f"nvl(sum(size) {preceding}, 0) AS offset",
        "sum(size) OVER (PARTITION BY conversation) AS length",
    )
    turn_hashes = ranked.join(sizes, _SEGMENT_KEY).selectExpr(
        *_SEGMENT_KEY,
        "rank",
        "length",
        "offset + rank AS position",
        *(
            f"xxhash64({seed}, offset + rank, digest) AS {lane}"
            for lane, seed in _HASH_LANES.items()
        ),
    )
    totals = turn_hashes.groupBy(*_SEGMENT_KEY).agg(
        *(F.bit_xor(lane).alias(lane) for lane in _HASH_LANES)
    )
    carry = totals.selectExpr(
        *_SEGMENT_KEY,
        *(f"nvl(bit_xor({n}) {preceding}, 0) AS {n}_before" for n in _HASH_LANES),
    )
    rolling = ", ".join(
        f"{n}_before ^ bit_xor({n}) {window.format('rank')} AS {n}" for n in _HASH_LANES
    )
    prefixes = turn_hashes.join(carry, _SEGMENT_KEY)
    prefixes = prefixes.selectExpr(
        *_SEGMENT_KEY, "rank", "length", "position", f"struct({rolling}) AS prefix"
    )
    return materialize(prefixes, "chat-prefixes")


def _find_maximal_segments(prefixes: DataFrame, segment_turns: int) -> DataFrame:
    """Return the segments of the conversations to keep. Both anti-join inputs are deduplicated to avoid skew."""
    hashes = prefixes.filter("position = length").groupBy("prefix")
    hashes = hashes.agg(
        F.expr("struct(min(conversation.id) AS id) AS conversation"),
        F.expr("count(*) AS n_copies"),
    )
    proper_prefixes = prefixes.filter("position < length").select("prefix").distinct()
    maximal = hashes.join(proper_prefixes, "prefix", "left_anti").drop("prefix")
    segments = prefixes.filter("rank = 1")
    segments = segments.selectExpr(
        *_SEGMENT_KEY, "length", f"(position - 1) DIV {segment_turns} AS part"
    )
    return segments.join(maximal, "conversation")


def _render_conversations(
    turns: DataFrame, maximal_segments: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Apply the template and concatenate turns. Text is shuffled once (twice for rare multi-segment conversations)."""
    tags = [
        F.lit(tag)
        for tag in (template.before_role, template.before_text, template.after_text)
    ]
    lines = turns.select(
        *_SEGMENT_KEY,
        "place",
        F.concat(tags[0], "role", tags[1], "text", tags[2]).alias("text"),
    )
    segments = lines.join(maximal_segments, _SEGMENT_KEY).groupBy(
        *_SEGMENT_KEY, "part", "length", "n_copies"
    )
    segments = segments.agg(
        F.expr("sort_array(collect_set(struct(place, text))) AS lines")
    )
    segments = segments.selectExpr(
        "*", "bigint(size(lines)) AS n_turns", "array_join(lines.text, '') AS text"
    )

    parts = segments.filter("n_turns < length").groupBy(
        "conversation", "part", "n_copies"
    )
    parts = parts.agg(
        F.sum("n_turns").alias("n_turns"),
        F.expr(
            "array_join(sort_array(collect_list(struct(segment, text))).text, '') AS text"
        ),
    )
    output_cols = ("conversation.id AS conv_id", "part", "n_turns", "n_copies", "text")
    return (
        segments.filter("n_turns = length")
        .selectExpr(*output_cols)
        .union(parts.selectExpr(*output_cols))
    )
