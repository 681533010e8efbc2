"""Format conversations as training text and validate their role order with a state machine.

A `ChatTemplate` defines the state machine and the delimiters. Each turn transitions to its role's
state and emits three segments: the opening delimiter, the escaped text and the closing delimiter,
each with a loss mask flag. Transitions that the template does not allow are listed in ``faults``.

Texts are shuffled once and stay in the JVM. A conversation that is too large for one row is split
into parts, which are formatted in parallel: each part depends only on the final state of the
previous part.
"""

import functools
import hashlib
import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    isnotnull,
    lag,
    lead,
    left,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flightlag.llm.chat_templates import (
    BRACKET_TEMPLATE,
    Role,
    ChatTemplate,
    escape_regex,
)
from flightlag.llm.corpus import ship_package
from flightlag.operators.lookups import apply_bloom_filter
from flightlag.operators.ordering import running_totals
from flightlag.session import materialize

PART_BYTES = 1 << 20
# Per-turn overhead on top of the text and role, so that a part of empty turns is bounded too.
_TURN_OVERHEAD_BYTES = 100
_TURN_COLUMNS = ["turn", "role", "text"]
_SORT_KEY_CHARS = 256
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_faults long"
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = BRACKET_TEMPLATE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format each conversation as ``segments`` of ``text`` and ``loss``, and as one ``text``.

    `turns` has an integer ``conv_id``, a numeric ``turn``, a ``role`` and a ``text``. Every turn
    is formatted, even if out of order. ``faults`` lists the ``turn`` and ``reason`` for each
    invalid transition, null or duplicate turn number, and premature end of the conversation; see
    `drop_invalid_chats`.

    A conversation larger than `part_bytes` may produce several rows, which have ``whole`` set to
    false and must be read in ascending ``part`` order. A single turn is never split. Null turn
    numbers sort last. Ties are broken by role and text, then by a hash if the first 256 characters
    of both match. Duplicate rows become duplicate turns. A null role or text is treated as empty,
    and rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    part_turns = col("turns")
    prev_turn = col("before")
    steps = transform(part_turns, lambda turn: _build_transition(turn, template))
    entry_step = _build_transition(prev_turn, template)
    with_steps = _split_into_parts(turns, part_bytes).withColumns(
        {"steps": steps, "entry": entry_step}
    )

    prefix = array(_build_segment(lit(template.start), lit(False)))
    turn_segments = flatten(
        zip_with(
            part_turns, "steps", lambda turn, step: _format_turn(turn, step, template)
        )
    )
    needs_prefix = prev_turn.isNull() & lit(bool(template.start))
    segments = concat(when(needs_prefix, prefix).otherwise(array()), turn_segments)
    formatted = with_steps.select(
        "conv_id",
        "part",
        "whole",
        segments.alias("segments"),
        _validate_transitions(template).alias("faults"),
    )
    return formatted.withColumn("text", array_join("segments.text", ""))


def drop_invalid_chats(formatted: DataFrame) -> DataFrame:
    """Drop conversations with ``faults`` in any part from a persisted `format_chats` result."""
    is_valid = size("faults") == 0
    parts = formatted.filter(~col("whole"))
    valid_parts = parts.join(
        parts.filter(~is_valid).select("conv_id").distinct(), "conv_id", "anti"
    )
    return formatted.filter(col("whole") & is_valid).unionByName(valid_parts)


def parse_chat(text: Column | str, template: ChatTemplate = BRACKET_TEMPLATE) -> Column:
    """Parse a formatted chat into the ``role`` and original ``text`` of each turn."""

    def strip_delimiters(formatted_turn: Column, role: Role) -> Column:
        length = F.length(formatted_turn) - len(role.opening) - len(role.closing)
        return substring(formatted_turn, len(role.opening) + 1, length)

    def parse_turn(formatted_turn: Column) -> Column:
        name_and_text = split(
            strip_delimiters(formatted_turn, template.unknown),
            escape_regex(template.after_name),
            2,
        )
        turn = array(template.unescaped(name_and_text[0]), name_and_text[1])
        for name, role in template.roles.items():
            known_role_turn = array(lit(name), strip_delimiters(formatted_turn, role))
            turn = when(
                formatted_turn.startswith(role.opening), known_role_turn
            ).otherwise(turn)
        return turn

    def to_turn_struct(turn: Column) -> Column:
        return struct(turn[0].alias("role"), template.unescaped(turn[1]).alias("text"))

    patterns = (
        f"{escape_regex(role.opening)}.*?{escape_regex(role.closing)}"
        for role in template.speakers
    )
    matches = regexp_extract_all(text, lit(f"(?s){'|'.join(patterns)}"), 0)
    return transform(transform(matches, parse_turn), to_turn_struct)


def compute_chat_digests(
    formatted: DataFrame, template: ChatTemplate = BRACKET_TEMPLATE
) -> DataFrame:
    """Compute per-conversation digests to verify that `format_chats` output round-trips.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each of the
    ``n_turns`` that `parse_chat` finds. ``loss_sha256`` and ``loss_chars`` cover the unescaped
    segments that contribute to the loss. Hashing is sequential, so the parts of a large
    conversation are streamed through a single task in order.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = formatted.withColumns(
        {
            "turns": parse_chat("text", template),
            "loss": array_join(
                transform(loss_texts, lambda text: template.unescaped(text)), ""
            ),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    digest_inputs = parsed.select(
        "conv_id",
        "part",
        "whole",
        array_join(lines, "").cast("binary").alias("turns"),
        col("loss").cast("binary"),
        array(size("turns"), F.length("loss"), F.length("text"), size("faults")).alias(
            "n"
        ),
    )
    parts = digest_inputs.filter(~col("whole")).repartition("conv_id")
    ordered = digest_inputs.filter("whole").union(
        parts.sortWithinPartitions("conv_id", "part")
    )
    ship_package(formatted.sparkSession)
    return ordered.mapInArrow(_compute_digest_batches, _DIGEST_SCHEMA)


def _split_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return one row per part with its sorted ``turns``, previous turn ``before`` and ``is_last``."""
    cleaned = turns.filter(isnotnull("conv_id")).select(
        col("conv_id").cast("long"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    turn_bytes = (
        octet_length("role").cast("long") + octet_length("text") + _TURN_OVERHEAD_BYTES
    )
    conv_sizes = cleaned.groupBy("conv_id").agg(F.sum(turn_bytes).alias("weight"))
    large_ids = materialize(
        conv_sizes.filter(col("weight") > part_bytes).select("conv_id")
    )
    sorted_turns = sort_array(
        transform(collect_list(struct(_TURN_COLUMNS)), _with_sort_key)
    )
    sorted_turns = sorted_turns["own"].alias("turns")

    def group_as_single_part(df: DataFrame) -> DataFrame:
        part_columns = {
            "part": lit(0).cast("long"),
            "whole": lit(True),
            "is_last": lit(True),
        }
        null_turn = when(lit(False), col("turns")[0].dropFields("text"))
        return (
            df.groupBy("conv_id")
            .agg(sorted_turns)
            .withColumns(part_columns | {"before": null_turn})
        )

    if large_ids.isEmpty():
        return group_as_single_part(cleaned)
    # Bloom filter false positives are harmless: a small conversation still yields a single part.
    large_df, small_df = (
        apply_bloom_filter(cleaned, large_ids, "conv_id", invert)
        for invert in (False, True)
    )
    # Add a tiebreaker so that duplicate rows can also be spread across parts.
    sort_key = struct(
        _with_sort_key(struct(_TURN_COLUMNS))["place"], monotonically_increasing_id()
    )
    keyed = large_df.withColumns({"weight": turn_bytes, "place": sort_key})
    with_offsets = running_totals(
        materialize(keyed), ["conv_id"], ["place"], ["weight"]
    )
    part_index = call_function("div", col("weight_before"), lit(part_bytes))
    parts = with_offsets.groupBy("conv_id", part_index.alias("part"))
    window = Window.partitionBy("conv_id").orderBy("part")
    prev_turn = lag("last").over(window)
    is_last = lead("part").over(window).isNull()
    boundaries = parts.agg(
        max_by(struct("turn", "role"), "weight_before").alias("last")
    ).select(
        "conv_id",
        "part",
        (prev_turn.isNull() & is_last).alias("whole"),
        is_last.alias("is_last"),
        prev_turn.alias("before"),
    )
    split_df = parts.agg(sorted_turns).join(boundaries, ["conv_id", "part"])
    return group_as_single_part(small_df).unionByName(split_df)


def _with_sort_key(own: Column) -> Column:
    """Return a (sort key, turn) struct. Spark samples sort keys, so they are kept short."""
    turn_number, *string_fields = (own[name] for name in _TURN_COLUMNS)
    prefixes = (left(text, lit(_SORT_KEY_CHARS)) for text in string_fields)
    sort_key = struct(
        turn_number.isNull(), turn_number, *prefixes, xxhash64(*string_fields)
    )
    return struct(sort_key.alias("place"), own.alias("own"))


def _build_transition(turn: Column, template: ChatTemplate) -> Column:
    """Return a turn's number and target state. A null turn maps to the start state."""
    position = array_position(lit(list(template.roles)), turn["role"])
    n_speakers = lit(len(template.speakers))
    state = when(turn.isNull(), n_speakers).otherwise(pmod(position - 1, n_speakers))
    return struct(turn["turn"].alias("turn"), state.cast("int").alias("state"))


def _get_role_attribute(
    template: ChatTemplate, state: Column, getter: Callable[[Role], object]
) -> Column:
    return lit([getter(role) for role in template.speakers])[state]


def _build_segment(text: Column, loss: Column) -> Column:
    return struct(text.alias("text"), loss.alias("loss"))


def _format_turn(turn: Column, step: Column, template: ChatTemplate) -> Column:
    get_attribute = functools.partial(_get_role_attribute, template, step["state"])
    role_name = concat(template.escaped(turn["role"]), lit(template.after_name))
    unknown_role_name = when(step["state"] == len(template.roles), role_name).otherwise(
        ""
    )
    has_loss = get_attribute(lambda role: role.trained)
    return array(
        _build_segment(
            concat(get_attribute(lambda role: role.opening), unknown_role_name),
            lit(False),
        ),
        _build_segment(template.escaped(turn["text"]), has_loss),
        _build_segment(
            get_attribute(lambda role: role.closing),
            has_loss & lit(template.train_closing),
        ),
    )


def _validate_transitions(template: ChatTemplate) -> Column:
    """Run the state machine from a part's ``entry`` through its ``steps`` and return any errors."""

    def build_error(step: Column, reason: Column) -> Column:
        error = struct(step["turn"].alias("turn"), reason.alias("reason"))
        return when(reason.isNotNull(), error)

    def check_transition(prev_step: Column, step: Column) -> Column:
        rejection_reason = lit(template.refusals())[prev_step["state"]][step["state"]]
        has_invalid_number = step["turn"].isNull() | (step["turn"] == prev_step["turn"])
        return build_error(
            step,
            when(has_invalid_number, "no number of its own").otherwise(
                rejection_reason
            ),
        )

    prev_steps = F.slice(array_prepend("steps", col("entry")), 1, size("steps"))
    last_step = element_at("steps", -1)
    is_incomplete = col("is_last") & ~_get_role_attribute(
        template, last_step["state"], lambda role: role.may_end
    )
    end_error = build_error(last_step, when(is_incomplete, "ends too early"))
    return array_compact(
        array_append(zip_with(prev_steps, "steps", check_transition), end_error)
    )


def _compute_digest_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_digest(conv_id: int, parts: Iterator[dict]) -> tuple:
        turns_hash, loss_hash, totals = hashlib.sha256(), hashlib.sha256(), [0, 0, 0, 0]
        for part in parts:
            turns_hash.update(part["turns"])
            loss_hash.update(part["loss"])
            totals = [total + count for total, count in zip(totals, part["n"])]
        n_turns, loss_chars, *other_totals = totals
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            *other_totals,
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    digests = itertools.starmap(
        compute_digest, itertools.groupby(rows, lambda row: row["conv_id"])
    )
    column_names = [column.split()[0] for column in _DIGEST_SCHEMA.split(",")]
    for digest_batch in itertools.batched(digests, 10_000):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*digest_batch)], column_names
        )
