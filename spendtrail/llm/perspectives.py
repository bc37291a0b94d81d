"""Convert a multi-party conversation into one training example per participant, using only DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.texts import SPANS_TYPE
from spendtrail.operators.ordering import RunningAggregate, with_running_aggregates
from spendtrail.operators.skew import SkewAwareLookup

# ChatML special tokens that delimit a message.
START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speakers: Sequence[str] = ("system",),
    max_turns: int = 256,
) -> DataFrame:
    """Render each conversation once per participant, with that speaker as the assistant and the others as named users.

    `turns` must contain `conv_id`, `turn`, `text` and the column named by `speaker_col`. Returns one row per
    `conv_id`, `perspective` and `part`, with `messages` (role, name, content, trained); `text`, the messages in ChatML
    format; `loss_spans`, the code point ranges of `text` to train on (the participant's own message contents,
    including end tokens); and `n_trained_chars`.

    Conversations longer than `max_turns` are split into chunks of that size, numbered from 0 in `part`. Concatenating
    the chunk texts gives the full conversation. No task holds more than one chunk of it at a time.

    Turns are sorted by `turn` (nulls last), then by speaker and text. Duplicate rows are kept as repeated turns, and
    null text is treated as empty. System speakers keep the system role, and a null speaker becomes an unnamed user.
    Neither gets a perspective, so a conversation with only those speakers returns no rows, as does empty input. Rows
    with a null `conv_id` form a single conversation. To prevent message injection in `text`, `<|` in a name or content
    is escaped as `< |` and line breaks in names are replaced with spaces.
    """
    if max_turns < 1:
        raise ValueError("A part needs room for at least one turn")
    speaker_name = F.col(speaker_col).cast("string")
    entry = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        speaker_name.alias("speaker"),
        F.coalesce("text", F.lit("")).alias("content"),
        F.coalesce(speaker_name.isin(list(system_speakers)), F.lit(False)).alias(
            "is_system"
        ),
    )
    # Wrap the join key in a struct to make it null-safe: structs compare equal even when their fields are null.
    entries = turns.select(
        F.struct("conv_id").alias("conversation"), entry.alias("entry")
    )
    long_conversations = SkewAwareLookup(
        entries.groupBy("conversation").count().filter(F.col("count") > max_turns),
        "conversation",
    )

    views = _build_full_views(long_conversations.join_to(entries, "left_anti"))
    if not long_conversations.rows.isEmpty():
        views = views.unionByName(
            _build_chunked_views(
                long_conversations.join_to(entries, "left_semi"), max_turns
            )
        )
    return _render(views)


def _participant(entry: Column) -> Column:
    return F.when(~entry.is_system, entry.speaker)


def _build_full_views(entries: DataFrame) -> DataFrame:
    conversations = entries.groupBy("conversation").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    participants = F.array_compact(
        F.array_distinct(F.transform("entries", _participant))
    )
    return conversations.select(
        "*",
        F.lit(0).cast("long").alias("part"),
        F.explode(participants).alias("perspective"),
    )


def _build_chunked_views(entries: DataFrame, max_turns: int) -> DataFrame:
    # Duplicate rows tie in a sort, so collapse them into counts, number them with a running sum, then expand them.
    entry_counts = entries.groupBy("conversation", "entry").agg(
        F.count("*").alias("copies")
    )
    running_counts = with_running_aggregates(
        entry_counts,
        ["conversation"],
        ["entry"],
        reached=RunningAggregate(F.sum, F.col("copies")),
    )
    chunk_assignments = running_counts.selectExpr(
        "*",
        f"explode(sequence((reached - copies) div {max_turns}, (reached - 1) div {max_turns})) AS part",
    )
    copies_in_chunk_sql = f"least(reached, (part + 1) * {max_turns}) - greatest(reached - copies, part * {max_turns})"
    expanded = chunk_assignments.selectExpr(
        "conversation",
        "part",
        f"explode(array_repeat(entry, int({copies_in_chunk_sql}))) AS entry",
    )
    chunks = expanded.groupBy("conversation", "part").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )

    # Join participants to the chunk keys first, so a long conversation's text is never shuffled to a single partition.
    participants = (
        entries.select(
            "conversation", _participant(F.col("entry")).alias("perspective")
        )
        .dropna()
        .distinct()
    )
    chunk_perspectives = (
        chunk_assignments.select("conversation", "part")
        .distinct()
        .join(participants, "conversation")
    )
    return chunks.join(chunk_perspectives, ["conversation", "part"])


def _render(views: DataFrame) -> DataFrame:
    def build_message(entry: Column) -> Column:
        is_assistant = entry.speaker.eqNullSafe(F.col("perspective"))
        return F.struct(
            F.when(is_assistant, "assistant")
            .when(entry.is_system, "system")
            .otherwise("user")
            .alias("role"),
            F.when(~is_assistant, _participant(entry)).alias("name"),
            entry.content.alias("content"),
            is_assistant.alias("trained"),
        )

    def format_chatml(message: Column) -> Column:
        name = F.translate(_escape_special_tokens(message["name"]), "\r\n", "  ")
        return F.struct(
            F.concat(
                F.lit(START), F.concat_ws(" name=", message.role, name), F.lit("\n")
            ).alias("header"),
            F.concat(_escape_special_tokens(message.content), F.lit(END)).alias("body"),
            message.trained.alias("trained"),
        )

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc.position + F.length(segment.header)
        end = start + F.length(segment.body)
        appended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(segment.trained, appended_spans).otherwise(acc.spans)
        return F.struct((end + 1).alias("position"), spans.alias("spans"))

    initial_acc = F.struct(
        F.lit(0).alias("position"), F.array().cast(SPANS_TYPE).alias("spans")
    )
    messages = views.withColumn("messages", F.transform("entries", build_message))
    lines = F.transform(
        "pieces", lambda segment: F.concat(segment.header, segment.body, F.lit("\n"))
    )
    rendered = messages.withColumn(
        "pieces", F.transform("messages", format_chatml)
    ).select(
        "conversation.conv_id",
        "perspective",
        "part",
        "messages",
        F.array_join(lines, "").alias("text"),
        F.aggregate(
            "pieces", initial_acc, accumulate_spans, lambda acc: acc.spans
        ).alias("loss_spans"),
    )
    n_trained_chars = F.aggregate(
        "loss_spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return rendered.withColumn("n_trained_chars", n_trained_chars)


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("< |"))
