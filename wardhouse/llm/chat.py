"""Convert chat logs into training text.

A service that logs the whole history with every request produces one snapshot per turn, each a
prefix of the next. Training on all of them would duplicate the early turns, so only maximal
conversations (those that are not a prefix of a longer one) are rendered.

Logs have the columns ``conv_id, turn, role, text``; additional columns are ignored. A null role or
text is treated as empty. Identical rows are deduplicated. Distinct rows with the same turn number
are all kept, ordered by role and text, and null turn numbers sort first. Rows with a null
``conv_id`` are dropped.

Conversations are processed in parts of ``turns_per_part`` turn numbers, so no task holds all of a very long one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardhouse.llm.batches import whole_text
from wardhouse.sources.scratch import materialize

TURNS_PER_PART = 1024

# A prefix hash is the XOR of the hashes of its turns (including turn numbers), stored as two 64-bit halves.
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, text: Column) -> Column:
        """Escape each turn marker in the text by inserting a space, so that the text cannot inject a turn."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def _prepare_turns(logs_df: DataFrame, turns_per_part: int) -> DataFrame:
    return logs_df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.expr(f"greatest(turn, 0) DIV {turns_per_part} AS part"),
        "turn",
        whole_text("role").alias("role"),
        whole_text().alias("text"),
    )


def _xor_over(window: WindowSpec, alias_prefix: str) -> list[Column]:
    return [
        F.coalesce(F.bit_xor(half).over(window), F.lit(0)).alias(
            f"{alias_prefix}_{half}"
        )
        for half in _HASH_HALVES
    ]


def _maximal_conversation_parts(turns_df: DataFrame) -> DataFrame:
    """Return ``conv_id, part, n_copies`` for conversations that are not a proper prefix of another."""
    digests_df = turns_df.selectExpr(
        "conv_id",
        "part",
        "turn",
        "sha2(to_json(struct(turn, role, text)), 256) AS digest",
    )
    hash_exprs = [
        f"bigint(conv(substr(digest, {1 + 16 * n}, 16), 16, -10)) AS {half}"
        for n, half in enumerate(_HASH_HALVES)
    ]
    turn_hashes_df = materialize(
        digests_df.selectExpr("conv_id", "part", "turn", *hash_exprs).distinct()
    )

    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts_df = materialize(
        turn_hashes_df.groupBy("conv_id", "part")
        .agg(*(F.bit_xor(half).alias(half) for half in _HASH_HALVES))
        .select(
            "conv_id",
            "part",
            *_xor_over(preceding_window, "before"),
            *_xor_over(conv_window, "whole"),
        )
    )
    conv_hash_cols = [f"whole_{half}" for half in _HASH_HALVES]
    proper_prefixes_df = (
        turn_hashes_df.select(
            "conv_id",
            "part",
            *_xor_over(Window.partitionBy("conv_id", "part").orderBy("turn"), "rolled"),
        )
        .join(parts_df, ["conv_id", "part"])
        .selectExpr(
            *conv_hash_cols,
            *(f"before_{half} ^ rolled_{half} AS {half}" for half in _HASH_HALVES),
        )
        .filter("high <> whole_high OR low <> whole_low")
        .select(*_HASH_HALVES)
        .distinct()
    )
    grouped_by_hash = (
        parts_df.select("conv_id", *conv_hash_cols).distinct().groupBy(*conv_hash_cols)
    )
    deduplicated_df = grouped_by_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    maximal_df = deduplicated_df.join(
        proper_prefixes_df.toDF(*conv_hash_cols), conv_hash_cols, "left_anti"
    )
    return parts_df.select("conv_id", "part").join(
        maximal_df.select("conv_id", "n_copies"), "conv_id"
    )


def format_chats(
    logs_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations as ``conv_id, part, n_copies, n_turns, text, trained_spans``.

    A conversation is dropped if a longer one starts with the same turn numbers, roles and texts. Among
    ``n_copies`` exact duplicates, the smallest ``conv_id`` is kept. Most conversations have
    only part 0; for longer ones, concatenating the parts in order gives the full text.
    ``trained_spans`` marks the messages of the trained roles, including the closing marker, as
    end-exclusive code point offsets into the row's text.
    """
    turns_df = _prepare_turns(logs_df, turns_per_part)
    header = F.concat(
        F.lit(template.opening), template.defused(F.col("role")), F.lit("\n")
    )
    body = F.concat(template.defused(F.col("text")), F.lit(template.closing))
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    dedup_key = F.struct("turn", "role", "text")
    rendered_df = (
        turns_df.join(_maximal_conversation_parts(turns_df), ["conv_id", "part"])
        .withColumn(
            "repeated", F.lag(dedup_key).over(turn_window).eqNullSafe(dedup_key)
        )
        .filter("NOT repeated")
        .withColumns(
            {
                "rendered": F.concat(header, body, F.lit("\n")),
                "body_chars": F.length(body),
            }
        )
        .withColumn("end", F.sum(F.length("rendered")).over(turn_window) - 1)
    )
    trained_span = F.when(
        F.col("role").isin(*template.trained_roles),
        F.expr("struct(end - body_chars AS start, end)"),
    )
    return rendered_df.groupBy("conv_id", "part", "n_copies").agg(
        F.count("*").alias("n_turns"),
        F.expr(
            "array_join(sort_array(collect_list(struct(end, rendered))).rendered, '') AS text"
        ),
        F.sort_array(F.collect_list(trained_span)).alias("trained_spans"),
    )
