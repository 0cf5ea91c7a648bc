"""Reconstruct conversations for chat training from threads with quoted replies.

Each message is split into sentences, which are hashed and tagged with their quote level. A quoted
sentence is joined to the latest earlier message that contains it unquoted, and each message's
parent is the one it quotes most directly. The reply chains, with quotes stripped, form the
conversations.

Thread sizes are computed first. Normal threads are shuffled once and linked with an in-memory hash
table in a single task. Oversized threads use distributed joins, which produce the same result.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from typefill.execution.joins import LookupTable, skew_join
from typefill.execution.scratch import StagedTable, materialize, stage
from typefill.graph.chains import resolve_chains
from typefill.llm.workers import MIB, map_batches, map_texts, text_or_empty

MAX_TURNS = 256
THREAD_BYTES = 8 * MIB

# Estimated memory overhead per message in a task, excluding its text.
_MESSAGE_BYTES = 512

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)+")
_FENCE = re.compile(r" {0,3}(```|~~~)")
# Attribution lines that email clients insert before a quote (English, German, French, Spanish).
_ATTRIBUTION_LINE = re.compile(
    r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^.!?]{0,80}:\s*$"
)
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])")
_WORD = re.compile(r"\w+")

_PARSED_ARROW_TYPE = pa.struct(
    [
        ("body", pa.string()),
        (
            "passages",
            pa.list_(pa.struct(dict.fromkeys(("hash", "level", "size"), pa.int64()))),
        ),
    ]
)
_PARSED_DDL = "body string, passages array<struct<hash: long, level: long, size: long>>"
_MESSAGE_ARROW_TYPE = pa.struct(
    {
        "turn": pa.int64(),
        "role": pa.string(),
        "content": pa.string(),
        "by_quote": pa.bool_(),
    }
)
_PART_ARROW_FIELDS = {
    "first_turn": pa.int64(),
    "branches_from": pa.int64(),
    "part": pa.int64(),
    "messages": pa.list_(_MESSAGE_ARROW_TYPE),
}
_PART_DDL = (
    "first_turn long, branches_from long, part long,"
    " messages array<struct<turn: long, role: string, content: string, by_quote: boolean>>"
)

_NULL_TURN_SENTINEL = 2**63 - 1
# Every message gets a sentinel passage (hash -1), both unquoted and quoted at this level, so its
# parent falls back to the previous message.
_SEQUENCE_LEVEL = 2**62
# The latest earlier message is found in two steps to limit window partition size: first within
# blocks of at most 2**12 turns, then across blocks.
_BLOCK_BITS = 12


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return the quote level and content of each line, dropping attribution lines."""
    lines: list[tuple[int, str]] = []
    in_code = False
    for line in text.replace("\r\n", "\n").split("\n"):
        in_code ^= bool(_FENCE.match(line))
        prefix = None if in_code else _QUOTE_MARKS.match(line)
        level = prefix[0].count(">") if prefix else 0
        if level:
            prev_idx = len(lines) - 1 - (len(lines) > 1 and not lines[-1][1].strip())
            if (
                lines
                and lines[prev_idx][0] < level
                and _ATTRIBUTION_LINE.search(lines[prev_idx][1])
            ):
                del lines[prev_idx:]
        lines.append((level, line[prefix.end() :] if prefix else line))
    return lines


def parse_message(text: str) -> dict:
    """Parse a message into its unquoted `body` and `passages` (hash, level and size per sentence).

    Hashing ignores case, punctuation and whitespace, and consecutive lines at the same level are
    joined first, so quotes match regardless of line wrapping. Fenced code never counts as a quote.
    """
    body_blocks, passages = [], {}
    for level, lines in groupby(_parse_quote_levels(text), key=itemgetter(0)):
        block = "\n".join(line for _, line in lines)
        if level == 0 and block.strip():
            body_blocks.append(block.strip("\n"))
        for paragraph in re.split(
            r"\n\s*\n", unicodedata.normalize("NFKC", block).casefold()
        ):
            for sentence in _SENTENCE_END.split(paragraph):
                if words := " ".join(_WORD.findall(sentence)):
                    passages[xxh64_intdigest(words.encode()) >> 1, level] = len(words)
    return {
        "body": "\n\n".join(body_blocks),
        "passages": [(*key, n) for key, n in passages.items()],
    }


def _parse_messages(texts: pa.Array) -> pa.Array:
    return pa.array(map(parse_message, texts.to_pylist()), _PARSED_ARROW_TYPE)


def _add_message_keys(messages: DataFrame) -> DataFrame:
    """Return `(conv_id, turn, variant, role, text)`; `variant` identifies a message in its turn."""
    return messages.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_NULL_TURN_SENTINEL)).alias(
            "turn"
        ),
        F.xxhash64(F.isnull("role"), "role", "text").alias("variant"),
        F.make_valid_utf8(F.coalesce("role", F.lit("unknown"))).alias("role"),
        text_or_empty("text").alias("text"),
    )


def _split_branches(thread: Iterable[dict]) -> list[tuple[int | None, list[tuple]]]:
    """Split one thread's sorted rows into reply chains, each paired with its parent turn."""
    entries = []
    branches = []
    source_by_hash = {}
    branch_by_tail = {}
    for turn, turn_rows in groupby(thread, itemgetter("turn")):
        turn_sources, prev_idx = {}, len(entries) - 1
        for _, duplicates in groupby(turn_rows, itemgetter("variant")):
            row, quoted_sizes = next(duplicates), Counter()
            parsed = parse_message(row["text"])
            for passage_hash, level, size in parsed["passages"]:
                if level == 0:
                    turn_sources[passage_hash] = len(entries)
                elif passage_hash in source_by_hash:
                    quoted_sizes[level, source_by_hash[passage_hash]] += size
            candidates = [
                (-level, size, source) for (level, source), size in quoted_sizes.items()
            ]
            parent = max(candidates)[2] if candidates else prev_idx
            branch = branch_by_tail[len(entries)] = branch_by_tail.pop(parent, [])
            if not branch:
                branches.append((entries[parent][0] if parent >= 0 else None, branch))
            original_turn = None if turn == _NULL_TURN_SENTINEL else turn
            entries.append(
                (original_turn, row["role"], parsed["body"], bool(candidates))
            )
            branch.append(entries[-1])
        source_by_hash |= turn_sources
    return branches


def _link_threads(
    max_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    schema = pa.schema({"conv_id": first_batch["conv_id"].type, **_PART_ARROW_FIELDS})
    rows = (row for batch in chain([first_batch], batches) for row in batch.to_pylist())
    parts, n_bytes = [], 0
    for conv_id, thread in groupby(rows, itemgetter("conv_id")):
        for parent_turn, entries in _split_branches(thread):
            for part, start in enumerate(range(0, len(entries), max_turns)):
                meta = conv_id, entries[0][0], None if part else parent_turn, part
                parts.append(
                    dict(zip(schema.names, (*meta, entries[start : start + max_turns])))
                )
            n_bytes += sum(
                len(content) + _MESSAGE_BYTES for _, _, content, _ in entries
            )
        if n_bytes > 2 * MIB:
            yield pa.RecordBatch.from_pylist(parts, schema)
            parts, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(parts, schema)


def _link_within_partitions(keyed: DataFrame, max_turns: int) -> DataFrame:
    ordered = keyed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "variant"
    )
    schema = f"conv_id {keyed.schema['conv_id'].dataType.simpleString()}, {_PART_DDL}"
    return map_batches(ordered, partial(_link_threads, max_turns), schema)


def _stage_parsed_messages(keyed: DataFrame) -> StagedTable:
    """Stage `(message, role, body, passages)`; `message` is a key that sorts by thread and turn."""
    key = F.struct("conv_id", "turn", "variant").alias("message")
    parsed = map_texts(_parse_messages, "text", _PARSED_DDL)
    rows = keyed.distinct().withColumn("parsed", parsed).select(key, "role", "parsed.*")
    return stage(rows, n_passages=F.sum(F.size("passages") + 1))


def _find_quote_sources(passages: DataFrame) -> DataFrame:
    """For each quoted passage and turn, find the latest earlier message containing it unquoted."""
    level = F.col("level")
    passage_key = F.col("place")
    turns = passages.groupBy("place").agg(
        F.max(F.when(level == 0, F.col("message.variant"))).alias("variant"),
        F.bool_or(level > 0).alias("is_quoted"),
    )
    source = F.when(
        F.isnotnull("variant"), F.struct("place.conv_id", "place.turn", "variant")
    )
    block_key = passage_key.withField("turn", F.shiftright("place.turn", _BLOCK_BITS))
    turns = turns.withColumns({"speaker": source, "block": block_key})

    def get_latest_source(order_column: str, *partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(order_column)
        return F.max("speaker").over(window.rowsBetween(Window.unboundedPreceding, -1))

    prior_block_sources = (
        turns.groupBy("block")
        .agg(F.max("speaker").alias("speaker"))
        .select(
            "block",
            get_latest_source("block.turn", "block.conv_id", "block.hash").alias(
                "before_block"
            ),
        )
        .dropna()
    )
    return (
        turns.withColumn("in_block", get_latest_source("place.turn", "block"))
        .filter("is_quoted")
        .join(prior_block_sources, "block", "left")
        .select("place", F.coalesce("in_block", "before_block").alias("parent"))
        .dropna()
    )


def _find_parents(parsed: StagedTable) -> DataFrame:
    """Return `(message, parent, by_quote)` for each message that has a parent."""
    sentinels = [
        F.struct(
            F.lit(-1).alias("hash"), F.lit(level).alias("level"), F.lit(0).alias("size")
        )
        for level in (0, _SEQUENCE_LEVEL)
    ]
    passages = parsed.rows.select(
        "message", F.inline(F.concat("passages", F.array(*sentinels)))
    )
    passages = passages.withColumn(
        "place", F.struct("message.conv_id", "hash", "message.turn")
    )
    quotes = passages.filter(F.col("level") > 0)
    n_passages = parsed.measures["n_passages"] or 0
    rank_key = F.struct(-F.col("level"), "size", "parent")
    return (
        skew_join(quotes, _find_quote_sources(passages), ["place"], at_most=n_passages)
        .groupBy("message", "parent", "level")
        .agg(F.sum("size").alias("size"))
        .groupBy("message")
        .agg(
            F.max(rank_key)["parent"].alias("parent"),
            (F.min("level") < _SEQUENCE_LEVEL).alias("by_quote"),
        )
    )


def _extract_turn(key_column: str) -> Column:
    return F.nullif(F.col(key_column)["turn"], F.lit(_NULL_TURN_SENTINEL))


def _link_across_partitions(keyed: DataFrame, max_turns: int) -> DataFrame:
    parsed = _stage_parsed_messages(keyed)
    parents = materialize(_find_parents(parsed))
    first_replies = (
        parents.groupBy("parent").agg(F.min("message")).toDF("target", "node")
    )
    chains = resolve_chains(first_replies).withColumnRenamed("node", "message")
    depth = F.coalesce("hops", F.lit(0))
    entry = F.struct(
        _extract_turn("message").alias("turn"),
        "role",
        F.col("body").alias("content"),
        F.coalesce("by_quote", F.lit(False)).alias("by_quote"),
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(depth, entry.alias("entry")))
    )["entry"]
    parts = (
        parsed.rows.join(parents, "message", "left")
        .join(chains, "message", "left")
        .withColumns(
            {"first": F.coalesce("last", "message"), "part": F.floor(depth / max_turns)}
        )
        .groupBy("first", "part")
        .agg(
            F.max(F.when(depth == 0, _extract_turn("parent"))).alias("branches_from"),
            sorted_entries.alias("messages"),
        )
    )
    first_turn = _extract_turn("first").alias("first_turn")
    return parts.select(
        "first.conv_id", first_turn, "branches_from", "part", "messages"
    )


def format_chatml(messages: Column | str) -> Column:
    """Format an array of `(role, content)` messages as ChatML."""
    template = "<|im_start|>%s\n%s<|im_end|>\n"
    turns = F.transform(
        messages, lambda turn: F.format_string(template, turn.role, turn.content)
    )
    return F.array_join(turns, "")


def build_conversations(
    messages: DataFrame, max_turns: int = MAX_TURNS, thread_bytes: int = THREAD_BYTES
) -> DataFrame:
    """Build conversations in reply order from `(conv_id, turn, role, text)` messages.

    A message's parent is the earlier message in its thread from which it quotes the most text at
    the shallowest matched quote level, with ties going to the latest. If no quote matches, the
    parent is the previous message. The first reply to a message continues its conversation, and
    each later reply starts a new branch. Every message appears in exactly one output row:

    - `conv_id`, `first_turn`, and `branches_from` (the branch's parent turn, if any);
    - `part`: zero-based index; branches longer than `max_turns` are split across rows;
    - `messages`: array of `(turn, role, content, by_quote)`, and `text`: its ChatML rendering.

    Exact duplicates are dropped. Distinct messages with the same turn are all kept and never reply
    to each other. Null turns sort last, a null role becomes `unknown`, null text becomes empty, and
    rows with a null `conv_id` form one thread. Extra columns are ignored. A thread larger than
    `thread_bytes` is never collected into a single task; this threshold affects only the execution
    plan, not the result.
    """
    if max_turns < 1:
        raise ValueError("A conversation has room for at least one turn.")
    keyed = _add_message_keys(messages)
    thread_hash = F.xxhash64("conv_id").alias("thread")
    n_bytes = F.sum(F.octet_length("text") + F.octet_length("role") + _MESSAGE_BYTES)
    sizes = keyed.groupBy(thread_hash).agg(n_bytes.alias("n_bytes"))
    large_threads = LookupTable.measure(
        sizes.filter(F.col("n_bytes") > thread_bytes).select("thread")
    )
    if large_threads.rows.isEmpty():
        parts = _link_within_partitions(keyed, max_turns)
    else:
        regular, oversized = (
            large_threads.join(keyed.select("*", thread_hash), ["thread"], how).drop(
                "thread"
            )
            for how in ("left_anti", "left_semi")
        )
        parts = _link_within_partitions(regular, max_turns)
        parts = parts.unionByName(_link_across_partitions(oversized, max_turns))
    return parts.withColumn("text", format_chatml("messages"))
