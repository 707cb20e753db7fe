"""Digests of formatted conversations and written archives, for reconciling outputs against their inputs."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.llm.batches import map_rows
from brackish.llm.chat import format_conversations, turn_chunk_start
from brackish.llm.chat_templates import parse_bracketed, unescape
from brackish.llm.frames import materialize_lookup
from brackish.llm.warc import PAGE_ID, REFERS_TO_PAGE_ID

CONVERSATION_DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "rewrites_history boolean"
)


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with the bracket template and compute their digests from the formatted output alone.

    `turns_sha256` hashes the role and text of each parsed turn, each followed by a line feed. `loss_sha256` hashes the
    unescaped text under the loss mask. Parts are streamed in order, one at a time. This requires a second shuffle only
    for the few conversations that are formatted across multiple tasks.
    """
    flags = turns.groupBy("conv_id").agg(
        (F.min(turn_chunk_start()) < F.max(turn_chunk_start())).alias("scattered")
    )
    long_ids = materialize_lookup(
        flags.filter("scattered").select("conv_id"), "long-conversations"
    )
    join_cond = turns["conv_id"].eqNullSafe(long_ids["conv_id"])
    short, long = (
        format_conversations(turns.join(long_ids, join_cond, how))
        for how in ("left_anti", "left_semi")
    )
    parts = short.union(
        long.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    )
    masks = F.expr(
        "transform(filter(spans, span -> span.loss), span -> array(span.text_start, span.text_end))"
    )
    parts = parts.select(
        "conv_id", "formatted", "rewrites_history", masks.alias("masks")
    )
    return map_rows(parts, _digest_conversations, CONVERSATION_DIGESTS)


def _digest_conversations(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, group in groupby(parts, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        any_rewritten = False
        for _, formatted, rewritten, masks in group:
            for role, text in parse_bracketed(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for start, end in masks:
                text = unescape(formatted[start:end])
                loss_hash.update(text.encode())
                loss_chars += len(text)
            formatted_chars += len(formatted)
            any_rewritten |= rewritten
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, any_rewritten


def compute_page_digests(records: DataFrame) -> DataFrame:
    """Return `(page_id, payload_bytes, payload_digest, record_type, refers_to, fault)` for `write_archives` records.

    Revisit records have no payload, so their size comes from the HTTP Content-Length header.
    """
    headers = F.col("headers")
    content_length = F.col("http_headers")["content-length"].cast("long")
    return records.select(
        headers[PAGE_ID.lower()].cast("long").alias("page_id"),
        F.when(headers["warc-type"] == "revisit", content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        headers[REFERS_TO_PAGE_ID.lower()].cast("long").alias("refers_to"),
        "fault",
    )
