"""Formatting of conversations as prefix trees.

Conversations that begin with the same turns share them: the turns of all
conversations form trees, and each node is formatted and tokenized once. The
smallest conv_id that passes through a node owns it, so a conversation owns
the turns from where it leaves the older ones to its end. Laid out depth first,
these stand together. A conversation's tokens attend to the tokens before them
in its own part and to one interval of the layout for each conversation it
branched off from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.byte_bpe import JsonBpe
from ledgerloom.llm.storage import stored
from ledgerloom.llm.texts import map_texts
from ledgerloom.llm.workers import WorkerValue, map_batches

TRAINED_ROLE = "assistant"
END = "</turn>\n"

# Inside a turn, a backslash stands before every character that could belong to
# a mark, so no text can hold one.
CONTROL = re.compile(r"[\\#<:]")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.)*)</turn>\n", re.DOTALL)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """The opening mark, the escaped text and the closing mark of a turn."""
    return f"### {CONTROL.sub(r'\\\g<0>', role)}: ", CONTROL.sub(r"\\\g<0>", text), END


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = TURN.fullmatch(formatted).groups()
    return ESCAPED.sub(r"\1", role), ESCAPED.sub(r"\1", text)


@dataclass(frozen=True)
class ChatTrees:
    """Formatted conversations.

    ``turns`` has a row for each node: ``owner`` and ``depth``; ``formatted``
    with the span of code points under the loss mask (``loss_from``,
    ``loss_to``); the token ``ids`` with their span (``loss_start``,
    ``loss_end``); ``start``, the place of the first token in the layout, and
    ``position``, its position id; and ``ancestors``, the intervals of the
    layout before the owner's part that its tokens attend to.

    ``paths`` says of which turns a conversation consists: for each ``owner``,
    those up to depth ``last``.
    """

    turns: DataFrame
    paths: DataFrame


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of each conversation and name each by all turns so far."""
    current, depth, state = None, 0, b""
    for batch in batches:
        depths, nodes = [], []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")),
                                       strict=True):
            if conv_id != current:
                current, depth, state = conv_id, 0, b""
            turn = hashlib.sha256(role.encode() + b"\xff" + text.encode()).digest()
            state = hashlib.sha256(state + turn).digest()[:16]
            depths.append(depth)
            nodes.append(state)
            depth += 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()),
             batch.column("role"), batch.column("text")], ["conv_id", "depth", "node", "role", "text"])


def _format(shared: WorkerValue, batch: pa.RecordBatch) -> pa.RecordBatch:
    tokenizer, rows = shared.get(), []
    for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
        parts = format_turn(role, text)
        ids = [tokenizer.fast.encode_ordinary(p) for p in parts]
        row = ["".join(parts), sum(ids, [])]
        for opening, content in ((len(parts[0]), len(parts[1])), (len(ids[0]), len(ids[1]))):
            row += [opening, opening + content] if role == TRAINED_ROLE else [0, 0]
        rows.append(row)
    columns = list(zip(*rows, strict=True)) or [[]] * 6
    types = [pa.string(), pa.list_(pa.int32()), *[pa.int32()] * 4]
    return pa.RecordBatch.from_arrays(
        [batch.column("conv_id"), batch.column("depth"),
         *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
        ["owner", "depth", "formatted", "ids", "loss_from", "loss_to", "loss_start", "loss_end"])


def format_conversations(conversations: DataFrame, tokenizer_json: str) -> ChatTrees:
    """Format rows (conv_id, turn, role, text) as prefix trees.

    A conversation's rows follow each other by turn, then role and text. A null
    role or text is empty, and repeated rows are repeated turns. Rows without a
    conv_id belong to no conversation and are left out. Strings of special
    tokens inside texts are ordinary text.
    """
    rows = conversations.filter("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    turns = stored(map_batches(rows.repartition("conv_id").sortWithinPartitions(*order), _prefixes,
                               "conv_id long, depth long, node binary, role string, text string"), "chat-turns")
    owners = turns.groupBy("node").agg(F.min("conv_id").alias("owner"))
    paths = stored(turns.select("conv_id", "depth", "node").join(owners, "node").groupBy("conv_id", "owner")
                   .agg(F.min("depth").alias("first"), F.max("depth").alias("last")), "chat-paths")

    own = paths.filter("owner = conv_id").select("conv_id", "first")
    with open(tokenizer_json, encoding="utf-8") as file:
        tokenizer = WorkerValue(conversations.sparkSession, file.read(), JsonBpe)
    nodes = stored(map_texts(turns.join(own, "conv_id").filter("depth >= first").drop("node", "first"),
                             partial(_format, tokenizer),
                             "owner long, depth long, formatted string, ids array<int>, loss_from int, "
                             "loss_to int, loss_start int, loss_end int"), "chat-nodes")

    # Tokens of an owner's part up to the end of each turn.
    so_far = Window.partitionBy("owner").orderBy("depth")
    ends = nodes.select("owner", "depth", F.sum(F.size("ids").cast("long")).over(so_far).alias("tokens"))
    runs = paths.join(ends.withColumnRenamed("depth", "last"), ["owner", "last"])

    # Depth first: along the path, smaller owners come first, and of those that
    # leave the same owner's turns, the ones that stay longer.
    places = runs.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "owner", (-F.col("last")).alias("leaves")))).alias("path"),
        F.sum(F.when(F.col("owner") == F.col("conv_id"), F.col("tokens"))).alias("tokens")
    ).filter("tokens is not null")
    ordered = stored(places.repartitionByRange("path").sortWithinPartitions("path")
                     .select("conv_id", "tokens", F.monotonically_increasing_id().alias("place")), "chat-order")
    part = F.shiftright("place", 33)
    before, offsets = 0, {}
    for r in sorted(ordered.groupBy(part.alias("part")).agg(F.sum("tokens").alias("tokens")).collect()):
        offsets[r["part"]], before = before, before + r["tokens"]
    offset = F.element_at(F.create_map(*[F.lit(x).cast("long") for p in offsets.items() for x in p]), part) \
        if offsets else F.lit(0)
    in_part = Window.partitionBy(part).orderBy("place")
    starts = stored(ordered.select(F.col("conv_id").alias("owner"), (
        offset + F.sum("tokens").over(in_part) - F.col("tokens")).alias("start")), "chat-layout")

    passed = (runs.filter("owner <> conv_id").join(starts, "owner").groupBy(F.col("conv_id").alias("owner"))
              .agg(F.sum("tokens").alias("before"), F.sort_array(F.collect_list(
                  F.struct("start", (F.col("start") + F.col("tokens")).alias("end")))).alias("ancestors")))
    inside = F.sum(F.size("ids").cast("long")).over(so_far) - F.size("ids")
    laid_out = (nodes.withColumn("inside", inside).join(starts, "owner").join(passed, "owner", "left")
                .withColumn("position", F.coalesce("before", F.lit(0)) + F.col("inside"))
                .withColumn("start", F.col("start") + F.col("inside"))
                .withColumn("ancestors", F.coalesce("ancestors", F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")))
                .drop("inside", "before"))
    return ChatTrees(laid_out, paths.select("conv_id", "owner", "last"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of each conversation's turns, which may go on over many batches."""
    current, count, turns, loss, loss_chars, chars = None, 0, None, None, 0, 0

    def row() -> pa.RecordBatch:
        values = [current, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
        return pa.RecordBatch.from_pylist([dict(zip(names, values, strict=True))], schema)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in names])
    for batch in batches:
        done = []
        for conv_id, formatted, start, end in zip(
                *(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_from", "loss_to")), strict=True):
            if conv_id != current:
                if count:
                    done.append(row())
                current, count, turns, loss, loss_chars, chars = (
                    conv_id, 0, hashlib.sha256(), hashlib.sha256(), 0, 0)
            role, text = read_turn(formatted)
            turns.update(f"{role}\n{text}\n".encode())
            trained = ESCAPED.sub(r"\1", formatted[start:end])
            loss.update(trained.encode())
            count, loss_chars, chars = count + 1, loss_chars + len(trained), chars + len(formatted)
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if count:
        yield row()


def read_back(trees: ChatTrees) -> DataFrame:
    """Put every conversation together again from its path, and return digests
    of its turns and of the text under the loss mask."""
    turns = (trees.paths.join(trees.turns.select("owner", "depth", "formatted", "loss_from", "loss_to"), "owner")
             .filter("depth <= last").select("conv_id", "depth", "formatted", "loss_from", "loss_to"))
    return map_batches(
        turns.repartition("conv_id").sortWithinPartitions("conv_id", "depth"), _digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
