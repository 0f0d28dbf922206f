"""Chat formatting: who speaks in a transcript, recovered by a hidden Markov model.

A transcript comes as numbered messages, with or without a speaker marker: a role column, or
lines that begin with a name and a colon. The hidden states are the roles. What is seen of a
block of text is its marker and what its lines are like (length, number, questions). The model's
probabilities are counted from the blocks that have a marker, and the Viterbi path gives every
block its role, which is then rendered as a canonical turn.

Long conversations are cut into chunks. For a chunk, the best path from each role before it to
each role at its end is a small matrix; joining the matrices gives the roles at the chunk ends,
and all chunks can then be decoded at the same time. The result is the path of the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.llm.common import read_corpus_table, written

ROLES = ("system", "user", "assistant")
# Names that transcripts use for the roles.
NAMES = {"system": 0, "instructions": 0, "user": 1, "human": 1, "customer": 1, "question": 1, "q": 1,
         "assistant": 2, "ai": 2, "bot": 2, "agent": 2, "answer": 2, "a": 2}
MARKED_LINE = re.compile(rf"^[ \t>*#]*({'|'.join(NAMES)})[ \t*]*:[ \t*]*", re.IGNORECASE | re.MULTILINE)
FEATURES = 64  # kinds of blocks: 16 lengths, one line or more, with a question or not
CHUNK = 256  # blocks
START = 3  # what comes before the first block of a conversation, beside the roles
UNMARKED = -1
BLOCKS = "id string, turn long, part int, marker int, feature int, text string"


def _feature(text: str) -> int:
    return min(15, len(text).bit_length()) * 4 + 2 * ("\n" in text) + ("?" in text)


def _blocks(messages: DataFrame) -> DataFrame:
    """One row per speaker block of every message, with its marker (number of a role, or -1) and feature."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for id_, turn, role, text in zip(batch["id"], batch["turn"], batch["role"], batch["text"]):
                text, marker = text or "", NAMES.get((role or "").strip().lower(), UNMARKED)
                found = list(MARKED_LINE.finditer(text))
                ends = [m.start() for m in found[1:]] + [len(text)]
                parts = [(NAMES[m[1].lower()], text[m.end():end].strip("\n")) for m, end in zip(found, ends)]
                lead = text[:found[0].start()] if found else text
                if lead.strip() or not found:
                    parts.insert(0, (marker, lead))
                rows += [(id_, turn, i, m, _feature(t), t) for i, (m, t) in enumerate(parts)]
            yield pd.DataFrame(rows, columns=["id", "turn", "part", "marker", "feature", "text"])

    return messages.mapInPandas(split, BLOCKS)


def _in_order(blocks: DataFrame) -> DataFrame:
    """``row``, ``id``, ``marker``, ``feature``, place ``at`` in the order of all conversations, and ``chunk``.

    Range partitions hold consecutive stretches of that order. Places are counted within each,
    on top of the sizes of those before, so equal turns or conversations never meet in one task.
    """
    order = ["id", "turn", "part", "text", "row"]
    number = F.monotonically_increasing_id()  # partition number in the upper bits, then the place in it
    places = written(blocks.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", number)
                     .select("row", "id", "marker", "feature", F.shiftright("number", 33).alias("stretch"),
                             F.col("number").bitwiseAND((1 << 33) - 1).alias("inside")), "block-order")
    before = F.sum("count").over(Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    starts = written(places.groupBy("stretch").count().select("stretch", F.coalesce(before, F.lit(0)).alias("start")), "stretches")
    at = F.col("start") + F.col("inside")
    return places.join(F.broadcast(starts), "stretch").select(
        "row", "id", "marker", "feature", at.alias("at"), F.floor(at / CHUNK).alias("chunk"))


def _log_shares(counts: np.ndarray) -> np.ndarray:
    """Logarithms of the shares in each row, with one added to every count."""
    return np.log((counts + 1) / (counts + 1).sum(axis=-1, keepdims=True))


def fit_model(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probabilities of the first role, of the next role by role, and of each feature by role.

    Counted over all neighbouring blocks with markers. The last block of a chunk is also
    counted with the next chunk, so no pair is missed and no conversation meets in one task.
    """
    chunks = F.array_distinct(F.array("chunk", F.floor((F.col("at") + 1) / CHUNK)))
    places = blocks.select("id", "at", "marker", F.col("chunk").alias("own"), F.explode(chunks).alias("chunk"))
    window = Window.partitionBy("chunk").orderBy("at")
    places = (places.withColumn("same", F.coalesce(F.lag("id").over(window) == F.col("id"), F.lit(False)))
              .withColumn("before", F.lag("marker").over(window)).where("own = chunk AND marker >= 0"))
    pairs = places.where("same AND before >= 0").groupBy("before", "marker").count().collect()
    starts = places.where("NOT same").groupBy("marker").count().collect()
    features = blocks.where("marker >= 0").groupBy("marker", "feature").count().collect()
    first, after, seen = np.zeros(3), np.zeros((3, 3)), np.zeros((3, FEATURES))
    for row in starts:
        first[row.marker] = row["count"]
    for row in pairs:
        after[row.before, row.marker] = row["count"]
    for row in features:
        seen[row.marker, row.feature] = row["count"]
    return _log_shares(first), _log_shares(after), _log_shares(seen)


def _evidence(model, marker: int, feature: int, trust: float) -> np.ndarray:
    """Log probability of what is seen of a block, by role; a marker is right with probability ``trust``."""
    seen = model[2][:, feature]
    if marker == UNMARKED:
        return seen
    return seen + np.where(np.arange(3) == marker, np.log(trust), np.log((1 - trust) / 2))


def _best_steps(model, rows: list[tuple], trust: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Best log probability from each role before ``rows``, or START, to each role at their end, and the way back."""
    scores, back = None, []
    for marker, feature in rows:
        evidence = _evidence(model, marker, feature, trust)
        if scores is None:
            scores = np.vstack([model[1], model[0]]) + evidence
            continue
        steps = scores[:, :, None] + model[1]
        back.append(steps.argmax(axis=1))
        scores = steps.max(axis=1) + evidence
    return scores, back


def _grouped(batches: Iterator[pd.DataFrame], key: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Runs of rows with equal first ``key`` columns, over the borders of batches."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    for of, group in groupby(rows, lambda row: row[:key]):
        yield of, list(group)


def _framed(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    block: list[tuple] = []
    for row in rows:
        block.append(row)
        if len(block) == 5000:
            yield pd.DataFrame(block, columns=columns)
            block = []
    yield pd.DataFrame(block, columns=columns)


def recover_roles(messages: DataFrame, trust: float = 0.999) -> DataFrame:
    """``id``, ``turn``, ``part``, ``role`` and ``text`` of every speaker block in ``messages``.

    ``messages`` has ``id`` (a string; a message without one is a conversation of its own), ``turn``
    (from 0), ``role`` (a marker, or NULL) and ``text``. Unknown role names count as no marker, NULL
    text as empty, NULL turns as turn 0; an empty message is one empty block. Repeated rows stay, in
    the order of their text. ``trust`` is the probability that a marker is right.
    """
    own = F.concat(F.lit("#"), F.monotonically_increasing_id().cast("string"))
    cleaned = messages.select(F.coalesce(F.concat(F.lit("="), "id"), own).alias("id"),
                              F.greatest(F.coalesce("turn", F.lit(0)), F.lit(0)).cast("long").alias("turn"), "role", "text")
    blocks = written(_blocks(cleaned).withColumn("row", F.monotonically_increasing_id()), "blocks")
    ordered = written(_in_order(blocks), "ordered-blocks")
    model = fit_model(ordered)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def chunks():
            for (id_, chunk), rows in _grouped(batches, 2):
                scores, _ = _best_steps(model, [row[2:4] for row in rows], trust)
                yield id_, chunk, scores.ravel()
        yield from _framed(chunks(), ["id", "chunk", "scores"])

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def ends():
            for (id_,), rows in _grouped(batches, 1):
                total, back = np.array([-np.inf, -np.inf, -np.inf, 0]), []
                for _, _, scores in rows:
                    steps = total[:, None] + np.reshape(scores, (4, 3))
                    back.append(steps.argmax(axis=0).astype(np.int8))
                    total = np.append(steps.max(axis=0), -np.inf)
                last = int(total.argmax())
                for (_, chunk, _), before in zip(reversed(rows), reversed(back)):
                    yield id_, chunk, int(before[last]), last
                    last = int(before[last])
        yield from _framed(ends(), ["id", "chunk", "before", "last"])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def roles():
            for _, rows in _grouped(batches, 2):
                before, state = rows[0][5], rows[0][6]
                _, back = _best_steps(model, [row[2:4] for row in rows], trust)
                path = [state]
                for step in reversed(back):
                    path.append(int(step[before, path[-1]]))
                for row, role in zip(rows, reversed(path)):
                    yield row[4], ROLES[role]
        yield from _framed(roles(), ["row", "role"])

    matrices = (ordered.repartition("chunk").sortWithinPartitions("at").select("id", "chunk", "marker", "feature")
                .mapInPandas(summarise, "id string, chunk long, scores array<double>"))
    ends = (matrices.repartition("id").sortWithinPartitions("id", "chunk")
            .mapInPandas(connect, "id string, chunk long, before int, last int"))
    roles = (ordered.join(written(ends, "chunk-ends"), ["id", "chunk"]).repartition("chunk").sortWithinPartitions("at")
             .select("id", "chunk", "marker", "feature", "row", "before", "last").mapInPandas(decode, "row long, role string"))
    # The roles are small next to the texts: hashing them spares a sort of the texts.
    given = F.when(F.col("id").startswith("="), F.expr("substring(id, 2)")).alias("id")
    return blocks.join(written(roles, "roles").hint("shuffle_hash"), "row").select(given, "turn", "part", "role", "text")


def rendered(role: str = "role", text: str = "text") -> Column:
    """The canonical form of a turn."""
    return F.concat(F.lit("<|im_start|>"), F.col(role), F.lit("\n"), F.col(text), F.lit("<|im_end|>\n"))


def format_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every stored conversation as canonical turns, with the recovered roles."""
    stored = read_corpus_table(spark, root, "conversations")
    found = recover_roles(stored.select(F.col("conv_id").cast("string").alias("id"), "turn", "role", "text"))
    return found.select(F.expr("try_cast(id AS bigint)").alias("conv_id"), "turn", "part", "role", "text", rendered().alias("rendered"))
