"""Turning chat logs into training texts, with built-in operators only.

A service that logs each request with its whole history stores a conversation again at every turn.
Rendered as they are, such *snapshots* would repeat the early turns many times. A rolling hash of
every conversation's first turns shows which conversations are the start of a longer one, and an
anti-join keeps the others.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lead,
    length,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.operators.lookups import lookup, with_group_totals
from starmart.operators.ordered import number_rows
from starmart.sources.scratch import materialize_to_parquet

_CHUNK_KEY = ["conv_id", "part"]
# Two independent 64-bit hashes, since one would collide among billions of conversations.
_HASH_COLUMNS = ["hash_0", "hash_1"]


@dataclass(frozen=True)
class ChatTemplate:
    """What surrounds the role and the text of each turn. The default is ChatML.

    Attributes:
        trained_role: The role whose texts, with their ``after_text``, a model is to learn.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def render_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1000
) -> DataFrame:
    """The ``text`` of each conversation that is not the start of a longer one.

    ``turns`` has a ``conv_id``, a ``turn`` to order by, a ``role`` and a ``text``. Conversations
    are compared by their roles and whole texts, and of equal ones the lowest id stays, with their
    number as ``n_copies``. ``trained_spans`` count code points, and their ends are exclusive.

    A conversation is one row with ``part`` 0. Only beyond ``part_turns`` turns does it go on in
    further parts, so that no task holds a huge one. ``n_turns`` is that of the part.

    A null text is empty and a null role is ``unknown``. Rows equal in all four columns count once.
    Turns of the same number are ordered by role and text, and those without one come last. The
    rows without ``conv_id`` are one conversation, which comes after all others. Other columns are
    ignored, and an empty table gives an empty result.
    """
    parts = _chunk_turns(turns, part_turns)
    prefixes = _prefix_hashes(parts, part_turns)
    continued = prefixes.filter(~col("is_whole")).select(*_HASH_COLUMNS).distinct()
    maximal = (
        prefixes.filter("is_whole")
        .groupBy(*_HASH_COLUMNS, "part")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(continued, _HASH_COLUMNS, "left_anti")
        .select("conv_id", explode(sequence(lit(0), "part")).alias("part"), "n_copies")
    )
    return parts.join(maximal, _CHUNK_KEY).select(
        col("conv_id.id").alias("conv_id"),
        "part",
        size("turns").alias("n_turns"),
        "n_copies",
        _render_text(template).alias("text"),
        _loss_spans(template).alias("trained_spans"),
    )


def _chunk_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """The ordered ``turns`` of each part. All parts of a conversation but its last are full."""
    said = struct(
        turns["turn"].isNull().alias("unnumbered"),
        turns["turn"].alias("turn"),
        coalesce(turns["role"].cast("string"), lit("unknown")).alias("role"),
        coalesce(turns["text"].cast("string"), lit("")).alias("text"),
    )
    conv_id = struct(
        turns["conv_id"].isNull().alias("unnamed"), turns["conv_id"].alias("id")
    )
    rows = turns.select(conv_id.alias("conv_id"), said.alias("said"))

    long_ones = materialize_to_parquet(
        rows.groupBy("conv_id").count().filter(col("count") > part_turns)
    )
    marked = lookup(rows, long_ones, "conv_id", "said")
    is_long = col("count").isNotNull()
    # A literal 0 would be optimised out of the grouping key, and joins would then shuffle again.
    placed = marked.filter(~is_long).select(
        "conv_id", "said", zeroifnull("count").alias("part")
    )
    if not long_ones.isEmpty():
        numbered = number_rows(
            marked.filter(is_long).distinct(), ["conv_id", "said"], "place"
        )
        numbered = with_group_totals(
            numbered, "conv_id", "place", F.min("place").alias("first")
        )
        split = numbered.withColumn(
            "part", expr(f"(place - first) div {int(part_turns)}")
        )
        placed = placed.union(split.select(placed.columns))
    return placed.groupBy(*_CHUNK_KEY).agg(
        array_sort(collect_set("said")).alias("turns")
    )


def _prefix_hashes(parts: DataFrame, part_turns: int) -> DataFrame:
    """A row per turn, with the hashes of its conversation so far and whether that ``is_whole``.

    The hash of a prefix is the exclusive or of those of its turns, each hashed with its place. So
    it rolls on from turn to turn, and from part to part.
    """

    def turn_hashes(said: Column, index: Column) -> Column:
        place = col("part") * part_turns + index
        content = place, length(said["role"]), said["role"], said["text"]
        return struct(
            *(xxhash64(lit(name), *content).alias(name) for name in _HASH_COLUMNS)
        )

    hashed = posexplode(transform("turns", turn_hashes)).alias("index", "own")
    turns = parts.select(*_CHUNK_KEY, hashed).select(*_CHUNK_KEY, "index", "own.*")

    by_part = Window.partitionBy("conv_id").orderBy("part")
    earlier_parts = by_part.rowsBetween(Window.unboundedPreceding, -1)
    carries = (
        turns.groupBy(*_CHUNK_KEY)
        .agg(
            F.max("index").alias("last"),
            *(bit_xor(name).alias(name) for name in _HASH_COLUMNS),
        )
        .select(
            *_CHUNK_KEY,
            when(lead("part").over(by_part).isNull(), col("last")).alias("last"),
            *(
                bit_xor(name).over(earlier_parts).alias(f"earlier_{name}")
                for name in _HASH_COLUMNS
            ),
        )
    )
    so_far = (
        Window.partitionBy(*_CHUNK_KEY)
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rolled = (
        bit_xor(name).over(so_far).bitwiseXOR(zeroifnull(f"earlier_{name}")).alias(name)
        for name in _HASH_COLUMNS
    )
    is_whole = col("index").eqNullSafe(col("last"))
    return turns.join(carries, _CHUNK_KEY).select(
        *_CHUNK_KEY, is_whole.alias("is_whole"), *rolled
    )


def _render_role_header(template: ChatTemplate, said: Column) -> Column:
    return concat(lit(template.before_role), said["role"], lit(template.after_role))


def _render_text(template: ChatTemplate) -> Column:
    def render(said: Column) -> Column:
        return concat(
            _render_role_header(template, said), said["text"], lit(template.after_text)
        )

    return array_join(transform("turns", render), "")


def _loss_spans(template: ChatTemplate) -> Column:
    def advance(done: Column, said: Column) -> Column:
        start = done["length"] + length(_render_role_header(template, said))
        end = start + length(said["text"]) + len(template.after_text)
        added = array_append(
            done["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(said["role"] == template.trained_role, added).otherwise(
            done["spans"]
        )
        return struct(end.alias("length"), spans.alias("spans"))

    no_spans = array().cast("array<struct<start:int,end:int>>")
    nothing = struct(lit(0).alias("length"), no_spans.alias("spans"))
    return aggregate("turns", nothing, advance)["spans"]
