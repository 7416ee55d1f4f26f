"""Chat training texts from every speaker's point of view.

A dialogue of several people is rendered once per participant: that speaker's turns
become the assistant's, everyone else is a user with a name, and only the assistant's
words are marked for training. System turns stay as they are and have no view of their
own. A dialogue is rendered in parts of PART_TURNS turn numbers, so one of any length
never lands whole in a task; nearly all have one part. Every later part opens with the
system turns of part 0, so none lacks the dialogue's instructions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.llm.sizes import small_batches

PART_TURNS = 512
SYSTEM = "system"
OPEN, CLOSE = "<|", "<|end|>\n"

VIEWS = T.ArrayType(T.StructType([
    T.StructField("speaker", T.StringType()), T.StructField("rendered", T.StringType()),
    T.StructField("trained", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
]))


def render(turns: list[tuple[str, str]], speaker: str) -> tuple[str, list[dict]]:
    """The dialogue (speaker, text) as seen by ``speaker``, and the spans to train on, in code points.

    A span covers the words of a turn and the mark that ends it. An opening mark inside
    a text is broken up, so no text can pose as a turn.
    """
    parts, spans, at = [], [], 0
    for name, text in turns:
        role = SYSTEM if name == SYSTEM else "assistant" if name == speaker else f"user {name}"
        head, body = f"<|{role}|>\n", text.replace(OPEN, "< |") + CLOSE
        if role == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body]
        at += len(head) + len(body)
    return "".join(parts), spans


@F.arrow_udf(VIEWS)
def _views(turns: pa.Array, speakers: pa.Array) -> pa.Array:
    out = []
    for said, names in zip(turns.to_pylist(), speakers.to_pylist(), strict=True):
        lines = [(t["role"].replace(OPEN, "< |"), t["text"]) for t in said]
        views = [(n, *render(lines, n.replace(OPEN, "< |"))) for n in names]
        out.append([{"speaker": n, "rendered": r, "trained": s} for n, r, s in views])
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.array(out, pa.list_(pa.struct([("speaker", pa.string()), ("rendered", pa.string()), ("trained", pa.list_(span))])))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render every dialogue of ``turns`` (conv_id, turn, role, text) for each of its participants.

    Returns conv_id, part, speaker, rendered and trained (the spans to train on). Turns
    go by number, those without one last; turns of one number by speaker and text. A
    row repeated in full counts once. A NULL text is an empty one. Rows without conv_id
    or role belong to no dialogue and are left out. A participant who says nothing in
    a part still has a view of it, with nothing to train on. System turns of later parts
    stand in their own part only.
    """
    rows = small_batches(turns).where("conv_id is not null and role is not null").select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    last = F.lit(2**62)
    placed = rows.distinct().select("*", F.coalesce(F.floor(F.col("turn") / PART_TURNS), last).cast("long").alias("part"))
    line = F.struct(F.coalesce("turn", last).alias("turn"), "role", "text")
    parts = placed.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(line)).alias("turns"))
    opening = F.when((F.col("role") == SYSTEM) & (F.col("part") == 0), line)
    people = placed.groupBy("conv_id").agg(F.sort_array(F.collect_set(F.when(F.col("role") != SYSTEM, F.col("role")))).alias("speakers"),
                                           F.sort_array(F.collect_set(opening)).alias("opening")).where(F.size("speakers") > 0)
    said = F.when(F.col("part") > 0, F.concat("opening", "turns")).otherwise(F.col("turns"))
    views = parts.join(people, "conv_id").select("conv_id", "part", F.explode_outer(_views(said, F.col("speakers"))).alias("view"))
    return views.select("conv_id", "part", "view.*")
