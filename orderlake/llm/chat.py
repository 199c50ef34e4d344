"""Reply trees to training conversations (DataFrame functions only)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import cut_lineage

#: A turn is TURN_START role "\\n" text TURN_END.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Strings that mark turns here or in other common templates, as a pattern after their first character.
CONTROL = r"([<\[])(?=\|[A-Za-z0-9_]+\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """Break control strings with a backslash after their first character; double backslashes."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best root-to-leaf paths of every reply tree, one row per message on a path.

    ``messages`` has ``tree``, ``id``, ``parent``, ``role``, ``text`` and ``score``. Self-joins
    double the reach of each message's link to its ancestors, so a thread of n
    messages takes log2(n) rounds. A leaf's branch scores the mean of its messages'
    scores (null: 0); ties go to the smaller leaf id. The same links, from the
    leaf up, then list the branch.

    Returns ``tree``, ``path`` (1 is the best), ``position`` (from the root, 0 first), ``role``,
    ``text`` and ``branch_score``. A parent that isn't in the tree makes its reply a root. Of
    messages with one id, the smallest by role and text counts. Messages whose parents
    form a circle have no root and are left out.
    """
    content = F.struct("parent", "role", "text", "score")
    nodes = cut_lineage(messages.groupBy("tree", "id").agg(F.min(content).alias("m")).select(
        "tree", "id", "m.*"), "messages")
    there = nodes.select("tree", F.col("id").alias("up"))
    links = nodes.select("tree", "id", F.col("parent").alias("up"), "score").join(
        there.withColumn("found", F.lit(True)), ["tree", "up"], "left").select(
        "tree", "id", F.when(F.col("found"), F.col("up")).alias("up"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), F.lit(1).cast("long").alias("n"))
    links = cut_lineage(links, "links")
    leaves = links.join(links.select("tree", F.col("up").alias("id")), ["tree", "id"], "left_anti").select(
        "tree", "id")
    reach, most = [], nodes.count()
    while 2 ** len(reach) <= most and not links.filter("up is not null").isEmpty():
        reach.append(links)
        far = links.select("tree", F.col("id").alias("up"), F.col("up").alias("further"),
                           F.col("total").alias("more"), F.col("n").alias("m"))
        links = cut_lineage(links.join(far, ["tree", "up"], "left").select(
            "tree", "id", F.col("further").alias("up"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("n") + F.coalesce("m", F.lit(0))).alias("n")), "links")

    rank = Window.partitionBy("tree").orderBy(F.col("branch_score").desc(), "leaf")
    paths = leaves.join(links.filter("up is null"), ["tree", "id"]).select(
        "tree", F.col("id").alias("leaf"), (F.col("total") / F.col("n")).alias("branch_score"), "n")
    paths = paths.withColumn("path", F.row_number().over(rank)).filter(F.col("path") <= per_tree)
    on_path = paths.select("tree", "path", "branch_score", F.col("leaf").alias("id"),
                           (F.col("n") - 1).alias("position"))
    for i, step in enumerate(reach):
        up = step.filter("up is not null").select("tree", "id", "up")
        above = on_path.join(up, ["tree", "id"]).select(
            "tree", "path", "branch_score", F.col("up").alias("id"),
            (F.col("position") - 2 ** i).alias("position"))
        on_path = cut_lineage(on_path.unionByName(above), "paths")
    return on_path.join(nodes.select("tree", "id", "role", "text"), ["tree", "id"]).select(
        "tree", "path", "position", "role", "text", "branch_score")


def format_paths(paths: DataFrame) -> DataFrame:
    """One conversation per path: ``segments``, whose texts joined are the training text.

    Each segment has ``text`` and ``loss``: true for what the assistant says, which the model
    is to learn. Roles are written URL-encoded, so that they hold no control string; control
    strings inside texts are escaped. Null roles and texts count as empty.
    """
    turns = F.sort_array(F.collect_list(F.struct("position", "role", "text")))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    segments = lambda t: F.array(
        part(F.concat(F.lit(TURN_START), F.url_encode(F.coalesce(t["role"], F.lit(""))), F.lit("\n")), no),
        part(escape(F.coalesce(t["text"], F.lit(""))), F.coalesce(t["role"] == "assistant", no)),
        part(F.lit(TURN_END), no))
    return paths.groupBy("tree", "path").agg(turns.alias("turns"), F.first("branch_score").alias("branch_score")
                                             ).select("tree", "path", "branch_score",
                                                      F.flatten(F.transform("turns", segments)).alias("segments"))


def full_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """What the model learns to say, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda x: x != "")
    end = lambda x: F.instr(x, "\n")
    skip = len(TURN_START)
    return F.transform(parts, lambda x: F.struct(
        F.url_decode(F.substring(x, F.lit(skip + 1), end(x) - skip - 1)).alias("role"),
        unescape(F.substring(x, end(x) + 1, F.length(x))).alias("text")))
