"""Reply threads: walking parent links to the top-level reply.

Replies form trees under each question, but the exports also hold replies
that are their own parent, loops of parents, parents under other questions
and parents that do not exist.  ``reply_walks`` follows parent links for
every reply at once by pointer doubling: each round a reply jumps to its
current ancestor's ancestor, so the number of rounds grows with the log of
the deepest chain, not with its depth, and every round is one distributed
join.  Each reply also keeps the ids it has walked past, which gives the
ancestor lists and detects loops exactly: a walk that meets an id twice, or
meets its own start, is on or leads into a loop.

A walk ends in one of three ways:

* ``root``: it reached a reply with a null parent; ``depth`` links were followed.
* ``missing``: the next parent id is no stored reply.
* ``cycle``: the next reply was already visited.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import select_by_key
from agora.sources.storage import cut_lineage
from agora.sources.tables import ForumTables

OPEN = "open"


def _initial_walks(replies: DataFrame) -> DataFrame:
    """One row per reply: the first step of its walk."""
    nodes = replies.select("id", "parent_reply").where(F.col("id").isNotNull())
    stored = nodes.select(F.col("id").alias("pid"))
    first = nodes.join(stored, nodes["parent_reply"] == stored["pid"], "left")
    parent = F.col("parent_reply")
    state = (
        F.when(parent.isNull(), F.lit("root"))
        .when(F.col("pid").isNull(), F.lit("missing"))
        .when(parent == F.col("id"), F.lit("cycle"))
        .otherwise(F.lit(OPEN))
    )
    walks_past = F.when(F.col("pid").isNotNull(), F.array(parent)).otherwise(
        F.array().cast("array<bigint>")
    )
    return first.select(
        "id",
        state.alias("state"),
        F.when(parent.isNull(), F.col("id")).otherwise(parent).alias("anc"),
        F.when(parent.isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(parent.isNull(), F.col("id")).alias("root_id"),
        walks_past.alias("path"),
    )


def _step(walks: DataFrame) -> DataFrame:
    """One doubling round: every open walk jumps over its ancestor's walk."""
    open_walks = walks.where(F.col("state") == OPEN)
    done = walks.where(F.col("state") != OPEN)
    ahead = walks.select(
        F.col("id").alias("a_id"),
        F.col("state").alias("a_state"),
        F.col("anc").alias("a_anc"),
        F.col("dist").alias("a_dist"),
        F.col("root_id").alias("a_root"),
        F.col("path").alias("a_path"),
    )
    joined = open_walks.join(ahead, open_walks["anc"] == ahead["a_id"])
    path = F.concat(F.col("path"), F.col("a_path"))
    revisits = (F.size(F.array_distinct(path)) < F.size(path)) | F.array_contains(path, F.col("id"))
    a_state = F.col("a_state")
    state = (
        F.when(a_state == "cycle", F.lit("cycle"))
        .when(revisits, F.lit("cycle"))
        .when(a_state == OPEN, F.lit(OPEN))
        .otherwise(a_state)
    )
    stepped = joined.select(
        "id",
        state.alias("state"),
        F.col("a_anc").alias("anc"),
        (F.col("dist") + F.col("a_dist")).alias("dist"),
        F.col("a_root").alias("root_id"),
        path.alias("path"),
    )
    return done.unionByName(stepped)


def reply_walks(t: ForumTables) -> DataFrame:
    """Every reply's walk: ``(id, chain, root_id, depth, ancestors, on_cycle)``.

    ``ancestors`` lists the replies visited after the start, parent first,
    stopping before a missing parent or a repeat.  ``on_cycle`` marks replies
    whose walk returns to themselves.
    """
    walks = cut_lineage(_initial_walks(t.replies))
    while walks.where(F.col("state") == OPEN).limit(1).count() > 0:
        walks = cut_lineage(_step(walks))
    state = F.col("state")
    ancestors = F.when(
        state == "cycle", F.array_remove(F.array_distinct(F.col("path")), F.col("id"))
    ).otherwise(F.col("path"))
    return walks.select(
        "id",
        state.alias("chain"),
        F.when(state == "root", F.col("root_id")).alias("root_id"),
        F.when(state == "root", F.col("dist")).cast("int").alias("depth"),
        ancestors.alias("ancestors"),
        ((state == "cycle") & F.array_contains(F.col("path"), F.col("id"))).alias("on_cycle"),
        F.array_distinct(F.col("path")).alias("__visited"),
    )


def reply_depth(t: ForumTables) -> DataFrame:
    """Root, depth and chain end of every reply: ``(id, chain, root_id, depth)``.

    Walks carry only the ancestor reached and its distance, so a long chain costs no more
    per reply than a short one.  In every round some walk of an endless chain's length or
    less ends; once none does, all that are left run in loops.
    """
    walks = cut_lineage(_initial_walks(t.replies).drop("path"))
    n_open, before = walks.where(F.col("state") == OPEN).count(), None
    while n_open and n_open != before:
        ahead = walks.select(*[F.col(c).alias(f"a_{c}") for c in walks.columns])
        jumps = F.col("state") == OPEN
        stepped = walks.where(jumps).join(ahead, F.col("anc") == F.col("a_id")).select(
            "id",
            F.col("a_state").alias("state"),
            F.col("a_anc").alias("anc"),
            (F.col("dist") + F.col("a_dist")).alias("dist"),
            F.col("a_root_id").alias("root_id"),
        )
        walks = cut_lineage(walks.where(~jumps).unionByName(stepped))
        n_open, before = walks.where(F.col("state") == OPEN).count(), n_open
    rooted = F.col("state") == "root"
    return walks.select(
        "id",
        F.when(F.col("state") == OPEN, "cycle").otherwise(F.col("state")).alias("chain"),
        F.when(rooted, F.col("root_id")).alias("root_id"),
        F.when(rooted, F.col("dist")).cast("int").alias("depth"),
    )


def reply_ancestors(t: ForumTables) -> DataFrame:
    """Ancestor ids of every reply, parent first, top-level reply last."""
    return reply_walks(t).select("id", "ancestors")


def reply_cycles(t: ForumTables) -> DataFrame:
    """Replies on a loop of parent links, with the loop's smallest id and length."""
    on = reply_walks(t).where(F.col("on_cycle"))
    return on.select(
        "id",
        F.array_min("__visited").alias("cycle_id"),
        F.size("__visited").cast("int").alias("cycle_length"),
    )


def reply_descendant_counts(t: ForumTables) -> DataFrame:
    """Direct children and all descendants of every reply.

    Descendants are counted by exploding each reply's ancestor list, so a
    reply is counted once under each of its ancestors; the aggregation is
    map-side combined, which absorbs a thread root with many descendants.
    """
    walks = reply_walks(t)
    ids = t.replies.select("id").where(F.col("id").isNotNull()).distinct()
    children = (
        t.replies.where(F.col("parent_reply").isNotNull() & (F.col("parent_reply") != F.col("id")))
        .groupBy(F.col("parent_reply").alias("pid"))
        .agg(F.count(F.lit(1)).alias("n_children"))
    )
    descendants = (
        walks.select(F.explode("ancestors").alias("pid"))
        .groupBy("pid")
        .agg(F.count(F.lit(1)).alias("n_descendants"))
    )
    return (
        ids.join(children, ids["id"] == children["pid"], "left")
        .drop("pid")
        .join(descendants, ids["id"] == descendants["pid"], "left")
        .select(
            "id",
            F.coalesce(F.col("n_children"), F.lit(0)).cast("long").alias("n_children"),
            F.coalesce(F.col("n_descendants"), F.lit(0)).cast("long").alias("n_descendants"),
        )
    )


def question_thread_stats(t: ForumTables) -> DataFrame:
    """Per question: replies, top-level replies, deepest rooted reply and broken chains."""
    walks = reply_depth(t).select("id", "chain", "depth")
    replies = t.replies.select("id", "subject_question_id", "parent_reply").where(
        F.col("id").isNotNull()
    )
    rows = replies.join(walks, "id")
    return rows.groupBy(F.col("subject_question_id").alias("question_id")).agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count(F.when(F.col("parent_reply").isNull(), 1)).alias("n_top_level"),
        F.max(F.when(F.col("chain") == "root", F.col("depth"))).cast("int").alias("max_depth"),
        F.count(F.when(F.col("chain").isin("missing", "cycle"), 1)).alias("n_broken"),
    )


def question_thread_view(t: ForumTables, question: Any) -> DataFrame:
    """One question's replies with parent, depth, chain and the writer's names.

    Depth is computed over all replies, so parents under other questions are
    followed.  A writer with no users row gives null names; a writer id
    stored twice gives two rows.
    """
    walks = reply_depth(t).select(F.col("id").alias("wid"), "chain", "depth")
    replies = select_by_key(t.replies, "subject_question_id", question).select(
        F.col("id").alias("reply_id"), "parent_reply", "writer"
    )
    users = t.users.select(
        F.col("id").alias("uid"),
        F.col("fname").alias("writer_fname"),
        F.col("lname").alias("writer_lname"),
    )
    return (
        replies.join(walks, replies["reply_id"] == walks["wid"], "left")
        .join(users, replies["writer"] == users["uid"], "left")
        .select(
            "reply_id", "parent_reply", "depth", "chain", "writer", "writer_fname", "writer_lname"
        )
    )


def question_thread_order(t: ForumTables) -> DataFrame:
    """Display order of every rooted reply: ``(question_id, reply_id, depth, thread_path)``.

    ``thread_path`` lists the ids from the top-level reply down to the reply
    itself, so sorting by it puts each parent before its children and
    siblings by id, which is the order a thread page shows.  Replies whose
    chain is missing or loops have no place in a thread and are left out.
    """
    walks = reply_walks(t).where(F.col("chain") == "root")
    replies = t.replies.select(
        F.col("id").alias("reply_id"), F.col("subject_question_id").alias("question_id")
    )
    return replies.join(walks, replies["reply_id"] == walks["id"]).select(
        "question_id",
        "reply_id",
        "depth",
        F.concat(F.reverse("ancestors"), F.array(F.col("reply_id"))).alias("thread_path"),
    )
