"""Turn trees of replies into conversations for training: the best root-to-leaf paths, formatted.

Messages are rows (tree_id, message_id, parent_id, role, text, score). Self-joins that double their
reach each round find every path's length and score, so a thread of any depth takes logarithmically
many rounds. They move only ids and numbers; texts are joined to the chosen paths at the end. No
step gathers a tree, only a conversation.

A message whose parent is null or missing is a root. Messages without tree or id, and those on or
below a cycle, belong to no path. A null or NaN score counts as 0. Rows that repeat a message count
once, with their smallest parent, highest score and first role and text.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnull, lag, last, lit, row_number

from skyledger.llm.chat_template import format_turns
from skyledger.operators.lookup import lookup
from skyledger.sources.scratch import materialize_with_metrics

_MESSAGE_KEYS = ["tree_id", "message_id"]
_CONVERSATION_KEYS = ["tree_id", "rank", "leaf_id"]
_BRANCH_COLUMNS = [*_CONVERSATION_KEYS, "score"]
_MAX_TURN = 2**63 - 1


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of each tree, one conversation each.

    Gives (tree_id, rank, leaf_id, score) as ``best_paths`` does, and (n_turns, formatted,
    loss_mask) as the chat template does.
    """
    first = messages.groupBy(*_MESSAGE_KEYS).agg(
        expr("min(struct(role, text)) AS first")
    )
    # The planner takes the steps for as few as their leaves, and would broadcast them.
    steps = select_best_paths(messages, branches).hint("merge")
    return _format_conversations(
        steps.join(first.select(*_MESSAGE_KEYS, "first.*"), _MESSAGE_KEYS)
    )


def format_threads(conversations: DataFrame) -> DataFrame:
    """``format_reply_trees`` for rows (conv_id, turn, role, text), each turn a reply to the last.

    Every row with a conv_id is kept, repeated ones too, in the order of turn, role and text, nulls
    last. A thread has only one path, so its texts go straight to where it is formatted and meet
    their steps there: they are shuffled once.
    """
    texts = conversations.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id AS tree_id",
        f"coalesce(turn, {_MAX_TURN}L) AS message_id",
        "role",
        "text",
    )
    previous = lag("message_id").over(
        Window.partitionBy("tree_id").orderBy("message_id")
    )
    turns = texts.select(*_MESSAGE_KEYS).distinct()
    paths = select_best_paths(
        turns.withColumns({"parent_id": previous, "score": lit(0)})
    )
    steps = paths.selectExpr(
        *_MESSAGE_KEYS, "struct(rank, leaf_id, score, depth) AS step"
    )
    step_first = Window.partitionBy("tree_id").orderBy("message_id", isnull("step"))
    place = last("step", True).over(
        step_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = (
        texts.unionByName(steps, allowMissingColumns=True)
        .withColumn("place", place)
        .filter("step IS NULL")
    )
    return _format_conversations(placed.select("tree_id", "place.*", "role", "text"))


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree_id, rank, leaf_id, score, depth, message_id) for every step of the chosen paths.

    A path's ``score`` is the mean of its messages'. Of equal scores the longer path ranks first,
    then the smaller leaf. ``rank`` counts from 1 and ``depth`` from 0 at the root.
    """
    links = (
        messages.filter("tree_id IS NOT NULL AND message_id IS NOT NULL")
        .groupBy(*_MESSAGE_KEYS)
        .agg(
            expr("min(parent_id) AS above"),
            expr("1L AS length"),
            expr("max(coalesce(nanvl(double(score), 0), 0)) AS total"),
        )
    )
    rounds = _run_pointer_doubling(links)
    parents = rounds[0].selectExpr("tree_id", "above AS message_id").dropna().distinct()
    order = Window.partitionBy("tree_id").orderBy(
        desc("score"), desc("depth"), "leaf_id"
    )
    steps = (
        _union_complete_paths(rounds)
        .join(parents, _MESSAGE_KEYS, "left_anti")
        .selectExpr(
            *_MESSAGE_KEYS,
            "message_id leaf_id",
            "total / length score",
            "length - 1 depth",
        )
        .withColumn("rank", row_number().over(order))
        .filter(f"rank <= {branches}")
    )
    # Every distance from the leaf is one sum of powers of two, so each step is reached once.
    for power, stretches in reversed(list(enumerate(rounds[:-1]))):
        jumps = stretches.filter("above IS NOT NULL").select(*_MESSAGE_KEYS, "above")
        here = "struct(depth, message_id)"
        there = f"struct(depth - {2**power} AS depth, above AS message_id)"
        steps = steps.join(jumps, _MESSAGE_KEYS, "left").selectExpr(
            *_BRANCH_COLUMNS,
            f"inline(if(depth < {2**power}, array({here}), array({here}, {there})))",
        )
    return steps.select(*_BRANCH_COLUMNS, "depth", "message_id")


def _format_conversations(turns: DataFrame) -> DataFrame:
    return format_turns(turns, _CONVERSATION_KEYS, F.max("score").alias("score"))


def _run_pointer_doubling(links: DataFrame) -> list[DataFrame]:
    """Per round ``k``, the stretches of up to ``2**k`` messages that end in a message.

    A stretch has its ``length``, the ``total`` of its scores and the message ``above`` it, which is
    null once it begins at a root. Only stretches that are still open go on to the next round.
    """
    stretches, seen = materialize_with_metrics(links, open="count(above)")
    rounds, open_before = [stretches], None
    while seen["open"] not in (0, open_before):
        open_before = seen["open"]
        lower = rounds[-1].filter("above IS NOT NULL")
        upper = (
            _union_complete_paths(rounds)
            .union(lower)
            .toDF("tree_id", "above", "next", "more", "gained")
        )
        joined = lookup(
            lower, upper, ["tree_id", "above"], spread_by="message_id", how="left"
        )
        stretches, seen = materialize_with_metrics(
            joined.selectExpr(
                *_MESSAGE_KEYS,
                "next AS above",
                "length + coalesce(more, 0) AS length",
                "total + coalesce(gained, 0) AS total",
            ),
            open="count(above)",
        )
        rounds.append(stretches)
    return rounds


def _union_complete_paths(rounds: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, rounds).filter("above IS NULL")
