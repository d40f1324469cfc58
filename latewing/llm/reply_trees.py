"""Convert reply trees into training conversations, one per selected root-to-leaf path.

Paths are found by pointer jumping: each self-join doubles the distance covered, so a 1,000-turn
thread takes ten joins. Paths hold only ids, with one row per message on the path. Texts are joined
last: in a single shuffle if the conversation fits in one task, and with a salted join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.llm import corpus
from latewing.llm.chat_template import ChatTemplate
from latewing.llm.spreading import salted_join
from latewing.operators.lookup import join_lookup
from latewing.operators.ranking import with_rank
from latewing.sources import storage
from latewing.sources.staging import shuffles_released, stage
from latewing.sources.tables import write_table

# Longer paths are split into multiple parts so that no task has to hold the entire path.
TURNS_PER_PART = 1000

_MESSAGE_KEYS = ["conv_id", "message_id"]
_PATH_KEYS = ["conv_id", "leaf_id"]
_TEXT_KEYS = ["conv_id", "text_id"]
_CONTENT_COLUMNS = ["role", "text"]


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the top ``branches`` paths of each conversation's tree, or all paths if None.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Paths are ranked by highest mean message score, then greatest length, then smallest leaf id. The
    result has ``conv_id``, ``leaf_id``, ``rank``, ``score``, ``n_turns``, ``n_parts``, and for each
    zero-based ``part`` the ``formatted`` text and its ``loss_spans``: the offsets and lengths, in
    code points, of the ``loss_roles`` texts. A path of up to ``TURNS_PER_PART`` turns has one part.

    A message with a null or missing parent is a root. Messages in a cycle and their descendants are
    excluded. A null role or text is treated as empty, and null or NaN scores are ignored. Rows with
    a null ``conv_id`` or ``message_id`` are dropped, and the rest are deduplicated on those keys.
    Other columns are ignored. Empty input produces empty output.
    """
    rows = messages.dropna(subset=_MESSAGE_KEYS).withColumn(
        "text_id", _text_id("message_id")
    )
    score = F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score")
    canonical_node = F.min(F.struct("text_id", "parent_id", score)).alias("own")
    nodes = (
        rows.groupBy(*_MESSAGE_KEYS).agg(canonical_node).select(*_MESSAGE_KEYS, "own.*")
    )
    return _format_paths(
        _select_path_turns(nodes, branches), rows, template, loss_roles
    )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Like ``format_reply_trees``, for rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row is treated as a reply to the previous one. Rows with a null turn sort last, and ties
    are broken by role and then by text. Duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` are dropped.
    """
    rows = turns.filter("conv_id IS NOT NULL").withColumn("text_id", _text_id("turn"))
    sort_input = rows.select(*_TEXT_KEYS, "turn")
    # Include texts in the sort only where they are needed to break a tie.
    turn_hash = F.xxhash64("conv_id", "turn")
    ties = stage(rows.groupBy(turn_hash.alias("spot")).count().filter("count > 1"))
    if ties.n_rows:
        flagged = join_lookup(
            rows.select(*_TEXT_KEYS, "turn", *_CONTENT_COLUMNS),
            ties,
            {"spot": turn_hash},
            ["count"],
        )
        tiebreakers = (
            f"if(count > 1, {name}, NULL) AS {name}" for name in _CONTENT_COLUMNS
        )
        sort_input = flagged.selectExpr(*_TEXT_KEYS, "turn", *tiebreakers)
    order = [
        F.asc_nulls_last(name) for name in sort_input.columns if name not in _TEXT_KEYS
    ]
    numbered = with_rank(sort_input, order, "message_id", ["conv_id"])
    nodes = numbered.selectExpr(
        *_MESSAGE_KEYS, "text_id", "message_id - 1 AS parent_id", "0D AS score"
    )
    return _format_paths(
        _select_path_turns(nodes, branches=1), rows, template, loss_roles
    )


def _text_id(place: str) -> Column:
    """Hash the ``place`` column, role and text into a surrogate key used during the path search."""
    return F.xxhash64(place, corpus.text_or_empty("role"), corpus.text_or_empty("text"))


def _select_path_turns(nodes: DataFrame, branches: int | None) -> DataFrame:
    """Return one row per message of each selected path, cleaning up intermediate tables."""
    spark = nodes.sparkSession
    output_dir = storage.create_scratch_folder(spark)
    with shuffles_released(spark), storage.short_lived_scratch(spark):
        nodes = stage(nodes).rows
        node_attrs = nodes.select(*_MESSAGE_KEYS, "text_id", "score")
        path_nodes = stage(
            salted_join(root_to_leaf_paths(nodes), node_attrs, _MESSAGE_KEYS, "leaf_id")
        ).rows
        paths = path_nodes.groupBy(*_PATH_KEYS).agg(
            F.round(F.avg("score"), 9).alias("score"), F.count("*").alias("n_turns")
        )
        order = [F.desc_nulls_last("score"), F.desc("n_turns"), "leaf_id"]
        ranked = with_rank(paths, order, "rank", by=["conv_id"])
        selected = (
            ranked if branches is None else ranked.filter(F.col("rank") <= branches)
        )
        turns = salted_join(
            path_nodes.drop("score"), selected, _PATH_KEYS, "message_id"
        )
        return write_table(turns, output_dir, "turns")


def root_to_leaf_paths(nodes: DataFrame) -> DataFrame:
    """Return one row per ``leaf_id`` and ``message_id`` on its path, with its ``height`` above the leaf."""
    # Each row records that ``message_id`` is ``height`` levels above ``origin``. Rows with
    # ``on_path`` start at a leaf and accumulate; the others are jumps of the current distance.
    edges = nodes.selectExpr(
        "conv_id", "message_id AS origin", "parent_id AS message_id"
    )
    edges = salted_join(
        edges.dropna(), nodes.select(*_MESSAGE_KEYS), _MESSAGE_KEYS, "origin"
    )
    parents = nodes.selectExpr("conv_id", "parent_id AS message_id").distinct()
    leaves = nodes.select(*_MESSAGE_KEYS).join(parents, _MESSAGE_KEYS, "left_anti")
    initial_paths = leaves.selectExpr(
        "*", "message_id AS origin", "0L AS height", "true AS on_path"
    )
    initial_jumps = edges.selectExpr("*", "1L AS height", "false AS on_path")
    ancestors = stage(initial_paths.unionByName(initial_jumps)).rows
    replies = ancestors.filter("NOT on_path").selectExpr(
        "conv_id", "origin AS message_id"
    )

    # Jumps past a root are dropped. If the count stops changing, the remaining jumps end in cycles.
    prev_n_jumps = None
    while (n_jumps := ancestors.filter("NOT on_path").count()) not in (0, prev_n_jumps):
        prev_n_jumps = n_jumps
        jumps = ancestors.filter("NOT on_path").selectExpr(
            "conv_id", "origin AS message_id", "message_id AS target", "height AS reach"
        )
        next_ancestors = salted_join(
            ancestors, jumps, _MESSAGE_KEYS, "origin"
        ).selectExpr(
            "conv_id",
            "target AS message_id",
            "origin",
            "height + reach AS height",
            "on_path",
        )
        ancestors = stage(
            ancestors.filter("on_path").unionByName(next_ancestors).hint("rebalance")
        ).rows

    path_nodes = ancestors.filter("on_path").selectExpr(
        *_MESSAGE_KEYS, "origin AS leaf_id", "height"
    )
    if not n_jumps:
        return path_nodes
    top_ancestors = path_nodes.groupBy(*_PATH_KEYS).agg(
        F.max_by("message_id", "height").alias("message_id")
    )
    roots = nodes.select(*_MESSAGE_KEYS).join(replies, _MESSAGE_KEYS, "left_anti")
    rooted_paths = salted_join(top_ancestors, roots, _MESSAGE_KEYS, "leaf_id").select(
        *_PATH_KEYS
    )
    return salted_join(path_nodes, rooted_paths, _PATH_KEYS, "message_id")


def _format_paths(
    turns: DataFrame, rows: DataFrame, template: ChatTemplate, loss_roles: Sequence[str]
) -> DataFrame:
    """Attach texts to the turns and format them. Conversation size affects only the query plan."""
    texts = rows.select(
        *_TEXT_KEYS,
        *(corpus.text_or_empty(name).alias(name) for name in _CONTENT_COLUMNS),
    )
    combined = turns.unionByName(texts, allowMissingColumns=True)
    large_convs = stage(
        combined.groupBy("conv_id").count().filter(F.col("count") > 2 * TURNS_PER_PART)
    )

    def format_single_part(df: DataFrame) -> DataFrame:
        return _format(
            _attach_texts_within_partitions(df), template, loss_roles
        ).selectExpr("*", "1L AS n_parts")

    if not large_convs.n_rows:
        return format_single_part(combined)
    combined, turns, texts = (
        join_lookup(df, large_convs, ["conv_id"], ["count"])
        for df in (combined, turns, texts)
    )
    turns, texts = (
        df.filter("count IS NOT NULL").drop("count") for df in (turns, texts)
    )
    # Salt the join to handle skew: a root message can be on any number of paths.
    joined = salted_join(turns, texts.dropDuplicates(_TEXT_KEYS), _TEXT_KEYS, "leaf_id")
    n_parts = F.ceil(F.col("n_turns") / TURNS_PER_PART)
    parts = _format(joined, template, loss_roles).withColumn("n_parts", n_parts)
    return format_single_part(
        combined.filter("count IS NULL").drop("count")
    ).unionByName(parts)


def _attach_texts_within_partitions(turns_and_texts: DataFrame) -> DataFrame:
    """Copy each text to its turns. Unlike a join, this keeps a conversation in one partition."""
    text_window = Window.partitionBy(*_TEXT_KEYS)
    content = {
        name: F.first(name, ignorenulls=True).over(text_window)
        for name in _CONTENT_COLUMNS
    }
    return (
        turns_and_texts.repartition("conv_id")
        .withColumns(content)
        .filter("height IS NOT NULL")
    )


def _format(
    turns: DataFrame, template: ChatTemplate, loss_roles: Sequence[str]
) -> DataFrame:
    part = F.expr(f"(n_turns - 1 - height) DIV {TURNS_PER_PART}")
    prefix = F.when(F.col("part") == 0, template.begin).otherwise("")
    turn_text = F.concat(
        template.header(F.col("role")), "body", F.lit(template.turn_end)
    )
    running_window = Window.partitionBy(*_PATH_KEYS, "part").orderBy(F.desc("height"))
    body_end = (
        F.char_length(prefix)
        + F.sum(F.char_length(turn_text)).over(running_window)
        - len(template.turn_end)
    )
    body_length = F.char_length("body").cast("bigint")
    span = F.struct(
        (body_end - body_length).alias("start"), body_length.alias("length")
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("height", "piece")), asc=False)[
        "piece"
    ]
    return (
        turns.withColumns({"part": part, "body": template.escape(F.col("text"))})
        .withColumns(
            {
                "piece": turn_text,
                "span": F.when(F.col("role").isin(list(loss_roles)), span),
            }
        )
        .groupBy(*_PATH_KEYS, "rank", "score", "n_turns", "part")
        .agg(
            F.concat(prefix, F.array_join(sorted_texts, "")).alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )
