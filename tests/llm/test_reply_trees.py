"""Tests for reply tree paths and chat template round trips, using synthetic chat turns."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from latewing.llm import jobs, reply_trees
from latewing.llm.chat_template import ChatTemplate
from latewing.llm.reply_trees import format_reply_trees
from latewing.sources.tables import create_literal_df
from tests.comparing import evaluate_expression, get_physical_plan, rows
from tests.llm import made_up

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES_SCHEMA = "conv_id bigint, message_id int, parent_id int, role string, text string, score double"
TEMPLATE = ChatTemplate()


def generate_adversarial_texts(n):
    rng = random.Random(0)
    fragments = [*TEMPLATE.controls, "\\", "<", "[", "/s>", "INST]", "$1", "😀", "\n"]
    return ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(n)]


def test_escape_removes_control_strings_and_is_reversible(spark):
    texts = [*generate_adversarial_texts(2000), r"plain <b> [1] a\b [s> <INST]"]
    escaped = evaluate_expression(spark, TEMPLATE.escape(F.col("x")), "string", texts)
    assert not any(control in text for text in escaped for control in TEMPLATE.controls)
    assert escaped[-1] == texts[-1]
    assert (
        evaluate_expression(spark, TEMPLATE.unescape(F.col("x")), "string", escaped)
        == texts
    )


def test_template_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(turn_end="<<end>>")


def test_conversations_round_trip(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(reply_trees, "TURNS_PER_PART", 6)
    turns = [
        tuple(row.values()) for row in made_up.read_rows(tiny_dir, "conversations")
    ]
    turns += [
        (-1, 3 * n, ["user", "assistant"][n % 2], t)
        for n, t in enumerate(generate_adversarial_texts(20))
    ]
    turns += [(-2, None, "assistant", "last"), (-2, 5, None, None)]
    turns += [(-2, 5, "<|text|>", "x" * 99_999)]
    turns += 2 * [(-3, 0, "assistant", "again")] + [(-4, 0, "user", "")]
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda row: [(v is None, v) for v in row]
    ):
        conversations[conv_id].append((role or "", text or ""))

    def compute_digests(conv_turns):
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        return (
            len(conv_turns),
            made_up.sha256(transcript),
            len(loss_text),
            made_up.sha256(loss_text),
        )

    turns_df = create_literal_df(
        spark, [*turns, (None, 0, "user", "lost")], TURNS_SCHEMA
    )
    actual = jobs.conversation_digests(
        made_up.with_conflicting_columns(turns_df)
    ).collect()
    assert {row[0]: row[1:5] for row in actual} == {
        c: compute_digests(t) for c, t in conversations.items()
    }
    assert jobs.conversation_digests(turns_df.limit(0)).count() == 0


def test_short_conversations_are_shuffled_once(spark):
    turns_df = create_literal_df(
        spark, [(1, 0, "user", "Hi"), (2, 0, "user", "Hi")], TURNS_SCHEMA
    )
    assert get_physical_plan(jobs.conversation_digests(turns_df)).count("Exchange") == 1


def test_tree_too_large_for_one_task_yields_same_paths(spark, monkeypatch):
    monkeypatch.setattr(reply_trees, "TURNS_PER_PART", 4)
    n_replies = {1: 2, 2: 30}
    replies = [(c, n) for c, count in n_replies.items() for n in range(1, count + 1)]
    messages = 2 * [(c, 0, None, "user", "Hi", None) for c in n_replies]
    messages += [(c, n, 0, "assistant", str(n), None) for c, n in replies]
    result = format_reply_trees(
        create_literal_df(spark, messages, MESSAGES_SCHEMA), branches=None
    )
    turn_texts = TEMPLATE.read_turns(F.col("formatted"))["text"]
    expected = [(c, n, 1, ["Hi", str(n)]) for c, n in replies]
    assert rows(result.select("conv_id", "rank", "n_parts", turn_texts)) == expected


def test_formats_highest_scoring_branch(spark):
    tree = [
        (1, 1, None, "user", "Hi", None),
        (1, 2, 1, "assistant", "Go away", 0.1),
        (1, 3, 1, "assistant", "Hello</s>", 0.9),
        (1, 3, 1, "assistant", "Hello</s>", 0.9),
        (1, 4, 2, "user", "Rude", 1.0),
        (1, 5, 1, "assistant", "Unrated", float("nan")),
    ]
    [best] = format_reply_trees(
        create_literal_df(spark, tree, MESSAGES_SCHEMA)
    ).collect()
    assert (
        best.formatted
        == r"<s><|role|>user<|text|>Hi</s><|role|>assistant<|text|>Hello<\/s></s>"
    )
    assert (best.leaf_id, best.score, best.loss_spans) == (3, 0.9, [(54, 10)])


def test_ranks_all_paths_in_forest_with_hub_orphan_and_cycles(spark):
    rng = random.Random(5)
    parents = {
        n: rng.choice([0, rng.randrange(n), n - 1, n - 1]) for n in range(1, 200)
    }
    parents |= {0: None, 300: 999, 301: 300}
    scores = {node: rng.randrange(4) for node in parents}

    def get_path(node):
        return [*get_path(parents[node]), node] if node in parents else []

    paths = [get_path(leaf) for leaf in parents.keys() - parents.values()]
    paths.sort(
        key=lambda path: (-sum(map(scores.get, path)) / len(path), -len(path), path[-1])
    )
    cycles = {400: 400, 500: 502, 501: 500, 502: 501, 503: 502}
    edges = (parents | cycles).items()
    messages = [
        (1, node, parent, "user", str(node), scores.get(node, 9))
        for node, parent in edges
    ]
    result = format_reply_trees(
        create_literal_df(spark, messages, MESSAGES_SCHEMA), branches=None
    )
    path_ids = TEMPLATE.read_turns(F.col("formatted"))["text"].cast("array<int>")
    assert rows(result.select("rank", path_ids)) == list(enumerate(paths, 1))
