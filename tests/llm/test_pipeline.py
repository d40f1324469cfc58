"""Test all five pipeline stages end to end on documents with injected defects."""

from collections import Counter

import corpus_pipeline
from tests.llm import made_up
from tests.llm.made_up import generate_text


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    footer = "\nAll rights reserved by nobody."
    clean = {n: generate_text(n, 200 + n) + footer for n in range(60)}
    dirty = {
        70: None,
        71: "spam and eggs " * 50,
        72: generate_text(5, 205).replace(" ", "  ", 3),
    }
    data_dir = made_up.write_documents(tmp_path / "in", clean | dirty)
    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()

    outputs = [
        made_up.read_rows(tmp_path, name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert {tuple(rows[0]) for rows in outputs} == {
        ("doc_id", "text", "lang", "source", "n_chars")
    }
    filtered, line_deduped, doc_deduped, mixed = outputs
    assert {row["doc_id"] for row in filtered} == {*clean, 72}
    assert [row["doc_id"] for row in line_deduped if footer in row["text"]] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped)
    assert sorted(row["doc_id"] for row in doc_deduped) == list(clean)

    word_counts = Counter(
        row["source"] for row in mixed for _ in made_up.split_words(row["text"])
    )
    words_per_weight = (
        sum(len(made_up.split_words(row["text"])) for row in doc_deduped) / 6
    )
    for weight, source in enumerate(["books", "web", None], 1):
        assert abs(word_counts[source] - weight * words_per_weight) <= 130
    assert Counter(p.doc_id for p in pieces if p.start == 0) == Counter(
        r["doc_id"] for r in mixed
    )
