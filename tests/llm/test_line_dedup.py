"""Test line deduplication on hand-computed cases and on a line shared by every document."""

import numpy as np
import zstandard

from latewing.llm import line_dedup
from tests.comparing import rows
from tests.llm import made_up


def test_first_document_keeps_all_occurrences_of_duplicate_line(spark):
    texts = {
        7: "All rights reserved\nnew in seven\n\tALL RIGHTS RESERVED \nshort\nÉTÉ À PARIS",
        5: "all rights reserved\nshort\nall rights reserved\nété à paris",
    }
    bitmaps = line_dedup.compute_keep_bitmaps(made_up.documents(spark, texts))
    assert bitmaps.columns == ["doc_id", "n_lines", "n_dropped", "keep"]
    bits = {
        doc_id: np.unpackbits(np.frombuffer(zstandard.decompress(bitmap), np.uint8))[
            :n
        ].tolist()
        for doc_id, n, _, bitmap in bitmaps.collect()
    }
    assert bits == {5: [1, 1, 1, 1], 7: [0, 1, 0, 1, 1]}


def test_deduplicates_line_across_range_partitions_and_batches(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    footer = "\nsubscribe to our newsletter"
    texts = {n: f"story number {n}{footer * (20 if n < 2 else 2)}" for n in range(300)}
    report = line_dedup.line_dedup_report(made_up.documents(spark, texts))
    deduped_texts = dict(rows(report, "doc_id", "text"))
    assert deduped_texts == {n: f"story number {n}" for n in texts} | {0: texts[0]}


def test_handles_dirty_and_empty_input(spark):
    docs = made_up.make_dirty_documents(spark)
    deduped = line_dedup.drop_repeated_lines(docs)
    assert deduped.columns == docs.columns
    actual = rows(deduped.selectExpr("doc_id", "text = ''", "keep"))
    assert actual == [
        (1, False, "mine"),
        (2, True, "mine"),
        (3, False, "mine"),
        (4, True, "mine"),
    ]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0
