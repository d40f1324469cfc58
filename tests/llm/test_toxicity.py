"""Test classifier chains on held-out documents. The abusive terms used here are fictional."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from latewing import persistence
from latewing.llm import jobs, logistic
from latewing.llm.toxicity import ChainTrainingConfig, train_chain
from latewing.sources.tables import create_literal_df
from tests.comparing import rows
from tests.llm import made_up

LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def test_chain_detects_each_category_in_held_out_documents(spark, tmp_path):
    rng, texts, labels = random.Random(0), {}, []
    for doc_id in range(800):
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        toxic_suffix = insult * f" Zorblax{rng.choice('aeiou')}!" + threat * " grulkify"
        texts[doc_id] = made_up.generate_text(doc_id, 40) + toxic_suffix
        labels.append((doc_id, int(insult), int(threat), int(insult or threat)))
    texts[800] = made_up.generate_text(0, 50_000) + " zorblaxes"
    labels.append((800, 1, 0, 1))

    docs = made_up.documents(spark, texts)
    train_labels = create_literal_df(spark, labels[:600], LABELS_SCHEMA)
    chain = train_chain(
        docs,
        train_labels,
        train_labels.columns[1:],
        ChainTrainingConfig(max_examples=500, n_folds=2),
    )
    assert [len(link.earlier_weights) for link in chain.links] == [0, 1, 2]
    assert min(chain.links[2].earlier_weights) > 0

    persistence.save(spark, chain, str(tmp_path))
    scores = rows(
        persistence.load(spark, str(tmp_path)).score(docs.where("doc_id >= 600"))
    )
    assert [
        (doc_id, *map(round, doc_scores)) for doc_id, *doc_scores in scores
    ] == labels[600:]


def test_overfitted_classifier_gets_low_weight_in_next_classifier(spark):
    rng = random.Random(1)
    labels = [
        (n, label, 0, label) for n, label in enumerate(rng.choices([0, 1], k=200))
    ]
    docs = made_up.documents(spark, {n: f"{n:03}" for n in range(200)})
    config = ChainTrainingConfig(min_evidence=0.0, n_folds=2)
    chain = train_chain(
        docs,
        create_literal_df(spark, labels, LABELS_SCHEMA),
        ["insult", "toxic"],
        config,
    )
    assert len(chain.links[0].term_weights) > 50
    assert chain.links[1].earlier_weights[0] < 0.5


def test_term_incidental_in_long_texts_only_flags_short_texts(spark):
    # Cycle through a short insult, a clean long text containing the term, and two texts without it.
    cases = [(20, " zorblax", 1), (800, " zorblax", 0), (20, "", 0), (800, "", 0)]
    texts, labels = {}, []
    for doc_id, (n_words, term, toxic) in enumerate(cases * 100):
        texts[doc_id] = made_up.generate_text(doc_id, n_words) + term
        labels.append((doc_id, 0, 0, toxic))
    docs = made_up.documents(spark, texts)
    train_labels = create_literal_df(spark, labels[:300], LABELS_SCHEMA)
    chain = train_chain(docs, train_labels, ["toxic"], ChainTrainingConfig(n_folds=2))
    scores = [p for _, p in rows(chain.score(docs.where("doc_id >= 300")))]
    assert scores == pytest.approx([label[-1] for label in labels[300:]], abs=0.15)


def test_job_separates_toxic_and_clean_held_out_samples(spark, small_dir, tmp_path):
    samples_dir = Path(small_dir).with_name("sf0.1")
    labels = pd.read_parquet(samples_dir / "labels.parquet")
    is_held_out = labels.index % 4 == 0
    labels[~is_held_out].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(samples_dir / "documents.parquet")

    flagged = (
        jobs.toxic_documents(spark, str(tmp_path)).toPandas().set_index("doc_id").toxic
    )
    assert len(flagged) == len(made_up.read_rows(samples_dir, "documents"))
    held_out = labels[is_held_out].set_index("doc_id").toxic
    false_positive_rate, recall = flagged[held_out.index].groupby(held_out).mean()
    assert false_positive_rate < 0.01 and recall > 0.9


def test_logistic_fit_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    dense = rng.random((500, 20)) * (rng.random((500, 20)) < 0.2)
    y = dense[:, 0] + rng.random(500) > 0.8
    is_train = np.arange(500) % 4 > 0
    x = logistic.SparseRows(*dense.nonzero(), dense[dense.nonzero()], dense.shape)
    weights = logistic.fit(x, y, is_train, penalty=0.3)
    errors = 1 / (1 + np.exp(-dense @ weights)) - y
    assert errors[is_train] @ dense[is_train] + 0.3 * weights == pytest.approx(
        0, abs=1e-3
    )


def test_handles_dirty_and_empty_input(spark):
    docs = made_up.make_dirty_documents(spark)
    labels = [
        (1, 0, None, 1),
        (1, 0, None, 0),
        (2, 0, None, None),
        (9, 1, 1, 1),
        (None, 1, 1, 1),
    ]
    labels_df = made_up.with_conflicting_columns(
        create_literal_df(spark, labels, LABELS_SCHEMA)
    )
    chain = train_chain(
        docs, labels_df, ["insult", "threat", "toxic"], ChainTrainingConfig(n_folds=2)
    )
    scores = rows(chain.score(docs))
    assert [row[0] for row in scores] == [None, 1, 1, 2, 3, 3, 4]
    [(all_negative_score, unlabelled_score, all_positive_score)] = {
        row[1:] for row in scores
    }
    assert all_negative_score < unlabelled_score == 0.5 < all_positive_score
    assert (
        train_chain(docs.limit(0), labels_df.limit(0), ["toxic"])
        .score(docs.limit(0))
        .count()
        == 0
    )
