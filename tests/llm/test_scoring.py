import math
import os
import zlib
from collections import Counter

import numpy as np

from galley.llm import attention, scoring
from galley.llm.scoring import scored
from galley.llm.tokens import vocabulary_file
from galley.sources.tables import read_table

from .rows import LOWER, documents, empty, words


def test_word_counts_equal_a_plain_count(spark):
    docs = documents(spark)
    rows = [(r.doc_id, [*words((r.text or "").translate(LOWER)), " "]) for r in docs.collect()]
    held_out = lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    counts = Counter(w for doc_id, found in rows if not held_out(doc_id) for w in found)
    total = sum(counts.values())
    want = sorted((len(f), sum(w in counts for w in f), total,
                   round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in f), 4)) for _, f in rows)
    got = scored(docs, vocabulary_file()).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 and r.held_out == held_out(r.doc_id) for r in got)
    assert scored(empty(spark), vocabulary_file()).collect() == []


def test_network_learns_from_every_training_text(spark):
    chunks = scoring.encoded(documents(spark), vocabulary_file())
    words = scoring.vocabulary_of(chunks)
    prior = scoring.prior_of(chunks, words)
    batches = chunks.toArrow().to_batches()
    learnt = sum(part.column("n")[0].as_py() for turn in range(scoring.ROUNDS)
                 for part in scoring._trainer(attention.new_weights(), words, prior, turn)(batches))
    lengths = [(fold, n) for _, folds, _, bounds in scoring._texts(batches) for fold, n in zip(folds, np.diff(bounds))]
    assert learnt == sum(n for fold, n in lengths if fold % scoring.FOLDS != scoring.HELD_OUT) > 0


def test_probabilities_add_up_and_depend_only_on_the_text():
    draw = np.random.default_rng(0)
    ids = draw.integers(0, 3000, 500)
    vocabulary = attention.Vocabulary.of(np.bincount(ids, minlength=5000))
    counts = np.zeros((attention.SLOTS, attention.SLOTS), np.float32)
    np.add.at(counts, (vocabulary.slot[ids[:-1]], vocabulary.slot[ids[1:]]), 1)
    prior = attention.Prior.of(vocabulary, counts)
    weights = attention.new_weights()
    score = lambda texts: attention.log10_probabilities(
        weights, vocabulary, prior, np.concatenate(texts), np.cumsum([0, *map(len, texts)]), 1)
    start = ids[:40]
    nexts = score([np.append(start, i) for i in range(5000)]) - score([start])
    assert abs((10.0 ** nexts).sum() - 1) < 1e-3
    texts = [ids[:1], ids[:100], ids[100:164], ids[164:]]
    assert np.allclose(score(texts), np.concatenate([score([t]) for t in texts]), atol=1e-3)


def test_slopes_match_small_changes_of_the_loss():
    draw = np.random.default_rng(0)
    vocabulary = attention.Vocabulary.of(draw.integers(0, 50, 5000))
    prior = attention.Prior.of(vocabulary, draw.integers(0, 3, (attention.SLOTS, attention.SLOTS)).astype(np.float32))
    weights = {name: w.astype(float) for name, w in attention.new_weights().items()}
    seen = draw.integers(0, attention.SLOTS, (3, 2 * attention.BLOCK))
    target = draw.integers(-1, attention.CLASSES, 3 * attention.BLOCK)
    loss = lambda: attention.gradients(weights, seen, np.array([True, False, False]), target, prior)
    slopes = loss()[1]
    for name, w in weights.items():
        place = np.unravel_index(np.abs(slopes[name]).argmax(), w.shape)
        w[place] += 1e-4
        above = loss()[0]
        w[place] -= 2e-4
        assert np.isclose((above - loss()[0]) / 2e-4, slopes[name][place], rtol=1e-2)
        w[place] += 1e-4


def test_attention_beats_counts_alone_on_held_out_texts(spark):
    docs = read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01", "documents")
    chunks = scoring.encoded(docs, vocabulary_file())
    words = scoring.vocabulary_of(chunks)
    prior = scoring.prior_of(chunks, words)
    held_out = chunks.selectExpr("chunk", "posexplode(folds) (place, fold)").where(f"fold % {scoring.FOLDS} = {scoring.HELD_OUT}")
    total = lambda weights: scoring.network_scores(chunks, words, prior, weights).join(
        held_out, ["chunk", "place"]).agg({"score": "sum"}).first()[0]
    counts_alone = attention.new_weights() | {"out": np.zeros((attention.WIDTH, attention.CLASSES), np.float32)}
    assert total(scoring.trained(chunks, words, prior)) > 0.99 * total(counts_alone)


def test_context_helps_on_held_out_texts(spark):
    docs = read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01", "documents")
    held_out = [r for r in scored(docs, vocabulary_file()).collect() if r.held_out]
    # Texts repeat words of the corpus in pieces that the vocabulary splits further.
    assert sum(r.score for r in held_out) > 1.3 * sum(r.base_score for r in held_out)
