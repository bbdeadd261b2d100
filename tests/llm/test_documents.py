"""Document operators against plain Python, on small tables with odd rows."""

import collections
import json
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import bpe, markov_scores, mixing, quality_rules, repeated_passages, token_counts
from tidemark.llm.vocabulary import frequent_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, ids string, kept string, stats int"


def passage(seed: int, n: int) -> str:
    """Made-up words that no other seed gives."""
    return " ".join(f"w{seed}x{k}" for k in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base, shared = passage(1, 300), passage(2, 90)
    texts = [
        (1, base), (2, base), (3, base.replace("w1x7 ", "other ")), (4, base.upper() + " end"),
        (5, passage(3, 60) + "\n" + shared), (6, shared + " " + passage(4, 60)), (7, None), (8, ""), (9, " \n\t "),
        (10, "one two"), (10, "one two"), (None, "One  two"), (11, "a b c\na b c\n\na b c"), (12, "é😀 中文 ñ " * 200),
        (13, "x" * 30_000), (14, "it's <|endoftext|> they'll\r\n  go"), (15, passage(5, 8_000)), (15, "same id")]
    rows = [(i, t, f"s{k % 3}" if k % 5 else None, "clash", None, k % 2) for k, (i, t) in enumerate(texts)]
    rows[10] = rows[9]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def rows(df, *columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("most", [2_000, 0])
def test_repeated_strings_are_removed_exactly(docs, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "MOST_STRETCHES", most)
    size, data = 400, [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = collections.Counter(t[i:i + size] for _, t in data for i in range(len(t) - size + 1))
    wanted = collections.Counter()
    for i, text in data:
        gone = set()
        for at in range(len(text) - size + 1):
            if seen[text[at:at + size]] > 1:
                gone.update(range(max(at, max(gone, default=-1) + 1), at + size))
        wanted[i, bytes(b for k, b in enumerate(text) if k not in gone)] += 1
    found = repeated_passages.remove_repeats(docs).select("doc_id", "kept").collect()
    assert collections.Counter((r.doc_id, bytes(r.kept)) for r in found) == wanted


@pytest.mark.parametrize("frequent", [1 << 20, 3])
def test_tokens_equal_the_tokenizer(docs, frequent):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    content = bpe.read_tokenizer()
    model = tokenizers.Tokenizer.from_str(content)
    ids = {r.text: model.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    found = bpe.decode(bpe.encode(docs, content, frequent=frequent), content).collect()
    assert len(found) == docs.count()
    assert all(r.ids == ids[r.text] and r.decoded == (r.text or "") for r in found)
    wanted = collections.Counter((r.doc_id, len((r.text or "").encode()), len(ids[r.text])) for r in docs.collect())
    assert rows(token_counts.count_tokens(docs, content, frequent=frequent), "doc_id", "n_bytes", "n_tokens") == wanted


def test_decoding_needs_no_python_worker(spark, capsys):
    """A made-up vocabulary whose pieces are single bytes, among them parts of characters."""
    content = json.dumps({"model": {"vocab": {"a": 0, "\u0120": 1, "\u00c3": 2, "\u00a9": 3}}, "added_tokens": []})
    lists = [[0, 1, 2, 3], [2, 0, 3], [], None]
    found = bpe.decode(spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "id int, ids array<int>"), content)
    assert [r.decoded for r in found.orderBy("id").collect()] == ["a \u00e9", "\ufffda\ufffd", "", ""]
    found.explain()
    assert "InArrow" not in capsys.readouterr().out


def test_mixture_hits_its_weights_and_repeats_exactly(spark, docs):
    many = spark.range(40_000).select("id", F.lit("some text").alias("text"),
                                      F.when(F.col("id") % 3 > 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"))
    mixed = mixing.mix_sources(many, {"big": 0.25}, epochs=2.0)
    share = {r.source == "big": r.n for r in mixed.groupBy("source").agg(F.count("*").alias("n")).where("source = 'big'").collect()}
    total = mixed.count()
    assert abs(total - 80_000) < 1_500 and abs(share[True] / total - 0.25) < 0.01
    assert rows(mixed, "id", "copy") == rows(mixing.mix_sources(many, {"big": 0.25}, epochs=2.0), "id", "copy")
    assert mixing.mix_sources(docs, {"s1": 0.5}).columns == [*docs.columns, "copy"]
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"s1": 1.5})


def test_text_statistics(docs):
    def stats(text):
        words = WORD.findall(text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside)

    found = quality_rules.with_stats(docs).select("text", "stats.*").collect()
    assert [(r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in found] == [stats(r.text) for r in found]


def test_rules_reject_bad_documents_only(spark):
    texts = [(i, passage(i, 80) if i % 4 else " ".join(f"{w}###" for w in passage(i, 80).split())) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, rule string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)], "doc_id long, quality int")
    judged = quality_rules.judge(docs, labels).collect()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in judged)
    assert all(r.kept for r in quality_rules.judge(docs, labels.limit(0)).collect())


def test_scores_beat_single_words_on_held_out_texts(spark, docs):
    """Two made-up languages; the model should tell them apart without labels."""
    tongues = [[f"{c}{k}{c}" for k in range(40)] for c in "ab"]
    texts = [(i, " ".join(tongues[i % 2][(i * 7 + k * k) % 40] for k in range(60))) for i in range(600)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    scored = markov_scores.score_texts(table, F.col("doc_id") % 5 > 0).where("doc_id % 5 = 0").select("scored.*").collect()
    assert all(r.n_tokens == 61 for r in scored)
    assert sum(r.score - r.base_score for r in scored) > 10 * len(scored)
    odd = markov_scores.score_texts(docs, F.col("doc_id") > 3).select("scored.*").collect()
    assert len(odd) == docs.count() and all(r.score < 0 for r in odd)


def test_training_deletes_the_counts_of_each_round(docs, monkeypatch):
    gone, delete = [], markov_scores.discard
    monkeypatch.setattr(markov_scores, "discard", lambda spark, folder: gone.append(folder) or delete(spark, folder))
    assert markov_scores.score_texts(docs, F.lit(True)).count() == docs.count()
    assert len(set(gone)) == markov_scores.ROUNDS


def test_rare_words_of_one_ending_have_states_of_their_own(spark, monkeypatch):
    """Made-up words: two tongues with the same endings, both rarer than 9,000 others."""
    monkeypatch.setattr(markov_scores, "frequent_words", lambda table, names: frequent_words(table, names, 100))
    def text(i, tongues):
        return " ".join(f"{tongues[k % 2]}{(i * 7 + k * k) % 40}same" for k in range(40))

    texts = [(i, text(i, ["aa", "bb"][i % 2])) for i in range(60)] + [(-1, text(1, "aa")), (-2, text(1, "ab"))]
    others = [(i, " ".join(f"w{k}" for k in range(9_000))) for i in range(100, 160)]
    table = spark.createDataFrame(texts + others, "doc_id long, text string")
    scored = markov_scores.score_texts(table, F.col("doc_id") >= 0).where("doc_id < 0").select("doc_id", "scored.*")
    gain = {r.doc_id: r.score - r.base_score for r in scored.collect()}
    assert gain[-1] > gain[-2] + 1


def test_expected_counts_run_over_whole_texts():
    rng = np.random.default_rng(4)
    sizes = np.array([300, 150, 1])
    model = markov_scores.start_model(markov_scores.Vocabulary(np.ones(5), np.zeros(5, int), np.ones(4096), 3, 500))
    seen = rng.random((markov_scores.STATES, sizes.sum())) + 0.1
    active, place = markov_scores.by_step(sizes)
    in_steps = np.empty_like(seen)
    in_steps[:, place] = seen
    _, moves, starts = markov_scores.expected_counts(model, in_steps, active)
    wanted_moves, wanted_starts = 0, 0
    for text in np.split(seen, np.cumsum(sizes)[:-1], axis=1):
        ahead, behind = [model.first * text[:, 0]], [np.ones(len(text))]
        for x in text.T[1:]:
            ahead.append(ahead[-1] @ model.moves * x)
        for x in text.T[:0:-1]:
            behind.insert(0, model.moves @ (x * behind[0]))
        whole = ahead[-1].sum()
        wanted_starts += ahead[0] * behind[0] / whole
        for a, x, b in zip(ahead, text.T[1:], behind[1:]):
            wanted_moves += a[:, None] * model.moves * (x * b) / whole
    assert np.allclose(moves, wanted_moves) and np.allclose(starts, wanted_starts)
