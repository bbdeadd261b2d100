"""Pipeline stages leave documents as they are but for what they are there for."""

import pytest

from tidemark.llm import mixing, quality_rules, repeated_passages

NAMES = ["row", "key", "doc", "rule", "stats", "kept", "base_failed", "copy", "removed", "spans", "set", "id"]


def passage(seed: int, n: int) -> str:
    """Made-up words that no other seed gives."""
    return " ".join(f"w{seed}x{k}" for k in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with further columns, among them maps and names that stages use themselves."""
    shared = passage(90, 80)
    texts = {1: passage(1, 200), 2: passage(1, 200), 3: passage(1, 199), 4: passage(4, 100) + "\n" + shared,
             5: shared + " " + passage(5, 100), 6: passage(6, 90), 7: "too short", 8: None}
    rows = [(i, t, "en", "src1", len(t or ""), {"a": i}, *[f"{n}{i}" for n in NAMES]) for i, t in texts.items()]
    schema = ("doc_id long, text string, lang string, source string, n_chars long, extra map<string,int>, "
              + ", ".join(f"`{n}` string" for n in NAMES))
    return spark.createDataFrame([*rows, rows[5]], schema)


def outcome(found, docs, text_changes=False):
    """Ids of the rows found, after checking that all other columns are those of the documents."""
    assert found.schema.simpleString() == docs.schema.simpleString()
    skip = {"text", "n_chars"} if text_changes else set()
    given = {r.doc_id: {k: v for k, v in r.asDict().items() if k not in skip} for r in docs.collect()}
    rows = found.collect()
    assert all({k: v for k, v in r.asDict().items() if k not in skip} == given[r.doc_id] for r in rows)
    return sorted(r.doc_id for r in rows)


def test_rules_drop_short_documents(spark, docs, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert outcome(quality_rules.keep_good(spark, docs, str(tmp_path)), docs) == [1, 2, 3, 4, 5, 6, 6]


def test_shared_passages_go(spark, docs):
    some = docs.where("doc_id in (4, 5, 7, 8)")
    found = repeated_passages.drop_repeats(spark, some, "")
    assert outcome(found, docs, text_changes=True) == [4, 5, 7, 8]
    left = {r.doc_id: r.text for r in found.collect()}
    assert "w90x40" not in left[4] + left[5]
    assert left[4].startswith(passage(4, 99)) and left[5].endswith(passage(5, 100)[8:])
    assert left[7] == "too short" and left[8] is None


def test_mixture_repeats_whole_documents(spark, docs):
    assert set(outcome(mixing.mix_stage(spark, docs, ""), docs)) <= set(range(1, 9))
