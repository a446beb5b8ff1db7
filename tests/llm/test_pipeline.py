"""Every stage of the corpus pipeline on small made-up documents, odd rows included."""

import random

import corpus_pipeline
import pytest

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, source string, stats string, place int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents, half of them labelled; bad ones are full of symbols."""
    draw = random.Random(4)
    rows = []
    for i in range(240):
        words = [f"w{draw.randrange(3000)}" + ("%$" if i % 4 == 0 else "") for _ in range(60)]
        rows.append((i, " ".join(words), ["a", "a", "b", None][i % 4], "clash", 1))
    rows += [(300, rows[1][1] + " more", "a", "clash", 1), (301, rows[1][1], "b", "clash", 1), (302, None, "a", None, None), (303, "", None, None, 1)]
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 4 != 0)) for i in range(0, 240, 2)] + [(1, 1), (3, 1), (5, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def ids(df):
    return sorted(r[0] for r in df.select("doc_id").collect())


def test_bad_documents_go(spark, tables, docs):
    kept = STAGES["quality rules"](spark, docs, tables)
    assert kept.columns == docs.columns
    good = {i for i in range(240) if i % 4} | {300, 301}
    assert set(ids(kept)) <= good and len(ids(kept)) > 0.95 * len(good)


def test_one_of_each_group_of_copies_stays(spark, tables, docs):
    kept = STAGES["near copies"](spark, docs, tables)
    assert kept.columns == docs.columns and ids(kept) == [*range(240), 302, 303]
    twice = STAGES["near copies"](spark, docs.union(docs.where("doc_id = 7")), tables)
    assert ids(twice).count(7) == 2


def test_every_document_is_used(spark, tables, docs):
    mixed = STAGES["source mixture"](spark, docs, tables)
    assert mixed.columns == docs.columns and set(ids(mixed)) == set(ids(docs))


@pytest.mark.parametrize("name", list(STAGES))
def test_empty_tables(spark, tables, docs, name):
    assert STAGES[name](spark, docs.where("false"), tables).count() == 0


def test_whole_pipeline(spark, tables):
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    good = {i for i in range(240) if i % 4}
    assert set(ids(result)) <= good and len(set(ids(result))) > 0.95 * len(good)
