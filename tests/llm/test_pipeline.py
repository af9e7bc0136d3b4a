"""The stages together, and jobs over tables with missing, empty and repeated rows. All texts are made up."""

import random

import pytest

import corpus_pipeline
from tillwise.llm import jobs, quality, sharding

SCHEMAS = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
           "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id string, text string"}
WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu") for b in ("lan", "mer", "nit", "pos", "rum", "sal", "tev", "wik")]


def prose(rng, n=80):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def write(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    passage = prose(rng, 30)
    docs = {i: prose(rng) for i in range(60)}
    docs |= {100 + i: prose(rng) + " nasty vile scum" * 9 for i in range(30)}
    docs |= {200: docs[0], 201: docs[0], 202: passage + " " + prose(rng), 203: "too short", 204: None, 205: ""}
    rows = [(i, text, "en", "web", len(text or "")) for i, text in docs.items()]
    rows += [rows[1], (None, prose(rng), "en", None, 1)]
    labels = [(i, 1, int(100 <= i < 130)) for i in docs if i < 130]
    return {"documents": rows, "labels": labels, "benchmark": [("q1", passage), ("q2", None)]}


def test_each_stage_removes_what_it_should(spark, scratch_dir, corpus):
    write(spark, scratch_dir, **corpus)
    ids = [r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).collect()]
    assert len(ids) == 61 and set(ids) == {*range(60), None}


def test_jobs_on_odd_and_empty_tables(spark, scratch_dir, corpus):
    for name, tables in (("odd", corpus), ("empty", {})):
        write(spark, f"{scratch_dir}/{name}", **tables)
        for job in (jobs.near_duplicate_documents, jobs.encoded_documents, jobs.contaminated_documents,
                    jobs.language_model_scores, jobs.document_token_counts, jobs.toxicity_scores, jobs.quality_verdicts,
                    jobs.shard_assignments, jobs.personal_data_spans):
            found = job(spark, f"{scratch_dir}/{name}").count()
            assert found == len(tables.get("documents", [])), (name, job.__name__)
    assert corpus_pipeline.run(spark, f"{scratch_dir}/empty").count() == 0


def test_shards_hold_every_row_once(spark, scratch_dir, corpus):
    docs = spark.createDataFrame([*corpus["documents"], *[(None, "x", "en", "web", 1)] * 3], SCHEMAS["documents"])
    sharding.write_shards(docs, f"{scratch_dir}/shards", 5)
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert back.select(*docs.columns).exceptAll(docs).count() == 0 and back.count() == docs.count()
    assert sorted(r["slot"] for r in back.filter("shard = 2").collect()) == list(range(back.filter("shard = 2").count()))


def test_columns_named_like_features_stay(spark, corpus):
    docs = spark.createDataFrame([(1, "one two", "mine")], "doc_id long, text string, repeat_share string")
    judged = quality.judge(docs, spark.createDataFrame([], SCHEMAS["labels"])).first()
    assert judged["repeat_share"] == "mine" and judged["kept"] is False
