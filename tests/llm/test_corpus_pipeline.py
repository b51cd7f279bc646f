"""The corpus pipeline and the operators' treatment of other columns, on rows made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aisle.llm import (html_text, language_id, line_dedup, line_quality, packing, paragraph_sketch,
                       sampled_segmentation, simhash, substring_dedup)
from aisle.llm.queries import word_tokenizer_file

#: Names that the operators use inside or give to results, and names that need quoting.
OTHERS = ["_id", "_text_hash", "_gone", "_spans", "_others", "_kept", "score", "kept_text", "N_Words", "n_lines", "line",
          "start", "row", "pair", "simhash", "component_id", "lang_pred", "ids", "draw", "a.b", "c`d", "fingerprint"]


def sentence(seed: int, n: int = 60) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(["river", "stone", "garden", "letter"]) + str(chosen.randrange(900)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Documents whose other columns all hold their own name."""
    shared = sentence(900, 70)
    texts = {1: sentence(1), 2: sentence(2) + "\nOne line that two of them hold.", 3: sentence(3) + "\nOne line that two of them hold.",
             4: sentence(1), 5: sentence(5) + " " + shared, 6: sentence(6) + " " + shared, 7: None, 8: "", 9: sentence(9, 3000)}
    table = spark.createDataFrame([*texts.items(), (9, texts[9]), (None, sentence(10))], "doc_id long, text string")
    return table.select("*", F.length("text").cast("int").alias("n_chars"), *[F.lit(c).alias(c) for c in OTHERS]).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, 0), (77, 0, 0), (None, 1, None), (3, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_change_texts_and_keep_columns(spark, docs, folder):
    stages = dict(corpus_pipeline.STAGES)
    results = {name: stages[name](spark, docs, folder) for name in list(stages)[:-1]}
    for name, result in results.items():
        assert result.columns == docs.columns, name
        assert all(row[c] == c for row in result.collect() for c in OTHERS), name
        assert [f.dataType for f in result.schema] == [f.dataType for f in docs.schema], name
        assert stages[name](spark, docs.limit(0), folder).count() == 0, name
    source = {r.doc_id: r.text for r in docs.collect()}

    def found(name):
        rows = results[name].collect()
        assert all(r.n_chars == len(r.text or "") for r in rows if r.text is not None)
        return {r.doc_id: r.text for r in rows}

    assert set(found("quality classifier")) == set(source)  # with one kind of label, nothing is rejected
    assert found("line dedup") == source | {3: sentence(3), 4: "", 7: ""}
    assert set(found("simhash near-dedup")) == set(source) - {4, 8}
    assert found("substring dedup") == source | {1: "", 4: "", 5: sentence(5), 6: sentence(6), 9: ""}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b, c, d = (sentence(n) for n in (21, 22, 23, 24))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (None, d), (None, d), (None, b)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = simhash.drop_near_duplicates(table).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, a), (2, b), (3, c), (None, d)], key=str)


def test_run_packs_every_document_that_is_left(spark, docs, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == {1, 2, 3, 4, 5, 6, 9, None}
    assert all(len(p.ids) == p.length <= 2048 for p in pieces)
    alone = packing.pack_documents(docs.filter("doc_id = 9").limit(1), word_tokenizer_file()).collect()
    assert sum(p.length for p in pieces if p.doc_id == 9) == sum(p.length for p in alone) > 3000


def test_results_replace_only_columns_of_their_own_name(spark, docs):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    constant = line_quality.fit_model([], np.zeros(0, int))
    language = language_id.build_model({"xx": "some words"})
    short = docs.filter("doc_id < 3")
    cases = {
        "lines": (line_dedup.drop_repeated_lines(docs), {"kept_text", "n_lines", "n_dropped"}),
        "passages": (substring_dedup.remove_repeated_passages(docs), {"kept_text", "n_words", "n_removed"}),
        "simhash": (simhash.with_fingerprint(docs), {"simhash"}),
        "quality": (line_quality.score_documents(docs, constant), {"score"}),
        "language": (language_id.identify_languages(docs, language), {"lang_pred", "score"}),
        "pages": (html_text.extract_main_text(docs.withColumnRenamed("text", "html")), {"text", "n_chars", "html"}),
        "subwords": (sampled_segmentation.sample_segmentations(short, ["doc_id"], model_file, samples=1),
                     {"draw", "ids", "log_chance", "inclusion"}),
        "sketch": (paragraph_sketch.compare_versions(docs.withColumn("other", F.lit("x")), {"other": "near"}),
                   {"fingerprint", "other_fingerprint", "near", "text", "other"}),
    }
    for name, (result, new) in cases.items():
        rows = result.collect()
        assert len(rows) == (2 if name == "subwords" else docs.count()), name
        kept = [c for c in OTHERS if c.lower() not in new]
        assert all(row[c] == c for row in rows for c in kept), name
        assert len({c.lower() for c in result.columns}) == len(result.columns), name
