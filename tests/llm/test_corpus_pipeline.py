from pathlib import Path

import numpy as np
from rows import sentence
from tokenizers import Tokenizer

import corpus_pipeline
from lakeshelf.llm import bpe
from lakeshelf.session import checkpoint_root


def tables_left(spark):
    """Folders of written tables under the checkpoint root."""
    root = checkpoint_root(spark).removeprefix("file:")
    return {str(path) for path in Path(root, "lakeshelf").glob("*")}


def test_one_row_of_each_group_of_copies_reaches_the_sequences(spark, tmp_path):
    texts = {name: sentence(seed, 120) for seed, name in enumerate(["repeated", "unnamed", "copied", "other", "near"])}
    near = texts["near"] + " end"
    # Made-up deliveries: a row that came twice, copies without identifiers, and identifiers with two texts of which one is a copy.
    rows = [(1, texts["repeated"]), (1, texts["repeated"]), (None, texts["unnamed"]), (None, texts["unnamed"]),
            (2, texts["copied"]), (3, texts["copied"]), (3, texts["other"]), (None, texts["near"]), (None, near)]
    rows = [(*row, "a", 1, 2) for row in rows]
    spark.createDataFrame(rows, "doc_id long, text string, ROW_number string, repeat_key int, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    tokenizer = Tokenizer.from_file(bpe.tokenizer_file("byte_bpe_50k.json"))
    before = tables_left(spark)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert len(tables_left(spark) - before) == 1  # the result
    pieces = result.collect()
    assert sum(p.start == 0 for p in pieces) == 5
    got = {}
    for p in sorted(pieces, key=lambda p: p.start):
        got.setdefault((p.doc_id, p.doc_tokens), []).extend(np.frombuffer(p.ids, "<u4").tolist())
    whole = [(doc_id, tokenizer.decode(ids[:-1])) for (doc_id, _), ids in got.items()]
    assert {w for w in whole if w[0]} == {(1, texts["repeated"]), (2, texts["copied"]), (3, texts["other"])}
    unnamed = {text for doc_id, text in whole if doc_id is None}
    assert len(unnamed) == 2 and texts["unnamed"] in unnamed and unnamed & {texts["near"], near}


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
