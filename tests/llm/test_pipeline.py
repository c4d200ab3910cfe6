"""Per-stage and end-to-end tests for the corpus pipeline."""

import os
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pedalflow.llm.packing import assemble_sequences
from pedalflow.llm.recipe import END_OF_DOCUMENT, TOKENIZER_FILE
from tests.comparison import row_multiset, to_sorted_pandas
from tests.llm.corpora import DOCUMENTS_SCHEMA

# The test corpora have too few classifier labels to meet the production mixture targets.
pytestmark = pytest.mark.filterwarnings("ignore:The mixture misses")


def run_stages(spark, docs, data_dir, output_root) -> dict:
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = output_root.child(name).store(
            stage(spark, docs, data_dir)
        )
    return stage_outputs


def test_each_stage_processes_previous_stage_output(
    spark, rows, small_archive, sample_docs, folder
):
    clean_text = sample_docs[sample_docs.text.str.count("\n") > 10].text.iloc[0]
    new_words = [word + "ing" for word in dict.fromkeys(clean_text.split())]
    injected_docs = [
        (1000, "1234 !!!"),
        (1001, clean_text),
        (1002, f"{clean_text}\n{' '.join(new_words[:9])}"),
        (1003, " ".join(new_words)),
        (
            1004,
            " ".join(new_words[: len(new_words) // 2])
            + "\n"
            + " ".join(new_words[len(new_words) // 2 :]),
        ),
    ]
    docs = rows(
        DOCUMENTS_SCHEMA,
        *sample_docs.values.tolist(),
        *((*row, None, "src0", 0) for row in injected_docs),
    )
    stage_outputs = run_stages(spark, docs.coalesce(2), small_archive, folder)
    *filter_outputs, packed = (
        to_sorted_pandas(result, "doc_id") for result in stage_outputs.values()
    )
    language_filtered, line_deduped, near_deduped, mixed = filter_outputs

    assert all(list(result.columns) == docs.columns for result in filter_outputs)
    assert set(language_filtered.doc_id) == {
        *sample_docs.doc_id,
        1001,
        1002,
        1003,
        1004,
    }
    remaining_injected_texts = list(line_deduped.query("doc_id > 1000").text)
    assert remaining_injected_texts == [
        " ".join(new_words[:9]),
        injected_docs[3][1],
        injected_docs[4][1],
    ]
    assert (line_deduped.n_chars == line_deduped.text.str.len()).all()
    assert set(line_deduped.doc_id) - set(near_deduped.doc_id) == {1004}
    assert set(mixed.text) < set(near_deduped.text) and mixed.doc_id.duplicated().any()
    assert Counter(packed.query("piece == 0").doc_id) == Counter(mixed.doc_id)


def test_stages_handle_edge_case_rows_and_preserve_input_columns(
    spark, odd_docs, small_archive
):
    colliding_columns = ["n_lines", "removed_lines", "lang_pred", "rate"]
    docs = odd_docs.withColumns(dict.fromkeys(colliding_columns, F.lit("mine")))
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result = stage(spark, docs, small_archive)
        assert result.dtypes == docs.dtypes
        assert set(row_multiset(result, "key", "removed_lines", "rate")) == {
            ("mine",) * 3
        }
    assert (
        packing_stage(spark, docs, small_archive).where("piece = 0").count()
        == docs.count()
    )


def test_packing_stage_stores_every_token_in_its_sequence(
    spark, corpus, sample_docs, small_archive, folder
):
    packed = corpus_pipeline.sequence_packing(
        spark, corpus(*sample_docs.text), small_archive
    )
    stored = folder.child("packed").store(packed)
    pieces = stored.collect()
    sequences = {
        row.sequence_id: bytes(row.ids) for row in assemble_sequences(stored).collect()
    }
    groups = groupby(pieces, lambda piece: piece.sequence_id)
    assert {
        sequence_id: b"".join(piece.ids for piece in group)
        for sequence_id, group in groups
    } == sequences

    unpacked = [[] for _ in sample_docs.text]
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        unpacked[piece.doc_id] += ids[piece.offset :][: piece.length].tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in sample_docs.text
    )
    assert unpacked == [[*encoding.ids, END_OF_DOCUMENT] for encoding in encodings]


def test_empty_corpus_produces_empty_output(spark, no_docs, rows, folder):
    folder.child("documents.parquet").replace(no_docs)
    folder.child("labels.parquet").replace(
        rows("doc_id bigint, quality int, toxic int")
    )
    assert corpus_pipeline.run_pipeline(spark, folder.path).count() == 0
