"""Test token IDs, ORC storage and token count rollups against reference tokenization of whole texts."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, md5, spark_partition_id
from tokenizers import Tokenizer

from shelfmark.llm import queries, token_orc
from shelfmark.llm.token_orc import OrcLayout, TokenStore
from shelfmark.llm.token_rollup import TokenRollup
from shelfmark.llm.tokenization import Encoder, TokenizerFile
from shelfmark.sources import keyed_table
from tests import support
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_sorted, read_stored_rows

BYTE_BPE, WORD_BPE = map(TokenizerFile.load, ["byte_bpe_50k.json", "word_bpe_49k.json"])
REFERENCE_TOKENIZERS = {
    file: Tokenizer.from_str(file.definition) for file in (BYTE_BPE, WORD_BPE)
}
SMALL_CACHE_ENCODER = Encoder(BYTE_BPE.definition, known_pieces=40)
CHARACTERS = "  \n\n\t.,'!aZ7é柚🍋\0\x1c\x85\xa0\u1680\u2003\u3000"
FRAGMENTS = [*CHARACTERS, "'s", "'ll", "the", "<|endoftext|>"]
CHANGES_SCHEMA = f"{DOCUMENTS_SCHEMA}, gone boolean"


def expected_token_ids(text, tokenizer=BYTE_BPE):
    return (
        REFERENCE_TOKENIZERS[tokenizer].encode(text or "", add_special_tokens=False).ids
    )


def expected_token_layout(rows):
    offset = 0
    for doc_id, text in rows:
        token_ids = [*expected_token_ids(text), 2]
        yield doc_id, offset, len(token_ids), token_ids
        offset += len(token_ids)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_piecewise_encoding_matches_reference_tokenizer(texts):
    lengths, token_ids = SMALL_CACHE_ENCODER.encode(pa.array(texts, pa.string()))
    assert lengths.tolist() == [len(expected_token_ids(text)) for text in texts]
    assert token_ids.tolist() == [
        token_id for text in texts for token_id in expected_token_ids(text)
    ]


def test_sample_document_tokens_round_trip(spark, small_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_stored_rows(small_dir, "documents")
    )
    expected = [
        (*metadata, zlib.crc32(np.array(token_ids, "<u4")))
        for *metadata, token_ids in expected_token_layout(rows)
    ]
    assert collect_sorted(queries.token_id_files(spark, small_dir)) == expected


def test_edge_case_and_duplicate_rows_are_sorted_across_files(spark, tmp_path):
    rows = [
        (None, "no id"),
        *[(-1, "twice")] * 2,
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)]),
    ]
    store = TokenStore(spark, str(tmp_path))
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        store.write(
            with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows[::-1])),
            BYTE_BPE,
            2,
        )
    assert collect_sorted(store.read()) == list(expected_token_layout(rows))

    orc_paths = sorted(tmp_path.glob("tokens/*.orc"))
    stored_doc_ids = pa.concat_tables(map(orc.read_table, orc_paths))[
        "doc_id"
    ].to_pylist()
    assert len(orc_paths) > 1 and stored_doc_ids == [doc_id for doc_id, _ in rows]
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, []), BYTE_BPE, 2)


def test_text_and_token_id_batches_stay_within_byte_limit(spark, monkeypatch):
    max_batch_bytes = 2 * 2**20

    def checked_text_chunks(texts, budget, text_chunks=token_orc.text_chunks):
        if texts.nbytes > max_batch_bytes:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return text_chunks(texts, budget)

    def measure_batch_bytes(token_lists: pa.Array) -> pa.Array:
        return pa.array(np.full(len(token_lists), token_lists.nbytes))

    monkeypatch.setattr(token_orc, "text_chunks", checked_text_chunks)
    monkeypatch.setattr(queries, "_crc32_of_lists", measure_batch_bytes)
    docs_df = spark.range(600).selectExpr(
        "id AS doc_id", "repeat('one two ', 1000) AS text"
    )
    with support.settings(spark, {"spark.sql.shuffle.partitions": 1}):
        original_conf = spark.conf.getAll
        batch_sizes = collect_sorted(queries.stored_token_digests(docs_df), "ids_crc32")
        assert spark.conf.getAll == original_conf
    assert len(batch_sizes) == 600 and max(batch_sizes) <= (max_batch_bytes,)


def test_store_handles_empty_input(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), BYTE_BPE, 2)
    assert collect_sorted(store.read()) == collect_sorted(store.manifest()) == []


def test_stripes_are_read_in_parallel_and_indexes_skip_row_groups(spark, tmp_path):
    docs_df = spark.range(20_000).select(
        (col("id") * 2).alias("doc_id"), md5(col("id").cast("string")).alias("text")
    )
    store = TokenStore(spark, str(tmp_path))
    with support.settings(spark, {"spark.sql.shuffle.partitions": 1}):
        store.write(docs_df, BYTE_BPE, 2, OrcLayout(stripe_bytes=2**17))
    (orc_path,) = Path(store.path).glob("tokens/*.orc")
    orc_file = orc.ORCFile(orc_path)
    assert orc_file.nstripes > 2 and (
        orc_file.row_index_stride,
        orc_file.file_version,
    ) == (1000, "0.12")
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        assert store.read().select(spark_partition_id()).distinct().count() > 2

    def count_matched_and_scanned_rows(doc_id):
        result_df = store.fetch([doc_id])
        num_matched = len(result_df.collect())
        plan = result_df._jdf.queryExecution().executedPlan()
        return (
            num_matched,
            plan.collectLeaves().head().metrics().apply("numOutputRows").value(),
        )

    with support.settings(spark, {"spark.sql.adaptive.enabled": False}):
        num_matched, num_scanned = count_matched_and_scanned_rows(21_000)
        assert num_matched == 1 and num_scanned <= 1000
        # This odd ID is absent but within a row group's min/max range, so only the Bloom filter can skip the group.
        assert count_matched_and_scanned_rows(21_001) == (0, 0)


def expected_token_counts(corpus):
    doc_counts, token_counts = Counter(), Counter()
    for text, lang, source, tokenizers in corpus.values():
        for tokenizer in tokenizers:
            doc_counts[source, lang, tokenizer.version] += 1
            token_counts[source, lang, tokenizer.version] += len(
                expected_token_ids(text, tokenizer)
            )
    return sort_rows(
        (*group_key, count, token_counts[group_key])
        for group_key, count in doc_counts.items()
    )


def test_totals_reflect_inserts_updates_and_deletes(spark, tmp_path):
    inserts = [
        (n, text, "en", "web" if n % 2 else None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    batches = [
        ([], [BYTE_BPE]),
        (
            [*inserts * 2, (50, "alone", "fr", "books"), (None, "no id", None, None)],
            [BYTE_BPE],
        ),
        (
            [
                (1, "now longer", "de", "web"),
                (50, *[None] * 3, True),
                (99, *"abc", True),
            ],
            [BYTE_BPE],
        ),
        (
            [(5, "One two", "en", "web"), (50, "back", "fr", "news")],
            [BYTE_BPE, WORD_BPE],
        ),
    ]
    rollup = TokenRollup(spark, str(tmp_path))
    corpus = {}
    for batch_id, (rows, tokenizers) in enumerate(batches):
        changes_df = with_conflicting_columns(make_df(spark, CHANGES_SCHEMA, rows))
        assert rollup.apply(batch_id, changes_df, tokenizers, col("gone"))
        assert not rollup.apply(batch_id, changes_df, tokenizers, col("gone"))
        for doc_id, text, lang, source, *delete_flag in rows:
            corpus[doc_id] = text, lang, source, [] if delete_flag else tokenizers
        assert collect_sorted(rollup.totals()) == expected_token_counts(corpus)
    assert collect_sorted(rollup.documents().filter("doc_id = 5"), "n_tokens") == [
        (2,),
        (2,),
    ]


def test_retry_applies_partially_committed_batch_exactly_once(
    spark, tmp_path, monkeypatch
):
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.apply(0, documents(spark, ["one", "two"]), [BYTE_BPE])
    updates_df = documents(spark, ["one more time"])

    def fail_on_totals_commit(spark, marker_path, write_file=keyed_table.write_file):
        if "/totals/" in marker_path:
            raise RuntimeError("power cut")
        write_file(spark, marker_path)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(keyed_table, "write_file", fail_on_totals_commit)
        rollup.apply(1, updates_df, [BYTE_BPE])
    assert collect_sorted(rollup.totals(), "n_documents", "n_tokens") == [(2, 2)]
    with pytest.raises(ValueError, match="batch 1 is unfinished"):
        rollup.apply(2, updates_df, [BYTE_BPE])
    assert rollup.apply(1, updates_df, [BYTE_BPE])
    assert collect_sorted(rollup.totals(), "n_documents", "n_tokens") == [(2, 4)]
    assert collect_sorted(rollup.deltas(1), "n_documents", "n_tokens") == [(0, 2)]
