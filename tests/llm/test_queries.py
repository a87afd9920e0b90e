"""Each corpus query over whole tables: its columns and rows on odd tables, and on empty ones."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopcost.llm import queries

#: Query: the table it returns one row per row of (None: fewer or more rows), and its least columns.
RESULTS = {
    "packed_sequences": (None, "doc_id start length ids_crc32 doc_tokens sequence_id offset"),
    "exact_copies": ("documents", "doc_id keep_id group_size kept text_sha256"),
    "toxicity": ("documents", "doc_id held_out score predicted"),
    "source_mix": ("documents", "doc_id size source_size target taken"),
    "web_archives": ("pages", "page_id payload_bytes payload_digest record_type refers_to"),
    "license_notices": ("documents", "doc_id n_words n_base first_word last_word base_labels labels score"),
    "vector_links": ("embeddings", "vec_id n_links component_id kept"),
    "near_copies": ("documents", "doc_id class_id class_size kept"),
    "domain_score": ("documents", "doc_id n_words target_loss background_loss difference"),
    "phrase_collocations": (None, "lang rank phrase a l r n score"),
    "token_alignment": ("documents", "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256"),
    "document_languages": ("documents", "doc_id held_out lang_pred score"),
}


@pytest.mark.parametrize("name", RESULTS)
def test_columns_and_rows(spark, data_root, scratch, name):
    table, columns = RESULTS[name]
    found = getattr(queries, name)(spark, str(data_root / "odd"))
    assert set(columns.split()) <= set(found.columns)
    rows = found.count()
    assert rows == pq.read_metadata(data_root / "odd" / f"{table}.parquet").num_rows if table else rows

    for path in (data_root / "odd").glob("*.parquet"):
        pq.write_table(pq.read_table(path).slice(0, 0), Path(scratch) / path.name)
    nothing = getattr(queries, name)(spark, scratch)
    assert set(columns.split()) <= set(nothing.columns) and nothing.count() == 0
