import os
import zlib
from glob import glob

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gatewise.llm.token_files import read_token_index, write_token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER)


def test_files_hold_the_ids_of_whole_texts(spark, odd_docs, tokenizer, tmp_path):
    extra = ["It's ΣΑΣ'S don't.** <|endoftext|> a|b 3.14!! ½ été İstanbul", "TÜRKİ.", "LİSTESİ, 2020", "中文。​字 naïve... '", "a.b. 'll?'", "a\x1cb \x1e\x85c\xa0d", "<|StartOfText|> ×. é. É! —. x—. 5. ٣. e\u0301. A's. s's' 'S!"]
    docs = odd_docs.union(spark.createDataFrame([(100 + i, t, None, None, 0) for i, t in enumerate(extra)], odd_docs.schema))
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, TOKENIZER)
    start, want = 0, []
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is None, r.doc_id)):
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = sorted(map(tuple, read_token_index(spark, path).collect()), key=lambda r: r[1])
    assert got == want


def test_tokenizers_of_another_kind_get_whole_texts(odd_docs, tmp_path, spark):
    other = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, path = Tokenizer.from_file(other), str(tmp_path / "tokens")
    write_token_files(odd_docs, path, other)
    want = sorted((str(r.doc_id), [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]) for r in odd_docs.collect())
    assert sorted((str(r.doc_id), r.ids) for r in spark.read.parquet(path).collect()) == want


def test_rows_can_take_another_order(spark, odd_docs, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(odd_docs, path, TOKENIZER, order=-F.col("doc_id"))
    got = [r.doc_id for r in sorted(read_token_index(spark, path).collect(), key=lambda r: r.start)]
    assert got == sorted([r.doc_id for r in odd_docs.collect()], key=lambda i: (i is None, -(i or 0)))


def test_files_can_be_read_selectively(odd_docs, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(odd_docs, path, TOKENIZER)
    meta = next(m for m in (pq.ParquetFile(f).metadata for f in glob(f"{path}/*.parquet")) if m.num_rows)
    group = {meta.row_group(0).column(i).path_in_schema: meta.row_group(0).column(i) for i in range(meta.num_columns)}
    assert all(c.has_offset_index and c.has_column_index for c in group.values())
    assert "RLE_DICTIONARY" in group["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in group["n_tokens"].encodings


def test_empty_table_and_clashing_names(spark, no_docs, crowded, tmp_path):
    write_token_files(no_docs, str(tmp_path / "none"), TOKENIZER)
    assert read_token_index(spark, str(tmp_path / "none")).count() == 0
    write_token_files(crowded, str(tmp_path / "crowded"), TOKENIZER)
    assert read_token_index(spark, str(tmp_path / "crowded")).count() == crowded.count()
