import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.documents import (
    bounded_batches,
    extract_doc_id,
    keyed_texts,
    map_batches,
)
from starmart.llm.words import Words
from tests.llm.corpora import WORD, make_documents_df


def test_row_keys_preserve_doc_id_order_and_round_trip(spark):
    ids = [-(2**63), -5, -1, 0, 7, 2**40, 2**63 - 1, None]
    keyed_df = keyed_texts(make_documents_df(spark, [(doc_id, None) for doc_id in ids]))
    assert [
        row[0]
        for row in keyed_df.orderBy("row").select(extract_doc_id("row")).collect()
    ] == ids


def test_replaces_invalid_utf8_bytes(spark):
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert keyed_texts(docs_df).first().text == "a\N{REPLACEMENT CHARACTER}b"


def test_spark_sends_long_texts_in_small_arrow_batches(spark):
    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat(id % 10, 100000) AS text"
    )
    batch_sizes = map_batches(
        texts_df, lambda batch: {"n": [len(batch)]}, "n long", cut=iter
    ).collect()
    assert sum(row.n for row in batch_sizes) == 300 and max(batch_sizes).n < 50


def test_splits_batches_without_losing_rows():
    texts = ["x" * size for size in (0, 500, 5000, 0, 1, 900, 900)]
    batch = pa.record_batch({"text": texts})
    chunks = list(bounded_batches([batch, batch.slice(0, 0)], limit=1000))
    assert len(chunks) > 2 and all(map(len, chunks))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\n\v\x1c\xa0😀", max_size=12), min_size=1, max_size=6))
def test_words_and_offsets_match_regex_tokenization(texts):
    words = Words.split(pa.array(["skipped", *texts]).slice(1))
    doc_indices = words.owners()
    actual = zip(
        doc_indices,
        words.code_points(words.starts, doc_indices),
        words.code_points(words.ends, doc_indices),
        words.vocabulary.take(words.codes).to_pylist(),
    )
    expected = [
        (n, *m.span(), m[0])
        for n, text in enumerate(texts)
        for m in WORD.finditer(text)
    ]
    assert list(actual) == expected
