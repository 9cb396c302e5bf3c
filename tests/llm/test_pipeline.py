import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from tests.llm.corpora import collect_by_id, random_words, table, text_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = text_of(random_words(0, 20))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    clean_text, contaminated_text, pii_text = (
        text_of(random_words(seed, 100)) for seed in (1, 2, 3)
    )
    # The email address is synthetic.
    texts = [
        clean_text,
        "too short",
        clean_text,
        f"{clean_text} more",
        f"{contaminated_text} {BENCHMARK_ITEM}",
    ]
    texts += [f"{pii_text} ann [at] example.org", None]
    rows = [(n, text, "aa", "site", None) for n, text in enumerate(texts)]
    table(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")

    tokenizer = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    actual = {
        doc_id: row.ids for doc_id, row in collect_by_id(run(spark, folder)).items()
    }
    assert actual == {
        0: tokenizer.encode(clean_text),
        5: tokenizer.encode(f"{pii_text} [EMAIL]"),
    }


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    texts = [None, "", text_of(random_words(1, 60)), text_of(random_words(2, 50_000))]
    rows = [(n, text, None, None, None) for n, text in enumerate(texts)]
    rows += [rows[2], (None, text_of(random_words(3, 60)), "aa", "site", 1)]
    expected = {"quality_rules": [2, 2, 3, None], "near_dedup": [0, 1, 2, 3, None]}

    result_df = stage(spark, table(spark, rows, SCHEMA), folder)
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert id_counts == Counter(expected.get(name, [0, 1, 2, 2, 3, None]))
    assert stage is STAGES[-1][1] or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert stage(spark, table(spark, [], SCHEMA), folder).collect() == []
