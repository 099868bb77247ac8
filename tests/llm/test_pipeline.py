import pytest
from pyspark.sql import functions as F

from boardwright.llm.documents import DOCUMENT_COLUMNS
from boardwright.llm.tokenizing import resolve_vocabulary_path
from boardwright.sources.workspace import materialize
from corpus_pipeline import STAGES, run
from tests.llm.corpus import documents, reference_token_ids, edge_case_rows, random_text


def table(spark, rows):
    extra_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("bigint"),
    }
    return documents(spark, rows).withColumns(extra_columns)


def test_each_stage_removes_only_expected_documents(spark):
    # Two synthetic languages with disjoint alphabets.
    clean_texts = {
        n: random_text(n, 400, "abcdefg" if n % 2 else "tuvwxyz") for n in range(12)
    }
    passage = random_text(99, 60, "abcdefg")
    texts = clean_texts | {
        20: None,
        21: "12345 !!!",
        22: clean_texts[1].capitalize(),
        23: clean_texts[3] + " abc",
        24: f"{random_text(24, 300, 'abcdefg')}:{passage}",
        25: f"{passage};{random_text(25, 300, 'abcdefg')}",
        26: passage,
    }
    languages = {n: "aa" if n % 2 else "zz" for n in clean_texts}
    docs_df = table(spark, [(n, text, languages.get(n)) for n, text in texts.items()])

    dropped_ids_by_stage = []
    for _name, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.columns == list(DOCUMENT_COLUMNS)
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        dropped_ids_by_stage.append(
            texts.keys() - rows_by_id.keys() - set().union(*dropped_ids_by_stage)
        )
    assert dropped_ids_by_stage == [{20, 21}, {1}, {23}, {26}]
    for n, row in rows_by_id.items():
        assert row.text == texts[n].replace(passage, "") and row.n_chars == len(
            row.text
        )
    assert rows_by_id[24].lang == "aa"

    token_counts_df = STAGES[-1][1](spark, docs_df, "").groupBy("doc_id").sum("length")
    token_ids = reference_token_ids(
        resolve_vocabulary_path("byte_bpe_50k.json"),
        [row.text for row in rows_by_id.values()],
    )
    assert dict(token_counts_df.collect()) == {
        n: len(ids) + 1 for n, ids in zip(rows_by_id, token_ids)
    }


@pytest.mark.parametrize(
    "number, rows_left", [(0, 12), (1, 13), (2, 11), (3, 15), (4, 17)]
)
def test_each_stage_handles_edge_case_rows(spark, number, rows_left):
    docs_df = table(
        spark, [(doc_id, text, doc_id and "aa") for doc_id, text in edge_case_rows()]
    )
    result_df = STAGES[number][1](spark, docs_df, "")
    assert (
        result_df.where("start = 0") if number == 4 else result_df
    ).count() == rows_left


def test_empty_corpus_returns_no_rows(spark, output):
    table(spark, []).write.parquet(f"{output}/documents.parquet")
    assert run(spark, output).collect() == []
