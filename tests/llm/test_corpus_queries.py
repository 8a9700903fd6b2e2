"""Test the queries and pipeline on the provided corpus against independent reference results."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gapscope.llm import queries, statements
from gapscope.llm.tables import DOCUMENT_COLUMNS, read_documents, read_vocabulary
from gapscope.sources.scratch import materialize_to_parquet
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, table
from tests.llm.test_bpe import make_reference_encoder
from tests.llm.test_jaccard_join import brute_force_groups
from tests.llm.test_mixing import shares
from tests.llm.test_personal_data import find_reference_spans
from tests.llm.test_repetition import BASE_METRIC_COLUMNS, compute_base_metrics
from tests.llm.test_sharding import compute_shard_imbalance


@pytest.fixture(scope="module")
def folder(extracts):
    return extracts["sf0.01"]


def read_column_by_id(folder, table_name, column):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )


def collect_with_texts(query, spark, folder):
    texts = read_column_by_id(folder, "documents", "text")
    rows = query(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    return [(row, texts[row.doc_id]) for row in rows]


def sha256(data) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.similar_documents, statements.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["repeated_passages", "similar_documents"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        assert_same_rows(query(spark, folder).toArrow(), pa.table(connection.sql(sql)))


def test_token_digests_match_reference(spark, folder):
    reference_encoder = make_reference_encoder(read_vocabulary())
    for row, text in collect_with_texts(queries.token_round_trip, spark, folder):
        ids = np.array(reference_encoder.encode_ordinary(text), "<u4")
        assert row[1:] == (len(ids), sha256(ids), sha256(text.encode()))


def test_source_mixture_matches_target_proportions(spark, extracts):
    rows = queries.source_mixture(spark, extracts["sf0.1"]).collect()
    for column in ("source", "lang", "topic"):
        targets = {row[column]: row[f"{column}_target"] for row in rows}
        assert shares(rows, column, "probability") == pytest.approx(targets, abs=1e-6)
        assert shares(rows, column, "selected") == pytest.approx(targets, abs=0.03)


def test_toxicity_recall_and_specificity_on_holdout_set(spark, extracts):
    labels = read_column_by_id(extracts["sf0.1"], "labels", "toxic")
    rows = queries.toxicity_scores(spark, extracts["sf0.1"]).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]


def test_page_texts_match_article_content(spark, extracts):
    html_by_id = read_column_by_id(extracts["sf0.1"], "pages", "html")
    rows = queries.page_texts(spark, extracts["sf0.1"]).collect()
    assert len(rows) == len(html_by_id)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>", html_by_id[row.page_id], re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row.text == "\n\n".join(filter(None, blocks))


def test_shards_are_balanced_by_byte_size(spark, folder):
    assert (
        compute_shard_imbalance(queries.shard_layout(spark, folder).collect(), 16)
        < 0.01
    )


def test_repetition_metrics_match_reference(spark, folder):
    for row, text in collect_with_texts(queries.repetition_verdicts, spark, folder):
        assert [row[name] for name in BASE_METRIC_COLUMNS] == compute_base_metrics(text)


def test_personal_data_spans_start_with_base_spans(spark, folder):
    for row, text in collect_with_texts(queries.personal_data_spans, spark, folder):
        base_spans = ",".join(
            "{}:{}:{}".format(*span) for span in find_reference_spans(text)
        )
        assert row[1:5] == tuple(
            map(base_spans.count, ("email", "ip", "card", "phone"))
        )
        assert row.base_sha256 == sha256(base_spans.encode()) and row.spans.startswith(
            base_spans
        )


def test_each_pipeline_stage_produces_expected_output(spark, folder):
    docs = read_documents(spark, folder)
    snapshots = [{row.doc_id: row for row in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES:
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        docs = materialize_to_parquet(stage(spark, docs, folder), name)
        snapshots.append({row.doc_id: row for row in docs.collect()})
    raw, non_toxic, deduped, redacted, mixed, tokenized = snapshots

    labels = read_column_by_id(folder, "labels", "toxic")
    retention_counts = Counter(
        (toxic, doc_id in non_toxic) for doc_id, toxic in labels.items()
    )
    assert (
        retention_counts[1, False] > 3 * retention_counts[1, True]
        and retention_counts[0, True] > 50 * retention_counts[0, False]
    )
    assert non_toxic.items() < raw.items()

    groups = brute_force_groups([row[:2] for row in non_toxic.values()], 5, 0.8)
    assert deduped == {
        canonical_id: non_toxic[canonical_id] for _, _, canonical_id, _ in groups
    }

    assert redacted.keys() == deduped.keys() and redacted != deduped
    for doc_id, row in redacted.items():
        assert row.n_chars == len(row.text) and not find_reference_spans(row.text)
        assert row == deduped[doc_id] or re.search("[0-9@]", deduped[doc_id].text)

    assert mixed.items() < redacted.items() and tokenized.keys() == mixed.keys()
    reference_encoder = make_reference_encoder(read_vocabulary())
    assert all(
        reference_encoder.decode(tokenized[n].token_ids) == row.text
        for n, row in mixed.items()
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2], ids=["empty", "odd"])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, texts):
    rows = [
        (n % 9 or None, text, None, None, None, "mine") for n, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string"
    table(spark, rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    tokenized = corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    reference_encoder = make_reference_encoder(read_vocabulary())
    assert bool(tokenized) == bool(texts)
    assert {reference_encoder.decode(row.token_ids) for row in tokenized} <= set(texts)
