"""Labelled-corpus jobs against DuckDB, plus numbering and shard edge cases."""

from __future__ import annotations

import pytest

from tests import oracle
from tonality.plans import labelled as lb

CASES = [
    (lb.drop_incomplete, lb.DROP_INCOMPLETE_SQL),
    (lb.sentiment_category, lb.SENTIMENT_CATEGORY_SQL),
    (lb.class_balance, lb.CLASS_BALANCE_SQL),
    (lb.quarantine_labelled_rows, lb.QUARANTINE_LABELLED_ROWS_SQL),
    (lb.relabel_agreement, lb.RELABEL_AGREEMENT_SQL),
    (lb.train_test_split, lb.TRAIN_TEST_SPLIT_SQL),
    (lb.fold_assignment, lb.FOLD_ASSIGNMENT_SQL),
    (lb.sample_exact, lb.SAMPLE_EXACT_SQL),
    (lb.label_index, lb.LABEL_INDEX_SQL),
    (lb.row_numbers, lb.ROW_NUMBERS_SQL),
    (lb.row_range, lb.ROW_RANGE_SQL),
    (lb.shard_ranges, lb.SHARD_RANGES_SQL),
    (lb.shard_balanced, lb.SHARD_BALANCED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    oracle.check(job(spark, data_dir), sql, data_dir)
