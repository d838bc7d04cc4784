"""Compare queries that have exact results against plain Python reference implementations."""

import json
from collections import Counter

import pytest

from acervo.queries import (
    collections,
    crawl,
    documents,
    search,
    snapshots,
)
from tests.by_hand import documents as hand_documents
from tests.by_hand.basics import InputTables
from tests.support import assert_same_rows


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", [documents.sink_warehouse_append])
def test_external_warehouse_contains_existing_and_appended_rows(
    dataset, datasets, result
):
    tables = InputTables(datasets[dataset])
    existing_rows = Counter(tuple(vars(row).values()) for row in tables.warehouse_rows)
    assert existing_rows <= Counter(result.rows)
    appended_rows = [
        (*row[:3], json.loads(row[3]), row[4])
        for row in (Counter(result.rows) - existing_rows).elements()
    ]
    assert_same_rows(appended_rows, hand_documents.loaded(tables))
