"""Operators that shuffle must return the same rows when every task reading the corpus fails once and is retried."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from feedvitals.llm.decontamination import compute_benchmark_overlap
from feedvitals.llm.mixing import assign_cyclic_weights, mix_sources
from feedvitals.llm.near_duplicates import near_duplicate_groups
from feedvitals.llm.repeated_passages import remove_repeated_passages
from feedvitals.llm.sharding import shard_documents
from tests.llm.corpora import generate_text, table
from tests.running import run_concurrently

OPERATORS = {
    "near duplicates": near_duplicate_groups,
    "benchmark overlap": lambda docs: compute_benchmark_overlap(
        docs, docs.selectExpr("doc_id % 7 AS item_id", "text")
    ),
    "sharding": shard_documents,
    "repeated passages": remove_repeated_passages,
    "mixing": lambda docs: mix_sources(
        docs, assign_cyclic_weights(docs, [1, 3])
    ).documents(),
}


@pytest.fixture(scope="module")
def outcomes(spark, request):
    # Skew the data: a third of the rows share the same text and source.
    rows = [
        (n, generate_text(n % 3 and n, 20), f"source {n % 3 and n % 5}")
        for n in range(150)
    ]
    docs = table(spark, rows, "doc_id long, text string, source string")

    def fail_first_attempt_after_output(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def run_operator(name: str) -> list[list]:
        flaky_docs = docs.mapInArrow(fail_first_attempt_after_output, docs.schema)
        return [
            sorted(OPERATORS[name](corpus).collect()) for corpus in (docs, flaky_docs)
        ]

    yield from run_concurrently(request, run_operator)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(outcomes, name):
    baseline, retried = outcomes[name].result()
    assert len(baseline) == 150 and retried == baseline
